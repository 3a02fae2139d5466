"""A keyed KPI table on plain Parquet, written once per micro-batch.

Each micro-batch writes its changed rows into the folder ``batch_id=N``,
replacing that folder.  Writing batch N again (a retried or replayed batch)
replaces exactly that folder, so the table is unchanged; readers take the row
of the largest batch id per key.

Spark counts a stream's micro-batches from 0 for each checkpoint.  Stored ids
start with the second in which the checkpoint was first used, so a newer run
over the same tables wins over an older one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
#: Micro-batches that one run may store before its ids reach the next second's.
RUN = 10**9


def new_run() -> int:
    """The first batch id of a run that starts now."""
    return int(time.time()) * RUN


def run_start(batch_id: int) -> int:
    """The first batch id of the run that ``batch_id`` belongs to."""
    return batch_id - batch_id % RUN


def run_of(spark: SparkSession, checkpoint: str) -> int:
    """The first batch id of the stream with this checkpoint, kept beside Spark's own files in it."""
    kept = f"{checkpoint.rstrip('/')}/stored_run"
    if not exists(spark, kept):
        # A checkpoint from before ids held their run goes on with Spark's ids.
        first = 0 if exists(spark, f"{checkpoint.rstrip('/')}/offsets") else new_run()
        spark.createDataFrame([(first,)], "first long").coalesce(1).write.parquet(kept)
    return spark.read.schema("first long").parquet(kept).first()["first"]


def partition_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH}={int(batch_id)}"


def write_batch(rows: DataFrame, folder: str, batch_id: int, partition_by: str | None = None,
                observed: dict | None = None) -> tuple[DataFrame, int]:
    """Replace partition ``batch_id`` of ``folder`` with ``rows``; return the
    written rows (read back from storage) and their count.

    Later steps of the same micro-batch read what was written instead of
    recomputing the plan that produced it, so that plan (a stateful
    streaming aggregate) runs exactly once.  The count, and the aggregates
    named in ``observed`` (name -> column; replaced by their values), are
    observed while writing, without another job.  An empty result leaves
    no partition.
    """
    spark = rows.sparkSession
    path = partition_path(folder, batch_id)
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    extra = observed if observed is not None else {}
    writer = rows.observe(seen, F.count(F.lit(1)).alias("_n"), *[c.alias(k) for k, c in extra.items()]).write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.mode("overwrite").parquet(path)
    got = seen.get
    for k in list(extra):
        extra[k] = got[k]
    n = int(got["_n"])
    if n == 0:
        _delete(spark, path)
        return rows.limit(0), 0
    return spark.read.schema(rows.schema).option("basePath", path).parquet(path), n


def _fs_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs_path(spark, folder)
    return fs.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _fs_path(spark, folder)
    fs.mkdirs(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, at = _fs_path(spark, path)
    return fs.exists(at) and fs.getFileStatus(at).isDirectory()


def _delete(spark: SparkSession, folder: str) -> None:
    """Remove a partition folder this module has just written."""
    fs, path = _fs_path(spark, folder)
    fs.delete(path, True)


def read_log(spark: SparkSession, folder: str, schema: T.StructType, stamped: bool = False) -> DataFrame:
    """Every stored revision, with its ``batch_id``; empty when nothing was written.

    With ``stamped`` also ``updated_at``, the time when its batch was written.
    """
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    if not exists(spark, folder):
        return spark.createDataFrame([], T.StructType(full.fields + [T.StructField("updated_at", T.TimestampType())] * stamped))
    log = spark.read.schema(full).parquet(folder)
    if not stamped:
        return log
    ended = log.select(BATCH, F.col("_metadata.file_modification_time").alias("_at")).groupBy(BATCH).agg(F.max("_at").alias("updated_at"))
    return log.join(ended, BATCH).select(*log.columns, "updated_at")


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """The ids of the stored batches, from the names of their folders."""
    if not exists(spark, folder):
        return []
    fs, path = _fs_path(spark, folder)
    prefix = f"{BATCH}="
    return [int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(path)
           if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def newest_partition(spark: SparkSession, folder: str, schema: T.StructType, before: int) -> DataFrame | None:
    """The newest partition of the same run with a batch id below ``before``, or None.

    For snapshot tables, where each batch writes the whole current state:
    only folder names are listed and a single partition is read.
    """
    older = [i for i in batch_ids(spark, folder) if run_start(before) <= i < before]
    if not older:
        return None
    return spark.read.schema(schema).parquet(partition_path(folder, max(older)))


def latest_before(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int):
    """The first row of the newest partition older than ``batch_id``, or
    None: for one-row-per-batch tables such as running counts."""
    part = newest_partition(spark, folder, schema, batch_id)
    return part.first() if part is not None else None


def latest(log: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per key of ``log``: the one written by the largest batch id.

    A ``max`` over (batch_id, values) is a partial aggregate, so a key
    rewritten by every batch is combined per task before the shuffle.
    """
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    return (log.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("_w"))
            .select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values]))
