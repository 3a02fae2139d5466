"""Fold the KPI sink's write log into a snapshot, so that reads don't grow with its history.

A snapshot has a row per target and key: the latest document, how often it was
written, and for users and categories the sum of the per-batch partial
documents.  ``compact`` folds what was written since the last snapshot into a
new one; ``current`` combines the newest snapshot with later writes without
storing anything.  The reads below then give what ``kpi_log`` gives over the
whole log.

Writes are told apart by ``write_seq``, which grows.  A batch that was folded
and is written again later, as after a failure, isn't summed again.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.kpi_log import parse_series
from clickpulse.streaming import store

#: The per-batch partial numbers that are summed, by target.
SUMMED = {"user": ("total_interactions",), "category": ("total_units", "total_revenue")}
SUMS = "total_interactions long, total_units long, total_revenue double"
KEY = ("operation", "index_name", "doc_key")
SNAPSHOT = ("operation string, index_name string, doc_key string, written_at timestamp, write_seq long, source string, run_id long, "
            f"batch_id long, revisions long, batches long, {SUMS}")
MARKS = "run_id long, last_batch long, last_write long"


class Snapshot(NamedTuple):
    """A snapshot's rows, and for each run the last batch and write folded into it."""
    rows: DataFrame
    marks: DataFrame


def fold(writes: DataFrame, before: Snapshot) -> Snapshot:
    """``before`` with the writes of ``writes`` that it doesn't hold yet."""
    window, _ = parse_series(F.col("source"))
    text = F.date_format(F.to_utc_timestamp(window, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    seen = before.marks.agg(F.max("last_write")).first()[0]
    newer = ((writes if seen is None else writes.where(F.col("write_seq") > F.lit(seen)))
             .withColumn("doc_key", F.when(F.col("operation") == "upsert", F.col("doc_id")).otherwise(text))
             .where((F.col("operation") != "upsert") | F.col("doc_key").isNotNull()))
    latest = F.max(F.struct("written_at", "write_seq", "source", "run_id", "batch_id")).alias("w")
    per_batch = newer.groupBy(*KEY, "run_id", "batch_id").agg(latest, F.count("*").alias("revisions"))
    summed = F.col("index_name").isin(*SUMMED) & (F.col("operation") == "upsert")
    first = summed & (F.col("last_batch").isNull() | (F.col("batch_id") > F.col("last_batch")))
    partial = per_batch.join(before.marks.drop("last_write"), "run_id", "left").withColumn("sums", F.when(first, F.from_json("w.source", SUMS)))
    own = lambda c: F.when(F.col("index_name").isin(*(t for t, cs in SUMMED.items() if c in cs)), F.col(f"sums.{c}")).alias(c)
    names = [c.split()[0] for c in SUMS.split(", ")]
    rows = partial.select(*KEY, "w", "revisions", F.when(summed, first.cast("long")).alias("batches"), *map(own, names))
    old = before.rows.select(*KEY, F.struct("written_at", "write_seq", "source", "run_id", "batch_id").alias("w"), "revisions", "batches", *names)
    merged = (old.unionByName(rows).groupBy(*KEY).agg(F.max("w").alias("w"), *(F.sum(c).alias(c) for c in ("revisions", "batches", *names)))
              .select(*KEY, "w.*", "revisions", "batches", *names))
    marks = (newer.groupBy("run_id").agg(F.max("batch_id").alias("last_batch"), F.max("write_seq").alias("last_write")).unionByName(before.marks)
             .groupBy("run_id").agg(F.max("last_batch").alias("last_batch"), F.max("last_write").alias("last_write")))
    return Snapshot(merged, marks)


def newest(spark: SparkSession, folder: str) -> tuple[Snapshot, int]:
    """The newest snapshot under ``folder`` and its number; an empty one with number 0 if there is none."""
    # Marks are written last, so a snapshot that has them is whole.
    no = max((i for i in store.batch_ids(spark, f"{folder}/marks") if store.exists(spark, f"{store.partition_path(f'{folder}/marks', i)}/_SUCCESS")), default=0)
    if not no:
        return Snapshot(spark.createDataFrame([], SNAPSHOT), spark.createDataFrame([], MARKS)), 0
    read = lambda name, schema: spark.read.schema(schema).parquet(store.partition_path(f"{folder}/{name}", no))
    return Snapshot(read("rows", SNAPSHOT), read("marks", MARKS)), no


def current(writes: DataFrame, folder: str) -> DataFrame:
    """The newest snapshot's rows, with writes that came after it."""
    return fold(writes, newest(writes.sparkSession, folder)[0]).rows


def compact(writes: DataFrame, folder: str) -> DataFrame:
    """Fold ``writes`` into a new snapshot under ``folder``, and return its rows.

    Earlier snapshots stay, for readers that still use them; they and the folded
    part of the log can be removed afterwards.
    """
    before, no = newest(writes.sparkSession, folder)
    after = fold(writes, before)
    after.rows.write.mode("overwrite").parquet(store.partition_path(f"{folder}/rows", no + 1))
    after.marks.coalesce(1).write.mode("overwrite").parquet(store.partition_path(f"{folder}/marks", no + 1))
    return newest(writes.sparkSession, folder)[0].rows


# --- reads: the same rows as kpi_log gives over the whole log ----------------

def keyed_store(snapshot: DataFrame) -> DataFrame:
    return (snapshot.where("operation = 'upsert'")
            .select("index_name", F.col("doc_key").alias("doc_id"), "source", F.col("written_at").alias("updated_at"), "run_id", "batch_id"))


def series_latest(snapshot: DataFrame) -> DataFrame:
    window, value = parse_series(F.col("source"))
    return snapshot.where("operation = 'index'").select("index_name", window.alias("window_start"), value.alias("value"), "revisions")


def cumulative_totals(snapshot: DataFrame, target: str, key: str) -> DataFrame:
    """Totals summed over all batches of a target in ``SUMMED``, with the number of batches."""
    rows = snapshot.where((F.col("operation") == "upsert") & (F.col("index_name") == F.lit(target)))
    return rows.select(F.col("doc_key").alias(key), *SUMMED[target], "batches")


def differences(one: DataFrame, other: DataFrame, keys: tuple[str, ...]) -> int:
    """How many rows of two tables with unique keys differ.  Sums of prices may differ by rounding."""
    values = [c for c in one.columns if c not in keys]
    same = F.lit(True)
    for c in values:
        a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
        near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)) if one.schema[c].dataType.typeName() == "double" else F.lit(False)
        same = same & (a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))
    pack = lambda df, name: df.select(*keys, F.struct(*values).alias(name))
    left, right = pack(one, "a").alias("l"), pack(other, "b").alias("r")
    on = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.join(right, on, "full").where(F.col("a").isNull() | F.col("b").isNull() | ~same).count()
