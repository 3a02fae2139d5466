"""Multi-batch stream runs over the topic table.

A stream reads the topic table as one micro-batch.  These jobs first lay its
records into several files, by arrival time or by offset, so that streams see
them in turn.  That shows what depends on it: restarts, late data, the
per-batch scope, repeated micro-batches, and a backfill between two runs.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.plans.streams import backfill, land_events, stored_fields
from clickpulse.session import run_folder
from clickpulse.sources.search_index import IndexFolder
from clickpulse.sources.tables import event_messages
from clickpulse.sources.topic import read_topic_files
from clickpulse.streaming import kpi_streams, landing

CHUNK_SECONDS = 6 * 3600
# Finer chunks for the late-data run: drops depend on batch boundaries.
LATE_CHUNK_SECONDS = 2 * 3600
#: Records of a chunk that go into one file at most, on average.  A file is read by one task.
FILE_RECORDS = 50_000
#: Records of a chunk for each partition of a stream's state.  Every partition costs each micro-batch a commit.
STATE_RECORDS = 20_000
#: A watermark delay, in seconds, that no record exceeds (a hundred years).
NEVER_LATE = 100 * 365 * 86_400


class Staged(NamedTuple):
    """Topic records laid out in chunks: how many there are, how many files each has, and how many records the largest has."""
    chunks: int
    files: int
    records: int


def stage_by_arrival(spark: SparkSession, base: str, folder: str, chunk_seconds: int = CHUNK_SECONDS) -> Staged:
    """Copy the topic records into ``folder``, one chunk of arrival time after the other, each in equally many files."""
    chunk = F.floor(F.unix_seconds("timestamp") / chunk_seconds).cast("long")
    staged = f"{folder}_chunks"
    records = event_messages(spark, base)
    records.withColumn("_chunk", chunk).write.partitionBy("_chunk").parquet(staged)
    sizes = sorted(tuple(r) for r in spark.read.parquet(staged).groupBy("_chunk").count().collect())
    most = max((n for _, n in sizes), default=1)
    files = math.ceil(most / FILE_RECORDS)
    for c, _ in sizes:
        rows = spark.read.schema(records.schema).parquet(f"{staged}/_chunk={c}")
        (rows.repartition(files) if files > 1 else rows.coalesce(1)).write.mode("append").parquet(folder)
    return Staged(len(sizes), files, most)


def halves(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The topic records with an offset below half their partition's record count, and the others."""
    records = event_messages(spark, base)
    counted = records.groupBy("partition").agg(F.count(F.lit(1)).alias("_n"))
    whole = records.join(F.broadcast(counted), "partition")  # a row for each partition of the topic
    first = F.col("offset") < F.col("_n") / 2
    return whole.where(first).select(*records.columns), whole.where(~first).select(*records.columns)


def run_staged(spark: SparkSession, src: str, staged: Staged, kpi: str, out: str, ckpt: str, handler=None) -> None:
    """Run a KPI stream over staged records, a chunk at a time, with as many state partitions as a chunk needs."""
    decoded = landing.decode_topic(read_topic_files(spark, src, max_files_per_trigger=staged.files))
    kpi_streams.start_kpi(decoded, kpi, out, ckpt, available_now=True, handler=handler,
                          state_partitions=math.ceil(staged.records / STATE_RECORDS)).awaitTermination()


def funnel_stream_restart(spark: SparkSession, base: str) -> DataFrame:
    """Run the funnel stream over the first half of each topic partition,
    stop, add the rest and restart from the same checkpoint."""
    folder = run_folder(spark, "funnel_restart")
    src, out = f"{folder}/src", f"{folder}/tables"
    for half in halves(spark, base):
        half.write.mode("append").parquet(src)
        decoded = landing.decode_topic(read_topic_files(spark, src))
        kpi_streams.start_kpi(decoded, "funnel", out, f"{folder}/ckpt", available_now=True).awaitTermination()
    return kpi_streams.read_table(spark, out, "funnel")


def kpi_backfill_resume(spark: SparkSession, base: str) -> DataFrame:
    """Stream half of the topic into the KPI tables, correct these by a
    backfill from the landed events, and resume the streams for the rest.
    Returns all tables, a row per field."""
    folder = run_folder(spark, "backfill_resume")
    src, out = f"{folder}/src", f"{folder}/tables"
    for no, half in enumerate(halves(spark, base)):
        half.write.mode("append").parquet(src)
        landed = land_events(spark, read_topic_files(spark, src), folder)
        kpi_streams.run_all(landing.read_landed_stream(spark, landed), out, f"{folder}/checkpoints/kpis",
                            available_now=True, delay_seconds=NEVER_LATE)
        if no == 0:
            backfill(spark.read.parquet(landed), out)
    return stored_fields(spark, out)


def kpi_index_stream(spark: SparkSession, base: str) -> DataFrame:
    """Send the KPI streams' results to a stand-in for the search indices,
    each micro-batch twice, as after a failure before its commit.  Returns
    the documents that the indices hold, a row per field."""
    folder = run_folder(spark, "kpi_index")
    src, indices = f"{folder}/src", IndexFolder(f"{folder}/indices")

    def send_twice(target: str, rows: DataFrame, batch_id: int) -> None:
        indices.send(target, rows, batch_id)
        indices.send(target, rows, batch_id)

    for half in halves(spark, base):
        half.write.mode("append").parquet(src)
        landed = land_events(spark, read_topic_files(spark, src), folder)
        kpi_streams.run_all(landing.read_landed_stream(spark, landed), f"{folder}/tables", f"{folder}/checkpoints/kpis",
                            available_now=True, delay_seconds=NEVER_LATE, send=send_twice)
    return indices.documents(spark)


def stream_late_drops(spark: SparkSession, base: str) -> DataFrame:
    """Replay the topic in arrival order through the watermarked events-per-
    second stream and report, per second, records that arrived, that the
    stream counted and that it dropped as late (only seconds with drops)."""
    folder = run_folder(spark, "late_drops")
    src, out = f"{folder}/src", f"{folder}/tables"
    staged = stage_by_arrival(spark, base, src, chunk_seconds=LATE_CHUNK_SECONDS)
    run_staged(spark, src, staged, "rps", out, f"{folder}/ckpt")
    decoded = landing.decode_topic(event_messages(spark, base))
    drops = kpi_streams.late_drops(kpi_streams.read_table(spark, out, "rps"), decoded)
    return drops.where(F.col("dropped") > 0)


def per_batch_scope_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Replay the topic in arrival order with the per-batch scope: user,
    average, funnel and category rows from the latest batch holding each key.
    Returned as documents: (index_name, doc_id, source JSON)."""
    folder = run_folder(spark, "per_batch_scope")
    src, out = f"{folder}/src", f"{folder}/tables"
    staged = stage_by_arrival(spark, base, src)
    decoded = landing.decode_topic(read_topic_files(spark, src, max_files_per_trigger=staged.files))
    kpi_streams.start_per_batch(decoded, out, f"{folder}/ckpt", available_now=True).awaitTermination()
    docs = []
    for table in ("user", "avg", "funnel", "category"):
        t = kpi_streams.TABLES[table]
        rows = kpi_streams.read_table(spark, out, table)
        docs.append(rows.select(F.lit(table).alias("index_name"), F.col(t.keys[0]).alias("doc_id"),
                                F.to_json(F.struct(*rows.columns)).alias("source")))
    return reduce(DataFrame.unionByName, docs)


def item_stats_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Replay the topic in arrival order with the per-batch item KPI: each
    batch's max, min and total over the windows it changed, at their running
    counts, each overwriting the item's stored row."""
    folder = run_folder(spark, "item_per_batch")
    src, out = f"{folder}/src", f"{folder}/tables"
    staged = stage_by_arrival(spark, base, src)
    run_staged(spark, src, staged, "item", out, f"{folder}/ckpt", kpi_streams.item_handler(out, scope="batch"))
    return kpi_streams.read_table(spark, out, "item")
