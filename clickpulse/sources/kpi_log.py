"""The KPI sink's write log, read back as tables.

Keyed targets (item, user, avg, funnel, category) receive upserts; the time
series (active_users, revenue, rps) receive plain appends, one per revision
of a window.  "Latest" always means the largest ``written_at``, ties to the
larger ``write_seq``; it is taken with a ``max`` over a struct, a partial
aggregate, so a key written millions of times is still combined per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schema import SERIES_VALUE_FIELD
from clickpulse.sources.topic import parse_iso_timestamp

# Fields of the documents each target receives.
DOC_SCHEMAS: dict[str, T.StructType] = {
    "item": T.StructType([T.StructField("item_id", T.StringType()), T.StructField("max_per_sec", T.LongType()),
                          T.StructField("min_per_sec", T.LongType()),
                          T.StructField("total_interactions", T.LongType())]),
    "user": T.StructType([T.StructField("user_id", T.StringType()),
                          T.StructField("total_interactions", T.LongType())]),
    "avg": T.StructType([T.StructField("avg_interactions_per_user", T.DoubleType()),
                         T.StructField("doc_id", T.StringType())]),
    "funnel": T.StructType([T.StructField("item_id", T.StringType())]
                           + [T.StructField(s, T.LongType()) for s in ("view", "click", "add_to_cart", "purchase")]
                           + [T.StructField("cr_view_click", T.DoubleType()),
                              T.StructField("cr_click_purchase", T.DoubleType())]),
    "category": T.StructType([T.StructField("category", T.StringType()),
                              T.StructField("total_units", T.LongType()),
                              T.StructField("total_revenue", T.DoubleType())]),
}

_SERIES_SCHEMA = T.StructType([T.StructField("window_start", T.StringType())]
                              + [T.StructField(f, T.DoubleType()) for f in sorted(set(SERIES_VALUE_FIELD.values()))])

_LATEST = ("written_at", "write_seq")


def parse_doc(df: DataFrame, target: str, source_col: str = "source") -> DataFrame:
    """Add the fields of ``target``'s documents as columns, parsed from JSON."""
    doc = F.from_json(source_col, DOC_SCHEMAS[target])
    return df.withColumn("_doc", doc).select("*", "_doc.*").drop("_doc")


def materialize_store(writes: DataFrame) -> DataFrame:
    """The keyed store: latest upsert per (index_name, doc_id), null keys out."""
    latest = F.max(F.struct(*_LATEST, "source", "run_id", "batch_id"))
    return (writes.where((F.col("operation") == F.lit("upsert")) & F.col("doc_id").isNotNull())
            .groupBy("index_name", "doc_id").agg(latest.alias("w"))
            .select("index_name", "doc_id", F.col("w.source").alias("source"),
                    F.col("w.written_at").alias("updated_at"), F.col("w.run_id").alias("run_id"),
                    F.col("w.batch_id").alias("batch_id")))


def store_docs(store: DataFrame, target: str) -> DataFrame:
    """Rows of one target of the materialised store, with parsed fields."""
    return parse_doc(store.where(F.col("index_name") == F.lit(target)), target)


def parse_series(source: Column) -> tuple[Column, Column]:
    """Window start and value of a time series' document, for rows with their ``index_name``."""
    parsed = F.from_json(source, _SERIES_SCHEMA)
    value = F.lit(None).cast("double")
    for target, field in SERIES_VALUE_FIELD.items():
        value = F.when(F.col("index_name") == F.lit(target), parsed[field]).otherwise(value)
    return parse_iso_timestamp(parsed["window_start"])[0], value


def revision_log(writes: DataFrame) -> DataFrame:
    """Every append to a time series as a typed row; nothing merged."""
    window, value = parse_series(F.col("source"))
    return (writes.where(F.col("operation") == F.lit("index"))
            .select("write_seq", "index_name", "run_id", "batch_id", "written_at",
                    window.alias("window_start"), value.alias("value")))


def series_latest(writes: DataFrame) -> DataFrame:
    """One value per (index_name, window_start): the latest revision, with the
    number of revisions written for that window."""
    return (revision_log(writes)
            .groupBy("index_name", "window_start")
            .agg(F.max(F.struct(*_LATEST, "value")).alias("w"), F.count(F.lit(1)).alias("revisions"))
            .select("index_name", "window_start", F.col("w.value").alias("value"), "revisions"))


def counted_partials(writes: DataFrame, target: str) -> DataFrame:
    """Per-batch partial documents of a keyed target, one per (run, batch,
    key): a retried batch's repeated writes count once, the latest one."""
    fields = [f.name for f in DOC_SCHEMAS[target].fields]
    latest = F.max(F.struct(*_LATEST, *fields))
    rows = parse_doc(writes.where((F.col("index_name") == F.lit(target))
                                  & (F.col("operation") == F.lit("upsert")) & F.col("doc_id").isNotNull()), target)
    return (rows.groupBy("run_id", "batch_id", "doc_id").agg(latest.alias("w"))
            .select("run_id", "batch_id", "doc_id", *[F.col(f"w.{f}").alias(f) for f in fields
                                                      if f != "doc_id"]))


def cumulative_totals(writes: DataFrame, target: str, sums: tuple[str, ...], key: str) -> DataFrame:
    """Sum the counted per-batch partials of ``target`` per key, with the
    number of batches that contributed."""
    return (counted_partials(writes, target).groupBy("doc_id")
            .agg(*[F.sum(c).alias(c) for c in sums], F.count(F.lit(1)).alias("batches"))
            .withColumnRenamed("doc_id", key))
