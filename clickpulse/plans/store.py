"""Jobs over the KPI sink's write log (``kpi_writes``): the materialised
keyed store, the time series read per window, the dashboard panels that read
them, and rolling totals summed from per-batch partial documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import reports
from clickpulse.session import run_folder
from clickpulse.sources import kpi_log, kpi_snapshot
from clickpulse.sources.tables import kpi_writes


def materialized_store(spark: SparkSession, base: str) -> DataFrame:
    """Latest upsert per (index_name, doc_id), computed from the write log."""
    return kpi_log.materialize_store(kpi_writes(spark, base))


_STORE_SQL = """
SELECT index_name, doc_id, arg_max(source, (written_at, write_seq)) AS source, max(written_at) AS updated_at,
       arg_max(run_id, (written_at, write_seq)) AS run_id, arg_max(batch_id, (written_at, write_seq)) AS batch_id
FROM kpi_writes WHERE operation = 'upsert' AND doc_id IS NOT NULL GROUP BY index_name, doc_id
"""


def kpi_sink_materialize(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the keyed KPI store as a table partitioned by target and return it.

    The write replaces the folder as a whole, so running the job again over
    the same log leaves the table unchanged.
    """
    out = out or run_folder(spark, "kpi_store")
    materialized_store(spark, base).write.mode("overwrite").partitionBy("index_name").parquet(out)
    return spark.read.parquet(out).select("index_name", "doc_id", "source", "updated_at", "run_id", "batch_id")


KPI_SINK_MATERIALIZE_SQL = _STORE_SQL


def kpi_series_latest(spark: SparkSession, base: str) -> DataFrame:
    """One value per time-series window: its latest revision."""
    return kpi_log.series_latest(kpi_writes(spark, base))


def _series_value_sql() -> str:
    return """
CASE index_name WHEN 'active_users' THEN json_extract(source, '$.active_users')::DOUBLE
                WHEN 'revenue' THEN json_extract(source, '$.sum_price_usd')::DOUBLE
                WHEN 'rps' THEN json_extract(source, '$.rps')::DOUBLE END"""


KPI_REVISION_LOG_SQL = f"""
SELECT write_seq, index_name, run_id, batch_id, written_at,
       CAST(json_extract_string(source, '$.window_start') AS TIMESTAMPTZ) AS window_start,
       {_series_value_sql()} AS value
FROM kpi_writes WHERE operation = 'index'
"""

KPI_SERIES_LATEST_SQL = f"""
SELECT index_name, window_start, arg_max(value, (written_at, write_seq)) AS value, count(*)::BIGINT AS revisions
FROM ({KPI_REVISION_LOG_SQL}) GROUP BY index_name, window_start
"""


def kpi_revision_log(spark: SparkSession, base: str) -> DataFrame:
    """Every appended time-series revision as a typed row."""
    return kpi_log.revision_log(kpi_writes(spark, base))


def _active_series(spark: SparkSession, base: str) -> DataFrame:
    return (kpi_series_latest(spark, base).where(F.col("index_name") == F.lit("active_users"))
            .select("window_start", F.col("value").cast("long").alias("active_users")))


_ACTIVE_SERIES_SQL = f"""
SELECT window_start, value::BIGINT AS active_users FROM ({KPI_SERIES_LATEST_SQL}) WHERE index_name = 'active_users'
"""


def active_histogram(spark: SparkSession, base: str, bucket_seconds: int = 3600) -> DataFrame:
    """Stored active-user windows re-bucketed (default hourly) and summed."""
    return reports.rebucket(_active_series(spark, base), "active_users", bucket_seconds)


ACTIVE_HISTOGRAM_SQL = f"""
SELECT to_timestamp(epoch_us(window_start) // 3600000000 * 3600) AS bucket_start,
       sum(active_users)::BIGINT AS active_users
FROM ({_ACTIVE_SERIES_SQL}) GROUP BY ALL
"""


def trailing_range(spark: SparkSession, base: str, end=None, lookback_seconds: int = 24 * 3600) -> DataFrame:
    """Active-user windows in the trailing range ending at ``end`` (default:
    the latest window present)."""
    return reports.trailing_range(_active_series(spark, base), end, lookback_seconds)


TRAILING_RANGE_SQL = f"""
WITH s AS ({_ACTIVE_SERIES_SQL})
SELECT window_start, active_users FROM s
WHERE window_start BETWEEN (SELECT max(window_start) FROM s) - INTERVAL 24 HOUR AND (SELECT max(window_start) FROM s)
"""


def headline_avg(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard headline: the stored average events per user."""
    docs = kpi_log.store_docs(materialized_store(spark, base), "avg")
    return reports.largest(docs, "avg_interactions_per_user")


HEADLINE_AVG_SQL = f"""
SELECT max(json_extract(source, '$.avg_interactions_per_user')::DOUBLE) AS avg_interactions_per_user
FROM ({_STORE_SQL}) WHERE index_name = 'avg'
"""


def peak_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard 'peak throughput': the busiest single item's stored peak."""
    docs = kpi_log.store_docs(materialized_store(spark, base), "item")
    return reports.largest(docs, "max_per_sec", "peak_per_sec")


PEAK_THROUGHPUT_SQL = f"""
SELECT max(json_extract(source, '$.max_per_sec')::BIGINT) AS peak_per_sec
FROM ({_STORE_SQL}) WHERE index_name = 'item'
"""


def top_categories(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Dashboard donut: top stored categories by revenue plus Other, with shares."""
    docs = kpi_log.store_docs(materialized_store(spark, base), "category")
    return reports.revenue_donut(docs.select(F.col("doc_id").alias("category"), "total_revenue"), k)


def _store_field_sql(target: str, field: str, cast: str) -> str:
    return (f"SELECT doc_id, json_extract(source, '$.{field}')::{cast} AS {field} "
            f"FROM ({_STORE_SQL}) WHERE index_name = '{target}'")


TOP_CATEGORIES_SQL = f"""
WITH s AS (SELECT doc_id AS category, total_revenue FROM ({_store_field_sql('category', 'total_revenue', 'DOUBLE')})
           WHERE total_revenue IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, category ASC) AS rn FROM s),
b AS (SELECT rn::INT AS rank, category, total_revenue FROM r WHERE rn <= 5
      UNION ALL
      SELECT 6, 'Other', sum(total_revenue) FROM r WHERE rn > 5 HAVING count(*) > 0)
SELECT rank, category, total_revenue, total_revenue / sum(total_revenue) OVER () AS share FROM b
"""


def top_items(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Dashboard bars: top stored items by per-second peak plus Other."""
    docs = kpi_log.store_docs(materialized_store(spark, base), "item")
    return reports.peak_bars(docs.select(F.col("doc_id").alias("item_id"), "max_per_sec"), k)


TOP_ITEMS_SQL = f"""
WITH s AS (SELECT doc_id AS item_id, max_per_sec FROM ({_store_field_sql('item', 'max_per_sec', 'BIGINT')})
           WHERE max_per_sec IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY max_per_sec DESC, item_id ASC) AS rn FROM s)
SELECT rn::INT AS rank, item_id, max_per_sec FROM r WHERE rn <= 10
UNION ALL
SELECT 11, 'Other', max(max_per_sec) FROM r WHERE rn > 10 HAVING count(*) > 0
"""


def cumulative_user_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rolling per-user totals summed from per-batch partial documents."""
    out = kpi_log.cumulative_totals(kpi_writes(spark, base), "user", ("total_interactions",), "user_id")
    return out.select("user_id", F.col("total_interactions").cast("long"), "batches")


def _partials_sql(target: str, fields: str) -> str:
    return f"""
SELECT doc_id, {', '.join(f"arg_max(json_extract(source, '$.{f}')::{t}, (written_at, write_seq)) AS {f}"
                          for f, t in (x.split(':') for x in fields.split(',')))}
FROM kpi_writes WHERE index_name = '{target}' AND operation = 'upsert' AND doc_id IS NOT NULL
GROUP BY run_id, batch_id, doc_id
"""


CUMULATIVE_USER_TOTALS_SQL = f"""
SELECT doc_id AS user_id, sum(total_interactions)::BIGINT AS total_interactions, count(*)::BIGINT AS batches
FROM ({_partials_sql('user', 'total_interactions:BIGINT')}) GROUP BY doc_id
"""


def cumulative_category_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rolling per-category units and revenue summed from per-batch partials."""
    out = kpi_log.cumulative_totals(kpi_writes(spark, base), "category", ("total_units", "total_revenue"), "category")
    return out.select("category", F.col("total_units").cast("long"), "total_revenue", "batches")


CUMULATIVE_CATEGORY_TOTALS_SQL = f"""
SELECT doc_id AS category, sum(total_units)::BIGINT AS total_units, sum(total_revenue) AS total_revenue,
       count(*)::BIGINT AS batches
FROM ({_partials_sql('category', 'total_units:BIGINT,total_revenue:DOUBLE')}) GROUP BY doc_id
"""


def store_compaction(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Fold the write log into a snapshot, and return it.

    The four reads of the KPI store are compared before and after; the job
    fails if any row differs.  Running it again folds only newer writes.
    """
    folder, writes = folder or run_folder(spark, "kpi_snapshot"), kpi_writes(spark, base)
    snapshot = kpi_snapshot.compact(writes, folder)
    reads = {
        "keyed store": (kpi_log.materialize_store(writes), kpi_snapshot.keyed_store(snapshot), ("index_name", "doc_id")),
        "time series": (kpi_log.series_latest(writes), kpi_snapshot.series_latest(snapshot), ("index_name", "window_start")),
        "user totals": (cumulative_user_totals(spark, base), kpi_snapshot.cumulative_totals(snapshot, "user", "user_id"), ("user_id",)),
        "category totals": (cumulative_category_totals(spark, base), kpi_snapshot.cumulative_totals(snapshot, "category", "category"), ("category",)),
    }
    for name, (before, after, keys) in reads.items():
        wrong = kpi_snapshot.differences(before, after, keys)
        if wrong:
            raise RuntimeError(f"{name}: {wrong} rows differ after folding")
    return snapshot.select("index_name", "doc_key", "source", "run_id", "batch_id", F.col("written_at").alias("updated_at"),
                           "revisions", "batches", "total_interactions", "total_units", "total_revenue")


STORE_COMPACTION_SQL = f"""
WITH w AS (
  SELECT *, CASE operation WHEN 'upsert' THEN doc_id
            ELSE strftime(CAST(json_extract_string(source, '$.window_start') AS TIMESTAMPTZ), '%Y-%m-%dT%H:%M:%SZ') END AS doc_key
  FROM kpi_writes WHERE operation = 'index' OR doc_id IS NOT NULL)
SELECT index_name, doc_key, arg_max(source, (written_at, write_seq)) AS source, arg_max(run_id, (written_at, write_seq)) AS run_id,
       arg_max(batch_id, (written_at, write_seq)) AS batch_id, max(written_at) AS updated_at, count(*)::BIGINT AS revisions,
       any_value(coalesce(u.batches, c.batches)) AS batches, any_value(u.total_interactions) AS total_interactions,
       any_value(c.total_units) AS total_units, any_value(c.total_revenue) AS total_revenue
FROM w LEFT JOIN ({CUMULATIVE_USER_TOTALS_SQL}) u ON index_name = 'user' AND doc_key = u.user_id
       LEFT JOIN ({CUMULATIVE_CATEGORY_TOTALS_SQL}) c ON index_name = 'category' AND doc_key = c.category
GROUP BY index_name, doc_key
"""


def write_index(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Route the write log to one index per KPI: the latest document per key
    for keyed targets, every revision for time series; returns documents per
    index and operation."""
    from clickpulse.sources.search_index import write_index_folder

    writes = kpi_writes(spark, base)
    keyed = (kpi_log.materialize_store(writes)
             .select("index_name", F.lit("upsert").alias("operation"), "doc_id", "source"))
    series = (writes.where(F.col("operation") == F.lit("index"))
              .select("index_name", "operation", "doc_id", "source"))
    folder = folder or run_folder(spark, "indices")
    write_index_folder(keyed.unionByName(series), folder)
    return (spark.read.parquet(folder).groupBy("index", "operation")
            .agg(F.count(F.lit(1)).alias("documents")))
