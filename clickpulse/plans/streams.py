"""Streaming jobs over the raw topic table (``event_messages``).

A Parquet table of topic records stands in for the live topic: it is read
with ``readStream`` and processed with ``availableNow`` (everything present,
then stop), which exercises the same stateful plans, checkpoints and
changelog writes as a query reading a broker.  Each run writes under a fresh
folder of the shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import kpis
from clickpulse.schema import KPI_TARGETS, TOPIC_SCHEMA
from clickpulse.session import run_folder
from clickpulse.sources import search_index
from clickpulse.sources.tables import shop_events, table_path
from clickpulse.streaming import carts, kpi_streams, landing, store


def topic_table_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw topic records of ``<base>/event_messages.parquet`` as a stream.

    The table may be a folder of files or a single file.  A single file can't
    be streamed by its own path, so it is picked by name from ``base``.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = table_path(base, "event_messages")
    if store.is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", "event_messages.parquet").parquet(base)


def run_kpi_stream(raw: DataFrame, kpi: str, folder: str) -> None:
    """Run one KPI stream over ``raw`` until the available input is done."""
    decoded = landing.decode_topic(raw)
    query = kpi_streams.start_kpi(decoded, kpi, f"{folder}/tables", f"{folder}/checkpoints/{kpi}",
                                  available_now=True)
    query.awaitTermination()


def _kpi_job(spark: SparkSession, base: str, kpi: str, table: str) -> DataFrame:
    folder = run_folder(spark, f"{kpi}_stream")
    run_kpi_stream(topic_table_stream(spark, base), kpi, folder)
    return kpi_streams.read_table(spark, f"{folder}/tables", table)


def item_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming KPI 1: per-item busiest, quietest and total per-second counts."""
    return _kpi_job(spark, base, "item", "item")


def user_activity_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming KPIs 2 and 3: events per user (the global mean is stored beside)."""
    return _kpi_job(spark, base, "user", "user")


def funnel_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming KPI 4: per-item funnel counts and conversion rates."""
    return _kpi_job(spark, base, "funnel", "funnel")


def active_users_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming KPI 5: approximate distinct users per 5-minute window."""
    return _kpi_job(spark, base, "active_users", "active_users")


def revenue_per_minute_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming KPI 6: purchase revenue per 1-minute window."""
    return _kpi_job(spark, base, "revenue", "revenue")


def category_sales_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming KPI 7: units and revenue per category."""
    return _kpi_job(spark, base, "category", "category")


def event_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming KPI 8: events per 1-second window."""
    return _kpi_job(spark, base, "rps", "rps")


def land_events(spark: SparkSession, raw: DataFrame, folder: str) -> str:
    """Land ``raw`` topic records under ``folder``, then quarantine the corrupt ones; returns the landed path."""
    landed, checkpoints = f"{folder}/landed", f"{folder}/checkpoints"
    landing.start_landing(raw, landed, f"{checkpoints}/landed", available_now=True).awaitTermination()
    landing.start_quarantine(spark, landed, f"{folder}/quarantine", f"{checkpoints}/quarantine", available_now=True).awaitTermination()
    return landed


def land_events_stream(spark: SparkSession, base: str) -> DataFrame:
    """Decode the whole topic into the landed table (corrupt records also go
    to a quarantine table) and return the landed table."""
    folder = run_folder(spark, "land_events")
    landed = land_events(spark, topic_table_stream(spark, base), folder)
    return spark.read.parquet(landed).select(*[f.name for f in landing.LANDED_SCHEMA.fields])


def abandoned_cart_stream(spark: SparkSession, base: str) -> DataFrame:
    """Sessions that put an item into the cart and did not buy within half an hour."""
    folder = run_folder(spark, "abandoned_carts")
    decoded = landing.decode_topic(topic_table_stream(spark, base))
    carts.start_abandoned_carts(decoded, f"{folder}/carts", f"{folder}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(carts.ABANDONED).parquet(f"{folder}/carts")


def kpi_stream_all(spark: SparkSession, base: str) -> DataFrame:
    """The whole job: decode the topic once into the landed table, and fan the
    landed stream out to every KPI table.  Returns all tables, a row per field."""
    folder = run_folder(spark, "kpi_stream_all")
    landed = land_events(spark, topic_table_stream(spark, base), folder)
    out = f"{folder}/tables"
    kpi_streams.run_all(landing.read_landed_stream(spark, landed), out, f"{folder}/checkpoints/kpis", available_now=True)
    return stored_fields(spark, out)


def stored_fields(spark: SparkSession, out: str) -> DataFrame:
    """(index_name, doc_key, field, value, estimate) for each field of each row of the eight KPI tables."""
    tables = [search_index.fields(kpi_streams.read_table(spark, out, t), t) for t in KPI_TARGETS]
    return reduce(DataFrame.unionByName, tables)


def backfill(events: DataFrame, out: str) -> None:
    """Recompute all eight KPI tables in batch from landed events and replace
    the stored tables.

    ``events`` must be all that the streams of these tables have read so far,
    and the streams be stopped.  When they resume, readers see what they count
    from then on in addition (``kpi_streams.read_table``).

    Each table reads only its own columns of the events; the stats per item and
    the mean per user are computed from the counts and the user table just
    written, not from the events again.
    """
    spark = events.sparkSession
    batch_id = store.new_run()

    def write(name: str, rows: DataFrame) -> DataFrame:
        schema = kpi_streams.TABLES[name].schema
        folder = store.partition_path(kpi_streams.table_folder(out, name), batch_id)
        rows.select(*schema.names).write.parquet(folder)
        return spark.read.schema(schema).parquet(folder)

    write("item", kpis.item_stats(write("item_counts", kpis.item_counts(events))))
    write("avg", kpis.avg_per_user(write("user", kpis.user_totals(events))))
    write("funnel", kpis.funnel(events))
    write("active_users", kpis.active_users(events, exact=True))
    write("revenue", kpis.revenue(events))
    write("category", kpis.category_sales(events))
    write("rps", kpis.event_rate(events))
    kpi_streams.replace_from(spark, out, batch_id)


def kpi_batch_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all eight KPI tables from ``shop_events``, and return them, a row per field."""
    out = f"{run_folder(spark, 'kpi_backfill')}/tables"
    backfill(shop_events(spark, base), out)
    return stored_fields(spark, out)


# --- SQL statements of the stream results ------------------------------------
# With the whole table in one micro-batch nothing is late, so each stream's
# stored table equals the batch KPI over the decoded records.

_TEXT_FIELDS = ("event_id", "session_id", "user_id", "item_id", "category", "interaction_type")
_ISO_TS_SQL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

DECODED_TOPIC_SQL = f"""
WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM event_messages),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(TRY_CAST(v AS JSON)) = 'OBJECT' THEN v::JSON END AS j FROM m),
f AS (
  SELECT "partition", "offset", v, j,
         {', '.join(f"j->>'{c}' AS {c}" for c in _TEXT_FIELDS)},
         json_type(j->'price_usd') AS price_type, j->>'price_usd' AS price_text,
         json_type(j->'timestamp') AS ts_type, j->>'timestamp' AS ts_text
  FROM o),
d AS (
  SELECT *,
         CASE WHEN price_type IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN price_text::DOUBLE END AS price_usd,
         CASE WHEN regexp_matches(ts_text, '{_ISO_TS_SQL}')
              THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN ts_text
                                 ELSE ts_text || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM f)
SELECT "partition", "offset", event_id, session_id, user_id, item_id, category, price_usd, interaction_type,
       ts AS "timestamp",
       (v IS NOT NULL AND length(v) > 0 AND (
          j IS NULL
          OR (price_type IS NOT NULL AND price_type <> 'NULL' AND price_usd IS NULL)
          OR (ts_type IS NOT NULL AND ts_type <> 'NULL' AND ts IS NULL))) AS is_corrupt
FROM d
"""

LAND_EVENTS_STREAM_SQL = DECODED_TOPIC_SQL

ABANDONED_CART_STREAM_SQL = f"""
WITH e AS ({DECODED_TOPIC_SQL}),
c AS (SELECT session_id, min("timestamp") AS cart_time, arg_min({{'u': user_id, 'i': item_id, 'p': price_usd}}, ("timestamp", "partition", "offset")) AS first
      FROM e WHERE interaction_type = 'add_to_cart' AND session_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY session_id)
SELECT session_id, first.u AS user_id, first.i AS item_id, first.p AS price_usd, cart_time FROM c
WHERE cart_time + INTERVAL 30 MINUTE <= (SELECT max("timestamp") FROM e) - INTERVAL 60 SECOND
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.session_id = c.session_id AND e.interaction_type = 'purchase'
                  AND e."timestamp" BETWEEN cart_time AND cart_time + INTERVAL 30 MINUTE)
"""


def _over_decoded(sql: str) -> str:
    """A batch KPI statement re-aimed from shop_events at the decoded topic."""
    return f"WITH decoded AS ({DECODED_TOPIC_SQL}) " + sql.replace("shop_events", "decoded")


def stream_oracles() -> dict[str, str]:
    """SQL of each stream job's stored table, keyed by job name."""
    from clickpulse.plans import events as ev

    return {
        "land_events_stream": LAND_EVENTS_STREAM_SQL,
        "abandoned_cart_stream": ABANDONED_CART_STREAM_SQL,
        "item_rate_stream": _over_decoded(ev.ITEM_STATS_SQL),
        "user_activity_stream": _over_decoded(ev.USER_TOTALS_SQL),
        "funnel_stream": _over_decoded(ev.FUNNEL_CONVERSION_SQL),
        "revenue_per_minute_stream": _over_decoded(ev.REVENUE_PER_MINUTE_SQL),
        "category_sales_stream": _over_decoded(ev.CATEGORY_SALES_SQL),
        "event_rate_stream": _over_decoded(ev.EVENT_RATE_SQL),
    }

