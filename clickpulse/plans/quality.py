"""Data-quality jobs over landed events, dimensions and raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import quality
from clickpulse.session import run_folder
from clickpulse.sources.tables import catalog, event_messages, shop_events, shoppers


def dedup_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write landed events with repeated deliveries removed, one row per
    distinct event at its first arrival, and return the written table."""
    out = out or run_folder(spark, "dedup_events")
    quality.dedup_events(shop_events(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUP_EVENTS_SQL = """
SELECT event_id, session_id, user_id, item_id, category, price_usd, interaction_type, "timestamp",
       min(received_at) AS received_at
FROM shop_events GROUP BY ALL
"""


def unknown_references(spark: SparkSession, base: str) -> DataFrame:
    """User and item ids of events missing from shoppers and catalog."""
    return quality.unknown_references(shop_events(spark, base, ["user_id", "item_id"]),
                                      shoppers(spark, base, ["user_id"]), catalog(spark, base, ["item_id"]))


UNKNOWN_REFERENCES_SQL = """
SELECT 'user' AS kind, e.user_id AS value, count(*)::BIGINT AS row_count FROM shop_events e
WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.user_id = e.user_id) GROUP BY ALL
UNION ALL
SELECT 'item', e.item_id, count(*)::BIGINT FROM shop_events e
WHERE e.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.item_id = e.item_id) GROUP BY ALL
"""


def items_never_viewed(spark: SparkSession, base: str) -> DataFrame:
    """Catalog items without a view, with their events of other types."""
    return quality.items_never_viewed(shop_events(spark, base, ["item_id", "interaction_type"]),
                                      catalog(spark, base, ["item_id", "category"]))


ITEMS_NEVER_VIEWED_SQL = """
SELECT c.item_id, c.category, (SELECT count(*) FROM shop_events e WHERE e.item_id = c.item_id)::BIGINT AS events
FROM catalog c
WHERE NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.item_id = c.item_id AND e.interaction_type = 'view')
"""


def inactive_shoppers(spark: SparkSession, base: str) -> DataFrame:
    """Registered shoppers with no event, with their registration count."""
    return quality.inactive_shoppers(shoppers(spark, base, ["user_id"]), shop_events(spark, base, ["user_id"]))


INACTIVE_SHOPPERS_SQL = """
SELECT user_id, count(*)::BIGINT AS registrations FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.user_id = s.user_id) GROUP BY user_id
"""


def duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    """Payloads the topic holds more than once."""
    return quality.duplicate_messages(event_messages(spark, base, ["value", "partition", "offset", "timestamp"]))


DUPLICATE_MESSAGES_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*)::BIGINT AS copies, max("timestamp") AS last_timestamp
FROM event_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival hour: rows a 60-second watermark would call late."""
    return quality.late_arrivals(shop_events(spark, base, ["timestamp", "received_at"]))


LATE_ARRIVALS_SQL = """
WITH t AS (SELECT "timestamp" AS ts, received_at FROM shop_events WHERE "timestamp" IS NOT NULL),
per_arrival AS (SELECT received_at, max(ts) AS m FROM t GROUP BY received_at),
h AS (SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS horizon FROM per_arrival),
x AS (SELECT t.ts, t.received_at, h.horizon, (epoch_us(h.horizon) - epoch_us(t.ts)) / 1e6 AS behind
      FROM t JOIN h USING (received_at))
SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS arrival_hour, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE horizon IS NOT NULL AND behind > 60)::BIGINT AS late_rows,
       max(behind) FILTER (WHERE horizon IS NOT NULL AND behind > 60) AS max_behind_seconds
FROM x GROUP BY ALL
"""


def clean_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write usable events to the clean table and all others, with the reason, to a quarantine; return both.

    They lie side by side, as ``rejected=false`` and ``rejected=true`` under ``out``.
    """
    out = out or run_folder(spark, "clean_events")
    cleaned = quality.clean_events(shop_events(spark, base), catalog(spark, base))
    cleaned.withColumn("rejected", F.col("reject_reason").isNotNull()).write.mode("overwrite").partitionBy("rejected").parquet(out)
    return spark.read.schema(cleaned.schema).parquet(out).select(*cleaned.columns)


CLEAN_EVENTS_SQL = """
WITH f AS (
  SELECT e.event_id, e.session_id, lower(trim(e.user_id, ' ')) AS user_id, e.item_id, coalesce(e.category, c.category) AS category,
         coalesce(e.price_usd, c.price_usd) AS price_usd, replace(lower(trim(e.interaction_type, ' ')), '-', '_') AS interaction_type,
         e."timestamp", e.received_at, c.item_id IS NOT NULL AS known
  FROM shop_events e LEFT JOIN catalog c ON c.item_id = e.item_id)
SELECT event_id, session_id, user_id, item_id, category, price_usd, interaction_type, "timestamp", min(received_at) AS received_at,
       count(*)::BIGINT AS copies,
       CASE WHEN "timestamp" IS NULL THEN 'timestamp'
            WHEN interaction_type IS NULL OR interaction_type NOT IN ('view', 'click', 'add_to_cart', 'purchase') THEN 'interaction_type'
            WHEN NOT known THEN 'item_id' END AS reject_reason
FROM f GROUP BY event_id, session_id, user_id, item_id, category, price_usd, interaction_type, "timestamp", known
"""
