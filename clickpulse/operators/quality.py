"""Data-quality checks on landed events and raw topic records.

At-least-once delivery repeats events, producers restart their counters, ids
drift in case and spacing, and sessions arrive late.  These operators make
each of those visible without dropping the events they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import epoch_floor, seconds_between
from clickpulse.operators.sequence import exclusive_prefix_max
from clickpulse.schema import EVENT_FIELDS, STEPS


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event, kept at its first arrival.

    Rows are the same event when all eight event fields agree (nulls equal,
    strings exact); ``event_id`` alone is no key, since producers restart it.
    A grouping aggregate rather than a window: copies are pre-combined on
    each task and no group is ever sorted whole.
    """
    return (events.groupBy(*EVENT_FIELDS).agg(F.min("received_at").alias("received_at"))
            .select(*EVENT_FIELDS, "received_at"))


def unknown_references(events: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-null user and item ids of events that the dimensions lack, with
    how many events carry each; comparison is exact.

    Events are counted per id before the anti join, so the join sees one
    row per id, not one per event.
    """
    def missing(kind: str, col: str, dim: DataFrame) -> DataFrame:
        counts = events.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
        known = dim.select(col).where(F.col(col).isNotNull()).distinct()
        return (counts.join(known, col, "left_anti")
                .select(F.lit(kind).alias("kind"), F.col(col).alias("value"), "row_count"))

    return missing("user", "user_id", shoppers).unionByName(missing("item", "item_id", catalog))


def items_never_viewed(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog items no event viewed, with their event count of any type."""
    per_item = (events.where(F.col("item_id").isNotNull()).groupBy("item_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("interaction_type") == F.lit("view")).alias("_views")))
    return (catalog.select("item_id", "category").join(per_item, "item_id", "left")
            .where(F.coalesce(F.col("_views"), F.lit(0)) == 0)
            .select("item_id", "category", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")))


def inactive_shoppers(shoppers: DataFrame, events: DataFrame) -> DataFrame:
    """Registered ids that no event carries, once each, with how many times
    the id was registered."""
    registered = (shoppers.where(F.col("user_id").isNotNull())
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("registrations")))
    active = events.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return registered.join(active, "user_id", "left_anti")


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Payloads the topic holds more than once: copies, where the first copy
    appeared (earliest timestamp, then partition, then offset) and when the
    last one arrived.  Null and empty payloads are left out."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (records.where(F.col("value").isNotNull() & (F.length("value") > 0))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                 F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2)
            .select(F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), "copies", "last_timestamp"))


def late_arrivals(events: DataFrame, delay_seconds: int = 60, block_seconds: int = 1) -> DataFrame:
    """Per arrival hour: rows, rows a ``delay_seconds`` event-time watermark
    would call late, and how far behind the latest one was.

    A row's horizon is the largest event time among rows that arrived
    strictly earlier, so rows with the same arrival time share it.  Rows are
    first collapsed to (arrival time, event time) pairs with a count, which
    shrinks a burst of identical deliveries to one row.  The running maximum
    is taken over distinct arrival times only, block-wise (``block_seconds``
    per block, blocks grouped by hour), and joined back on the arrival time.
    """
    pairs = (events.where(F.col("timestamp").isNotNull())
             .groupBy("received_at", "timestamp").agg(F.count(F.lit(1)).alias("_rows")))
    arrivals = (pairs.groupBy("received_at").agg(F.max("timestamp").alias("_latest"))
                .select("received_at", "_latest",
                        F.unix_micros("received_at").alias("_arrival"),
                        F.unix_micros(epoch_floor("received_at", block_seconds)).alias("_block")))
    horizons = (exclusive_prefix_max(arrivals, "_block", "_arrival", "_latest", "horizon",
                                     group_width=3600 * 1_000_000)
                .select("received_at", "horizon"))
    behind = seconds_between("horizon", "timestamp")
    late = F.col("horizon").isNotNull() & (behind > F.lit(float(delay_seconds)))
    return (pairs.join(horizons, "received_at")
            .groupBy(epoch_floor("received_at", 3600).alias("arrival_hour"))
            .agg(F.sum("_rows").alias("row_count"),
                 F.sum(F.when(late, F.col("_rows")).otherwise(F.lit(0))).alias("late_rows"),
                 F.max(F.when(late, behind)).alias("max_behind_seconds")))


def clean_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct event with unified spelling and gaps filled from the catalog, its number of copies, and why it is unusable, if it is.

    Outer spaces and case don't tell types and shoppers apart, nor hyphens and
    underscores types.  ``reject_reason`` names the first field that makes an
    event unusable: no time, an unknown type, or an item that isn't in the
    catalog, whose ``item_id`` must be unique.
    """
    items = catalog.select("item_id", F.col("category").alias("_category"), F.col("price_usd").alias("_price"), F.lit(True).alias("_known"))
    filled = events.join(items, "item_id", "left").select(
        "event_id", "session_id", F.lower(F.trim("user_id")).alias("user_id"), "item_id",
        F.coalesce("category", "_category").alias("category"), F.coalesce("price_usd", "_price").alias("price_usd"),
        F.translate(F.lower(F.trim("interaction_type")), "-", "_").alias("interaction_type"), "timestamp", "received_at", "_known")
    usable_type = F.coalesce(F.col("interaction_type").isin(*STEPS), F.lit(False))
    reason = (F.when(F.col("timestamp").isNull(), "timestamp").when(~usable_type, "interaction_type")
              .when(F.col("_known").isNull(), "item_id"))
    return (filled.groupBy(*EVENT_FIELDS, "_known").agg(F.min("received_at").alias("received_at"), F.count("*").alias("copies"))
            .select(*EVENT_FIELDS, "received_at", "copies", reason.alias("reject_reason")))
