"""Event and KPI schemas, and the fixed vocabularies of the shop domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The funnel steps, in the order a session walks through them.
STEPS: tuple[str, ...] = ("view", "click", "add_to_cart", "purchase")

# The eight retail categories; item number i belongs to CATEGORIES[i % 8].
CATEGORIES: tuple[str, ...] = (
    "electronics", "fashion", "home", "beauty",
    "sports", "toys", "automotive", "grocery",
)

# The eight fields of one event message, in wire order.
EVENT_FIELDS: tuple[str, ...] = (
    "event_id", "session_id", "user_id", "item_id", "category",
    "price_usd", "interaction_type", "timestamp",
)

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("interaction_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Landed events carry the arrival time next to the eight event fields.
LANDED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])

# Raw topic records, as a message-topic source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Write log of the KPI sink.
KPI_WRITES_SCHEMA = T.StructType([
    T.StructField("write_seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("source", T.StringType()),
])

# The eight KPI targets: name -> (key column or None for an append-only series).
KPI_TARGETS: dict[str, str | None] = {
    "item": "item_id",
    "user": "user_id",
    "avg": "doc_id",
    "funnel": "item_id",
    "active_users": None,
    "revenue": None,
    "category": "category",
    "rps": None,
}

# Value field of each append-only time series.
SERIES_VALUE_FIELD: dict[str, str] = {
    "active_users": "active_users",
    "revenue": "sum_price_usd",
    "rps": "rps",
}
