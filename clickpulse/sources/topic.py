"""The event topic: decode records into typed events, encode events into
messages, and read or publish the topic.

Decoding is permissive, as a live topic demands: a bad field becomes null and
the record is flagged ``is_corrupt`` instead of failing the query.  The rules:

* a field present with a fitting type gives its value; a JSON number in a text
  field gives its text (``"event_id": 7`` gives ``"7"``); a missing field gives
  null and unknown fields are ignored;
* ``price_usd`` must be a JSON number;
* ``timestamp`` must be ISO-8601 date and time with optional fraction and
  offset; it is converted to UTC, and a zone-less time is read as UTC;
* a price or timestamp of another form becomes null and flags the record;
* a value that is not a JSON object gives all fields null and flags it;
* a null or empty value gives all fields null and is not flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schema import EVENT_FIELDS

_BAD = "_corrupt_record"

# Wire schema: timestamp is taken as text and validated here, so that a
# non-ISO value is flagged instead of being guessed by a lenient parser.
_WIRE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("event_id", "session_id", "user_id", "item_id", "category")]
    + [
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField(_BAD, T.StringType()),
    ]
)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _BAD,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

# ISO-8601 date and time, optional fraction, optional Z or +hh:mm offset.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"

# Microsecond ISO-8601 with offset, used when encoding.
ENCODE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_iso_timestamp(text: Column) -> tuple[Column, Column]:
    """(timestamp, ok) for ISO-8601 text; ok is false for text of another form."""
    well_formed = text.rlike(_ISO_TS)
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    ts = F.when(well_formed, zoned.try_cast(T.TimestampType()))
    ok = text.isNull() | ts.isNotNull()
    return ts, ok


def decode_events(raw: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode a binary or string JSON ``value`` column into the eight event
    fields plus ``is_corrupt``; columns named in ``keep`` are carried over."""
    text = F.col(value_col).cast("string")
    # The parser stops after the first object; as an array's only element, the text can hold nothing else.
    alone = F.json_array_length(F.concat(F.lit("["), "_text", F.lit("]"))) == 1
    parsed = raw.select(*keep, text.alias("_text")).select(
        *keep, "_text", F.when(alone, F.from_json("_text", _WIRE_SCHEMA, _JSON_OPTIONS)).alias("e")
    )
    ts, ts_ok = parse_iso_timestamp(F.col("e.timestamp"))
    present = F.col("_text").isNotNull() & (F.length("_text") > 0)
    is_corrupt = present & (F.col("e").isNull() | F.col(f"e.{_BAD}").isNotNull() | ~ts_ok)
    fields = [F.col(f"e.{n}").alias(n) for n in EVENT_FIELDS if n != "timestamp"]
    out = parsed.select(
        *keep,
        *fields,
        ts.alias("timestamp"),
        F.coalesce(is_corrupt, F.lit(False)).alias("is_corrupt"),
        F.col("_text").alias("raw_value"),
    )
    return out.select(*keep, *EVENT_FIELDS, "is_corrupt", "raw_value")


def encode_events(events: DataFrame, carry: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """Serialise events to JSON message text in column ``value``.

    Strings stay JSON strings, ``price_usd`` a JSON number, ``timestamp``
    ISO-8601 UTC with exactly six fraction digits and an offset.  Null fields
    are omitted; non-ASCII letters are written as they are.  Columns named in
    ``carry`` are kept beside ``value``.
    """
    body = F.struct(*[F.col(n) for n in EVENT_FIELDS])
    value = F.to_json(body, {"timestampFormat": ENCODE_TIMESTAMP_FORMAT, "timeZone": "UTC"})
    return events.select(*carry, value.alias("value"))


def read_topic(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a message topic as a stream (needs the Kafka connector).

    The columns are those of ``clickpulse.schema.TOPIC_SCHEMA``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic_files(spark: SparkSession, folder: str, glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records landed as Parquet files, a stand-in for the topic.

    New files in ``folder`` become new micro-batches; the schema is declared,
    never inferred.
    """
    from clickpulse.schema import TOPIC_SCHEMA

    reader = spark.readStream.schema(TOPIC_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


# Producer settings for publishing: full acknowledgement, 300 ms linger and
# 16 KiB batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.linger.ms": "300",
    "kafka.batch.size": str(16 * 1024),
}


def topic_writer_options(brokers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``df.write.format("kafka")``: no key is sent."""
    opts = {"kafka.bootstrap.servers": brokers, "topic": topic, **PRODUCER_OPTIONS}
    opts.update(extra or {})
    return opts


def write_topic(messages: DataFrame, brokers: str, topic: str, extra: dict[str, str] | None = None) -> None:
    """Publish the ``value`` column of ``messages`` to a topic, without a key."""
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").options(**topic_writer_options(brokers, topic, extra)).save())


def write_topic_folder(messages: DataFrame, folder: str, topic: str = "shop_interactions") -> None:
    """Land messages as topic-shaped Parquet records in ``folder``.

    A stand-in for a topic where no broker is reachable: records keep the
    topic's columns, with the Spark partition as the topic partition and
    offsets from 0 without gaps inside each partition.
    """
    from clickpulse.operators.sequence import with_partition_offsets

    records = with_partition_offsets(messages.select(F.col("value").cast("binary").alias("value")))
    (records.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("errorifexists").parquet(folder))
