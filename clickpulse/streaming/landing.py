"""Land the raw topic as typed events, with corrupt records quarantined.

One query reads and decodes the topic and appends every record to the landed
table, corrupt ones with their raw payload.  Everything else reads that table
as a stream: the quarantine, which takes the corrupt records, and the KPIs.
The file sink commits each micro-batch's files through its own metadata log,
so a restart after a failure neither loses nor repeats rows, and readers
(batch or streaming) see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.schema import EVENT_SCHEMA
from clickpulse.sources.topic import decode_events
from clickpulse.streaming.store import make_folder

LANDED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + EVENT_SCHEMA.fields + [T.StructField("is_corrupt", T.BooleanType())])

QUARANTINE_COLUMNS = ("partition", "offset", "raw_value")


def decode_topic(raw: DataFrame) -> DataFrame:
    """Decoded records keyed by (partition, offset), with ``raw_value``."""
    return decode_events(raw, keep=("partition", "offset"))


def _append(rows: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_landing(raw: DataFrame, landed: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the query that decodes a raw topic stream into the landed table."""
    payload = F.when(F.col("is_corrupt"), F.col("raw_value")).alias("raw_value")
    return _append(decode_topic(raw).select(*LANDED_SCHEMA.names, payload), landed, checkpoint, available_now)


def start_quarantine(spark: SparkSession, landed: str, quarantine: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Start the query that copies corrupt records with their raw payload from the landed table to the quarantine."""
    make_folder(spark, landed)  # it may start before anything has landed
    rows = spark.readStream.schema(T.StructType(LANDED_SCHEMA.fields + [T.StructField("raw_value", T.StringType())])).parquet(landed)
    return _append(rows.where("is_corrupt").select(*QUARANTINE_COLUMNS), quarantine, checkpoint, available_now)


def read_landed_stream(spark: SparkSession, landed: str) -> DataFrame:
    """The landed table as a stream: each committed landing batch becomes
    input for downstream queries, without decoding the topic again."""
    return spark.readStream.schema(LANDED_SCHEMA).parquet(landed)
