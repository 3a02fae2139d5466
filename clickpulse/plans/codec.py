"""Topic codec jobs: encode landed events as messages and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.session import run_folder
from clickpulse.sources import topic
from clickpulse.sources.tables import shop_events


def encode_events(spark: SparkSession, base: str) -> DataFrame:
    """Every landed event as JSON message text, with its arrival time."""
    return topic.encode_events(shop_events(spark, base))


def write_topic(spark: SparkSession, base: str, brokers: str | None = None,
                topic_name: str = "shop_interactions", folder: str | None = None) -> DataFrame:
    """Publish every landed event as a keyless message.

    With ``brokers`` the messages go to the topic (acks=all, 300 ms linger,
    16 KiB batches).  Without, they are landed as topic-shaped records in a
    folder, which is returned.
    """
    messages = topic.encode_events(shop_events(spark, base), carry=())
    if brokers:
        topic.write_topic(messages, brokers, topic_name)
        return messages
    folder = folder or run_folder(spark, "topic")
    topic.write_topic_folder(messages, folder, topic_name)
    return spark.read.parquet(folder)
