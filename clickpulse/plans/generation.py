"""Traffic-generation jobs over the shoppers and catalog tables.

The number of sessions scales with the tables: ``SESSIONS_PER_SHOPPER``
sessions per shoppers row, which gives about as many events as the landed
event table holds at the same scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import generate
from clickpulse.session import run_folder
from clickpulse.sources.tables import catalog, shoppers
from clickpulse.sources.topic import encode_events, write_topic_folder

SESSIONS_PER_SHOPPER = 12
SEED = 7


def _sessions_for(spark: SparkSession, base: str) -> int:
    return SESSIONS_PER_SHOPPER * shoppers(spark, base, ["user_id"]).count()


def zipf_weights(spark: SparkSession, base: str, alpha: float = generate.ZIPF_ALPHA) -> DataFrame:
    """Zipf popularity weight of every catalog item, by rank of item number."""
    return generate.zipf_weights(catalog(spark, base, ["item_id"]), alpha)


ZIPF_WEIGHTS_SQL = """
WITH r AS (SELECT item_id, row_number() OVER (ORDER BY CAST(regexp_extract(item_id, '-(\\d+)$', 1) AS BIGINT))
                  AS rank FROM catalog)
SELECT item_id, rank::BIGINT AS rank, pow(rank, -1.2) / sum(pow(rank, -1.2)) OVER () AS weight FROM r
"""


def weighted_assign(spark: SparkSession, base: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    """One item (by Zipf weight) and one shopper (uniform) per session."""
    n = _sessions_for(spark, base) if n is None else n
    return generate.generate_sessions(spark, n, shoppers(spark, base), catalog(spark, base, ["item_id"]), seed) \
        .select("session_no", "item_id", "user_id")


def generated_events(spark: SparkSession, base: str, n: int | None = None, seed: int = SEED,
                     t0: dt.datetime = generate.DEFAULT_T0, start_index: int = 0) -> DataFrame:
    """Sessions expanded into numbered events with catalog category and price."""
    n = _sessions_for(spark, base) if n is None else n
    sessions = generate.generate_sessions(spark, n, shoppers(spark, base), catalog(spark, base), seed,
                                          carry=("category", "price_usd"))
    return generate.assemble_events(sessions, seed, t0, start_index)


def assemble_events(spark: SparkSession, base: str, start_index: int = 0) -> DataFrame:
    """The canonical generated event table for the default size and seed, its ids following ``start_index``."""
    return generated_events(spark, base, start_index=start_index)


def traffic_generation(spark: SparkSession, base: str, n: int | None = None, seed: int = SEED,
                       t0: dt.datetime = generate.DEFAULT_T0, start_index: int = 0,
                       out: str | None = None) -> DataFrame:
    """Generate events, encode them as topic messages and land the messages
    in a topic-shaped folder; returns the events with their message text.

    Separate runs should use disjoint ``start_index`` ranges so event ids
    never repeat across runs.
    """
    events = generated_events(spark, base, n, seed, t0, start_index)
    out = out or run_folder(spark, "traffic")
    encode_events(events, carry=tuple(events.columns)).write.mode("errorifexists").parquet(f"{out}/events")
    written = spark.read.parquet(f"{out}/events")
    write_topic_folder(written, f"{out}/topic")
    return written
