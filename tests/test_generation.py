"""Laws of the traffic generator: exact ones, bounded proportions, and
independence from partitioning."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpulse.operators import generate
from clickpulse.plans import generation
from clickpulse.schema import EVENT_FIELDS
from clickpulse.sources.tables import catalog, shoppers
from clickpulse.sources.topic import decode_events

N = 20_000
SEED = 11


@pytest.fixture(scope="module")
def sessions(spark, sf001):
    return generation.weighted_assign(spark, sf001, n=N, seed=SEED).cache()


def test_zipf_weights(spark, sf001):
    w = generation.zipf_weights(spark, sf001).orderBy("rank").collect()
    assert abs(sum(r.weight for r in w) - 1.0) < 1e-9
    assert all(a.weight > b.weight for a, b in zip(w, w[1:]))
    assert [r["rank"] for r in w] == list(range(1, len(w) + 1))
    assert abs(w[0].weight - 0.259) < 0.001


def test_weighted_assign_laws(spark, sf001, sessions):
    assert sessions.count() == N
    assert sessions.select("session_no").distinct().count() == N
    assert sessions.join(catalog(spark, sf001, ["item_id"]), "item_id", "left_anti").count() == 0
    assert sessions.join(shoppers(spark, sf001).distinct(), "user_id", "left_anti").count() == 0
    weights = {r.item_id: r.weight for r in generation.zipf_weights(spark, sf001).orderBy("rank").limit(10).collect()}
    counts = {r.item_id: r["count"] for r in sessions.groupBy("item_id").count().collect()}
    for item, w in weights.items():
        share = counts.get(item, 0) / N
        assert abs(share - w) <= 4 * math.sqrt(w * (1 - w) / N), item


def test_same_rows_whatever_the_partitioning(spark, sf001, sessions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = generation.weighted_assign(spark, sf001, n=N, seed=SEED)
        assert again.exceptAll(sessions).count() == 0 and sessions.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_traffic_laws(spark, sf001, tmp_path):
    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    ev = generation.traffic_generation(spark, sf001, n=N, seed=SEED, t0=t0, start_index=1000,
                                       out=str(tmp_path / "traffic")).cache()
    n_events = ev.count()
    ids = ev.agg(F.min("event_id"), F.max("event_id"), F.countDistinct("event_id")).first()
    assert ids[0] == 1000 and ids[1] == 1000 + n_events - 1 and ids[2] == n_events
    assert ev.where(~F.col("session_id").rlike("^[0-9a-f]{16}$")).count() == 0
    assert ev.select("session_id").distinct().count() == N
    # each session: one user and one item, and ids follow session then step order
    w = Window.partitionBy("session_id").orderBy("event_id")
    steps = ev.withColumn("step", F.row_number().over(w) - 1)
    order = dict(view=0, click=1, add_to_cart=2, purchase=3)
    mapping = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    assert steps.where(mapping[F.col("interaction_type")] != F.col("step")).count() == 0
    per = ev.groupBy("session_id").agg(F.countDistinct("user_id").alias("u"), F.countDistinct("item_id").alias("i"))
    assert per.where((F.col("u") != 1) | (F.col("i") != 1)).count() == 0
    # views within one day of t0; gaps within the delay bounds
    start = int(t0.timestamp())
    views = ev.where(F.col("interaction_type") == "view")
    assert views.where((F.unix_seconds("timestamp") < start) | (F.unix_seconds("timestamp") >= start + 86400)).count() == 0
    gap = (F.unix_micros("timestamp") - F.lag(F.unix_micros("timestamp")).over(w)) / 1e6
    gaps = ev.withColumn("gap", gap).where(F.col("gap").isNotNull())
    bounds = {s: (lo, hi) for s, _, lo, hi in generate.FUNNEL_CONTINUE}
    for step, (lo, hi) in bounds.items():
        g = gaps.where(F.col("interaction_type") == step).agg(F.min("gap"), F.max("gap")).first()
        assert g[0] is None or (g[0] >= lo - 1e-6 and g[1] <= hi + 1e-6)
    # funnel proportions within four standard errors
    for step, p in (("click", 0.30), ("add_to_cart", 0.045), ("purchase", 0.018)):
        share = ev.where(F.col("interaction_type") == step).count() / N
        assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / N), step
    # category and price are those of the catalog
    cat = catalog(spark, sf001)
    assert ev.join(cat, ["item_id", "category", "price_usd"], "left_anti").count() == 0
    # the message decodes back to the event
    back = decode_events(ev.select("value"))
    assert back.where("is_corrupt").count() == 0
    left = ev.select(F.col("event_id").cast("string").alias("event_id"), *EVENT_FIELDS[1:])
    assert back.select(*EVENT_FIELDS).exceptAll(left).count() == 0


def test_session_ids_are_distinct_hex(spark):
    from clickpulse.functions.columns import hex_id16
    ids = spark.range(2_000_000).select(hex_id16(SEED, "id").alias("sid"))
    assert ids.select("sid").distinct().count() == 2_000_000
    assert ids.where(~F.col("sid").rlike("^[0-9a-f]{16}$")).count() == 0


def test_draws_are_finer_than_32_bits(spark):
    from clickpulse.functions.columns import uniform_draw
    draws = spark.range(1000).select(uniform_draw(1, "fine", "id").alias("u"))
    assert draws.filter("u <= 0 OR u >= 1").count() == 0
    assert draws.filter("u * 4294967296D - 0.5D != floor(u * 4294967296D)").count() > 900


def test_event_ids_follow_the_start_index(spark, sf0001):
    from clickpulse.plans import generation
    first = [generation.assemble_events(spark, sf0001, start).agg(F.min("event_id")).first()[0] for start in (0, 500)]
    assert first[1] == first[0] + 500
