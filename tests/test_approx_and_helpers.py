"""Approximate queries within their tolerance; helpers against brute force."""

from __future__ import annotations

import bisect
import os
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import reports
from clickpulse.operators.sequence import exclusive_prefix_max, exclusive_prefix_sum
from clickpulse.plans import events


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_approx_within_tolerance(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = events.active_users(spark, base).withColumnRenamed("active_users", "exact")
    approx = events.active_users_approx(spark, base)
    joined = exact.join(approx, "window_start", "full")
    assert joined.where(F.col("exact").isNull() | F.col("active_users").isNull()).count() == 0
    off = joined.where(F.abs(F.col("active_users") - F.col("exact"))
                       > F.greatest(F.lit(1.0), F.col("exact") * 0.15))
    assert off.count() == 0


def test_item_reach_within_tolerance(spark, sf001):
    from clickpulse.sources.tables import shop_events
    exact = (shop_events(spark, sf001).where(F.col("item_id").isNotNull()).groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("e"), F.count_distinct("user_id").alias("u")))
    got = events.item_reach_approx(spark, sf001).join(exact, "item_id", "full")
    assert got.where(F.col("events") != F.col("e")).count() == 0
    assert got.where(F.abs(F.col("users") - F.col("u")) > F.greatest(F.lit(1.0), F.col("u") * 0.15)).count() == 0


def _rank_ok(values: list[float], got: float, fraction: float) -> bool:
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = fraction * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def test_purchase_price_quantiles_ranks(spark, sf001):
    from clickpulse.sources.tables import shop_events
    q = {r.category: r for r in events.purchase_price_quantiles(spark, sf001).collect()}
    prices = (shop_events(spark, sf001).where((F.col("interaction_type") == "purchase")
                                              & F.col("category").isNotNull() & F.col("price_usd").isNotNull())
              .groupBy("category").agg(F.collect_list("price_usd").alias("p")).collect())
    for row in prices:
        got = q[row.category]
        assert got.purchases == len(row.p)
        assert _rank_ok(row.p, got.p50, 0.5) and _rank_ok(row.p, got.p90, 0.9)


def test_arrival_lag_percentile_ranks(spark, sf001):
    from clickpulse.functions.columns import seconds_between, utc_date
    from clickpulse.sources.tables import shop_events
    got = {r.day: r for r in events.arrival_lag_percentiles(spark, sf001).collect()}
    lags = (shop_events(spark, sf001).where(F.col("timestamp").isNotNull())
            .groupBy(utc_date("timestamp").alias("day"))
            .agg(F.collect_list(seconds_between("received_at", "timestamp")).alias("l")).collect())
    for row in lags:
        g = got[row.day]
        assert g.row_count == len(row.l)
        for frac, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert _rank_ok(row.l, v, frac)


def test_prefix_helpers_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(0, 50), rng.randrange(1, 5), rng.choice([None, rng.randrange(0, 1000)]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k long, w long, v long").withColumn("blk", F.floor(F.col("k") / 7))
    summed = exclusive_prefix_sum(df, "blk", ["k"], "before", weight="w").collect()
    for r in summed:
        smaller = sum(w for k, w, _ in rows if k < r.k)
        same = sum(w for k, w, _ in rows if k == r.k)
        assert smaller <= r.before <= smaller + same - r.w
    maxed = exclusive_prefix_max(df, "blk", "k", "v", "m").collect()
    for r in maxed:
        earlier = [v for k, _, v in rows if k < r.k and v is not None]
        assert r.m == (max(earlier) if earlier else None)


def test_top_k_with_other_edges(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 1.0)], "category string, total_revenue double")
    donut = reports.revenue_donut(df, k=2).orderBy("rank").collect()
    assert [(r["rank"], r.category) for r in donut] == [(1, "a"), (2, "b"), (3, "Other")]
    assert abs(sum(r.share for r in donut) - 1.0) < 1e-12
    small = reports.revenue_donut(df, k=5).collect()
    assert len(small) == 3 and all(r.category != "Other" for r in small)
    empty = reports.revenue_donut(df.limit(0), k=5)
    assert empty.count() == 0


def test_peak_event_rate_without_rows(spark):
    rate = spark.createDataFrame([], "window_start timestamp, rps long")
    row = reports.peak_event_rate(rate).collect()
    assert len(row) == 1 and row[0].peak_rps is None and row[0].seconds_at_peak == 0


def test_grouped_prefix_helpers_match_ungrouped(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(0, 500), rng.randrange(1, 5), rng.randrange(0, 1000)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k long, w long, v long").withColumn("blk", F.floor(F.col("k") / 3))
    flat = exclusive_prefix_sum(df, "blk", ["k", "v"], "a", weight="w")
    nested = exclusive_prefix_sum(df, "blk", ["k", "v"], "a", weight="w", blocks_per_group=7)
    assert sorted(tuple(r) for r in flat.collect()) == sorted(tuple(r) for r in nested.collect())
    flat_m = exclusive_prefix_max(df, "blk", "k", "v", "m")
    nested_m = exclusive_prefix_max(df, "blk", "k", "v", "m", group_width=7)
    assert sorted(tuple(r) for r in flat_m.collect()) == sorted(tuple(r) for r in nested_m.collect())


def test_late_arrivals_with_a_burst_of_identical_arrivals(spark):
    import datetime as dt

    from clickpulse.operators.quality import late_arrivals
    # Made-up arrivals: a burst of 500 rows delivered at one instant, some far behind.
    t0 = dt.datetime(2025, 3, 3, 10, 0, 0)
    rows = [(t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(seconds=i)) for i in range(0, 300, 10)]
    burst_at = t0 + dt.timedelta(seconds=400)
    rows += [(t0 + dt.timedelta(seconds=(i % 7) * 50), burst_at) for i in range(500)]
    rows += [(None, t0 + dt.timedelta(seconds=500))]
    df = spark.createDataFrame(rows, "timestamp timestamp, received_at timestamp")
    got = late_arrivals(df).collect()
    assert len(got) == 1
    r = got[0]
    horizon = t0 + dt.timedelta(seconds=290)
    behind = [(horizon - (t0 + dt.timedelta(seconds=(i % 7) * 50))).total_seconds() for i in range(500)]
    assert r.row_count == 530
    assert r.late_rows == sum(1 for b in behind if b > 60)
    assert r.max_behind_seconds == max(b for b in behind if b > 60)
