"""Time and category analytics over landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import epoch_floor, seconds_between, utc_date
from clickpulse.operators.kpis import PURCHASE, purchases

# Relative standard deviation of the distinct-count sketches: 2 % keeps every
# estimate well inside a 15 % tolerance while the sketch stays about 3 KB.
SKETCH_RSD = 0.02

# Accuracy of percentile sketches: rank error at most 1/10000 of the group.
PERCENTILE_ACCURACY = 10_000


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: exact distinct users, events and purchases.

    Collapsing to (day, user) first makes the distinct count a plain count of
    the second aggregate, with no row expansion.
    """
    per_user = (events.where(F.col("timestamp").isNotNull())
                .groupBy(utc_date("timestamp").alias("day"), "user_id")
                .agg(F.count(F.lit(1)).alias("_events"),
                     F.count_if(F.col("interaction_type") == F.lit(PURCHASE)).alias("_purchases")))
    return per_user.groupBy("day").agg(
        F.count("user_id").alias("active_users"),
        F.sum("_events").cast("long").alias("events"),
        F.sum("_purchases").cast("long").alias("purchases"),
    )


def hourly_category_revenue(events: DataFrame) -> DataFrame:
    """Purchases and revenue per category per hour of event time."""
    return (purchases(events).where(F.col("category").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(epoch_floor("timestamp", 3600).alias("hour_start"), "category")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("price_usd").alias("revenue")))


def purchase_price_quantiles(events: DataFrame, fractions: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Approximate purchase-price percentiles per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    dominant category is summarised on every task before the shuffle.
    """
    q = F.percentile_approx("price_usd", list(fractions), PERCENTILE_ACCURACY)
    names = [f"p{int(round(f * 100))}" for f in fractions]
    return (purchases(events).where(F.col("category").isNotNull() & F.col("price_usd").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q"))
            .select("category", "purchases", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def item_reach(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per item: exact event count and approximate distinct users.

    A HyperLogLog sketch per item has a fixed size, so the heavily skewed
    popular item costs no more memory than any other.
    """
    return (events.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).cast("long").alias("users")))


def arrival_lag_percentiles(events: DataFrame, fractions: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Per UTC day of event time: approximate percentiles of arrival lag
    (received_at minus timestamp, in seconds), to size watermarks."""
    q = F.percentile_approx("lag", list(fractions), PERCENTILE_ACCURACY)
    names = [f"p{int(round(f * 100))}" for f in fractions]
    lagged = (events.where(F.col("timestamp").isNotNull())
              .select(utc_date("timestamp").alias("day"), seconds_between("received_at", "timestamp").alias("lag")))
    return (lagged.groupBy("day").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
            .select("day", "row_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def hourly_funnel(events: DataFrame) -> DataFrame:
    """Per hour of event time: events of each funnel step and purchases per
    view, to see traffic peaks such as a flash sale in conversion terms."""
    from clickpulse.functions.columns import safe_ratio, step_count
    from clickpulse.schema import STEPS

    return (events.where(F.col("timestamp").isNotNull())
            .groupBy(epoch_floor("timestamp", 3600).alias("hour_start"))
            .agg(*[step_count(s).alias(s) for s in STEPS])
            .withColumn("cr_view_purchase", safe_ratio("purchase", "view")))
