"""Session-level funnel analytics.

A session is one shopper on one item.  Each function first collapses rows to
one row per (key, session) with a flag per step, then rolls those up.  Both
steps are partial aggregates: a popular item's sessions are spread across
tasks by the (item, session) shuffle before the per-item roll-up, and no
count-distinct expansion copies rows once per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.columns import seconds_between
from clickpulse.schema import STEPS


def _reached(step: str) -> F.Column:
    return F.max((F.col("interaction_type") == F.lit(step)).cast("int"))


def session_steps(events: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys, session_id) with a 0/1 column per funnel step."""
    return (events.where(F.col("session_id").isNotNull())
            .groupBy(*keys, "session_id")
            .agg(*[F.coalesce(_reached(s), F.lit(0)).alias(s) for s in STEPS]))


def session_funnel(events: DataFrame) -> DataFrame:
    """Per item: distinct sessions, and distinct sessions that reached each
    step (whether or not earlier steps appear)."""
    per_session = session_steps(events.where(F.col("item_id").isNotNull()), "item_id")
    return per_session.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("view").cast("long").alias("view_sessions"),
        F.sum("click").cast("long").alias("click_sessions"),
        F.sum("add_to_cart").cast("long").alias("cart_sessions"),
        F.sum("purchase").cast("long").alias("purchase_sessions"),
    )


def session_depth(events: DataFrame) -> DataFrame:
    """Sessions by how many distinct funnel steps they reached (0-4), with
    each depth's share of all sessions."""
    from clickpulse.operators.reports import with_share

    depth = sum((F.col(s) for s in STEPS), F.lit(0)).cast("int")
    dist = (session_steps(events).select(depth.alias("depth"))
            .groupBy("depth").agg(F.count(F.lit(1)).alias("sessions")))
    return with_share(dist, "sessions").select("depth", "sessions", "share")


def view_to_purchase_time(events: DataFrame) -> DataFrame:
    """Per session that both viewed and purchased: first view, first purchase
    and the seconds between them (negative in dirty data)."""
    timed = events.where(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull())
    def first(step: str) -> F.Column:
        return F.min(F.when(F.col("interaction_type") == F.lit(step), F.col("timestamp")))

    per_session = timed.groupBy("session_id").agg(
        F.min("item_id").alias("item_id"),
        first("view").alias("first_view"),
        first("purchase").alias("first_purchase"),
    )
    return (per_session.where(F.col("first_view").isNotNull() & F.col("first_purchase").isNotNull())
            .withColumn("seconds", seconds_between("first_purchase", "first_view")))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per item: sessions that added to cart, how many of them purchased, and
    the share of carted sessions that left without buying."""
    per_session = session_steps(events.where(F.col("item_id").isNotNull()), "item_id")
    carted = per_session.where(F.col("add_to_cart") == 1)
    return (carted.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("cart_sessions"),
                 F.sum("purchase").cast("long").alias("purchased_sessions"))
            .withColumn("abandonment_rate",
                        F.lit(1.0) - F.col("purchased_sessions").cast("double") / F.col("cart_sessions")))


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Shoppers who purchased in more than one session: their purchase
    sessions, purchases and spend.

    Purchases are first collapsed per (user, session), then rolled up per
    user; both aggregates are pre-combined on each task, so a shopper with a
    large share of all purchases is spread before the final step.
    """
    bought = (events.where((F.col("interaction_type") == F.lit("purchase"))
                           & F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
              .groupBy("user_id", "session_id")
              .agg(F.count(F.lit(1)).alias("_purchases"), F.sum("price_usd").alias("_spend")))
    return (bought.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("purchase_sessions"),
                 F.sum("_purchases").cast("long").alias("purchases"),
                 F.sum("_spend").alias("spend"))
            .where(F.col("purchase_sessions") >= 2))
