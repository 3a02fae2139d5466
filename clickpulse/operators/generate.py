"""Synthetic shop traffic as distributed Spark jobs.

Sessions are rows of ``spark.range(n)``.  Every random choice is a hash of
(seed, purpose, session number) (``uniform_draw``), so the generated rows are
the same however Spark partitions the work, and any size can be generated
without a driver-side loop.

* items are drawn with Zipf popularity: weight proportional to rank^-alpha;
* shoppers are drawn uniformly from the rows of the shoppers table;
* each session starts with a view and continues to click, add_to_cart and
  purchase with fixed chances, each step after a uniform delay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import hex_id16, uniform_draw
from clickpulse.operators.sequence import exclusive_prefix_sum

# Funnel continuation: (step, chance of reaching it from the previous step,
# shortest delay, longest delay in seconds after the previous step).
FUNNEL_CONTINUE: tuple[tuple[str, float, float, float], ...] = (
    ("click", 0.30, 1.0, 30.0),
    ("add_to_cart", 0.15, 1.0, 60.0),
    ("purchase", 0.40, 5.0, 120.0),
)

ZIPF_ALPHA = 1.2
VIEW_SPREAD_SECONDS = 86_400            # views fall within one day of t0
DEFAULT_T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)

# Fixed-point scale for item weights: integer sums are exact and do not
# depend on the order Spark adds them in.
_WEIGHT_SCALE = float(1 << 44)
_BLOCK = 1 << 16


def item_number(item_id: str | Column = "item_id") -> Column:
    """The digits after the hyphen of an item id, as a long."""
    c = F.col(item_id) if isinstance(item_id, str) else item_id
    return F.regexp_extract(c, r"-(\d+)$", 1).cast("long")


def _ranked_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``rank`` = 1 + number of rows with a smaller item number."""
    num = item_number()
    rows = catalog.withColumn("_num", num).withColumn("_blk", F.floor(F.col("_num") / _BLOCK))
    return (exclusive_prefix_sum(rows, "_blk", ["_num"], "_before")
            .withColumn("rank", (F.col("_before") + 1).cast("long"))
            .drop("_num", "_blk", "_before"))


def zipf_weights(catalog: DataFrame, alpha: float = ZIPF_ALPHA) -> DataFrame:
    """item_id, rank and weight = rank^-alpha / sum over all rows."""
    ranked = _ranked_catalog(catalog.select("item_id"))
    raw = F.pow(F.col("rank").cast("double"), F.lit(-alpha))
    total = ranked.agg(F.sum(raw)).first()[0]
    return ranked.select("item_id", "rank", (raw / F.lit(total)).alias("weight"))


def item_intervals(catalog: DataFrame, alpha: float = ZIPF_ALPHA,
                   carry: tuple[str, ...] = ()) -> tuple[DataFrame, int, int]:
    """Each catalog item's interval [lo, hi) of fixed-point popularity mass,
    consecutive in rank order; the total mass and the number of items."""
    ranked = _ranked_catalog(catalog.select("item_id", *carry))
    mass = F.greatest(F.lit(1), F.round(F.pow(F.col("rank").cast("double"), F.lit(-alpha)) * _WEIGHT_SCALE))
    rows = (ranked.withColumn("_mass", mass.cast("long"))
            .withColumn("_blk", F.floor(F.col("rank") / _BLOCK)))
    with_lo = exclusive_prefix_sum(rows, "_blk", ["rank"], "lo", weight="_mass")
    intervals = with_lo.select("item_id", *carry, "lo", (F.col("lo") + F.col("_mass")).alias("hi"))
    total, n_items = rows.agg(F.sum("_mass"), F.count(F.lit(1))).first()
    return intervals, int(total or 0), int(n_items)


def assign_items(sessions: DataFrame, catalog: DataFrame, seed: int, alpha: float = ZIPF_ALPHA,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Give each session (``session_no``) one item, with replacement, with
    probability proportional to its Zipf weight.

    A range join on the draw, made an equi-join: the mass axis is cut into
    as many equal buckets as there are items, each item is listed in every
    bucket its interval touches (at most items + buckets rows), and a
    session only meets the items of its own bucket.  Sessions spread evenly
    over buckets, so the most popular item is split across many of them.
    """
    intervals, total, n_items = item_intervals(catalog, alpha, carry)
    n_items = max(1, n_items)
    width = max(1, -(-total // n_items))
    buckets = intervals.select("*", F.explode(F.sequence(F.floor(F.col("lo") / width),
                                                          F.floor((F.col("hi") - 1) / width))).alias("_bucket"))
    target = F.floor(uniform_draw(seed, "item", "session_no") * F.lit(float(total))).cast("long")
    drawn = sessions.withColumn("_target", target).withColumn("_bucket", F.floor(F.col("_target") / width))
    return (drawn.join(buckets, "_bucket")
            .where((F.col("lo") <= F.col("_target")) & (F.col("_target") < F.col("hi")))
            .drop("_bucket", "_target", "lo", "hi"))


def assign_users(sessions: DataFrame, shoppers: DataFrame, seed: int, blocks: int = 4096) -> DataFrame:
    """Give each session one shopper row drawn uniformly (an id registered
    twice is twice as likely).

    Shopper rows are numbered 0..m-1 in a fixed order (hash block, then id)
    by a block-wise prefix count; each session's draw picks a row number and
    meets it in an equi-join.
    """
    rows = (shoppers.select("user_id").where(F.col("user_id").isNotNull())
            .withColumn("_blk", F.pmod(F.xxhash64("user_id"), F.lit(blocks))))
    numbered = exclusive_prefix_sum(rows, "_blk", ["user_id"], "_row").select("user_id", "_row")
    m = numbered.count()
    pick = F.floor(uniform_draw(seed, "user", "session_no") * F.lit(float(m))).cast("long")
    return sessions.withColumn("_row", pick).join(numbered, "_row").drop("_row")


def _reach(seed: int) -> list[Column]:
    """0/1 flags: did the session reach click, add_to_cart, purchase?"""
    flags, reached = [], F.lit(True)
    for step, chance, _, _ in FUNNEL_CONTINUE:
        reached = reached & (uniform_draw(seed, f"reach_{step}", "session_no") < F.lit(chance))
        flags.append(reached.cast("int"))
    return flags


def session_depth(seed: int) -> Column:
    """Number of steps of a session (1-4), from its draws alone."""
    return (F.lit(1) + sum(_reach(seed))).cast("int")


def expand_funnel(sessions: DataFrame, seed: int, t0: dt.datetime = DEFAULT_T0) -> DataFrame:
    """One row per step of each session: ``step_no`` (0 = view),
    ``interaction_type`` and ``timestamp``.

    The view falls uniformly in [t0, t0 + 1 day); each later step follows the
    previous one after a uniform delay.  All steps are built as one array
    per session, cut to the depth reached and exploded: no join, no shuffle.
    """
    start = int((t0 - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1))
    micros = F.lit(start) + F.floor(uniform_draw(seed, "view_time", "session_no")
                                    * F.lit(VIEW_SPREAD_SECONDS * 1_000_000.0)).cast("long")
    steps = [F.struct(F.lit(0).alias("step_no"), F.lit("view").alias("interaction_type"),
                      F.timestamp_micros(micros).alias("timestamp"))]
    for i, (step, _, lo, hi) in enumerate(FUNNEL_CONTINUE, start=1):
        delay = F.lit(lo) + uniform_draw(seed, f"delay_{step}", "session_no") * F.lit(hi - lo)
        micros = micros + F.floor(delay * F.lit(1_000_000.0)).cast("long")
        steps.append(F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("interaction_type"),
                              F.timestamp_micros(micros).alias("timestamp")))
    depth = session_depth(seed)
    return (sessions.select("*", F.inline(F.slice(F.array(*steps), 1, depth))))


def number_events(sessions: DataFrame, seed: int, start_index: int = 0) -> DataFrame:
    """Add ``_first``: the event id of each session's first step, so that ids
    run consecutively by session number, then step, from ``start_index``."""
    with_depth = (sessions.withColumn("_depth", session_depth(seed))
                  .withColumn("_blk", F.floor(F.col("session_no") / _BLOCK)))
    return (exclusive_prefix_sum(with_depth, "_blk", ["session_no"], "_before", weight="_depth",
                                 blocks_per_group=_BLOCK)
            .withColumn("_first", F.lit(int(start_index)) + F.col("_before"))
            .drop("_depth", "_blk", "_before"))


def generate_sessions(spark: SparkSession, n: int, shoppers: DataFrame, catalog: DataFrame, seed: int,
                      alpha: float = ZIPF_ALPHA, carry: tuple[str, ...] = ()) -> DataFrame:
    """``session_no`` 0..n-1 with an item (plus ``carry`` catalog columns)
    and a shopper each."""
    sessions = spark.range(n).withColumnRenamed("id", "session_no")
    with_items = assign_items(sessions, catalog, seed, alpha, carry)
    return assign_users(with_items, shoppers, seed)


def assemble_events(sessions: DataFrame, seed: int, t0: dt.datetime = DEFAULT_T0,
                    start_index: int = 0, catalog: DataFrame | None = None) -> DataFrame:
    """The canonical event table: one row per step, numbered consecutively.

    ``sessions`` holds ``session_no``, ``item_id``, ``user_id`` and, unless a
    ``catalog`` is given to join, ``category`` and ``price_usd``.
    """
    if catalog is not None:
        sessions = sessions.join(catalog.select("item_id", "category", "price_usd"), "item_id")
    steps = expand_funnel(number_events(sessions, seed, start_index), seed, t0)
    return steps.select(
        (F.col("_first") + F.col("step_no")).alias("event_id"),
        hex_id16(seed, "session_no").alias("session_id"),
        "user_id", "item_id", "category", "price_usd", "interaction_type", "timestamp")
