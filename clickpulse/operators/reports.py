"""Dashboard reports: top-k with an "Other" bucket, peaks, histograms and the
trailing time filter.

Top-k never ranks the whole table: ``orderBy(...).limit(k)`` becomes a
``TakeOrderedAndProject`` that keeps k rows per task.  The rest is found with
an anti join against those k keys (a side of exactly k rows, safe to
broadcast) and folded into one aggregate row.

A report reads its per-key input several times (top rows, the rest, the
keys to exclude).  That input is an aggregate over the event table, so it is
first checkpointed to the shared folder: the events are scanned and shuffled
once, and every later pass reads the small per-key result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import epoch_floor

OTHER = "Other"


def top_k(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The k rows with the largest ``value``, ties by ``key`` ascending, with
    ``rank`` 1..k.  Only k rows ever reach the ranking window."""
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    ranked = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(ranked).cast("int"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage,
    so several passes over it do not recompute the plan behind it."""
    from clickpulse.session import shared_root

    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def top_k_with_other(df: DataFrame, key: str, value: str, k: int,
                     rest: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Top k by ``value`` (ties by ``key``) plus one ``Other`` row, rank k+1,
    that folds every remaining row with the aggregate given per column in
    ``rest`` (default: sum of ``value``).  No Other row when nothing remains.
    """
    rest = rest or {value: F.sum}
    df = materialize(df.select(key, *dict.fromkeys([value, *rest])))
    top = top_k(df, key, value, k)
    others = df.join(F.broadcast(top.select(key)), key, "left_anti")
    other_row = (others.agg(F.count(F.lit(1)).alias("_n"), *[fn(c).alias(c) for c, fn in rest.items()])
                 .where(F.col("_n") > 0)
                 .select(F.lit(k + 1).alias("rank"), F.lit(OTHER).alias(key), *rest.keys()))
    cols = ["rank", key, *rest.keys()]
    return top.select(*cols).unionByName(other_row.select(*cols))


def with_share(df: DataFrame, value: str, out: str = "share") -> DataFrame:
    """Add each row's ``value`` over the column total, for a result of a few
    rows (a top-k report); the total is a window over that small result."""
    total = F.sum(value).over(Window.partitionBy(F.lit(1)))
    return df.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def revenue_donut(category_revenue: DataFrame, k: int = 5) -> DataFrame:
    """Top categories by revenue plus Other, with shares of the kept total.

    Input columns: ``category``, ``total_revenue``; null revenues are left out.
    """
    kept = category_revenue.where(F.col("total_revenue").isNotNull()).select("category", "total_revenue")
    return with_share(top_k_with_other(kept, "category", "total_revenue", k), "total_revenue") \
        .select("rank", "category", "total_revenue", "share")


def peak_bars(item_peaks: DataFrame, k: int = 10, with_totals: bool = False) -> DataFrame:
    """Items with the highest per-second peak plus an Other bar holding the
    largest peak among the rest (and, optionally, their summed totals)."""
    kept = item_peaks.where(F.col("max_per_sec").isNotNull())
    rest: dict[str, Callable[[str], Column]] = {"max_per_sec": F.max}
    if with_totals:
        rest["total_interactions"] = F.sum
    return top_k_with_other(kept, "item_id", "max_per_sec", k, rest)


def top_users(totals: DataFrame, k: int = 100) -> DataFrame:
    """The k most active users, ties by user id in code-point order."""
    return top_k(totals, "user_id", "total_interactions", k).select("rank", "user_id", "total_interactions")


def largest(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Exactly one row holding the largest ``column`` (null when none)."""
    return df.agg(F.max(column).alias(out or column))


def peak_event_rate(rate: DataFrame) -> DataFrame:
    """The busiest second: its earliest start, its count and how many seconds
    reach it; one row of nulls and 0 when there is no second at all.

    The peak is one partial aggregate; the per-second table is then joined to
    that single broadcast row and aggregated again, which yields exactly one
    row even when there is no second.
    """
    rate = materialize(rate)
    peak = rate.agg(F.max("rps").alias("peak_rps"))
    return (rate.join(F.broadcast(peak), F.col("rps") == F.col("peak_rps"))
            .agg(F.min("window_start").alias("window_start"), F.max("peak_rps").alias("peak_rps"),
                 F.count(F.lit(1)).cast("long").alias("seconds_at_peak")))


def rps_histogram(rate: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per minute: events, the busiest second and how many seconds had events."""
    return (rate.groupBy(epoch_floor("window_start", bucket_seconds).alias("minute_start"))
            .agg(F.sum("rps").alias("events"), F.max("rps").alias("peak_rps"),
                 F.count(F.lit(1)).alias("busy_seconds")))


def rebucket(series: DataFrame, value: str, bucket_seconds: int = 3600, out: str = "bucket_start") -> DataFrame:
    """Re-bucket a windowed series to a coarser epoch-aligned interval and sum
    its values; a bucket wider than a window sums per-window values."""
    return (series.groupBy(epoch_floor("window_start", bucket_seconds).alias(out))
            .agg(F.sum(value).cast("long").alias(value)))


def trailing_range(series: DataFrame, end=None, lookback_seconds: int = 24 * 3600) -> DataFrame:
    """Rows with ``end - lookback <= window_start <= end``.

    ``end`` is a timestamp literal or None for the latest ``window_start``
    present (one aggregate, joined back as a single broadcast row).
    """
    lookback = F.lit(lookback_seconds * 1_000_000)
    if end is not None:
        end_col = F.lit(end).cast("timestamp")
        start_col = F.timestamp_micros(F.unix_micros(end_col) - lookback)
        return series.where((F.col("window_start") >= start_col) & (F.col("window_start") <= end_col))
    bound = series.agg(F.max("window_start").alias("_end"))
    start_col = F.timestamp_micros(F.unix_micros("_end") - lookback)
    in_range = (F.col("window_start") >= start_col) & (F.col("window_start") <= F.col("_end"))
    return series.join(F.broadcast(bound), in_range).drop("_end")
