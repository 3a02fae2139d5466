"""Ordered prefixes without a single-partition sort.

A global running sum or running max over a large table would normally need a
window with no partitioning, which moves every row into one task.  Here the
rows are split into blocks: each block is summarised in parallel, only the
small table of per-block summaries is ordered globally, and each block then
finishes its own prefix in a window partitioned by block.  Memory per task is
bounded by the block size, not by the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)


def exclusive_prefix_sum(df: DataFrame, block: str, order: list[str | Column], out: str,
                         weight: str | None = None, blocks_per_group: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 when None) over all rows that come
    strictly before this one in (block, order) order.

    ``block`` must be a long column whose order is consistent with ``order``
    (for example ``key div B``).  Rows that tie on (block, order) are
    numbered in an arbitrary order among themselves, which matters only for
    identical rows.  With ``blocks_per_group`` the table of per-block totals
    is itself prefixed block-wise (``block div blocks_per_group``), for
    inputs with very many blocks.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rows = df.withColumn("_w", w)
    per_block = rows.groupBy(block).agg(F.sum("_w").alias("_block_total"))
    if blocks_per_group:
        grouped = per_block.withColumn("_group", F.floor(F.col(block) / blocks_per_group))
        block_offsets = (exclusive_prefix_sum(grouped, "_group", [block], "_offset_of_block",
                                              weight="_block_total")
                         .select(block, F.col("_offset_of_block").alias("_block_offset")))
    else:
        block_offsets = per_block.select(
            block,
            F.coalesce(F.sum("_block_total").over(Window.orderBy(block).rowsBetween(*_BEFORE)),
                       F.lit(0).cast("long")).alias("_block_offset"),
        )
    within = Window.partitionBy(block).orderBy(*order).rowsBetween(*_BEFORE)
    return (rows.withColumn("_within", F.coalesce(F.sum("_w").over(within), F.lit(0).cast("long")))
            .join(block_offsets, block)
            .withColumn(out, F.col("_block_offset") + F.col("_within"))
            .drop("_w", "_within", "_block_offset"))


def exclusive_prefix_max(df: DataFrame, block: str, order_key: str, value: str, out: str,
                         group_width: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows whose ``order_key`` (a
    long) is strictly smaller than this row's; null when there is none.

    ``block`` must be a long column monotone in ``order_key`` (for example the
    key rounded down to a bucket width).  With ``group_width`` the table of
    per-block maxima is itself prefixed block-wise (``block div
    group_width``), for inputs spanning very many blocks.
    """
    per_block = df.groupBy(block).agg(F.max(value).alias("_block_max"))
    if group_width:
        grouped = per_block.withColumn("_group", F.floor(F.col(block) / group_width))
        block_prefix = (exclusive_prefix_max(grouped, "_group", block, "_block_max", "_max_before_block")
                        .select(block, F.col("_max_before_block").alias("_before_block")))
    else:
        block_prefix = per_block.select(
            block, F.max("_block_max").over(Window.orderBy(block).rowsBetween(*_BEFORE)).alias("_before_block"))
    within = Window.partitionBy(block).orderBy(order_key).rangeBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_in_block", F.max(value).over(within))
            .join(block_prefix, block)
            .withColumn(out, F.greatest("_before_block", "_in_block"))
            .drop("_before_block", "_in_block"))


def with_partition_offsets(df: DataFrame) -> DataFrame:
    """Add ``partition`` (the Spark partition id) and ``offset`` (0, 1, 2, ...
    within that partition), without a shuffle."""
    mono = F.monotonically_increasing_id()
    return df.select("*", F.spark_partition_id().alias("partition"),
                     mono.bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"))
