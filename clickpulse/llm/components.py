"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.working import working_table


def _towards_least(links: DataFrame, job: str) -> tuple[DataFrame, int]:
    """Write distinct links a > b, and return them with a number that changes with them."""
    held = working_table(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    return held, held.agg(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """Return node and root (the component's least id) for each node of ``links`` (a, b) that isn't a root itself.

    Every node hands its larger neighbours, then its smaller ones, to the
    least of them, until each hangs on its root.  The number of links never
    grows, and takes few rounds to settle even along chains.
    """
    now, mark = _towards_least(links, "links")
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large, _ = _towards_least(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now, new = _towards_least(small.unionByName(least.select("a", F.col("least").alias("b"))), "links")
        if new == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = new
