"""What the two vector searches share: usable vectors, blocks, and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and vector (components of the same type) of the rows of ``table`` (vec_id, embedding) that can be compared.

    Null ids, null or empty vectors, and vectors with null or non-finite
    components are left out.  So are vectors whose length isn't the most common one.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (table.select("vec_id", F.col("embedding").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("vector") == (lengths["length"] if lengths else 0))


def matrix(lists: pa.ListArray, kind: type = np.float64) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(lists), -1)


def blocks_of(count: int | Column, size: int) -> Column:
    """How many blocks of about ``size`` rows ``count`` rows make, 1 at least."""
    return F.greatest(F.ceil((F.lit(count) if isinstance(count, int) else count) / size), F.lit(1)).cast("int")


def best_distinct(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best distinct ids have their highest scores, best first; smaller ids first among equals."""
    order = np.lexsort((ids, -scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best distinct hits; equal scores rank by vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
