"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

Random sign flips and fast Hadamard transforms rotate a vector, and the signed
axis it then lies closest to is its bucket.  Several rotations make several
tables.  A query looks into the buckets of its closest axes in each table, and
every vector found there is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.vectors import best_distinct, blocks_of, matrix, rank_hits, usable_vectors
from clickpulse.llm.working import working_table

#: Vectors and queries of a bucket that are compared at once; larger buckets are dealt out in blocks.
VECTORS, QUERIES = 8192, 2048


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two, keeping lengths."""
    n, d = rows.shape
    width = 1
    while width < d:
        pairs = rows.reshape(n, -1, 2, width)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(n, d)
        width *= 2
    return rows / np.sqrt(d)


def axis_order(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` closest signed axes of each row after the rotation of ``table``, closest first."""
    d = 1 << max(1, (rows.shape[1] - 1).bit_length())
    turned = np.zeros((len(rows), d))
    turned[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, d))
    for sign in signs:
        turned = hadamard(turned * sign)
    both = np.concatenate([turned, -turned], 1)
    if probes == 1:
        return both.argmax(1)[:, None]
    return np.argsort(-both, 1, kind="stable")[:, :probes]


def on_sphere(rows: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Unit vectors for which the closest to a query has the largest inner
    product: one more component fills vectors up to the ``longest``."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    if query:
        return np.concatenate([rows / length, np.zeros_like(length)], 1)
    return np.concatenate([rows / longest, np.sqrt(np.maximum(0, 1 - (length / longest) ** 2))], 1)


def hashed(vectors: DataFrame, longest: float, alike: bool, tables: int, probes: int, query: bool) -> DataFrame:
    """A row per vector, table and probed axis: vec_id, place (table and axis) and vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch["vector"])
                unit = rows if alike else on_sphere(rows, longest, query)
                places = np.concatenate([axis_order(unit, t, probes) + (t << 20) for t in range(tables)], 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(
                    np.arange(0, places.size + 1, places.shape[1], dtype=np.int32), pa.array(places.ravel(), pa.int64()))], names=["vec_id", "vector", "places"])

    found = vectors.select("vec_id", "vector").mapInArrow(place, f"vec_id long, vector {vectors.schema['vector'].dataType.simpleString()}, places array<long>")
    return found.select("vec_id", "vector", F.explode("places").alias("place"))


def best_of_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` largest inner products of each query with ``vectors`` but its own, one per vec_id; smaller ids first among equals."""
    hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and vectors.num_rows:
        q, x = (matrix(t["vector"].combine_chunks()) for t in (queries, vectors))
        q_ids, x_ids = (t["vec_id"].to_numpy() for t in (queries, vectors))
        order = np.argsort(x_ids, kind="stable")
        x, x_ids = x[order], x_ids[order]
        rough = q @ x.T
        slack = 1e-12 * np.linalg.norm(x, axis=1).max()
        starts = np.flatnonzero(np.append(True, x_ids[1:] != x_ids[:-1]))
        last = max(0, len(starts) - k - 1)
        by_id = rough if len(starts) == len(x) else np.maximum.reduceat(rough, starts, axis=1)
        least = np.partition(by_id, last, axis=1)[:, last]
        for i, own in enumerate(q_ids):
            near = np.flatnonzero(rough[i] >= least[i] - slack * np.linalg.norm(q[i]))
            near = near[x_ids[near] != own]
            exact = (x[near] * q[i]).sum(1)  # summed alike for each row, so equal vectors tie exactly
            top = best_distinct(x_ids[near], exact, k)
            hits.append((np.full(len(top), own), x_ids[near][top], exact[top]))
    columns = [np.concatenate(c) for c in zip(*hits)] if hits else [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])


def compare(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Exact scores within each place.  Places with more than a block of
    vectors or queries are split, so that each block meets each."""
    counts = (vectors.groupBy("place").agg(F.count("*").alias("n")).join(queries.groupBy("place").agg(F.count("*").alias("m")), "place")
              .select("place", blocks_of(F.col("n"), VECTORS).alias("v_blocks"), blocks_of(F.col("m"), QUERIES).alias("q_blocks")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        return rows.join(counts, "place").select("place", "vec_id", "vector", block, every).groupBy("place", "v_block", "q_block")

    return (dealt(queries, "q", "v").cogroup(dealt(vectors, "v", "q"))
            .applyInArrow(lambda q, v: best_of_block(q, v, k), "query_id long, vec_id long, score double"))


def nearest_vectors(table: DataFrame, is_query, k: int = 20, tables: int = 16, probes: int = 10) -> DataFrame:
    """Return query_id, rank, vec_id and score: the ``k`` largest inner products found for each query.

    ``is_query`` is a condition on vec_id.  A query's own row is no candidate,
    and equal scores rank by vec_id.  Zero vectors take no part, nor do those
    that ``usable_vectors`` leaves out.  Queries whose buckets hold under ``k``
    vectors are compared with all of them instead.  A vec_id with several rows
    counts once, with its highest score.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    vectors = working_table(usable_vectors(table).withColumn("length", length).filter("length > 0"), "vectors")
    n, shortest, longest = vectors.agg(F.count_distinct("vec_id"), F.min("length"), F.max("length")).first()
    alike = not n or longest - shortest < 1e-3 * longest
    queries = vectors.filter(is_query)
    by_hash = lambda rows, tables, probes, query: hashed(rows, longest, alike, tables, probes, query)
    hits = working_table(rank_hits(compare(by_hash(queries, tables, probes, True), by_hash(vectors, tables, 1, False), k), k), "nearest")
    short = queries.join(hits.filter(F.col("rank") == min(k, max(1, n - 1))).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if n < 2 or short.isEmpty():
        return hits
    every_axis = 1 << 20
    rest = rank_hits(compare(by_hash(short, 1, every_axis, True), by_hash(vectors, 1, 1, False), k), k)
    return hits.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
