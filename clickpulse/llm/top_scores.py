"""Exact top-k search by integer inner product, sparing most comparisons.

A vector is cut into segments, each known by its mean and its deviation.  These
bound the distance between two vectors from below, and so their inner product
from above.  Bounds go from few segments to many; vectors that can't reach a
query's k-th best score so far drop out, and only the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.vectors import best_distinct, matrix, rank_hits, usable_vectors
from clickpulse.llm.working import working_table

#: Rows of a block of vectors and of queries, and blocks of vectors that one task compares in turn.
VECTORS, QUERIES, TURNS = 4096, 1024, 4


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the product
    of two rows' statistics is no less than the rows' inner product."""
    size = -(-rows.shape[1] // segments)
    padded = np.zeros((len(rows), segments * size))
    padded[:, :rows.shape[1]] = rows
    cut = padded.reshape(len(rows), segments, size)
    mean = cut.mean(2)
    deviation = np.sqrt(((cut - mean[:, :, None]) ** 2).sum(2))
    return np.concatenate([mean * np.sqrt(size), deviation], 1).astype(np.float32)


def resolutions(dimension: int) -> list[int]:
    """Numbers of segments from coarse to fine, down to two components each."""
    levels = [s for s in (1, 8, 32, 128, 512, 2048) if s < dimension / 2]
    return [*levels, max(1, dimension // 2)]


class BestScores:
    """The best ``k`` scores so far of a block of queries, one per vec_id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.levels = [(s, segment_statistics(rows, s)) for s in resolutions(rows.shape[1])]
        self.length = np.linalg.norm(rows.astype(np.float64), axis=1)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.best[i][0], ids), np.append(self.best[i][1], scores)
        top = best_distinct(ids, scores, self.k)
        self.best[i] = ids[top], scores[top]
        if len(top) == self.k:
            self.least[i] = scores[top[-1]]

    def compare(self, ids: np.ndarray, rows: np.ndarray) -> None:
        slack = 1e-5 * np.linalg.norm(rows.astype(np.float64), axis=1).max(initial=0) * self.length + 1e-3
        begin = min(len(ids), 8 * self.k)  # a few exact scores, so that there is something to beat
        for i, own in enumerate(self.ids):
            if not np.isfinite(self.least[i]):
                mine = np.flatnonzero(ids[:begin] != own)
                self.keep(i, ids[mine], rows[mine] @ self.rows[i])
        may = np.ones((len(self.ids), len(ids)), bool)
        fresh = np.isfinite(self.least)[:, None]
        for segments, statistics in self.levels:
            may &= (statistics @ segment_statistics(rows, segments).T >= (self.least - slack)[:, None]) | ~fresh
        for i, own in enumerate(self.ids):
            left = np.flatnonzero(may[i])
            left = left[ids[left] != own]
            if len(left):
                self.keep(i, ids[left], rows[left] @ self.rows[i])


def compare_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Each row holds a block of queries and one of vectors; blocks of the same queries follow each other."""

    def results(found: BestScores) -> pa.RecordBatch:
        columns = [np.repeat(found.ids, [len(ids) for ids, _ in found.best]), *(np.concatenate(c) for c in zip(*found.best))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    of, found = None, None
    for batch in batches:
        for r in range(batch.num_rows):
            q, v = (batch[name][r].values for name in ("queries", "vectors"))
            key = (batch["q_block"][r].as_py(), batch["turn"][r].as_py())
            if key != of:
                if found:
                    yield results(found)
                of, found = key, BestScores(q.field("vec_id").to_numpy(), matrix(q.field("parts"), np.int64), k)
            found.compare(v.field("vec_id").to_numpy(), matrix(v.field("parts"), np.int64))
    if found:
        yield results(found)


def top_scores(table: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """Return query_id, rank, vec_id and score: each query's ``k`` largest integer inner products over all other rows.

    Components x count as floor(scale * x).  ``is_query`` is a condition on
    vec_id; equal scores rank by vec_id.  Vectors that ``usable_vectors``
    leaves out take no part.  A vec_id with several rows counts once, with its
    highest score.
    """
    parts = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = working_table(usable_vectors(table).select("vec_id", parts.alias("parts")), "integer-vectors")
    n, m = rows.agg(F.count("*"), F.count_if(is_query)).first()
    v_blocks, q_blocks = max(1, -(-n // VECTORS)), max(1, -(-m // QUERIES))
    turns = -(-v_blocks // TURNS)

    def blocks(rows: DataFrame, count: int, name: str, seed: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")
        return rows.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct("vec_id", "parts")).alias("queries" if name == "q" else "vectors"))

    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = blocks(rows.filter(is_query), q_blocks, "q", 1).withColumn("turn", each(turns))
    vectors = blocks(rows, v_blocks, "v", 2).withColumn("turn", F.col("v_block") % turns).withColumn("q_block", each(q_blocks))
    pairs = queries.join(vectors, ["q_block", "turn"]).sortWithinPartitions("q_block", "turn", "v_block")
    hits = pairs.select("q_block", "turn", "queries", "vectors").mapInArrow(lambda b: compare_blocks(b, k), "query_id long, vec_id long, score long")
    return rank_hits(hits, k)
