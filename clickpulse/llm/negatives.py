"""Mine hard negatives: for each anchor and positive, the best rows of another label that score a little lower.

Scores travel as rows of (anchor, score, id), dealt out by anchor and sorted
with the highest score first.  One pass over them then suffices: a positive
opens a window of scores, and the negatives that follow fall into it until it
is full.  Only a few rows of an anchor are held at any time.  Before scores
travel, each task keeps those alone that can still matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.vectors import best_distinct, blocks_of, matrix
from clickpulse.llm.working import working_table

#: Anchors and rows that meet in one task.
ANCHORS, ROWS = 4096, 32768
#: Rows compared with a task's anchors at once.
STEP = 2048

SCORED = "anchor_id long, score long, vec_id long, positive boolean"


class Mining(NamedTuple):
    """How many positives and negatives to find, and the least and most that a negative may score, in percent of the positive."""
    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95


def labelled_vectors(table: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and parts (floor(scale * x) for each component x) of the distinct usable rows of ``table``."""
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = table.filter(usable).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"))
    lengths = rows.groupBy(F.size("parts").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("parts") == (lengths["length"] if lengths else 0)).distinct()


def products(rows: pa.Table, anchors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores (a row for each anchor) of a few ``rows`` at a time."""
    for start in range(0, len(rows), STEP):
        some = rows.slice(start, STEP).combine_chunks()
        parts = matrix(some["parts"].combine_chunks(), np.int64)
        bound = float(np.abs(parts).max()) * float(np.abs(anchors).max(initial=0)) * parts.shape[1]
        # Floating-point products are faster, and exact below 2 ** 53.
        kind = np.float64 if bound < 2 ** 53 else np.int64
        yield some["vec_id"].to_numpy(), some["label"].to_numpy(), (anchors.astype(kind) @ parts.astype(kind).T).astype(np.int64)


def scored(anchors: pa.Table, found: list[tuple[np.ndarray, np.ndarray]], positive: bool) -> pa.Table:
    """The rows found for each anchor, as a table of ``SCORED``."""
    ids = np.repeat(anchors["vec_id"].to_numpy(), [len(i) for i, _ in found])
    join = lambda n: np.concatenate([np.empty(0, np.int64), *(f[n] for f in found)])
    return pa.table({"anchor_id": ids, "score": join(1), "vec_id": join(0), "positive": np.full(len(ids), positive)})


def best_positives(anchors: pa.Table, rows: pa.Table, how: Mining) -> pa.Table:
    """The best rows of each anchor's label."""
    own, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in own]
    for ids, kinds, scores in products(rows, matrix(anchors["parts"].combine_chunks(), np.int64)):
        for i in range(len(own)):
            alike = np.flatnonzero((kinds == labels[i]) & (ids != own[i]))
            ids_now, scores_now = np.append(found[i][0], ids[alike]), np.append(found[i][1], scores[i][alike])
            top = best_distinct(ids_now, scores_now, how.positives)
            found[i] = ids_now[top], scores_now[top]
    return scored(anchors, found, True)


def best_negatives(anchors: pa.Table, rows: pa.Table, how: Mining) -> pa.Table:
    """The best rows of other labels in the window of each of an anchor's ``reached`` scores."""
    labels, reached = anchors["label"].to_numpy(), anchors["reached"].to_pylist()
    none = (np.empty(0, np.int64), np.empty(0, np.int64))
    found = [{score: none for score in scores} for scores in reached]
    for ids, kinds, scores in products(rows, matrix(anchors["parts"].combine_chunks(), np.int64)):
        for i, windows in enumerate(found):
            mine = 100 * scores[i]
            other = np.flatnonzero((kinds != labels[i]) & (mine >= how.least * min(windows)) & (mine <= how.most * max(windows)))
            for score, (held, held_scores) in windows.items():
                fits = other[(mine[other] >= how.least * score) & (mine[other] <= how.most * score)]
                ids_now, scores_now = np.append(held, ids[fits]), np.append(held_scores, scores[i][fits])
                top = best_distinct(ids_now, scores_now, how.negatives)
                windows[score] = ids_now[top], scores_now[top]
    return scored(anchors, [tuple(np.concatenate(c) for c in zip(*windows.values())) for windows in found], False)


def meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], find, how: Mining) -> DataFrame:
    """Apply ``find`` to each block of anchors with each block of rows."""
    a_blocks, r_blocks = sizes
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # New aliases tell the anchors' columns from those of the rows they come from.
    left = anchors.select(*(F.col(c).alias(c) for c in anchors.columns)).withColumn("a", block(a_blocks)).withColumn("r", each(r_blocks))
    right = rows.withColumn("r", block(r_blocks)).withColumn("a", each(a_blocks))

    def together(a: pa.Table, r: pa.Table) -> pa.Table:
        return find(a, r, how) if len(a) and len(r) else scored(a.slice(0, 0), [], True)

    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(together, SCORED)


class ScoreWindow:
    """The scores that negatives of one positive may have, and how many were found."""

    def __init__(self, positive_id: int, score: int):
        self.positive_id, self.score, self.found = positive_id, score, 0


def open_windows(batches: Iterator[pa.RecordBatch], how: Mining) -> Iterator[pa.RecordBatch]:
    """Emit negatives from rows of ``SCORED`` sorted by anchor, falling score, positives first, and id."""
    anchor, windows, last, names = None, [], None, ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for batch in batches:
        out = []
        for row in zip(*(batch[name].to_pylist() for name in ("anchor_id", "score", "vec_id", "positive"))):
            if row == last:  # several tasks, or windows, kept the same row
                continue
            last = row
            own, score, vec_id, positive = row
            if own != anchor:
                anchor, windows, used = own, [], set()
            if positive:
                if len(windows) < how.positives and vec_id not in used:
                    used.add(vec_id)
                    windows.append(ScoreWindow(vec_id, score))
                continue
            for w in windows:
                if w.found < how.negatives and how.least * w.score <= 100 * score <= how.most * w.score and (w.positive_id, vec_id) not in used:
                    used.add((w.positive_id, vec_id))
                    w.found += 1
                    out.append((own, w.positive_id, w.found, vec_id, w.score, score))
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns)], names=names)


def hard_negatives(table: DataFrame, is_anchor: Column, how: Mining = Mining(), scale: int = 256) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``table`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id.  A row's score is its inner product with the anchor, of components
    floor(scale * x); higher scores come first, equal ones by vec_id.  Positives
    are the first other rows of the anchor's label; negatives rank from 1.
    Rows with a null id or label, or with a vector that is null, empty, of
    unusual length or not finite throughout take no part.  Repeated rows count
    once, and so does an id with several vectors, at its highest fitting score.
    Other columns are ignored.
    """
    rows = working_table(labelled_vectors(table, scale), "labelled-vectors")
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"))
    sizes = tuple(counts.select(blocks_of(F.col("anchors"), ANCHORS), blocks_of(F.col("rows"), ROWS)).first())
    anchors = rows.filter(is_anchor)
    near = meet(anchors, rows, sizes, best_positives, how)
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    above = working_table(near.withColumn("first", first).filter(F.col("first") <= how.positives).drop("first"), "positives")
    reached = above.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("reached"))
    below = meet(anchors.join(reached, "vec_id"), rows, sizes, best_negatives, how)
    travelling = above.unionByName(below).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "vec_id")
    return travelling.mapInArrow(lambda batches: open_windows(batches, how),
                                 "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
