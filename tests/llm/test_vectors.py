"""Vector searches against brute force, with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm.nearest import nearest_vectors
from clickpulse.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<float>, rank int"


def table(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(900, 24)).astype("f4")
    rows[100:140] = rows[100]  # equal vectors tie
    good = [(i, r.tolist(), 0) for i, r in enumerate(rows)]
    odd = [(2000, None, 0), (2020, [float("nan")] * 24, 0), (2040, [None] * 24, 0), (2060, [1.0], 0), (None, [1.0] * 24, 0), (2080, [float("inf")] * 24, 0)]
    return rows.astype("f8"), spark.createDataFrame(good + odd, SCHEMA)


def best(scores, own, k=20):
    order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own]
    return order[:k]


def test_top_scores_are_exact(spark):
    rows, df = table(spark)
    whole, got = np.floor(64 * rows).astype(np.int64), {}
    for r in top_scores(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == set(range(0, 900, 20))
    for q, hits in got.items():
        scores = whole @ whole[q]
        assert hits == [(i, scores[i]) for i in best(scores, q)]


def test_nearest_vectors_are_mostly_found(spark):
    rows, df = table(spark)
    found = 0
    got = nearest_vectors(df, F.col("vec_id") % 20 == 0).collect()
    assert len(got) == 45 * 20
    for q in range(0, 900, 20):
        truth = set(best((rows * rows[q]).sum(1), q))
        found += len(truth & {r.vec_id for r in got if r.query_id == q})
    assert found >= 0.9 * 45 * 20


def test_repeated_rows_count_once(spark):
    _, df = table(spark)
    for search in (top_scores, nearest_vectors):
        once, twice = ({(r.query_id, r.rank): (r.vec_id, r.score) for r in search(rows, F.col("vec_id") % 20 == 0).collect()} for rows in (df, df.union(df)))
        assert len(once) == 45 * 20 and once == twice


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0), (20, [0.0, 0.0], 0)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(few, F.col("vec_id") % 20 == 0).collect()] == [(0, 1)]
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, F.col("vec_id") % 20 == 0).count() == 0 == top_scores(none, F.col("vec_id") % 20 == 0).count()
