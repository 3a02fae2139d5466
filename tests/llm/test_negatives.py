"""Hard negatives against brute force, with ties, repeated rows and unusable ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def brute_force(ids, labels, rows, anchors):
    whole, out = np.floor(256 * rows).astype(np.int64), set()
    for a in anchors:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], r + 1, ids[n], scores[p], scores[n]) for r, n in enumerate(fits[:3])}
    return out


def test_equal_to_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(700, 12)) + 0.4).astype("f4")
    rows[100:130] = rows[100]  # equal vectors tie
    rows[300] = 0  # as an anchor, scores 0 with all
    labels = rng.integers(0, 4, 700)
    good = [(i, int(labels[i]), r.tolist(), "x") for i, r in enumerate(rows)]
    odd = [(2000, None, [1.0] * 12, "x"), (2050, 1, None, "x"), (2100, 1, [None] * 12, "x"), (2150, 1, [float("nan")] * 12, "x"), (None, 1, [1.0] * 12, "x"), (2200, 1, [], "x")]
    expected = brute_force(np.arange(700), labels, rows.astype("f8"), range(0, 700, 50))
    assert any(e[0] == 300 for e in expected)
    for table in (good + odd, good + good + odd):
        got = hard_negatives(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 50 == 0).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_few_or_no_rows(spark):
    for rows in ([], [(0, 1, [1.0], "x")], [(0, 1, [1.0], "x"), (1, 2, [0.9], "x")]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).count() == 0
