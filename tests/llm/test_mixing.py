"""Source mixing: targets against a plain computation, and the laws of rounding."""

from __future__ import annotations

import re
from collections import defaultdict

from clickpulse.llm.mixing import mix_sources


def plain_targets(sizes: dict, weights: list[float]) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, target, total = {s: weights[i % len(weights)] for i, s in enumerate(names)}, {}, sum(sizes.values())
    while free := [s for s in names if s not in target]:
        rate = (total - sum(target.values())) / sum(weight[s] for s in free)
        above = [s for s in free if weight[s] * rate > 3 * sizes[s]]
        if not above:
            return target | {s: weight[s] * rate for s in free}
        target |= {s: 3 * sizes[s] for s in above}
    return target


def test_targets_and_copies(spark):
    # Made-up documents: one source holds most, one has no words, one is null.
    rows = [(i, "a" if i % 3 else ["b", "é", "Z", None, "z"][i // 3 % 5], " ".join(["w"] * (1 + i * 7 % 40))) for i in range(1500)]
    rows += [(None, "a", None), (2000, "none", ""), (2001, "none", " \t\n"), (7, "a", "repeated row"), (7, "a", "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_sources(docs, [5, 2, 1]).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes, [5, 2, 1])
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 2 for s in sizes)
    again = mix_sources(docs.repartition(5), [5, 2, 1]).filter("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.size, r.taken) for r in again} == {(r.doc_id, r.size, r.taken) for r in got if r.doc_id is not None}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string"), [5, 2, 1]).count() == 0
