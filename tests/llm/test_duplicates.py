"""Near duplicates and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from clickpulse.llm import repeats
from clickpulse.llm.near_duplicates import describe, near_duplicates
from clickpulse.llm.repeats import remove_repeats
from clickpulse.llm.suffixes import repeated_windows


def texts() -> list[str | None]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=80)
    passage = " ".join(rng.choices(words, k=70))
    copies = []
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(80), rng.randint(0, 4)):
            copy[at] = rng.choice(words)
        copies.append(" ".join(copy))
    mixed = [" ".join(rng.choices(words, k=rng.randint(1, 60))) + " é " + passage for _ in range(20)]
    return [None, "", " \n", "one", "ONE", "a b c d", "a b c d", "x" * 900, "É a b c d e f", *copies, *mixed, passage.upper(), copies[0]]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_components(spark):
    rows = texts()
    sets, root = [shingles(t) for t in rows], list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 75 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([*enumerate(rows), (None, "one")], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {None: (1, None), **{i: (len(s), root[i]) for i, s in enumerate(sets)}}


@pytest.mark.parametrize("shard", [2000, 3])  # with 3, most anchors have too many spans for a shard
def test_removed_bytes(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD", shard)
    rows = texts()
    data = [(t or "").encode() for t in rows]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    for i, t in enumerate(data):
        gone = bytearray(len(t))
        for at in range(len(t) - 199):
            if seen[t[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(t), sum(gone), spans, kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_windows_in_small_alphabets():
    rng = random.Random(1)
    for _ in range(200):
        parts = [bytes(rng.choices(b"ab", k=rng.randint(0, 20))) for _ in range(rng.randint(1, 6))]
        seen = Counter(p[i:i + 5] for p in parts for i in range(len(p) - 4))
        assert [w.tolist() for w in repeated_windows(parts, 5)] == [[seen[p[i:i + 5]] > 1 for i in range(len(p) - 4)] for p in parts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).count() == 0 == remove_repeats(none).count()


def test_frequent_shingles_do_not_depend_on_partitions(spark):
    line = " ".join(f"license{i}" for i in range(20))
    docs = [(i, f"{line} " * (i % 100 == 0) + " ".join(f"d{i}w{k}" for k in range(12))) for i in range(20_000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = [{r.node for r in describe(table.repartition(n), 5).filter("doc_id IS NULL").select("node").distinct().collect()} for n in (4, 211)]
    assert len(found[0]) == 16 and found[0] == found[1]
