"""Shards: balance, gapless slots, texts that stay together and limited movement."""

from __future__ import annotations

import zlib
from collections import defaultdict

from clickpulse.llm.shards import deal_documents

SCHEMA = "doc_id long, text string, shard string"


def made_up(count: int) -> list:
    """A third of all rows is one text; the others differ, and every fifth has a copy."""
    texts = ["the same words again" if i % 3 == 0 else f"é{i // 5 * 5 if i % 5 == 1 else i} " * (i % 40) for i in range(count)]
    return [(i, text, "x") for i, text in enumerate(texts)] + [(count, None, "x"), (count + 1, "", "x"), (None, "no id", "x")]


def test_balance_slots_and_sizes(spark):
    rows = made_up(20_000)
    got = deal_documents(spark.createDataFrame(rows, SCHEMA), 16).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    held, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    mean = sum(held.values()) / 16
    assert set(held) == set(range(16)) and max(held.values()) <= 1.011 * mean and min(held.values()) > 0.84 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [crc for crc, shards in homes.items() if len(shards) > 1] == [zlib.crc32(b"the same words again")]


def test_one_more_shard_moves_few(spark):
    rows = spark.createDataFrame([(i, f"text {i}", "") for i in range(20_000)], SCHEMA)
    before, after = ({r.doc_id: r.shard for r in deal_documents(rows, n, slack=0.05).collect()} for n in (16, 17))
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert 1 / 17 - 0.01 < moved < 0.12


def test_repeated_long_and_no_rows(spark):
    assert deal_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a" * 5_000_000, "")] + [(2, "b", "")] * 4
    got = deal_documents(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == [(1, 5_000_001)] + [(2, 2)] * 4
    assert sorted(r.slot for r in got if r.doc_id == 2) == [0, 1, 2, 3]
