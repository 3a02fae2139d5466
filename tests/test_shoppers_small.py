"""Visits and related items on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from clickpulse.operators import shoppers

NOON = dt.datetime(2025, 1, 1, 12)


def test_visits_end_after_more_than_the_gap(spark):
    half_hour, tick = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [NOON, NOON + half_hour, NOON + 2 * half_hour, NOON + 3 * half_hour + tick, NOON + 3 * half_hour + tick]
    rows = [("u", "s1", "a", "view", times[0]), ("u", "s2", "a", "purchase", times[1]), ("u", "s2", None, "purchase", times[2]),
            ("u", "s3", "b", "view", times[3]), ("u", "s3", "b", "view", times[4]), (None, "s", "a", "view", NOON), ("v", "s", "a", "view", None)]
    got = shoppers.visits(spark.createDataFrame(rows, "user_id string, session_id string, item_id string, interaction_type string, timestamp timestamp"))
    assert sorted(tuple(r) for r in got.collect()) == [("u", times[0], times[2], 3, 1, 2, 1), ("u", times[3], times[4], 2, 1, 1, 0)]


def test_shoppers_with_many_items_are_counted_whole(spark):
    rng = random.Random(1)
    items = [f"i{n:04}" for n in range(3 * shoppers.PAIRED // 2)]
    seen = {"buys all": items, "also": items[::2]} | {f"u{n}": rng.sample(items, 4) for n in range(50)}
    views = spark.createDataFrame([(u, i) for u, own in seen.items() for i in own], "user_id string, item_id string")
    expected = {}
    for own in seen.values():
        for pair in combinations(sorted(own), 2):
            expected[pair] = expected.get(pair, 0) + 1
    got = {(r.a, r.b): r.shared for r in shoppers.shared_shoppers(views).collect()}
    assert got == expected


def test_shoppers_with_much_of_the_catalog(spark, monkeypatch):
    monkeypatch.setattr(shoppers, "PAIRED", 12)
    monkeypatch.setattr(shoppers, "WIDEST", 2)
    rng = random.Random(5)
    seen = {f"wide{i}": set(rng.sample(range(60), n)) for i, n in enumerate((55, 40, 30))}
    seen |= {f"u{i}": set(rng.sample(range(64), rng.randint(1, 4))) for i in range(40)}
    views = spark.createDataFrame([(u, f"i{x:02}") for u, items in seen.items() for x in items], "user_id string, item_id string")
    assert {r.user_id for r in shoppers.widest_shoppers(views).collect()} == {"wide0", "wide1"}
    by_item = {x: {u for u, items in seen.items() if x in items} for x in range(64)}
    want = set()
    for a, users in by_item.items():
        alike = sorted((-len(users & by_item[b]) / len(users | by_item[b]), f"i{b:02}", len(users & by_item[b])) for b in by_item if b != a and users & by_item[b])
        want |= {(f"i{a:02}", rank, b, shared, -less) for rank, (less, b, shared) in enumerate(alike[:10], 1)}
    assert {tuple(r) for r in shoppers.related_items(views).collect()} == want


def test_recommendations_count_the_widest_shopper(spark, monkeypatch):
    monkeypatch.setattr(shoppers, "PAIRED", 2)
    monkeypatch.setattr(shoppers, "WIDEST", 1)
    views = spark.createDataFrame([*(("wide", i) for i in "abcd"), ("u", "a"), ("u", "b"), ("v", "a")], "user_id string, item_id string")
    got = shoppers.recommended_items(views, shoppers.related_items(views)).collect()
    assert {tuple(r) for r in got} == {("u", 1, "c", "b", 1 / 2), ("u", 2, "d", "b", 1 / 2), ("v", 1, "b", "a", 2 / 3), ("v", 2, "c", "a", 1 / 3), ("v", 3, "d", "a", 1 / 3)}


def test_recommendations_are_compared_by_place(spark, monkeypatch, capsys):
    monkeypatch.setattr(shoppers, "COMPARED", 9)
    rng = random.Random(3)
    seen = {"wide": set(rng.sample(range(40), 25))} | {f"u{i}": set(rng.sample(range(40), rng.randint(1, 8))) for i in range(60)}
    views = spark.createDataFrame([(u, f"i{x:02}") for u, own in seen.items() for x in own], "user_id string, item_id string")
    items = shoppers.numbered_items(views)
    numbered = views.join(items, "item_id").select("user_id", items.number.alias("item_id"))
    related = shoppers.related_items(views)
    pairs = [(-r.similarity, r.related_item_id, r.item_id) for r in related.collect()]
    want = set()
    for user, own in seen.items():
        own, best = {f"i{x:02}" for x in own}, {}
        for less, new, because in sorted(p for p in pairs if p[2] in own and p[1] not in own):
            best.setdefault(new, (user, len(best) + 1, new, because, -less))
        want |= set([*best.values()][:10])
    got = shoppers.recommended_items(views, related)
    assert {tuple(r) for r in got.collect()} == want
    assert {tuple(r) for r in shoppers.recommended_items(numbered, shoppers.related_items(numbered), items=items).collect()} == want
    got.explain()
    assert "SortAggregate" not in capsys.readouterr().out  # it would sort every suggestion to every shopper
