"""Spelling variants against brute force over made-up words."""

from __future__ import annotations

import random
from collections import Counter

from clickpulse.llm.spelling import long_words, spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    n = {w: c for w, c in Counter(words).items() if c >= 2 and len(w) >= 7}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equal_to_brute_force(spark):
    rng = random.Random(2)
    words = []
    for stem in ("aaaaaaaa", "abababab", "sentence", "sentences", "größeren", "überhaupt"):
        words += [stem] * 3000
        for _ in range(60):
            i, letter = rng.randrange(len(stem)), rng.choice("abés")
            variant = rng.choice([stem[:i] + stem[i + 1:], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1:]])
            words += [variant] * rng.choice([1, 2, 30, 400])
            words += [variant[1:] + letter] * 2 + [variant + letter] * 2
    df = spark.createDataFrame([(w, 1) for w in [*words, "short", None]], "word string, n int").repartition(5)
    got = spelling_forms(df).collect()
    want = expected(words)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(form and root != form for _, form, root, *_ in want)


def test_words_of_documents(spark):
    docs = [(1, "Größere GROSSEN; x" + "y" * 2_000_000 + " größere1Sentences\U0001f600sentenceſ"), (2, None), (3, ""), (4, "none here")]
    got = [(r.doc_id, r.word) for r in long_words(spark.createDataFrame(docs, "doc_id long, text string")).collect()]
    assert got == [(1, "größere"), (1, "grossen"), (1, "x" + "y" * 2_000_000), (1, "größere"), (1, "sentences"), (1, "sentence")]


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).count() == 0
