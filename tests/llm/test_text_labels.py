"""Languages, toxicity and personal data: held-out accuracy, and made-up texts with known answers."""

from __future__ import annotations

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm import personal_data, queries
from clickpulse.llm.language import best_labels, fit_languages, label_languages
from clickpulse.llm.personal_data import KINDS, as_text, find_personal_data, redact
from clickpulse.llm.toxicity import Lexicon, fit_lexicon, score_toxicity


def test_held_out_languages(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = queries.document_languages(spark, sf001).filter("held_out").join(truth, "doc_id")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_spans_and_scripts(spark):
    greek, english = "το νερό και η γη είναι καλά", "the water and the land are good for you"
    labelled = spark.createDataFrame([(greek, "el"), (english, "en"), (None, "en"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    docs = spark.createDataFrame([(1, f"{english} {greek} {greek}", 5), (2, None, 5), (3, "12 !?", 5), (4, "漢字", 5)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in label_languages(docs, model).collect()}
    assert got[1].lang_pred == "el" and re.fullmatch(r"en:\d+,el:\d+", got[1].spans)
    assert (got[2].lang_pred, got[2].score, got[3].lang_pred) == ("und", 0, "und") and got[4].lang_pred in ("el", "en")


def test_best_labels_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(40):
        scores = rng.normal(size=(6, 2)) * 4
        worth = lambda path: sum(scores[i, x] for i, x in enumerate(path)) - 3 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(2), repeat=6), key=worth)
        assert np.isclose(worth(best_labels(scores, np.array([0]), 3.0)), worth(best))


def test_held_out_toxicity(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.toxic == r.predicted for r in rows) > 0.9 * len(rows)


def test_disguised_terms_and_exceptions():
    lexicon = Lexicon({"clown ": 2.0, "idio": 3.0})
    assert [lexicon.measure(t)[0] for t in ("You CL0WN!", "іdі0ts", "a clown fish", "clowns", "")] == [2, 3, 0, 0, 0]


def test_toxicity_of_odd_rows(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    rows = score_toxicity(spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string"), fit_lexicon(none)).collect()
    assert len(rows) == 3 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in rows)


#: Addresses and numbers are made up.
TEXTS = ["é a@b.co_d@e.fg, 10.0.0.1 256.1.1.1; 4111 1111 1111 1111, 4111111111111112. +1 (555) 010-0000. x@y", "", None, "9 " * 3000,
         "1.2.3.4.5.6.7.8 000000001.2.3.4 +1+12345678901234567 +12 34.56.78.90-", "a.b@c-d.e.f@g.h %@x.y a@b", "4111-1111-1111-1111x" * 300]
FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_check(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_equals_a_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, base string")
    got = {r.doc_id: r.base for r in find_personal_data(docs).select("doc_id", as_text(F.col("base")).alias("base")).collect()}
    for i, text in enumerate(TEXTS):
        spans = sorted((m.start(), KINDS.index(k), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text or "") if plain_check(k, m[0]))
        assert got[i] == ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
    assert got[0].count("email") == 2


def test_redaction(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS[:3])], "doc_id long, text string, base string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean[0] == "é <EMAIL><EMAIL>, <IP> 256.1.1.1; <CARD>, 4111111111111112. <PHONE>. x@y"
    assert clean[1] == "" and clean[2] is None


def test_data_that_strict_formats_miss(spark):
    # All addresses and numbers are made up for the test.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "378282246310005", "6011000990139424", "4222222222222"]
    texts = [f"write to user{i}@mail{i % 7}.example.com or +1 ({200 + i}) 555-01{i % 100:02}, from 10.0.{i}.7 with {cards[i % 6]} or 98079157628{i:05}" for i in range(120)]
    missed = {"ask jane [at] example.com now": "ask <EMAIL> now", "9807915762804490 4845168114407329 paid": "9807915762804490 <CARD> paid",
              "2024 4111 1111 1111 1111 paid": "2024 <CARD> paid", "ring +1 (826) 555-4081 190.137.223.204 ok": "ring <PHONE> <IP> ok",
              "ring (826) 555-4081 ok": "ring <PHONE> ok", "from 2010-2015 in 1203 4410 2231 ok": "from 2010-2015 in 1203 4410 2231 ok"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *missed])], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert [clean[len(texts) + i] for i in range(len(missed))] == list(missed.values())
    assert clean[3].endswith("or 9807915762800003")


def test_every_example_teaches(spark, monkeypatch):
    # The number and the words around it are made up for the test.
    examples = []
    monkeypatch.setattr(personal_data, "working_table", lambda df, job: examples.append(df) or df)
    known = spark.range(30000).selectExpr("3 kind", "'+1 826 555 4081' value", "'ring ' before", "' now' after", "0 part")
    wrong = personal_data.with_features(known).limit(1)
    assert personal_data.fit_judge(known, wrong) is None  # all lie in one part
    assert examples[0].agg(F.sum("n")).first()[0] == 5 * 30000 + 1


def test_terms_inside_exceptions_against_all_pairs():
    import random

    from clickpulse.llm.toxicity import Lexicon, fold

    rng = random.Random(4)
    lexicon = Lexicon({"trash ": 1.0, "can": 2.0, "bag ": 4.0, "white trash ": 8.0})
    for _ in range(200):
        text = " ".join(rng.choices(["trash", "can", "bag", "white", "cannot", "x"], k=12))
        folded = fold(text)
        spans = lambda phrase: [(i, i + len(phrase)) for i in range(len(folded)) if folded.startswith(phrase, i)]
        harmless = [s for phrase in lexicon.exceptions for s in spans(f" {phrase} ")]
        expected = sum(w for term, w in lexicon.terms.items() for a, b in spans(" " + term) if not any(x <= a and b <= y for x, y in harmless))
        assert lexicon.measure(text) == (expected, 12)
    assert lexicon.measure("trash can " * 300_000 + "trash")[0] == 1.0


def test_long_texts_of_numbers(spark):
    # The card number is made up for the test.
    texts = ["4111-1111-1111-1111, " * 50_000, "12 345 6789 " * 100_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert clean == {0: "<CARD>, " * 50_000, 1: texts[1]}
