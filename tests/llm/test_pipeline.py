"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_a_known_language_stay(spark):
    texts = ["the water and the land", "12 !?", None, "το νερό και η γη"]
    rows = lambda *langs: spark.createDataFrame([(i, t, lang, "web", 5) for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)
    kept = lambda docs: {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert kept(rows(None, None, None, None)) == {0: None, 3: None}
    more = rows("en", "en", None, "el").union(spark.createDataFrame([(9, "the land and the water", None, "web", 5)], SCHEMA))
    assert kept(more) == {0: "en", 3: "el", 9: "en"}


def test_only_documents_in_one_language_stay(spark):
    english, greek = "the water and the land are good for all of you", "το νερό και η γη είναι καλά για όλους εσάς"
    rows = [(1, english, "en", "web", 5), (2, greek, "el", "web", 5), (3, f"{english} {greek}", None, "web", 5), (4, f"{greek} and", None, "web", 5)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (2, "el"), (4, "el")]


WIDE = f"{SCHEMA}, score double, `lang_pred` string, spans string, known int, base string, _id int, `a.b` string, component_id int"
#: Texts, addresses and numbers are made up for the test.
LONG = "the river runs past the old mill and under the stone bridge where children fish on warm days of late summer"
ROWS = [(1, LONG, "en", "web"), (2, LONG + " again", "en", "web"), (3, "write to ann@example.org from the small harbour", None, "book"), (4, None, "en", "web"),
        (5, "", "en", None), (6, "12 34 !", "en", "web"), (None, "a text that has no id but many words", "en", None), (7, "las casas del pueblo", "es", "web")]


def wide(spark, rows=ROWS):
    return spark.createDataFrame([(*r, len(r[1] or ""), 77.0, "p", "s", 3, "b", 9, "dot", 8) for r in rows], WIDE)


def test_what_each_stage_keeps(spark):
    docs, kept = wide(spark), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        kept[name] = result.collect()
        assert {tuple(r)[5:] for r in kept[name]} == {(77.0, "p", "s", 3, "b", 9, "dot", 8)}
    ids = lambda name: sorted(r.doc_id or 0 for r in kept[name])
    assert ids("language") == [0, 1, 2, 3, 7]
    assert ids("near_duplicates") == [0, 1, 3, 4, 5, 6, 7]
    clean = {r.doc_id: (r.text, r.n_chars) for r in kept["personal_data"]}
    text = "write to <EMAIL> from the small harbour"
    assert clean[3] == (text, len(text)) and clean[4][0] is None and clean[1] == (LONG, len(LONG))


def test_stages_on_no_documents(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, wide(spark, []), "").count() == 0


def test_the_whole_pipeline(spark, tmp_path):
    wide(spark).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} <= {1, 3, 7, None} and pieces
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048
