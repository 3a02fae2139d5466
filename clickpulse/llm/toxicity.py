"""Toxicity scores from a weighted lexicon of words and word beginnings.

Texts are folded first: lower case, letters of other scripts that look like
Latin ones, and digits that stand for letters.  One pass of an Aho-Corasick
automaton then finds all terms.  Terms inside an exception phrase don't count,
and a text's sum of weights is set against its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.bloom import perhaps_with_ids
from clickpulse.llm.working import working_table

#: Letters that look like the Latin ones below them.
LOOKALIKES = str.maketrans("авеіјкмнорсѕтухαβεικνορτυχ",
                           "abeijkmhopcstyxabeikvoptux")
#: Digits and signs written for letters.
STAND_INS = str.maketrans("013457@", "oieasta")
TO_SPACE = {i: " " for i in range(128) if not chr(i).isalpha()}
FOLD = {**{i: chr(i).lower() for i in range(128)}, **TO_SPACE, **LOOKALIKES, **STAND_INS}
#: Harmless phrases that contain a term.
EXCEPTIONS = ("clown fish", "pond scum", "scum line", "trash bag", "trash can", "trash truck", "white trash bag")
#: Lengths of word beginnings that can become terms.
STEMS = range(4, 9)


def fold(text: str) -> str:
    """``text`` with plain letters and single characters between words, and a space at either end."""
    return f" {text.lower().translate(FOLD)} "


@dataclass
class Lexicon:
    """``terms``: weight by folded term; a term begins a word and, if it ends in a space, ends it too.
    ``curve``: bias and factors for the sum of weights and that sum per 100 words."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                self._automaton.add_word(" " + term, (len(term) + 1, weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
            self._automaton.make_automaton()
        return self._automaton

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def measure(self, text: str) -> tuple[float, int]:
        """The sum of the weights found, and the number of words."""
        folded = fold(text)
        words = len(folded.split())
        if not self.terms:
            return 0.0, words
        found = [(end - length + 1, end, weight) for end, (length, weight) in self.automaton().iter(folded)]
        total, harmless = 0.0, len(folded)  # the earliest start of the exception phrases that end here or later
        for start, end, weight in sorted(found, key=lambda f: (-f[1], f[2] is not None)):
            if weight is None:
                harmless = min(harmless, start)
            elif start < harmless:
                total += weight
        return total, words

    def features(self, total: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * total / np.maximum(words, 20))], 1)


MEASURES = "doc_id long, total double, words long"


def measure_texts(docs: DataFrame, lexicon: Lexicon, keep: str = "doc_id") -> DataFrame:
    """``keep``, total and words for each row of ``docs``; a null text has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.measure(x.as_py() or "") for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch[keep], pa.array([x for x, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())],
                                             names=[keep, "total", "words"])

    return docs.select(F.col(keep).cast("long"), "text").mapInArrow(measure, MEASURES.replace("doc_id", keep))


def _terms(text: str) -> set[str]:
    words = set(fold(text).split())
    return {w + " " for w in words if len(w) > 2} | {w[:n] for w in words for n in STEMS if len(w) >= n}


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 3000, seed: int = 1) -> DataFrame:
    """Text and toxic of about ``per_label`` random documents of each label.
    They are drawn among ``labels`` (doc_id, toxic), so that few texts move to meet them."""
    known = labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = working_table(known.sampleBy("toxic", {k: min(1.0, per_label / n) for k, n in sizes.items()}, seed), "toxicity-sample")
    return perhaps_with_ids(docs.select("doc_id", "text"), drawn, "doc_id").join(drawn, "doc_id").select("text", "toxic")


def fit_lexicon(labelled: DataFrame, per_label: int = 3000, most_terms: int = 5000, least_evidence: float = 30.0, seed: int = 1) -> Lexicon:
    """Learn terms, weights and the final curve from ``labelled`` (text, toxic 0 or 1).

    At most about ``per_label`` random texts of each label are read.  A term
    needs a log-likelihood ratio of ``least_evidence`` between the labels,
    which chance hardly gives any of a million candidates.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("text IS NOT NULL AND toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labelled.filter("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({})
    sample = rows.sampleBy("toxic", {k: min(1.0, per_label / n) for k, n in sizes.items()}, seed).dropDuplicates(["text"])
    sample = sample.persist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                seen[toxic].update(_terms(text.as_py()))
        terms = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)], names=["term", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    if not n0 or not n1:
        sample.unpersist()
        return Lexicon({})
    a, b = F.col("toxic"), F.col("clean")
    part = lambda n, of: F.when(n > 0, n * F.log(n * (n0 + n1) / (F.col("all") * of))).otherwise(0.0)
    found = (sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .withColumn("all", a + b).withColumn("evidence", 2 * (part(a, n1) + part(b, n0)))
             .withColumn("weight", F.log((a + 0.5) / (n1 + 1)) - F.log((b + 0.5) / (n0 + 1)))
             .filter((F.col("weight") > 1) & (F.col("evidence") > least_evidence))
             .orderBy(F.desc("evidence"), F.length("term"), "term").limit(most_terms).collect())
    terms: dict[str, float] = {}
    for r in found:
        stems = [r["term"][:n] for n in STEMS if n < len(r["term"])]
        if not any(s in terms for s in stems):  # the shorter term already counts wherever this one would
            terms[r["term"]] = r["weight"]
    lexicon = Lexicon(terms)
    measured = measure_texts(sample.withColumn("toxic", F.col("toxic").cast("long")), lexicon, keep="toxic").toPandas()
    sample.unpersist()
    x, y = lexicon.features(measured["total"].to_numpy(), measured["words"].to_numpy()), measured["toxic"].to_numpy()
    curve = np.zeros(3)
    for _ in range(50):  # Newton's steps for a logistic regression, held back so that separable labels don't overflow
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (y - p) - 0.05 * curve)
    return Lexicon(terms, curve=tuple(float(c) for c in curve))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return doc_id, score (0 to 1), predicted (1 from 0.5), total and words for each row of ``docs`` (doc_id, text).

    A null or empty text scores as one without any term.  Repeated rows are
    scored each time, and other columns are not read.
    """
    bias, by_sum, by_density = lexicon.curve
    total, words = F.col("total"), F.greatest(F.col("words"), F.lit(20))
    score = 1 / (1 + F.exp(-(bias + by_sum * F.log1p(total) + by_density * F.log1p(100 * total / words))))
    return (measure_texts(docs, lexicon).withColumn("score", score)
            .select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "total", "words"))
