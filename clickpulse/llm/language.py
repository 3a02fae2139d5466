"""Language identification that labels spans of mixed-language text.

Each word gets a score for every language from hashed letter trigrams; the
scripts of its letters narrow down which languages are tried.  The best
sequence of labels over the words, with a penalty for each switch, then splits
a text into spans (Viterbi's algorithm).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BUCKETS = 1 << 16
#: What a switch of language costs, as a log probability.
SWITCH = 12.0
#: Characters that are scored at once, which bounds a task's memory.
CHARS = 1 << 18
#: First code point of each script's ranges; 0 stands for signs and any other script.
SCRIPTS = [(0x41, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
           (0x780, "other"), (0x900, "devanagari"), (0x980, "indic"), (0xE00, "thai"), (0xE80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
           (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other")]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, 0 or 1 + the number of its script if it is a letter."""
    script = np.zeros(sys.maxunicode + 1, np.uint8)
    for start, name in SCRIPTS:
        script[start:] = SCRIPT_NAMES.index(name) + 1
    return script * np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Words:
    """The letters of some texts: per letter the bucket of the trigram around
    it and its script, and where each word and each text begins among them."""

    buckets: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    text_of_word: np.ndarray


def split_words(texts: list[str]) -> Words:
    joined = " ".join(texts).lower() if len(texts) > 1 else texts[0].lower()
    points = np.frombuffer(f" {joined} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    script = letters()[points]
    is_letter = script > 0
    masked = np.where(is_letter, points, 0)
    at = np.flatnonzero(is_letter)
    mixed = (masked[at - 1] * np.uint32(0x9E3779B1)) ^ (masked[at] * np.uint32(0x85EBCA77)) ^ (masked[at + 1] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    starts = np.flatnonzero(~is_letter[at - 1])
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])  # lower-casing may change a text's length
    return Words((mixed >> np.uint32(16)).astype(np.int32), script[at] - 1, starts, np.searchsorted(ends, at[starts] - 1, "right"))


@dataclass
class LanguageModel:
    """``weights``: log probability per trigram bucket and language; ``uses``: which scripts a language is written in."""

    languages: list[str]
    weights: np.ndarray
    uses: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.weights[words.buckets], words.starts, axis=0)
        fits = self.uses[words.scripts[words.starts]]
        return np.where(fits | ~fits.any(1, keepdims=True), scores, scores.min() - 2 * SWITCH)


def fit_languages(labelled: DataFrame, per_language: int = 4000, seed: int = 1) -> LanguageModel:
    """Learn from ``labelled`` (text, lang), rows with nulls aside.

    At most about ``per_language`` random texts of each language are read,
    as letter statistics settle early.  The driver gets one number per
    language and trigram bucket.
    """
    rows = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.filter("lang IS NOT NULL").groupBy("lang").count().collect()}
    languages = sorted(sizes)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)), np.int64)
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for group in _groups(texts):
                    words = split_words(group)
                    total[languages.index(lang)] += np.bincount(np.concatenate([words.buckets, BUCKETS + words.scripts.astype(np.int32)]), minlength=total.shape[1])
        lang, bucket = np.nonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": total[lang, bucket]})

    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    if languages:
        sample = rows.sampleBy("lang", {name: min(1.0, per_language / n) for name, n in sizes.items()}, seed)
        found = sample.mapInPandas(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        counts[found["lang"], found["bucket"]] = found["n"]
    grams, scripts = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32).copy(),
                         (scripts >= 0.01 * np.maximum(1, scripts.sum(1, keepdims=True))).T.copy())


def _groups(texts) -> Iterator[list[str]]:
    """Lists of whole texts with about ``CHARS`` characters; longer texts come in parts, alone."""
    group, size = [], 0
    for text in texts:
        if len(text) > CHARS:
            yield from ([text[i:i + CHARS]] for i in range(0, len(text), CHARS))
            continue
        if size + len(text) > CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def best_labels(scores: np.ndarray, starts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """For each word its language, so that each text's sum of ``scores`` less
    ``switch`` per change is the largest.  ``starts`` has each text's first word; no text is empty."""
    n, k = scores.shape
    lengths = np.diff(np.append(starts, n))
    text = np.repeat(np.arange(len(starts)), lengths)
    main = np.add.reduceat(scores, starts, axis=0, dtype=np.float64).argmax(1)
    labels = main[text]
    # A text keeps one label when no stretch of it favours another language by half a switch.
    most = np.zeros(len(starts))
    for other in range(k):
        gain = (scores[:, other] - scores[np.arange(n), labels]).astype(np.float64)
        before = np.cumsum(gain) - gain
        apart = text * (2 * np.ptp(before) + 1) if n else text
        stretch = before + gain - (np.minimum.accumulate(before - apart) + apart)
        most = np.maximum(most, np.maximum.reduceat(stretch, starts))
    mixed = np.flatnonzero(most > switch / 2)
    mixed = mixed[np.argsort(-lengths[mixed], kind="stable")]
    if not len(mixed):
        return labels
    first, long = starts[mixed], lengths[mixed]
    active = np.searchsorted(-long, -np.arange(long[0]), "left")  # texts with more than t words
    came, best = np.zeros((n, k), np.uint8), np.zeros((len(mixed), k))
    for t in range(long[0]):
        a = active[t]
        now = best[:a]
        top = now.argmax(1)
        high = now[np.arange(a), top][:, None] - switch
        came[first[:a] + t] = np.where(now >= high, np.arange(k), top[:, None])
        best[:a] = np.maximum(now, high) + scores[first[:a] + t]
    state = best.argmax(1)
    for t in range(long[0] - 1, -1, -1):
        a = active[t]
        labels[first[:a] + t] = state[:a]
        state[:a] = came[first[:a] + t, state[:a]]
    return labels


def label_texts(model: LanguageModel, texts: list[str]) -> pd.DataFrame:
    """Per text: lang_pred, score, and spans as ``language:letters`` in order."""
    if not model.languages:
        return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "spans": ""})
    parts = []
    small = [i for i, t in enumerate(texts) if len(t) <= CHARS]
    for chosen in ([small] if small else []) + [[i] for i, t in enumerate(texts) if len(t) > CHARS]:
        done = 0
        for group in _groups([texts[i] for i in chosen]):
            words = split_words(group)
            if len(words.starts):
                scores = model.word_scores(words)
                size = np.diff(np.append(words.starts, len(words.buckets)))
                parts.append((np.asarray(chosen)[words.text_of_word + done], scores, size))
            done += len(group) if len(chosen) > 1 else 0
    out = pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "spans": ""})
    if not parts:
        return out
    text, scores, size = (np.concatenate(x) for x in zip(*parts))
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    labels = best_labels(scores, starts)
    odds = np.exp(scores - scores.max(1, keepdims=True))
    sure = odds / odds.sum(1, keepdims=True)
    share = np.zeros((len(starts), len(model.languages)))
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(text))))
    np.add.at(share, (row, labels), size)
    best = share.argmax(1)
    score = np.add.reduceat(sure[np.arange(len(text)), best[row]] * size, starts) / np.add.reduceat(size, starts)
    begins = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])))
    spans = pd.Series([f"{model.languages[x]}:{n}" for x, n in zip(labels[begins], np.add.reduceat(size, begins))]).groupby(text[begins]).agg(",".join)
    out.loc[text[starts], "lang_pred"] = np.array(model.languages, object)[best]
    out.loc[text[starts], "score"] = np.clip(score, 0, 1)
    out.loc[spans.index, "spans"] = spans
    return out


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``docs`` (with a column text) with lang_pred, score and spans added.

    ``spans`` lists ``language:letters`` in reading order.  Null texts and
    texts without a letter are ``und`` with score 0, and so are all when ``model`` knows no language.  Any columns of those
    names in ``docs`` are replaced; all others are kept.
    """
    kept = docs.drop("lang_pred", "score", "spans")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [F.col(f"`{name}`") for name in kept.columns]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([0, *(len(t) for t in (x.as_py() or "" for x in batch["text"]))])
            cuts = [0, *np.flatnonzero(np.diff(sizes[:-1] // CHARS) > 0) + 1, batch.num_rows] if batch.num_rows else [0]
            for i, j in zip(cuts, cuts[1:]):
                part = batch.slice(i, j - i)
                found = label_texts(shared.value, [x or "" for x in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[c]) for c in found)], names=[*part.schema.names, *found.columns])

    schema = StructType([StructField(f.name, f.dataType) for f in kept.schema]).add("lang_pred", "string").add("score", "double").add("spans", "string")
    return kept.select(*fields).mapInArrow(label, schema)
