"""Group spelling variants: rare words that are one edit from a frequent one.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Such an edit leaves one half of a word whole, and one half of
the other half too.  So every word is sent under the chunks that each place of
an edit would leave, and the other word under those of its positional grams
that lie where these chunks can be, shifted by one at most.  Words that meet
share about three quarters of their letters, which keeps groups small even for
common beginnings and endings; Spark then measures the true distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.working import lower_ascii, working_table

LETTERS = r"[A-Za-zÀ-ÿ]"


def long_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """Return doc_id and word for each occurrence of a run of letters of at least ``least_length``, with A-Z lower-cased.

    Letters are A-Z and those of the Latin-1 range.  Null texts have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def left_by_an_edit(word: Column, length: Column) -> Column:
    """Hashes of what remains of ``word`` when an edit falls into each quarter of a word of ``length`` characters.

    ``word`` may be one character longer: its beginning and its end are taken,
    so the characters after the edit may have moved by one.
    """
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]
    return F.array(*(F.xxhash64(length, F.lit(i), F.left(word, cuts[i]), F.right(word, length - cuts[i + 1])) for i in range(4)))


def near_words(counted: DataFrame) -> DataFrame:
    """Return word, n, near and near_n for each ordered pair of near words of ``counted`` (word, n), each pair once."""
    length = F.length("word")
    chunks = counted.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(left_by_an_edit(F.col("word"), length)).alias("chunk"))
    grams = F.concat(left_by_an_edit(F.col("word"), length), left_by_an_edit(F.col("word"), length - 1))
    grams = counted.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(grams).alias("chunk"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = chunks.join(grams, "chunk").filter(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """Return word and root: where up to ``steps`` steps from word to form in ``forms`` (word, form) lead."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = working_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_forms(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each distinct word of ``words``, which has a row for each occurrence.

    Words shorter than ``least_length`` or rarer than ``least_count`` are left
    out, nulls too.  ``n`` counts a word and ``n_near`` its near words.  Its
    form is the most frequent of these (the first by code points among equals)
    if that occurs at least ``ratio`` times as often, else null; ``form_n`` is
    the form's count.  The root is where following forms ends, the word itself
    if it has none.  Every other column of ``words`` is ignored.
    """
    if least_length < 4 or least_count < 1 or ratio < 2:
        raise ValueError("words of 4 letters, counts of 1 and a ratio of 2 are the least")
    counted = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)
    counted = working_table(counted, "spelling-words")
    alone = counted.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    ranked = near_words(counted).unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = working_table(ranked.select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                                        F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling-forms")
    most = found.agg(F.max("form_n")).first()[0] or 1
    # Counts grow by the ratio with each step, so the most frequent form bounds the steps.
    steps = math.ceil(math.log(max(most / least_count, 1), ratio)) + 1
    roots = last_forms(found.filter("form IS NOT NULL").select("word", "form"), steps)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
