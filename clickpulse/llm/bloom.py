"""Bloom filters made and asked with DataFrame functions, and selections by id that spare large rows a shuffle."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.working import working_table

#: Filters above this many bits (32 MB) are not sent to the tasks; a join does their work.
MAX_FILTER_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A one-row table with the filter's bits as an array of longs."""

    words: DataFrame
    n_bits: int
    seed: int
    n_hashes: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed + i)), F.lit(self.n_bits)) for i in range(self.n_hashes)]

    def accepts(self, key: Column, bits: Column | None = None) -> Column:
        """True for every encoded key and for a few others.  ``bits`` is the column of ``words`` where it is joined."""
        bits = self.words.scalar() if bits is None else bits
        found = F.lit(True)
        for at in self.positions(key):
            word = F.element_at(bits, F.shiftright(at, 6).cast("int") + 1)
            found = found & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found


    def select(self, rows: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
        """The ``rows`` whose ``key`` is accepted, or with "left_anti" the others.

        The filter is broadcast once.  An expression would hold a copy of it for
        each hash, in the driver and in what every stage is sent.
        """
        bits = self.words.select(F.col("words").alias("_bloom_words"))
        return rows.join(F.broadcast(bits), self.accepts(F.col(key), F.col("_bloom_words")), how)


def bloom_filter(keys: DataFrame, n_keys: int, n_hashes: int, seed: int) -> BloomFilter:
    """Encode column ``key`` of ``keys``.  Bits are combined where the keys
    lie; only the filter itself, of a size fixed by ``n_keys``, comes together."""
    n_words = max(1, math.ceil(n_keys * n_hashes / math.log(2) / 64))
    shape = BloomFilter(keys, n_words * 64, seed, n_hashes)
    at = F.explode(F.array(*shape.positions(F.col("key"))))
    bits = keys.select(at.alias("at")).select(
        F.shiftright("at", 6).alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(F.lit(63)).cast("int")).alias("bits"))
    blank = keys.sparkSession.range(n_words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    merged = bits.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    row = merged.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))
    return BloomFilter(working_table(row, "bloom"), shape.n_bits, seed, n_hashes)


def _split(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows that may be in ``ids``, and those that surely aren't (None: not told apart)."""
    ids = ids.select(key).distinct()
    n, n_hashes = ids.count(), 7
    if n * n_hashes / math.log(2) > MAX_FILTER_BITS:
        return rows, None
    known = bloom_filter(ids.select(F.col(key).alias("key")), n, n_hashes, seed=1)
    return known.select(rows, key), known.select(rows, key, "left_anti")


def perhaps_with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` is in ``ids``, and some others.  No row moves."""
    return _split(rows, ids, key)[0]


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids``.  A filter drops most others where
    they are read, so that few rows move to meet the list."""
    return _split(rows, ids, key)[0].join(ids.select(key).distinct(), key, "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is null or not in ``ids``; only those that may be in it move."""
    may, rest = _split(rows, ids, key)
    kept = may.join(ids.select(key).distinct(), key, "left_anti")
    return kept if rest is None else kept.unionByName(rest)
