"""Hashed sets of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once, which bounds a task's memory.
BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.random.default_rng(5).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_values() -> np.ndarray:
    """A random number per byte; A-Z have those of a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and their inverses, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors))
    return both[0], both[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, (n - 1).bit_length()))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in ``data`` (bytes), and where it starts."""
    edge = np.diff(np.concatenate([[True], IS_SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)])])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.
    A shorter text gives one for all its words, and one without words none."""
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    hashes, starts = word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
    first = np.searchsorted(starts, begins)
    n = max(0, len(hashes) - words + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(words):
        runs += hashes[i:i + n] * _PLACES[i]
    runs = mix(runs)
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        elif b > a:
            yield mix((hashes[a:b] * _PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def grouped(column: pa.Array, most: int = BYTES) -> Iterator[tuple[slice, list[bytes]]]:
    """The texts of ``column`` as UTF-8, about ``most`` bytes or one long text at a time, and where they stand.  Null texts are empty."""
    data = column.cast(pa.binary())
    start, size = 0, 0
    for i, length in enumerate([*pc.binary_length(data).fill_null(0).to_pylist(), most + 1]):
        if i > start and size + length > most:
            yield slice(start, i), [x.as_py() or b"" for x in data[start:i]]
            start, size = i, 0
        size += length
