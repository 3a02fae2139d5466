"""Content-defined anchors: where windows of text may repeat.

Every window of ``WINDOW`` bytes picks the short string in it with the least
hash, its anchor.  Equal windows pick equal anchors, and neighbouring windows
mostly share one, so a text is known by few anchors with the windows of each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clickpulse.llm.shingles import mix, powers

ANCHOR = 32
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


class Hashes:
    """Hashes of any stretch of ``data``, each from two running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:len(data)])])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


@dataclass
class Anchors:
    """Per anchor: the text's number, its first window's start (in all texts
    joined), how many windows it has, how far behind that start it lies, its own
    hash, and that of its span, the bytes of all its windows."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    offset: np.ndarray
    anchor: np.ndarray
    span: np.ndarray


def find_anchors(data: np.ndarray, begins: np.ndarray, window: int) -> Anchors:
    """Anchors of the texts that lie one after the other in ``data``; ``begins`` has each one's start and the end of all."""
    none = np.empty(0, np.int64)
    if len(data) < window:
        return Anchors(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    hashes = Hashes(data)
    n = len(data) - ANCHOR + 1
    short = hashes.of(slice(0, n), slice(ANCHOR, ANCHOR + n))
    bits = max(1, int(n).bit_length())
    low = np.uint64((1 << bits) - 1)
    at = (sliding_least((short & ~low) | np.arange(n, dtype=np.uint64), window - ANCHOR + 1) & low).astype(np.int64)
    start = np.arange(len(at))
    lengths = np.diff(begins)
    inside = np.zeros(len(at) + 1, np.int32)  # windows that lie within one text
    whole = lengths >= window
    np.add.at(inside, begins[:-1][whole], 1)
    np.add.at(inside, begins[1:][whole] - window + 1, -1)
    kept = np.cumsum(inside[:-1]) > 0
    start, at = start[kept], at[kept]
    if not len(start):
        return Anchors(none, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(start) != 1)]))
    first, count = start[new], np.diff(np.append(new, len(start)))
    text = np.searchsorted(begins, first, "right") - 1
    # An anchor that two adjoining texts share can't occur: it lies within each of its windows.
    span = mix(hashes.of(first, first + count - 1 + window) + ((at[new] - first) << 32 | count).astype(np.uint64))
    return Anchors(text, first, count, at[new] - first, short[at[new]], span)
