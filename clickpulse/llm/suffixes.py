"""Suffix arrays by induced sorting, over arrays rather than single characters."""

from __future__ import annotations

import numpy as np

from clickpulse.llm.anchors import Hashes


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts one later; true for the last."""
    step = np.sign(np.diff(text.astype(np.int32)))
    last = np.append(np.where(step != 0, np.arange(len(step)), len(step)), len(step))
    decides = np.minimum.accumulate(last[::-1])[::-1]
    return np.append(step, 1)[decides] > 0


class _Buckets:
    """Positions by first character, in the order in which they were found."""

    def __init__(self, text: np.ndarray, letters: int):
        self.text, self.parts = text, [[] for _ in range(letters)]

    def add(self, found: np.ndarray) -> None:
        if len(found):
            letter = self.text[found]
            order = np.argsort(letter, kind="stable")
            found, letter = found[order], letter[order]
            cuts = np.flatnonzero(np.diff(letter)) + 1
            for start, part in zip([0, *cuts], np.split(found, cuts)):
                self.parts[letter[start]].append(part)

    def take(self, letter: int) -> np.ndarray:
        parts, self.parts[letter] = self.parts[letter], []
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones (``seeds``) in order.

    Going up the buckets, every suffix puts the larger one before it in place;
    going down, every suffix does so for the smaller one before it.
    """

    def before(found: np.ndarray, kind: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[smaller[found] == kind]

    start, large, small = _Buckets(text, letters), _Buckets(text, letters), _Buckets(text, letters)
    start.add(seeds)
    larger: list[np.ndarray] = []
    for letter in range(letters):
        waves = [large.take(letter)]
        while len(waves[-1]):
            large.add(before(waves[-1], False))
            waves.append(large.take(letter))
        larger.append(np.concatenate(waves))
        large.add(before(start.take(letter), False))
    small.add(np.array([len(text) - 1]))
    order: list[np.ndarray] = []
    for letter in reversed(range(letters)):
        waves = [small.take(letter)]
        while len(waves[-1]):
            small.add(before(waves[-1], True))
            waves.append(small.take(letter))
        order += [np.concatenate(waves), larger[letter][::-1]]
        small.add(before(larger[letter][::-1], True))
    return np.concatenate(order)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of the suffixes of ``text`` in order of at least their first
    ``depth`` characters.  ``text`` ends in its only 0.

    Suffixes smaller than both neighbours come first: the stretches between
    them are sorted and named, and the names, a text of a third the length,
    are sorted in turn.  All other suffixes follow from these.
    """
    letters = int(text.max()) + 1
    smaller = smaller_than_next(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) < 2:
        return induce(text, smaller, seeds if len(seeds) else np.array([len(text) - 1]), letters)
    rank = np.full(len(text), -1, np.int64)
    rank[seeds] = np.arange(len(seeds))
    placed = rank[induce(text, smaller, seeds, letters)]
    placed = placed[placed >= 0]
    ends = np.append(seeds[1:] + 1, len(text))
    hashes = Hashes((text & 0xFF).astype(np.uint8)).of(seeds, ends) + Hashes((text >> 8).astype(np.uint8)).of(seeds, ends) * np.uint64(3)
    lengths = ends - seeds
    new = (hashes[placed][1:] != hashes[placed][:-1]) | (lengths[placed][1:] != lengths[placed][:-1])
    names = np.empty(len(seeds), np.int64)  # the place of the first seed of that name
    names[placed] = np.maximum.accumulate(np.where(np.append(True, new), np.arange(len(seeds)), 0))
    reach, tied = 1, placed
    while reach < depth:  # each name stands for a character at least
        alone = np.append(np.diff(names[tied]) != 0, True)
        tied = tied[~(alone & np.append(True, alone[:-1]))]
        if not len(tied):
            break
        after = np.append(names, np.full(reach, -1))[tied + reach]
        pair = names[tied] * (len(names) + 1) + after + 1
        order = np.argsort(pair, kind="stable")
        tied, pair = tied[order], pair[order]
        at = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(np.append(True, np.diff(names[tied]) != 0), at, 0))
        part = np.maximum.accumulate(np.where(np.append(True, np.diff(pair) != 0), at, 0))
        names[tied] += part - first
        reach *= 2
    return induce(text, smaller, seeds[np.argsort(names, kind="stable")], letters)


def repeated_windows(stretches: list[bytes], window: int) -> list[np.ndarray]:
    """For each stretch, which of its windows of ``window`` bytes occur again in any stretch."""
    sizes = np.array([len(s) for s in stretches])
    joined = np.frombuffer(b"\0".join([*stretches, b""]), np.uint8)
    begins = np.cumsum(np.append(0, sizes + 1))
    text = joined.astype(np.int16) + 2
    text[begins[1:] - 1] = 1  # no window crosses a 1
    text = np.append(text, 0).astype(np.int16)
    starts = np.zeros(len(text), bool)
    counts = np.maximum(0, sizes - window + 1)
    at = np.repeat(begins[:-1] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
    starts[at] = True
    order = suffix_array(text, window)
    order = order[starts[order]]
    content = Hashes(joined).of(order, order + window)
    same = content[1:] == content[:-1]
    again = np.zeros(len(text), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return np.split(again[at], np.cumsum(counts)[:-1])
