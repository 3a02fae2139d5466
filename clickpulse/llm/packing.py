"""Pack documents into training sequences of a fixed number of tokens.

Documents are tokenized and, where longer than a sequence, cut.  The pieces are
then dealt to tasks, and each task packs its own by bounded-space best fit: a
piece goes to the open sequence with the least room that still holds it, and
when too many are open the fullest closes.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.working import working_table

#: Splits text into contractions, letters, digits, other signs and white space before merging bytes.
WORD_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space of more than this length is tokenized apart, as the pattern would look ahead from each of its places.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
END_OF_TEXT = "<|endoftext|>"
#: Sequences that a task holds open.
OPEN_SEQUENCES = 1024


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks are in ``ranks_file`` (base64 bytes and rank on each line); the end-of-text token takes the next id."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encode: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of ``text``.  White space before a word is one token sequence up to its last character, and is whole at the end."""
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += [encode.encode_to_numpy(part, allowed_special="all") for part in (text[at:space.start()], text[space.start():end])]
        at = end
    return np.concatenate([*ids, encode.encode_to_numpy(text[at:], allowed_special="all")])


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, ranks_file: str, length: int) -> DataFrame:
    """One row per piece of each document's ids and a closing 0.  All pieces of
    a document but the first have ``length`` ids.  A null text counts as empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(token_ids(encode, text.as_py() or ""), 0).astype("<u4")
                first = (len(ids) - 1) % length + 1
                for piece, end in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, end - length)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class OpenSequences:
    """At most ``most`` open sequences, found by free space.

    Bit f of ``free`` is set while a sequence with room for f more ids is
    open, so the tightest fit for a piece is the lowest set bit from its
    length on, and the fullest sequence is the lowest bit of all.
    """

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free, self.open, self.by_free, self.begun = 0, 0, [[] for _ in range(length + 1)], 0

    def _take(self, room: int) -> int:
        sequence = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free &= ~(1 << room)
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The number of the sequence that takes ``size`` ids, and their offset in it."""
        fits = self.free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.open >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            room, sequence = self.length, self.begun
            self.begun += 1
        if room > size:
            self.by_free[room - size].append(sequence)
            self.free |= 1 << (room - size)
            self.open += 1
        return sequence, self.length - room


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Return doc_id, piece, start, length, ids_crc32, sequence_id and offset for each piece of ``docs`` (doc_id, text).

    Pieces meet in a random but repeatable order, which best fit needs to
    leave little room.  Spark sizes the tasks by bytes, so each packs many
    thousand pieces and the few sequences left part-empty at its end weigh
    little.  Repeated rows are packed each time; null ids stay null.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, sequences = TaskContext.get().partitionId() << 40, OpenSequences(length, open_sequences)
        for batch in batches:
            placed = [sequences.place(size) for size in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    pieces = working_table(token_pieces(docs, ranks_file, length), "pack-pieces")
    order = F.xxhash64("doc_id", "piece")
    return (pieces.repartition(order).sortWithinPartitions(order, "doc_id", "piece", "ids_crc32")
            .mapInArrow(pack, PIECES + ", sequence_id long, offset long"))
