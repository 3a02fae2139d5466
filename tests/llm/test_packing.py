"""Packing: pieces against the public tokenizer, gapless sequences, and fill."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from clickpulse.llm.packing import OpenSequences, pack_documents, token_ids, tokenizer
from clickpulse.llm.queries import tokenizer_ranks

TEXTS = [None, "", " ", "Hello  world\n\n it's 1234 ", "naïve été 漢字 🙂", "<|endoftext|> inside", "a" * 500, "x y " * 300, "\t\n  \r\n", "same", "same"]


def test_pieces_and_sequences(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int")
    got = pack_documents(docs, tokenizer_ranks(), length=64).collect()
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id].append(r)
    for i, text in enumerate(TEXTS):
        ids, at = [*public.encode(text or "", add_special_tokens=False).ids, 0], 0
        for k, r in enumerate(pieces[i]):
            assert (r.piece, r.start) == (k, at) and (r.length == 64 or k == 0)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_ranks()).count() == 0


def test_best_fit_leaves_little_room():
    sizes = np.random.default_rng(1).integers(1, 1500, 20000).tolist()
    packed = OpenSequences(2048, 1024)
    for size in sizes:
        packed.place(size)
    assert packed.begun < 1.02 * sum(sizes) / 2048


def test_fullest_sequence_closes_first():
    packed = OpenSequences(10, 2)
    assert [packed.place(s) for s in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def test_very_long_white_space_and_words():
    encode, public = tokenizer(tokenizer_ranks()), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a" + " " * 5000 + "b", "a" + "\n" * 3000, " \n" * 2000 + ".x" + "\u3000" * 1500 + "é", " " * 1000 + "1", " " * 1200 + "\x1c" + " " * 1100 + "x"):
        assert token_ids(encode, text).tolist() == public.encode(text, add_special_tokens=False).ids
    assert len(token_ids(encode, " " * 2_000_000 + "b")) > 0 and len(token_ids(encode, "a" * 2_000_000)) > 0
