"""Remove long byte strings that occur more than once in a corpus.

Equal windows of text have equal anchors (see ``anchors``), so only anchors
that occur twice need a look.  Where all windows of two anchors agree, a hash
of their span settles it, which covers the inside of every repeated passage.
At the edges spans differ: their text goes to shards by anchor, each shard gets
a suffix array by induced sorting, and neighbours in it that agree for a whole
window are repeats.  An anchor with more spans than a
shard holds is first told apart by the text around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.anchors import ANCHOR, find_anchors
from clickpulse.llm.bloom import with_ids, without_ids
from clickpulse.llm.shingles import grouped
from clickpulse.llm.suffixes import repeated_windows
from clickpulse.llm.working import working_table

#: Spans that a shard's suffix array covers.
SHARD = 2000
#: Windows that ``runs_by_context`` settles together, step by step; each size divides the one before.
PIECES = (64, 16, 4, 1)
_SPAN_RUN = "span long, first int, last int"


def _column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind)


def anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    """A row per anchor of ``texts`` (row, text): row, start (byte of its first window), windows (their number), offset (from there to the anchor), anchor and span (hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for part, data in grouped(batch["text"]):
                begins = np.cumsum([0, *map(len, data)])
                a = find_anchors(np.frombuffer(b"".join(data), np.uint8), begins, window)
                yield pa.RecordBatch.from_arrays(
                    [_column(rows[part][a.text], pa.int64()), pa.array(a.start - begins[a.text], pa.int32()), pa.array(a.windows, pa.int32()),
                     pa.array(a.offset, pa.int32()), _column(a.anchor, pa.int64()), _column(a.span, pa.int64())],
                    names=["row", "start", "windows", "offset", "anchor", "span"])

    return texts.mapInArrow(run, "row long, start int, windows int, offset int, anchor long, span long")


def span_bytes(texts: DataFrame, spans: DataFrame, window: int) -> DataFrame:
    """Add the text of each of ``spans`` (row, start, windows, span, anchor), as column bytes."""
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "span", "anchor")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch["text"].cast(pa.binary()), batch["spans"]):
                data, cuts = text.as_py(), cuts.values
                pieces = [data[a:a + n + window - 1] for a, n in zip(cuts.field("start").to_pylist(), cuts.field("windows").to_pylist())]
                yield pa.RecordBatch.from_arrays([cuts.field("span"), cuts.field("anchor"), pa.array(pieces, pa.binary())], names=["span", "anchor", "bytes"])

    one_of_each = texts.dropDuplicates(["row"])
    return one_of_each.join(by_row, "row").select("text", "spans").mapInArrow(run, "span long, anchor long, bytes binary")


def _runs(spans: list[int], windows: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Span, first and last of each run of neighbours among each span's ``windows`` (ascending)."""
    found = []
    for span, at in zip(spans, windows):
        if len(at):
            cuts = np.flatnonzero(np.diff(at) > 1)
            found += [(span, a, b) for a, b in zip(at[np.append(0, cuts + 1)].tolist(), at[np.append(cuts, -1)].tolist())]
    columns = zip(*found) if found else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["span", "first", "last"])


def runs_in_shards(spans: DataFrame, shards: int, window: int) -> DataFrame:
    """Runs of windows (span, first, last) that occur in two of ``spans`` (span, anchor, bytes) with the same anchor."""

    def run(shard: pa.Table) -> pa.Table:
        again = repeated_windows([x.as_py() for x in shard["bytes"]], window)
        return pa.Table.from_batches([_runs(shard["span"].to_pylist(), map(np.flatnonzero, again))])

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    return spans.groupBy(shard.alias("shard")).applyInArrow(run, _SPAN_RUN)


def runs_by_context(spans: DataFrame, window: int) -> DataFrame:
    """As ``runs_in_shards``, for anchors with too many spans for one task; ``offset`` says where the anchor lies in bytes.

    Equal windows hold their anchor at the same place.  So the windows of a
    span are cut into pieces by that place.  A piece is a repeat as a whole if
    another span has the same one.  If others share only the bytes that all its
    windows cover, it is cut again, one of each kind of piece; else it is done.
    """
    rows = spans.select("span", "anchor", "bytes", F.col("offset").alias("at"), F.col("offset").alias("most"))
    runs = []
    for size in PIECES:
        least = F.col("most") - F.length("bytes") + window
        low = F.col("piece") * size
        high = F.least(low + size - 1, F.lit(window - ANCHOR))
        numbers = F.sequence((F.col("least") / size).cast("int"), (F.col("most") / size).cast("int"))
        pieces = rows.withColumn("least", least).withColumn("piece", F.explode(numbers))
        first, last = F.greatest("least", low), F.least("most", high)
        covered = F.substring("bytes", F.col("most") - low + 1, low + window - high)
        own = F.substring("bytes", F.col("most") - last + 1, last - first + window)
        pieces = working_table(pieces.select("span", "anchor", "at", last.alias("most"), first.alias("least"), own.alias("bytes"), F.xxhash64("anchor", "piece", covered).alias("covered"),
                                             F.xxhash64("anchor", first, last, own).alias("whole")), "repeats-pieces")
        alike = pieces.groupBy("covered", "whole").agg(F.count("*").alias("times"), F.min("span").alias("one"))
        mixed = alike.groupBy("covered").agg((F.count("*") > 1).alias("mixed"))
        met = working_table(pieces.join(alike.join(mixed, "covered").filter("times > 1 OR mixed").drop("covered"), "whole"), "repeats-shared")
        runs.append(met.filter("times > 1").select("span", (F.col("at") - F.col("most")).alias("first"), (F.col("at") - F.col("least")).alias("last")))
        rows = met.filter("mixed AND span = one").select("span", "anchor", "bytes", "at", "most")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, runs)


def repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows (row, first, last: bytes where windows start) that occur again anywhere in ``texts`` (row, text)."""
    anchors = working_table(anchor_rows(texts, window), "repeats-anchors")
    again = anchors.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("span") != F.max("span")).alias("edge")).filter("times > 1")
    met = working_table(anchors.join(again, "anchor"), "repeats-met")
    spans = working_table(met.groupBy("span", "anchor", "edge").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows", "offset")).alias("at"), F.max("times").alias("times"))
                          .select("span", "anchor", "edge", "copies", "times", "at.*"), "repeats-spans")
    whole = (met.join(spans.filter("copies > 1").select("span", "anchor"), ["span", "anchor"])
             .select("row", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")))
    edges = spans.filter("edge")
    n = edges.count()
    if not n:
        return whole
    stretches = working_table(span_bytes(with_ids(texts, edges, "row"), edges, window).join(edges.select("span", "anchor", "offset", "times"), ["span", "anchor"]), "repeats-stretches")
    many = F.col("times") > SHARD  # more than a suffix array should cover
    runs = runs_in_shards(stretches.filter(~many), max(1, n // SHARD), window).unionByName(runs_by_context(stretches.filter(many), window))
    at_edges = (runs.join(edges.filter("copies = 1").select("span", "row", "start"), "span")
                .select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")))
    return whole.unionByName(at_edges)


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes) for each row of ``docs`` (doc_id, text).

    A byte goes if a string of ``window`` bytes that covers it starts anywhere
    else too, be it in the same text or in a repeated row.  Removed bytes that
    touch form one span.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    runs = working_table(repeated_runs(texts.select("row", "text"), window).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "repeats-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch["text"].cast(pa.binary()), batch["runs"]):
                data, parts, spans, removed, at = text.as_py(), [], 0, 0, 0
                end = -1
                for first, last in sorted(zip(runs.values.field("first").to_pylist(), runs.values.field("last").to_pylist())):
                    if first > end:
                        parts.append(data[max(0, end):first])
                        spans, at = spans + 1, first
                    removed += max(0, last + window - max(first, end))
                    end = max(end, last + window)
                kept = b"".join([*parts, data[end:]])
                out.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    shorter = with_ids(texts, runs, "row").join(runs, "row").select("doc_id", "text", "runs").mapInArrow(cut, schema)
    zero = F.lit(0).cast("long")
    same = without_ids(texts, runs, "row").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"),
                                                  F.sha2("text", 256).alias("kept_sha256"), F.encode("text", "UTF-8").alias("kept"))
    return shorter.unionByName(same)
