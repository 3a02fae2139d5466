"""Join documents whose sets of word shingles are alike (Jaccard similarity).

Two sets that are alike share several of their rarest shingles.  Each document
therefore announces a prefix of its shingles, rarest first.  A longer prefix
demands more shared shingles before a pair is compared, so documents with
common shingles take a longer one, by estimated cost.

Large groups of near copies would make a pair of every two members.  Documents
are first compared with a few hubs of the groups that share a shingle with them:
the member with fewest shingles of its own, which edited copies of one text all
resemble, and random ones.  Later, only pairs that aren't linked through hubs
yet are looked at.  The components are the same as if all pairs had been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.bloom import perhaps_with_ids
from clickpulse.llm.components import components
from clickpulse.llm.shingles import grouped, mix, shingle_sets
from clickpulse.llm.working import working_table

#: Frequent shingles that are sent to every task: the most frequent this many, 16 MB.
FREQUENT = 1 << 20
#: Shared shingles that a document may demand.
MOST_SHARED = 4
#: Bytes of text that a task should see at least when it looks for frequent shingles.
SEEN = 1 << 25
#: What comparing a pair costs, in looked-up shingles.
COMPARISON = 50
#: Random hubs of a shingle that documents meet, first and for those then still apart.
HUBS = (3, 12)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and shingle sets of the documents, some at a time."""
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        for part, texts in grouped(batch["text"]):
            yield ids[part], list(shingle_sets(texts, words))


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of hashes; the empty set has 0."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0]) if len(shingles) else 0


def describe(docs: DataFrame, words: int, often: int = 8) -> DataFrame:
    """A row per document (doc_id, node: its set's id, n: the set's size) and,
    with a null doc_id, rows for shingles (node) found ``often`` (n) in a part of a task's different sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, np.ndarray] = {}

        def frequent() -> tuple[np.ndarray, np.ndarray]:
            found, n = np.unique(np.concatenate([*pending.values(), np.empty(0, np.uint64)]), return_counts=True)
            pending.clear()
            return found[n >= often].view(np.int64), n[n >= often]

        def rows(ids, nodes, n) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(nodes, pa.int64()), pa.array(n, pa.int64())], names=["doc_id", "node", "n"])

        for ids, sets in _sets(batches, words):
            nodes = [set_id(s) for s in sets]
            yield rows(ids, nodes, [len(s) for s in sets])
            pending.update(zip(nodes, sets))
            if sum(map(len, pending.values())) > 1 << 22:
                shingles, n = frequent()
                yield rows([None] * len(n), shingles, n)
        shingles, n = frequent()
        yield rows([None] * len(n), shingles, n)

    # Small files are read together: in a few documents no shingle would look frequent.
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, size // SEEN)
    return docs.coalesce(tasks).mapInArrow(run, "doc_id long, node long, n long")


def choose_prefix(counts: np.ndarray, percent: int) -> tuple[int, int]:
    """How many shingles to announce, and how many a partner must share.
    ``counts`` has the known frequency of a set's shingles, ascending."""
    n = len(counts)
    overlap = -(-percent * n // 100)
    shared = np.arange(1, min(MOST_SHARED, overlap) + 1)
    others = np.cumsum(counts)[n - overlap + shared - 1]
    best = int(np.argmin(others + COMPARISON * others / shared + shared))
    return n - overlap + int(shared[best]), int(shared[best])


def prefixes(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], words: int, percent: int) -> DataFrame:
    """A row per announced shingle: shingle, at (its place, rarest first), node,
    size, need (shared shingles that the document demands) and common (thousandths
of its shingles that are frequent)."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = shared.value
        for _, sets in _sets(batches, words):
            nodes, sizes, needs, commons, lists = [], [], [], [], []
            for node, s in {set_id(s): s for s in sets if len(s)}.items():
                counts = np.zeros(len(s), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    counts = np.where(known[at] == s, times[at], 0)
                    order = np.argsort(counts, kind="stable")
                    s, counts = s[order], counts[order]
                length, need = choose_prefix(counts, percent)
                nodes.append(node)
                sizes.append(len(s))
                needs.append(need)
                commons.append(1000 * np.count_nonzero(counts) // len(s))
                lists.append(s[:length].view(np.int64))
            offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*lists, np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), *(pa.array(x, pa.int32()) for x in (sizes, needs, commons)), shingles],
                                             names=["node", "size", "need", "common", "shingles"])

    found = docs.select("doc_id", "text").mapInArrow(run, "node long, size int, need int, common int, shingles array<long>")
    return found.select(F.posexplode("shingles").alias("at", "shingle"), "node", "size", "need", "common")


def can_reach(percent: int, shared: Column, size: Column, last: Column, size_2: Column, last_2: Column) -> Column:
    """Whether two sets may be alike that share ``shared`` announced shingles, the
    last of them at ``last`` and ``last_2``: all others that they share come after it."""
    most = shared + F.least(size - last, size_2 - last_2) - 1
    return 100 * most >= percent * (size + size_2 - most)


def may_meet(percent: int, size: Column, at: Column, size_2: Column, at_2: Column) -> Column:
    """Whether two sets may be alike that share the shingle at ``at`` and ``at_2``, whatever else they share."""
    return can_reach(percent, F.least(at, at_2) + 1, size, at, size_2, at_2)


def early_enough(percent: int, shared: Column, size: Column, at: Column, size_2: Column, at_2: Column) -> Column:
    """Whether a shingle at ``at`` and ``at_2`` can be among the first ``shared`` that two sets have in common if they are alike.

    Alike sets share so many shingles that these first ones come early in both.
    The closer the sets' sizes, the more they share, and the earlier that is.
    """
    total = percent * (size + size_2)
    both = F.ceil(total / (100 + percent))
    return (at < size - both + shared) & (at_2 < size_2 - both + shared)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of ``shingles`` falls to each.  Two
    sets differ in at least as many shingles as their bits do.  Larger sets
    have more bits, a power of two."""
    width = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def bits_apart(x: np.ndarray, y: np.ndarray) -> int:
    """How many bits differ between two sets' parities; the longer ones are folded to the length of the others."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())  # of signed numbers it would count the bits of their size


def alike(docs: DataFrame, owners: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are truly alike.

    Sets are computed again for these documents only.  Their parities, a few
    hundred bytes each, rule out most pairs, so that few whole sets move.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return lists(batches, parities)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return lists(batches, lambda s: s.view(np.int64))

    def lists(batches: Iterator[pa.RecordBatch], of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, words):
            values = [of(s) for s in sets]
            column = pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), pa.array(np.concatenate(values)))
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int32()), column], names=["node", "n", "of"])

    def with_both(pairs: DataFrame, part: Callable, job: str) -> DataFrame:
        """``pairs`` with size and ``part`` of both sets."""
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = working_table(owners.join(nodes, "node").select("doc_id"), "jaccard-wanted")
        sets = working_table(perhaps_with_ids(docs, wanted, "doc_id").mapInArrow(part, "node long, n int, of array<long>"), job)
        side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("of").alias(f"of_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    def not_ruled_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [np.split(batch[c].flatten().to_numpy(), np.cumsum(batch[c].value_lengths().to_numpy())[:-1]) if batch.num_rows else [] for c in ("of_a", "of_b")]
            apart = np.array([bits_apart(x, y) for x, y in zip(*sides)], np.int64)
            total = batch["n_a"].to_numpy().astype(np.int64) + batch["n_b"].to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(100 * (total - apart) >= percent * (total + apart)))

    near = working_table(with_both(pairs, bits, "jaccard-parities").mapInArrow(not_ruled_out, "a long, b long").distinct(), "jaccard-near")
    total = F.col("n_a") + F.col("n_b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (with_both(near, whole, "jaccard-sets").select("a", "b", both.alias("both"), total.alias("total"))
            .filter(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("a", "b").distinct())


def with_roots(met: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Give rows (shingle, node, ...) their node's root, itself where it has
    none, and leave out shingles whose nodes have one root in common."""
    same = Window.partitionBy("shingle")
    rooted = met.withColumn("root", F.col("node")) if roots is None else met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return (rooted.withColumn("least", F.min("root").over(same)).withColumn("most", F.max("root").over(same))
            .filter("least != most").drop("least", "most"))


def hub_pairs(rooted: DataFrame, seeds: range, percent: int) -> DataFrame:
    """Pairs (a, b) of a document and those hubs of other roots that it shares most shingles with, one for each draw of hubs."""
    same = Window.partitionBy("shingle")
    draws = [F.xxhash64("node", F.lit(seed)) for seed in seeds] + ([-F.col("common").cast("long")] if 0 in seeds else [])
    hubs = [F.min(F.struct(draw.alias("draw"), "node", "size", "at", "root")).over(same) for draw in draws]
    others = F.array_distinct(F.transform(F.array(*hubs), lambda h: F.struct(*(h[c].alias(c) for c in ("node", "size", "at", "root")))))
    most = Window.partitionBy("node").orderBy(F.desc("shared"), "hub")
    # A hub stands for most shingles that a copy shares with it, but not for all, so what they share counts twice here.
    return (rooted.withColumn("hubs", others).select("node", "size", "at", "root", F.explode("hubs").alias("hub"))
            .filter((F.col("root") != F.col("hub.root")) & may_meet(percent, *map(F.col, ("size", "at", "hub.size", "hub.at"))))
            .groupBy("node", "size", F.col("hub.node").alias("hub"), F.col("hub.size").alias("size_2"))
            .agg(F.count("*").alias("shared"), F.max("at").alias("last"), F.max("hub.at").alias("last_2"))
            .filter(can_reach(percent, 2 * F.col("shared"), *map(F.col, ("size", "last", "size_2", "last_2"))))
            .withColumn("rank", F.row_number().over(most)).filter(F.col("rank") <= len(draws))
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def apart_pairs(rooted: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of documents with different roots that share enough announced shingles to be alike."""
    rooted = rooted.withColumn("_nodes", F.count("*").over(Window.partitionBy("shingle", "root")))
    main = F.max(F.struct("_nodes", "root")).over(Window.partitionBy("shingle"))["root"]
    rooted = working_table(rooted.withColumn("main", main).drop("_nodes"), "jaccard-apart")
    other = rooted.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("node", "size", "need", "at", "root", "main")))
    # Of two documents at least one is apart from the shingle's main group; if both are, the pair counts once.
    once = (F.col("root_2") == F.col("main_2")) | (F.col("node") < F.col("node_2"))
    pairs = (rooted.filter("root != main").join(other, "shingle").filter((F.col("root") != F.col("root_2")) & once & early_enough(percent, F.least("need", "need_2"), *map(F.col, ("size", "at", "size_2", "at_2")))
                                                                     & may_meet(percent, *map(F.col, ("size", "at", "size_2", "at_2"))))
             .withColumn("first", F.col("node") < F.col("node_2")))
    pick = lambda yes, no: F.when(F.col("first"), F.col(yes)).otherwise(F.col(no))
    return (pairs.groupBy(pick("node", "node_2").alias("a"), pick("node_2", "node").alias("b"), pick("size", "size_2").alias("size"), pick("size_2", "size").alias("size_2"))
            .agg(F.count("*").alias("shared"), F.min(F.least("need", "need_2")).alias("need"),
                 F.max(pick("at", "at_2")).alias("last"), F.max(pick("at_2", "at")).alias("last_2"))
            .filter(F.col("shared") >= F.col("need")).filter(can_reach(percent, *map(F.col, ("shared", "size", "last", "size_2", "last_2")))).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Words are runs of characters other than white space, A-Z lower-cased.
    Documents link when their sets share ``percent`` of their union or more,
    and ``component_id`` is the least doc_id that links lead to.  Documents
    without words link with nothing.  Rows without a doc_id have no
    component, and repeated rows are one document each time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.filter("doc_id IS NOT NULL")
    described = working_table(describe(named, words), "jaccard-described")
    known = (described.filter("doc_id IS NULL").groupBy("node").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "node").limit(FREQUENT).toPandas())
    shingles = known["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    sized = described.filter("doc_id IS NOT NULL")
    owners = working_table(sized.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "jaccard-owners")

    met = with_roots(prefixes(named, (shingles[order], known["n"].to_numpy(np.int64)[order]), words, percent), None)
    met = working_table(met.drop("root").dropDuplicates(["shingle", "node"]), "jaccard-met")
    links, roots = None, None
    for seeds in (range(HUBS[0]), range(HUBS[0], sum(HUBS)), None):
        rooted = with_roots(met, roots)
        pairs = hub_pairs(rooted, seeds, percent) if seeds else apart_pairs(rooted, percent)
        found = working_table(alike(named, owners, working_table(pairs, "jaccard-pairs"), words, percent), "jaccard-links")
        links = found if links is None else links.unionByName(found)
        roots = components(links)

    grouped_nodes = owners.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped_nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = grouped_nodes.join(least, "root").select("node", "component_id")
    found = (sized.join(of_node, "node", "left")
             .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
    unnamed = describe(docs.filter("doc_id IS NULL").withColumn("doc_id", F.lit(0).cast("long")), words).filter("doc_id IS NOT NULL")
    none = F.lit(None).cast("long")
    return found.unionByName(unnamed.select(none.alias("doc_id"), F.col("n").alias("n_shingles"), none.alias("component_id")))
