"""Deal documents into shards of nearly equal size on a consistent-hash ring.

Every shard has many virtual nodes on a ring of hashes.  A text belongs to the
first node clockwise from its hash, so equal texts meet, and a further shard
takes only what lies before its own nodes.  No shard takes more than a little
over its fair share: what finds it full continues clockwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.working import working_table

#: Virtual nodes of each shard, and the parts that the documents before a node can be cut into.
NODES, PARTS = 1024, 1024


class Ring:
    """The virtual nodes of ``shards`` shards in clockwise order."""

    def __init__(self, shards: int, nodes: int = NODES):
        placed = sorted((int.from_bytes(hashlib.blake2b(f"{s}:{i}".encode(), digest_size=8).digest(), "little", signed=True), s)
                        for s in range(shards) for i in range(nodes))
        self.shards = shards
        self.positions = np.array([p for p, _ in placed], np.int64)
        self.owners = np.array([s for _, s in placed], np.int32)

    def node(self, hashes: np.ndarray) -> np.ndarray:
        """The first node at or after each hash."""
        return np.searchsorted(self.positions, hashes) % len(self.positions)

    def clockwise(self, node: int) -> Iterator[int]:
        """The shards in the order in which their nodes follow ``node``."""
        met = set()
        for shard in np.roll(self.owners, -node):
            if shard not in met:
                met.add(shard)
                yield int(shard)
                if len(met) == self.shards:
                    return


class Loads:
    """What each shard holds so far, and how much it may hold."""

    def __init__(self, ring: Ring, total: int, slack: float):
        self.ring, self.held, self.most = ring, [0] * ring.shards, total / ring.shards * (1 + slack)

    def place(self, node: int, size: int) -> int | None:
        """Put ``size`` bytes into the first shard with room clockwise from ``node``; None if none has."""
        for shard in self.ring.clockwise(node):
            if self.held[shard] + size <= self.most:
                self.held[shard] += size
                return shard
        return None

    def place_anyway(self, node: int, size: int) -> int:
        """As ``place``, but what fits nowhere goes to the shard that holds least."""
        shard = self.place(node, size)
        if shard is None:
            shard = min(range(self.ring.shards), key=self.held.__getitem__)
            self.held[shard] += size
        return shard


def deal_nodes(sized: DataFrame, ring: Ring, slack: float) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The shard of each node's documents in ``sized`` (node, part, size), and of each part where a node's are split.

    The driver sees sums only: one for each node, and one for each part of the
    nodes that alone could upset the balance, of which there are at most
    ``shards / slack``.
    """
    held = sorted(sized.groupBy("node").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (-r[1], r[0]))
    total = sum(size for _, size, _ in held)
    heavy = [node for node, size, count in held if count > 1 and size > total / ring.shards * slack]
    parts = {node: [] for node in heavy}
    if heavy:
        for node, part, size in sized.filter(F.col("node").isin(heavy)).groupBy("node", "part").agg(F.sum("size")).collect():
            parts[node].append((-size, part))
    loads, whole, split = Loads(ring, total, slack), ring.owners.copy(), {}
    for node, size, _ in held:
        shard = loads.place(node, size)
        if shard is None and node in parts:
            split[node] = np.zeros(PARTS, np.int32)
            for less, part in sorted(parts[node]):
                split[node][part] = loads.place_anyway(node, -less)
        else:
            whole[node] = loads.place_anyway(node, size) if shard is None else shard
    return whole, split


def deal_documents(docs: DataFrame, shards: int = 16, slack: float = 0.01) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for each row of ``docs`` (doc_id, text).

    A document's size is its number of UTF-8 bytes plus one; a null text has no
    bytes.  No shard exceeds the mean by more than ``slack``, or by one
    document if that is larger.  Equal texts share a shard unless they find it
    full.  Slots number a shard's documents from 0 without gaps.  Rows that
    agree in doc_id and text go together; an empty table gives no rows, and
    other columns are ignored.
    """
    ring = Ring(shards)

    @F.pandas_udf("int")
    def node_of(hashes: pd.Series) -> pd.Series:
        return pd.Series(ring.node(hashes.to_numpy()))

    text = F.coalesce("text", F.lit(""))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"),
                        node_of(F.xxhash64(text)).alias("node"), part.alias("part"))
    sized = working_table(sized, "shards-sized")
    whole, split = deal_nodes(sized, ring, slack)

    @F.pandas_udf("int")
    def shard_of(nodes: pd.Series, parts: pd.Series) -> pd.Series:
        dealt = whole[nodes.to_numpy()]
        for node, by_part in split.items():
            there = (nodes == node).to_numpy()
            dealt[there] = by_part[parts[there].to_numpy()]
        return pd.Series(dealt)

    dealt = working_table(sized.select("doc_id", "size", "text_crc32", shard_of("node", "part").alias("shard"), "part"), "shards-dealt")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return (dealt.withColumn("within", within).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))
