"""Mix sources to target weights: how many copies of each document a training
mix takes, so that every source's words come near its target.

Each source's expected number of copies per document is rounded by the pivotal
method.  Two documents with fractional parts pass words to and fro at random
until one part becomes 0 or 1; the other meets the next document.  What is left
of a block of documents meets the rest of other blocks one level up, so a source
of any size ends with a single document to round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.working import WORD, working_table
from clickpulse.operators.sequence import with_partition_offsets

#: Documents that one block of the reduction tree folds.
BLOCK = 64


def ranked_sources(sizes: DataFrame) -> DataFrame:
    """One row per source: source, source_size, documents, and its rank from 0 by code point, null last."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    held = working_table(with_partition_offsets(per_source.orderBy(F.col("source").asc_nulls_last())), "mix-sources")
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy("partition").agg(F.count("*").alias("n")).select("partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return held.join(starts, "partition").select("source", "source_size", "documents", (F.col("start") + F.col("offset")).alias("rank"))


def source_targets(sources: DataFrame, weights: list[float], most_copies: int) -> DataFrame:
    """Add ``target``: each source's share of all words by weight.  A target
    stops at ``most_copies`` times the source; the others share the excess."""
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights)).cast("int") + 1))
    limit = F.col("source_size") * float(most_copies)
    total, free = weighted.agg(F.sum("source_size").cast("double"), F.sum("weight")).first()
    per_weight, capped = (total or 0.0) / (free or 1.0), 0
    while total:
        above = F.col("weight") * per_weight > limit
        n, held, free = weighted.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if n == capped or not free:
            break
        per_weight, capped = (total - held) / free, n
    return weighted.withColumn("target", F.least(F.col("weight") * per_weight, limit)).drop("weight", "rank")


def _draw(*of: Column) -> Column:
    """A number from 0 to 1 that depends on ``of`` alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 53)) / float(1 << 53)


def _meet(state: Column, new: Column) -> Column:
    """Let the open document of ``state`` and ``new`` pass words until one is settled."""
    old = state["open"]
    gain = F.least(old["size"] * (1 - old["part"]), new["size"] * new["part"])
    loss = F.least(old["size"] * old["part"], new["size"] * (1 - new["part"]))
    old_gains = _draw(old["draw"], new["draw"]) * (gain + loss) < loss
    moved = F.when(old_gains, gain).otherwise(-loss)
    old_settles = F.when(old_gains, old["size"] * (1 - old["part"]) <= new["size"] * new["part"]) \
        .otherwise(old["size"] * old["part"] <= new["size"] * (1 - new["part"]))
    old_end = old.withField("part", F.when(old_settles, old_gains.cast("double")).otherwise(old["part"] + moved / old["size"]))
    new_end = new.withField("part", F.when(old_settles, new["part"] - moved / new["size"]).otherwise((~old_gains).cast("double")))
    met = F.struct(F.when(old_settles, new_end).otherwise(old_end).alias("open"),
                   F.concat(state["settled"], F.array(F.when(old_settles, old_end).otherwise(new_end))).alias("settled"))
    return F.when(old.isNull(), F.struct(new.alias("open"), state["settled"].alias("settled"))).otherwise(met)


def round_parts(rows: DataFrame, seed: int) -> DataFrame:
    """Turn ``part`` (0 to 1) of ``rows`` (source, documents, draw, doc_id, size, part) into 0 or 1.

    ``size`` is above 0, ``documents`` counts the source's rows, and ``draw``
    is a random long.  Each source keeps its sum of size * part but for at
    most half of one document.  Returns source, draw, doc_id, size and part.
    """
    item = "struct<draw:bigint,doc_id:bigint,size:bigint,part:double>"
    start = F.struct(F.lit(None).cast(item).alias("open"), F.array().cast(f"array<{item}>").alias("settled"))
    items = F.array_sort(F.collect_list(F.struct("draw", "doc_id", "size", "part")))
    ends = F.concat(F.transform("end.settled", lambda x: F.struct(x.alias("row"), F.lit(False).alias("open"))),
                    F.array(F.struct(F.col("end.open").alias("row"), F.lit(True).alias("open"))))
    left, settled, blocks = rows, [], F.ceil(F.col("documents") / BLOCK)
    while True:
        folded = (left.withColumn("blocks", blocks)
                  .groupBy("source", "blocks", F.pmod(F.xxhash64("draw", F.lit(seed + len(settled))), "blocks").alias("block"))
                  .agg(F.aggregate(items, start, _meet).alias("end")))
        level = working_table(folded.select("source", "blocks", F.explode(ends).alias("x")).select("source", "blocks", "x.open", "x.row.*"), "mix-level")
        at_top = F.col("open") & (F.col("blocks") == 1)
        settled.append(level.filter(~F.col("open") | at_top).withColumn("part", F.round("part")).select("source", "draw", "doc_id", "size", "part"))
        left, blocks = level.filter("open AND blocks > 1"), F.ceil(F.col("blocks") / BLOCK)
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def even_out(rounded: DataFrame) -> DataFrame:
    """Flip one document of each source, where that brings the source nearer its sum of size * share.

    Rounding leaves a source off by up to half of a document, which may be its
    longest.  The document closest in size to what is missing, or too much,
    makes up for it.  ``rounded`` has source, share, draw, size and part.
    """
    off = F.sum(F.col("size") * (F.col("share") - F.col("part")))
    gaps = rounded.groupBy(F.col("source").alias("_source")).agg(off.alias("gap"))
    flips = F.col("part") == F.when(F.col("gap") > 0, 0.0).otherwise(1.0)
    rest = F.abs(F.col("size") - F.abs("gap"))
    best = (rounded.join(gaps, F.col("source").eqNullSafe(F.col("_source"))).filter(flips & (rest < F.abs("gap")) & (F.col("share") > 0))
            .groupBy("_source").agg(F.min(F.struct(rest.alias("rest"), "draw")).alias("best"))
            .select(F.col("best.draw").alias("draw"), F.lit(True).alias("flip")))
    return rounded.join(best, "draw", "left").withColumn("part", F.when(F.col("flip"), 1 - F.col("part")).otherwise(F.col("part"))).drop("flip")


def mix_sources(docs: DataFrame, weights: list[float], most_copies: int = 3, seed: int = 0) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, copies and source for each row of ``docs`` (doc_id, source, text).

    ``size`` counts the words of the text (null: 0) and ``taken`` is size *
    copies.  Sources take ``weights`` in turn, by code point and null last.
    Documents without words get the whole copies of their source.  Repeated
    rows are rounded one by one, and a rerun gives the same copies.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.monotonically_increasing_id()))
    sizes = working_table(docs.select("doc_id", "source", words.alias("size"), draw.alias("draw")), "mix-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = working_table(source_targets(ranked_sources(sizes), weights, most_copies)
                            .withColumns({"whole": F.floor(rate), "share": rate - F.floor(rate)}), "mix-targets")

    def with_source(rows: DataFrame) -> DataFrame:
        own = sources.withColumnRenamed("source", "_source")
        return rows.join(own, rows["source"].eqNullSafe(own["_source"])).drop("_source")

    rounded = with_source(round_parts(with_source(sizes.filter("size > 0")).withColumn("part", F.col("share")), seed))
    rounded = even_out(rounded.select("source", "share", "draw", "doc_id", "size", "part")).select("source", "doc_id", "size", "part")
    wordless = sizes.filter("size = 0").select("source", "doc_id", "size", F.lit(0.0).alias("part"))
    copies = (F.col("whole") + F.col("part")).cast("long")
    return (with_source(rounded.unionByName(wordless))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"), "source"))
