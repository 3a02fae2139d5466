"""What shoppers do over time and across items: visits, related and trending items, recommendations, retention.

Each starts with an aggregate that Spark combines on every task: a shopper or
an item with very many events becomes few rows before anything is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.columns import epoch_floor, utc_date
from clickpulse.session import run_folder

#: Items of one shopper that are paired in one go.
PAIRED = 512
#: Shoppers with more items than that whose pairs are counted from marks on the items instead.
WIDEST = 8
#: Items of one shopper whose suggestions are compared in one task.
COMPARED = 10_000


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` once for the steps that read them, and read them back."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def visits(events: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Each shopper's events grouped into visits: a new one begins after more than ``gap_seconds`` without an event.

    Events in the same ``gap_seconds`` of the clock always share a visit.  So
    only such slots are put in order, of which a shopper has few, however many
    events they hold.
    """
    gap = gap_seconds * 1_000_000
    slot = F.floor(F.unix_micros("timestamp") / gap)
    counted = (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("user_id", slot.alias("slot"), "item_id", "session_id")
               .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("events"),
                    F.count_if(F.col("interaction_type") == "purchase").alias("purchases")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = (counted.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("begins", F.when(F.coalesce(idle > gap, F.lit(True)), F.col("first")))
             .select("user_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("visit_start")))
    return (counted.join(slots, ["user_id", "slot"]).groupBy("user_id", "visit_start")
            .agg(F.max("last").alias("visit_end"), F.sum("events").alias("event_count"), F.count_distinct("item_id").alias("items"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct(F.when(F.col("purchases") > 0, F.col("session_id"))).alias("purchase_sessions")))


def item_views(events: DataFrame) -> DataFrame:
    """(user_id, item_id), once for each item that a shopper viewed."""
    return (events.where((F.col("interaction_type") == "view") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            .select("user_id", "item_id").distinct())


def numbered_items(views: DataFrame) -> DataFrame:
    """(number, item_id) of each viewed item.  Numbers are in the order of the ids, and much cheaper to compare and send."""
    in_order = views.select("item_id").distinct().orderBy("item_id")
    return stored(in_order.select(F.monotonically_increasing_id().alias("number"), "item_id"), "numbered_items")


def with_ids(rows: DataFrame, items: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the ids of ``items`` instead of their numbers in ``columns``."""
    for column in columns:
        ids = items.select(F.col("number").alias(column), F.col("item_id").alias("id"))
        rows = rows.join(ids, column).select(*(F.col("id").alias(c) if c == column else c for c in rows.columns))
    return rows


def shared_shoppers(views: DataFrame) -> DataFrame:
    """(a, b, shared): how many shoppers viewed both items, for each pair a < b with any.

    A shopper's items are cut into lists of about ``PAIRED``, and each pair of
    lists is a piece of work of its own.  A shopper who viewed the whole
    catalog is thus spread over many tasks.  Pairs are counted where they are
    made, so what travels is bounded by the pairs of items, not of views.
    """
    # At most one row for each PAIRED views, so it is small.
    sizes = views.groupBy("user_id").agg(F.ceil(F.count("*") / PAIRED).alias("lists")).where("lists > 1")
    lists = F.coalesce("lists", F.lit(1))
    listed = (views.join(F.broadcast(sizes), "user_id", "left")
              .select("user_id", "item_id", F.pmod(F.xxhash64("item_id"), lists).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), lists - 1)).alias("other")))
    work = (listed.select("user_id", "item_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .groupBy("user_id", "low", "high")
            .agg(F.collect_list(F.when(F.col("part") == F.col("low"), F.col("item_id"))).alias("items"),
                 F.collect_list(F.when(F.col("part") == F.col("high"), F.col("item_id"))).alias("other_items")))
    pairs = (work.select("low", "high", F.explode("items").alias("one"), "other_items")
             .select("low", "high", "one", F.explode("other_items").alias("two"))
             .where("low < high OR one < two"))
    return pairs.groupBy(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).agg(F.count("*").alias("shared"))


def ranked(rows: DataFrame, key: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each ``key``, with their ``rank`` from 1."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)


def widest_shoppers(views: DataFrame) -> DataFrame:
    """(user_id, bit): up to ``WIDEST`` shoppers with the most items, of those with more than ``PAIRED``, numbered from 0."""
    sizes = views.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED)
    most = sizes.orderBy(F.desc("n"), "user_id").limit(WIDEST)
    return most.agg(F.collect_list("user_id").alias("users")).select(F.posexplode("users").alias("bit", "user_id"))


def related_items(views: DataFrame, k: int = 10) -> DataFrame:
    """For each item the ``k`` whose viewers are most alike: shoppers who viewed both, by those who viewed either.

    A shopper with much of the catalog would pair nearly all items.  So items
    are marked with the widest shoppers who viewed them, and only the others'
    pairs are made; marks that two items share count on top.  Of the items
    that share nothing but marks with a given one, those with the fewest
    viewers are the most alike.  So the first few of each set of marks will do.
    """
    widest = F.broadcast(widest_shoppers(views))
    mark = F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("bit")))
    items = views.join(widest, "user_id", "left").groupBy("item_id").agg(F.count("*").alias("n"), F.coalesce(mark, F.lit(0)).alias("marks"))
    item = F.struct("item_id", "n", "marks")
    others = views.join(widest, "user_id", "left_anti").join(items, "item_id").select("user_id", item.alias("item_id"))
    in_common = F.bit_count(F.col("a.marks").bitwiseAND(F.col("b.marks"))).cast("long")
    pairs = shared_shoppers(others).select(F.inline(F.array(F.struct("a", "b", "shared"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))))
    marked = items.where("marks != 0")
    fewest = ranked(marked, "marks", ["n", "item_id"], k + 1).select(item.alias("b"))  # one may be the item itself
    by_marks = marked.select(item.alias("a")).join(F.broadcast(fewest), (in_common > 0) & (F.col("a.item_id") != F.col("b.item_id")))
    shared = F.col("shared") + in_common
    both = (pairs.unionByName(by_marks.withColumn("shared", F.lit(0).cast("long")))
            .select(F.col("a.item_id").alias("item_id"), F.col("b.item_id").alias("related_item_id"), shared.alias("shared_shoppers"),
                    (shared / (F.col("a.n") + F.col("b.n") - shared)).alias("similarity")))
    order = [F.desc("similarity"), "related_item_id"]
    # An item may come from both, by marks with too small a number; twice as many rows hold the first k.
    first = (ranked(both.repartition("item_id"), "item_id", order, 2 * k).groupBy("item_id", "related_item_id")
             .agg(F.max("shared_shoppers").alias("shared_shoppers"), F.max("similarity").alias("similarity")))
    return ranked(first, "item_id", order, k).select("item_id", "rank", "related_item_id", "shared_shoppers", "similarity")


def recommended_items(views: DataFrame, related: DataFrame, k: int = 10, items: DataFrame | None = None) -> DataFrame:
    """For each shopper up to ``k`` items related to viewed ones but not viewed yet, with the viewed item that suggests each most.

    All related pairs are put in order once, the most alike first.  A pair's
    place in that order then stands for its items and similarity: an item's
    first place is its best reason, and a shopper's first places are the
    recommendations.  A view brings all that its item suggests as one row.
    Where one item alone suggests ``k`` new ones, whatever comes after those
    is left out before the rest is sorted.  What is suggested to a shopper
    with very many items is compared in several tasks.

    Where ``views`` and ``related`` hold numbers, ``items`` has their ids (see ``numbered_items``).
    """
    pairs = stored(related.select("item_id", "related_item_id", "similarity"), "related_items")
    in_order = pairs.orderBy(F.desc("similarity"), "related_item_id", "item_id")
    placed = stored(in_order.withColumn("place", F.monotonically_increasing_id()), "related_in_order")
    suggested = (placed.groupBy("item_id").agg(F.collect_list(F.struct("related_item_id", "place")).alias("s"))
                 .select("item_id", F.col("s.related_item_id").alias("items"), F.col("s.place").alias("places")))
    # At most one row for each COMPARED views, so it is small.
    wide = views.groupBy("user_id").agg(F.ceil(F.count("*") / COMPARED).alias("parts")).where("parts > 1")
    brought = views.join(suggested, "item_id", "left").join(F.broadcast(wide), "user_id", "left")

    def piece(part: Column, viewed: Column, items: Column, places: Column) -> Column:
        return F.struct(part.alias("part"), viewed.alias("viewed"), items.alias("items"), places.alias("places"))

    def part_of(item: Column) -> Column:
        return F.pmod(F.xxhash64(item), "parts")

    item, nothing = F.col("item_id"), F.lit(None)
    whole = F.array(piece(F.lit(0).cast("long"), item, F.col("items"), F.col("places")))
    one_each = F.transform(F.arrays_zip("items", "places"), lambda s: piece(part_of(s["items"]), nothing, F.array(s["items"]), F.array(s["places"])))
    apart = F.concat(F.array(piece(part_of(item), item, nothing, nothing)), F.coalesce(one_each, F.array()))
    lists = (brought.select("user_id", F.inline(F.when(F.col("parts").isNull(), whole).otherwise(apart)))
             .repartition("user_id", "part").groupBy("user_id", "part")  # lists of lists would be larger to send
             .agg(F.collect_list("viewed").alias("viewed"), F.collect_list("items").alias("items"), F.collect_list("places").alias("places")))
    enough = F.array_min(F.zip_with("items", "places", lambda i, p: F.when((F.size(i) >= k) & ~F.arrays_overlap(i, F.col("viewed")), F.array_max(p))))
    every = (lists.select("user_id", "viewed", enough.alias("enough"), F.flatten("places").alias("place"), F.flatten("items").alias("item"))
             .select("user_id", "viewed", "enough", F.arrays_zip("place", "item").alias("s")))
    near = F.when(F.col("enough").isNull(), F.col("s")).otherwise(F.filter("s", lambda s: s["place"] <= F.col("enough")))
    in_turn = every.select("user_id", "viewed", F.sort_array(near).alias("s"))
    new = F.slice(F.array_except("s.item", "viewed"), 1, k)  # still in order, each once
    first = in_turn.select("user_id", F.explode(F.transform(new, lambda i: F.get("s.place", F.array_position("s.item", i).cast("int") - 1))).alias("place"))
    # Led by a number, rows sort faster than by names alone.
    best = Window.partitionBy(F.xxhash64("user_id"), "user_id").orderBy("place")
    named = placed if items is None else with_ids(placed, items, "item_id", "related_item_id")
    return (first.select("user_id", "place", F.row_number().over(best).alias("rank")).where(F.col("rank") <= k).join(named, "place")
            .select("user_id", "rank", F.col("related_item_id").alias("item_id"), F.col("item_id").alias("because_item_id"), "similarity"))


def trending_items(events: DataFrame, k: int = 10) -> DataFrame:
    """For each UTC hour the ``k`` items that gained most viewers over the hour before."""
    hour = epoch_floor("timestamp", 3600)
    viewed = events.where((F.col("interaction_type") == "view") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                          & F.col("timestamp").isNotNull())
    viewers = (viewed.select(hour.alias("hour"), "item_id", "user_id").distinct()
               .groupBy("hour", "item_id").agg(F.count("*").alias("viewers")))
    earlier = Window.partitionBy("item_id").orderBy("hour")
    follows = F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(earlier)) == 3600
    gained = viewers.withColumn("gain", F.col("viewers") - F.when(follows, F.lag("viewers").over(earlier)).otherwise(0)).where("gain > 0")
    return (ranked(gained, "hour", [F.desc("gain"), F.desc("viewers"), "item_id"], k)
            .select("hour", "rank", "item_id", "viewers", "gain"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Shoppers by the day they were first seen, and how many of them have events on that and each later day."""
    days = (events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("user_id", utc_date("timestamp").alias("day")).distinct())
    since = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = since.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return (active.withColumn("shoppers", size).withColumn("retention", F.col("active") / F.col("shoppers"))
            .select("cohort_day", "days_after", "shoppers", "active", "retention"))
