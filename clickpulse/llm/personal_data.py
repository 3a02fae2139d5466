"""Find and redact personal data: e-mail and IP addresses, card and phone numbers.

Strict formats with their checks (address parts, Luhn's digit) give the base
spans.  Wider patterns then propose spans that the formats miss: disguised
addresses, phone numbers without a country code, and numbers next to others.
Boosted trees judge these by their form and the words around them.  They learn
from confirmed values rewritten in such ways, and from proposals that are wrong
by their own checks or lie on data of another kind.  Those above a threshold
calibrated for precision are added.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.working import working_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone"]
_NAME = r"[A-Za-z0-9._%+-]"
#: Possessive quantifiers and the looks behind keep each scan linear in long runs.
FORMATS = {
    "email": rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Disguised addresses, and runs of numbers that may hold card and phone numbers.
DISGUISED = r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[(\[](?:at|@)[)\]] ?[a-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[a-z0-9-]++)++"
NUMBERS = r"(?<![0-9A-Za-z])\+?[(]?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+"
#: How card numbers are printed, and numbers that are dates, spans of years or amounts.
CARD_LAYOUT = r"^(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3}(?:[\x20-][0-9]{1,3})?|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5})$"
NO_PHONE = r"^(?:(?:19|20)[0-9]{2}[\x20.-]+[0-9]{1,4}(?![0-9]).*|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2}.*|[0-9]{1,3}(?:\.[0-9]{3})+)$"
PHONE_WORDS = "tel|phone|fax|call|mobile|mobil"
#: Groups of digits that one number has at most.
GROUPS = 6
EMAIL, IP, CARD, PHONE = range(len(KINDS))
_SPAN = "struct<start:int,kind:int,end:int>"
_STEP = 256
#: Characters of a block of text when it is cut at spans, so that a cut reads no more than it takes and two blocks.
_BLOCK = 1024


def running(values: str, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over the first 1, 2, ... elements of array column ``values``, taken in steps so that long arrays stay cheap."""
    empty = F.array().cast("array<bigint>")
    last = lambda xs: F.element_at(xs, -1)
    add = lambda done, x: F.concat(done, F.array(F.when(F.size(done) > 0, combine(last(done), x)).otherwise(x)))
    fold = lambda xs: F.aggregate(xs, empty, add)
    steps = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _STEP).cast("int")), lambda b: fold(F.slice(values, b * _STEP + 1, _STEP)))

    def joined(steps: Column, ends: Column) -> Column:
        return F.flatten(F.transform(steps, lambda s, b: F.when(b > 0, F.transform(s, lambda x: combine(F.element_at(ends, b), x))).otherwise(s)))

    both = F.transform(F.array(steps), lambda s: F.struct(s.alias("steps"), fold(F.transform(s, last)).alias("ends")))
    whole = F.element_at(F.transform(both, lambda x: joined(x["steps"], x["ends"])), 1)
    return F.when(F.size(values) > 0, whole).otherwise(empty)


def with_matches(docs: DataFrame, pattern: str, out: str) -> DataFrame:
    """Add ``out``: start, end (code points), value, and up to 24 characters
    before and 8 after, for each match of ``pattern`` in column text."""
    between, lengths, ends = (f"{out}_{name}" for name in ("between", "lengths", "ends"))
    found = docs.withColumn(out, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    found = found.withColumn(between, F.when(F.size(out) > 0, F.split("text", pattern, -1)))
    size = lambda gap, value: (F.length(gap) + F.length(value)).cast("bigint")
    found = found.withColumn(lengths, F.when(F.size(out) > 0, F.zip_with(F.slice(between, 1, F.size(out)), F.col(out), size)))
    found = found.withColumn(ends, F.when(F.size(out) > 0, running(lengths, lambda total, x: total + x)))
    match = lambda value, i: F.struct(
        (F.element_at(ends, i + 1) - F.length(value)).cast("int").alias("start"), F.element_at(ends, i + 1).cast("int").alias("end"), value.alias("value"),
        F.right(F.element_at(between, i + 1), F.lit(24)).alias("before"), F.left(F.element_at(between, i + 2), F.lit(8)).alias("after"))
    return found.withColumn(out, F.transform(out, match)).drop(between, lengths, ends)


def luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    def counted(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + counted(i)) % 10 == 0


def passes(kind: str, value: Column) -> Column:
    """The check that a match of a kind's format must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = lambda part: F.when(F.length(F.ltrim(part, F.lit("0"))) > 3, False).otherwise(F.concat(F.lit("0"), F.right(part, F.lit(3))).cast("int") <= 255)
        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def propose(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (the confirmed spans), ``known`` (the same with their values) and ``proposals`` (matches of the wider patterns)."""
    found = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind, pattern in FORMATS.items():
        found = with_matches(found, pattern, f"_{kind}")

    def confirmed(no: int, kind: str) -> Column:
        return F.transform(F.filter(f"_{kind}", lambda m: passes(kind, m["value"])), lambda m: m.withField("kind", F.lit(no)))

    found = found.withColumn("known", F.concat(*(confirmed(no, kind) for no, kind in enumerate(KINDS)))).drop(*(f"_{k}" for k in KINDS))
    found = found.withColumn("base", F.array_sort(F.transform("known", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))))
    found = with_matches(with_matches(found, DISGUISED, "_disguised"), NUMBERS, "_numbers")
    wide = [F.transform(name, lambda m: m.withField("kind", F.lit(kind))) for name, kind in (("_disguised", EMAIL), ("_numbers", CARD))]
    return found.withColumn("proposals", F.concat(*wide)).drop("_disguised", "_numbers")


def numbers_within(runs: DataFrame) -> DataFrame:
    """Each stretch of up to ``GROUPS`` whole groups of digits in a run of numbers, as a card and as a phone number."""
    found = with_matches(runs.withColumn("text", F.col("value")), "[0-9]+", "groups")
    joined = lambda part: F.array_join(F.transform(part, lambda g: F.concat(g["value"], g["after"])), "")

    def stretch(i: Column, n: Column) -> Column:
        first, last = F.element_at("groups", i), F.element_at("groups", i + n - 1)
        sign = F.regexp_extract(first["before"], r"\+?[(]?$", 0)
        return F.struct((F.col("start") + first["start"] - F.length(sign)).alias("start"), (F.col("start") + last["end"]).alias("end"),
                        F.concat(sign, joined(F.slice("groups", i, n - 1)), last["value"]).alias("value"))

    whole = F.size("groups") - F.when(F.col("after").rlike("^[A-Za-z]"), 1).otherwise(0)
    lengths = lambda i: F.sequence(F.lit(1), F.least(F.lit(GROUPS), whole - i + 1))
    every = F.when(whole > 0, F.flatten(F.transform(F.sequence(F.lit(1), whole), lambda i: F.transform(lengths(i), lambda n: stretch(i, n)))))
    digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
    return (found.select("_row", "before", "after", F.explode(F.filter(every, lambda s: digits(s).between(7, 19))).alias("s"))
            .select("_row", "s.*", "before", "after", F.explode(F.array(F.lit(CARD), F.lit(PHONE))).alias("kind")))


FEATURES = ["kind", "digits", "groups", "first", "longest", "parts", "round", "dotted", "dashed", "checked", "named", "labelled"]


def with_features(spans: DataFrame) -> DataFrame:
    """Describe a proposal (kind, value, before, after) by numbers: its form, whether it
    passes its kind's own check (``checked``), and words nearby that name a kind."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    groups = F.split(F.regexp_replace("value", "^[^0-9]+", ""), "[^0-9]+")
    near = F.lower(F.concat("before", F.lit(" "), "after"))
    number = lambda c: c.cast("double")
    phone = F.length("_digits").between(7, 15) & ~F.col("value").rlike(NO_PHONE) & (F.col("value").rlike("[^0-9]") | near.rlike(PHONE_WORDS))
    checked = (F.when(F.col("kind") == EMAIL, F.col("value").rlike(r"[A-Za-z]{2,}$"))
               .when(F.col("kind") == CARD, F.when(F.col("value").rlike(CARD_LAYOUT), passes("card", F.col("value"))).otherwise(False)).otherwise(phone))
    return spans.withColumns({"_digits": digits, "_groups": groups}).withColumns({
        "digits": number(F.length("_digits")), "groups": number(F.size("_groups")), "first": number(F.length(F.element_at("_groups", 1))),
        "longest": number(F.array_max(F.transform("_groups", F.length))), "parts": number(F.length("value") - F.length("_digits")),
        "round": number(F.col("value").contains("(")), "dotted": number(F.col("value").contains(".")), "dashed": number(F.col("value").contains("-")),
        "checked": number(checked), "named": number(near.rlike(PHONE_WORDS)), "labelled": number(near.rlike("card|visa|credit|carte|karte|tarjeta")),
    }).drop("_digits", "_groups")


def rewritten(known: DataFrame) -> DataFrame:
    """Confirmed values as the strict formats would miss them, label 1; and phone
    numbers' digits grouped like columns of numbers, label 0."""
    value, pick = F.col("value"), lambda *ways: F.element_at(F.array(*map(F.lit, ways)), F.pmod(F.xxhash64("value", "before"), F.lit(len(ways))).cast("int") + 1)
    domain = F.substring_index(value, "@", -1)
    disguised = lambda dot: F.concat(F.substring_index(value, "@", 1), pick(" [at] ", "(at)", " (at) ", "[at]", " [@] "), F.replace(domain, F.lit("."), dot))
    column = lambda size: F.regexp_replace(F.regexp_replace(value, "[^0-9]", ""), f"([0-9]{{{size}}})(?=[0-9])", "$1 ")
    way = lambda value, label: F.struct(value.alias("value"), F.lit(label).alias("label"))
    ways = (F.when(F.col("kind") == EMAIL, F.array(way(disguised(F.lit(".")), 1.0), way(disguised(pick(" [dot] ", "(dot)", " (dot) ")), 1.0)))
            .when(F.col("kind") == CARD, F.array(way(value, 1.0), way(column(4), 1.0)))
            .when(F.col("kind") == PHONE, F.array(way(value, 1.0), way(F.ltrim(value, F.lit("+")), 1.0), way(F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]+", ""), 1.0),
                                                  way(column(4), 0.0), way(column(5), 0.0))))
    return known.select("kind", "before", "after", "part", F.explode(ways).alias("w")).select("kind", "w.*", "before", "after", "part")


@dataclass
class Judge:
    """Boosted trees over ``FEATURES`` and the least probability that selects a span."""

    trees: GBTClassificationModel
    least: float

    def probability(self, spans: DataFrame) -> DataFrame:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spans)
        return self.trees.transform(rows).withColumn("p", F.element_at(vector_to_array("probability"), 2))


def fit_judge(known: DataFrame, wrong: DataFrame, precision: float = 0.98) -> Judge | None:
    """Train on all examples: ``known`` values rewritten, and ``wrong`` proposals (with features).

    Features are few small numbers, so equal examples are counted and weigh as
    many.  One part of them trains, the other chooses the threshold: the least
    with ``precision`` among what it selects.  None when the examples are all of
    one sort, or no threshold will do.
    """
    right = with_features(rewritten(known)).select(*FEATURES, "label", "part")
    every = right.unionByName(wrong.select(*FEATURES, F.lit(0.0).alias("label"), "part"))
    counted = working_table(every.groupBy(*FEATURES, "label", "part").agg(F.count("*").cast("double").alias("n")), "pii-examples")
    sorts = {(r["part"], r["label"]) for r in counted.select("part", "label").distinct().collect()}
    if len(sorts) < 4:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counted)
    trees = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, stepSize=0.3, seed=1, checkpointInterval=-1, weightCol="n").fit(rows.filter("part = 0"))
    tested = trees.transform(rows.filter("part = 1")).select(F.floor(F.element_at(vector_to_array("probability"), 2) * 100).alias("percent"), "label", "n")
    right, chosen, least = 0.0, 0.0, None
    for r in tested.groupBy("percent").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("percent")).collect():
        right, chosen = right + r["right"], chosen + r["n"]
        if right >= precision * chosen and r["percent"] >= 50:
            least = r["percent"] / 100
    return least and Judge(trees, least)


def apart(spans: DataFrame) -> DataFrame:
    """Per _row, ``added``: its spans, of which the longest and then the likeliest stay where some overlap."""
    before = Window.partitionBy("_row").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True)).cast("int")
    chained = spans.withColumn("begins", begins).withColumn("chain", F.col("begins") + F.coalesce(F.sum("begins").over(before), F.lit(0)))
    ranked = F.array_sort(F.collect_list(F.struct((F.col("start") - F.col("end")).alias("size"), (-F.col("p")).alias("p"), "start", "kind", "end")))
    free = lambda done, s: ~F.exists(done, lambda d: (d["start"] < s["end"]) & (d["end"] > s["start"]))
    add = lambda done, s: F.when(free(done, s), F.concat(done, F.array(F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))).otherwise(done)
    chosen = chained.groupBy("_row", "chain").agg(ranked.alias("ranked")).select("_row", F.aggregate("ranked", F.array().cast(f"array<{_SPAN}>"), add).alias("chosen"))
    return chosen.groupBy("_row").agg(F.flatten(F.collect_list("chosen")).alias("added"))


def beside_known(wide: DataFrame, base: DataFrame) -> DataFrame:
    """The spans of ``wide`` that overlap no span of their own kind in ``base``, with ``other``: whether one of another kind does."""
    blank = [F.lit(None).cast(wide.schema[c].dataType).alias(c) for c in ("value", "before", "after")]
    both = (wide.select("*", F.col("end").alias("at"), F.lit(0).alias("found"))
            .unionByName(base.select("_row", "start", "end", "kind", *blank, F.col("start").alias("at"), F.lit(1).alias("found"))))
    before = Window.partitionBy("_row").orderBy("at", "found").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = [F.max(F.when((F.col("found") == 1) & (F.col("kind") == kind), F.col("end"))).over(before).alias(f"reach_{kind}") for kind in range(len(KINDS))]
    meets = lambda same: F.coalesce(F.greatest(*(F.when((F.col("kind") == kind) == F.lit(same), F.col(f"reach_{kind}")) for kind in range(len(KINDS)))) > F.col("start"), F.lit(False))
    return both.select("*", *reach).filter((F.col("found") == 0) & ~meets(True)).select(*wide.columns, meets(False).alias("other"))


def find_personal_data(docs: DataFrame, drop_text: bool = True) -> DataFrame:
    """Add ``base`` and ``spans`` to ``docs`` (with a column text): arrays of (start, kind, end) in order.

    Positions count code points from 0, ends excluded, and ``kind`` is a place
    in ``KINDS``.  ``spans`` holds the base spans and those that the trees add,
    which overlap no other span.  The trees learn from the base spans of
    ``docs``, so they add nothing where these are few.  A null text counts as
    empty.  Other columns stay, unless they are named base, spans, known or proposals.
    """
    found = propose(docs.drop("base", "spans", "known", "proposals")).withColumn("_row", F.monotonically_increasing_id())
    held = working_table(found.drop("text") if drop_text else found, "pii-proposals")
    part = F.pmod(F.xxhash64("value"), F.lit(2)).alias("part")
    known = held.select(F.explode("known").alias("x")).select("x.*").filter(F.col("kind") != IP).select("*", part)
    wide = held.filter(F.size("proposals") > 0).select("_row", F.explode("proposals").alias("x")).select("_row", "x.*")
    columns = ["_row", "start", "end", "value", "before", "after", "kind"]
    wide = wide.filter(F.col("kind") == EMAIL).select(columns).unionByName(numbers_within(wide.filter(F.col("kind") == CARD)).select(columns))
    wide = beside_known(wide, held.select("_row", F.explode("base").alias("b")).select("_row", "b.*"))
    judged = working_table(with_features(wide).select("_row", "start", "end", "other", *FEATURES, part), "pii-judged")
    judge = fit_judge(known, judged.filter("other OR checked = 0"))
    if not judge:
        return held.withColumn("spans", F.col("base")).drop("_row", "known", "proposals")
    likely = judge.probability(judged.filter("NOT other AND checked = 1")).filter(F.col("p") >= judge.least)
    added = working_table(apart(likely.select("_row", "start", "end", "kind", "p")), "pii-added")
    return (held.join(added, "_row", "left")
            .withColumn("spans", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>")))))
            .drop("_row", "known", "proposals", "added"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Where spans overlap, the first one names the whole stretch.  A null text stays null.
    """
    columns = docs.columns
    found = find_personal_data(docs.withColumn("_null", F.col("text").isNull()), drop_text=False)
    found = found.withColumn("_to", F.transform("spans", lambda s: s["end"].cast("bigint")))
    found = found.withColumns({"_to": running("_to", F.greatest), "_blocks": F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))})
    label = lambda s: F.element_at(F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS)), s["kind"] + 1)

    def cut(at: Column, end: Column) -> Column:
        first = F.floor(at / _BLOCK).cast("int")
        blocks = F.slice("_blocks", first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(blocks, ""), (at - first * _BLOCK + 1).cast("int"), (end - at).cast("int"))

    def replaced(s: Column, i: Column) -> Column:
        at = F.when(i > 0, F.element_at("_to", i)).otherwise(0)
        return F.when(s["start"] >= at, F.concat(cut(at, s["start"]), label(s))).otherwise("")

    clean = F.concat(F.array_join(F.transform("spans", replaced), ""), cut(F.element_at("_to", -1), F.length("text")))
    text = F.when(F.col("_null"), None).when(F.size("spans") == 0, F.col("text")).otherwise(clean)
    return found.withColumn("text", text).select(*(f"`{c}`" for c in columns))
