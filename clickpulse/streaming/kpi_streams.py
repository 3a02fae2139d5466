"""The KPI streams: the Structured Streaming queries that fill the eight KPI
tables.

Windowed KPIs (item counts per second, active users per 5 minutes, revenue
per minute, events per second) keep their windows in state under an event-time
watermark and emit each changed window in update mode; the item KPI and
events per second share one query over per-(second, item) counts.  The
keyed totals (users, funnel, categories) share one stateful aggregate over
(kind, key) rows.  Every query writes its changed rows through
``foreachBatch`` into a keyed changelog table (``clickpulse.streaming.store``),
so replaying a micro-batch after a failure rewrites the same partition and
never double counts.  Each query has its own checkpoint, which holds source
offsets and state.  No micro-batch reads a table's whole history: see
``item_handler`` and ``totals_handler``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.columns import safe_ratio
from clickpulse.operators import kpis
from clickpulse.operators.analytics import SKETCH_RSD
from clickpulse.streaming import store

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Seconds that a record may lag behind the newest event time before windowed KPIs drop it.
DELAY = 60
WATERMARK = f"{DELAY} seconds"

_LONG, _DOUBLE, _STR, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


@dataclass(frozen=True)
class Table:
    """A stored KPI table: its folder name, key columns and schema."""
    name: str
    keys: tuple[str, ...]
    schema: T.StructType


TABLES: dict[str, Table] = {t.name: t for t in [
    Table("item_counts", ("item_id", "window_start"), _schema(("window_start", _TS), ("item_id", _STR), ("cnt", _LONG))),
    Table("item", ("item_id",), _schema(("item_id", _STR), ("max_per_sec", _LONG), ("min_per_sec", _LONG),
                                       ("total_interactions", _LONG))),
    Table("user", ("user_id",), _schema(("user_id", _STR), ("total_interactions", _LONG))),
    Table("avg", ("doc_id",), _schema(("doc_id", _STR), ("avg_interactions_per_user", _DOUBLE))),
    Table("user_count", ("doc_id",), _schema(("doc_id", _STR), ("users", _LONG), ("records", _LONG))),
    Table("item_closed", ("item_id",), _schema(("item_id", _STR), ("max_per_sec", _LONG), ("min_per_sec", _LONG),
                                              ("total_interactions", _LONG))),
    Table("item_marks", ("doc_id",), _schema(("doc_id", _STR), ("max_window_start", _TS), ("fold_mark", _TS))),
    Table("totals", ("kind", "key"), _schema(("kind", _STR), ("key", _STR), ("events", _LONG), ("view", _LONG),
                                             ("click", _LONG), ("add_to_cart", _LONG), ("purchase", _LONG),
                                             ("units", _LONG), ("revenue", _DOUBLE), ("updated_at", _TS))),
    Table("funnel", ("item_id",), _schema(("item_id", _STR), ("view", _LONG), ("click", _LONG),
                                         ("add_to_cart", _LONG), ("purchase", _LONG),
                                         ("cr_view_click", _DOUBLE), ("cr_click_purchase", _DOUBLE))),
    Table("active_users", ("window_start",), _schema(("window_start", _TS), ("active_users", _LONG))),
    Table("revenue", ("window_start",), _schema(("window_start", _TS), ("sum_price_usd", _DOUBLE))),
    Table("category", ("category",), _schema(("category", _STR), ("total_units", _LONG), ("total_revenue", _DOUBLE))),
    Table("rps", ("window_start",), _schema(("window_start", _TS), ("rps", _LONG))),
    Table("replaced", ("doc_id",), _schema(("doc_id", _STR), ("upto", _LONG))),
]}


def table_folder(out: str, table: str) -> str:
    return f"{out.rstrip('/')}/{table}"


# Tables the keyed-totals stream stores as one changelog, partitioned by kind.
_FROM_TOTALS = {"user": "user", "funnel": "item", "category": "category"}


def _totals_log(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Every stored revision of a keyed total, in the form of ``table``, with updated_at."""
    kind = _FROM_TOTALS[table]
    rows = store.read_log(spark, table_folder(out, "totals"), TABLES["totals"].schema).where(F.col("kind") == F.lit(kind))
    written = ["updated_at", store.BATCH]
    if table == "user":
        return rows.select(F.col("key").alias("user_id"), F.col("events").alias("total_interactions"), *written)
    if table == "category":
        return rows.select(F.col("key").alias("category"), F.col("units").alias("total_units"),
                           F.col("revenue").alias("total_revenue"), *written)
    return (rows.select(F.col("key").alias("item_id"), "view", "click", "add_to_cart", "purchase", *written)
            .withColumn("cr_view_click", safe_ratio("click", "view"))
            .withColumn("cr_click_purchase", safe_ratio("purchase", "click")))


def replace_from(spark: SparkSession, out: str, batch_id: int) -> None:
    """Have readers take the tables stored as ``batch_id`` for all that the streams have stored so far.

    For each changelog the last batch before is noted.  What a stream that
    resumes stores later is told apart by it.
    """
    marks = [(name, max((i for i in store.batch_ids(spark, table_folder(out, name)) if i < batch_id), default=-1)) for name in TABLES]
    _write(spark.createDataFrame(marks, TABLES["replaced"].schema), out, "replaced", batch_id)


@dataclass(frozen=True)
class Backfill:
    """The newest backfill of a folder of KPI tables: its batch, and the last batch before it in each changelog."""
    batch_id: int
    upto: dict[str, int]

    def parts(self, log: DataFrame, name: str) -> DataFrame:
        """``log`` with ``part``: counted before the backfill, filled by it, grown (stored by a stream that resumed) or fresh (by a new one)."""
        batch = F.col(store.BATCH)
        part = (F.when(batch == F.lit(self.batch_id), "filled").when(batch > F.lit(self.batch_id), "fresh")
                .when(batch > F.lit(self.upto.get(name, -1)), "grown").otherwise("counted"))
        return log.withColumn("part", part)

    def resumed(self, spark: SparkSession, out: str, name: str) -> bool:
        return any(self.upto.get(name, -1) < i < self.batch_id for i in store.batch_ids(spark, table_folder(out, name)))


def newest_backfill(spark: SparkSession, out: str) -> Backfill | None:
    stored = store.batch_ids(spark, table_folder(out, "replaced"))
    if not stored:
        return None
    marks = spark.read.schema(TABLES["replaced"].schema).parquet(store.partition_path(table_folder(out, "replaced"), max(stored)))
    return Backfill(max(stored), {r.doc_id: r.upto for r in marks.collect()})


def _join_backfill(log: DataFrame, t: Table) -> DataFrame:
    """One row per key of a ``log`` with parts.

    A stream that resumes goes on with the totals it had.  What these grew by
    since the backfill is added to the backfilled value, so that corrections
    last and nothing counts twice.  Distinct users can't be added up; there the
    larger number holds.  Rows of a fresh stream stand for themselves.
    """
    names = ("counted", "filled", "grown", "fresh")
    values = [c for c in log.columns if c not in (*t.keys, store.BATCH, "part")]
    latest = [F.max(F.when(F.col("part") == p, F.struct(store.BATCH, *values))).alias(p) for p in names]
    run = lambda part: F.floor(F.col(f"{part}.{store.BATCH}") / store.RUN)

    def value(c: str):
        counted, filled, grown, fresh = (F.col(f"{p}.{c}") for p in names)
        if isinstance(log.schema[c].dataType, T.TimestampType):
            joined = F.coalesce(grown, filled)
        elif c == "active_users":
            joined = F.greatest(filled, grown)
        else:
            before = F.coalesce(F.when(run("counted") == run("grown"), counted), F.lit(0))
            joined = F.when(grown.isNull(), filled).otherwise(F.coalesce(filled, F.lit(0)) + (grown - before))
        return F.when(F.col("fresh").isNotNull(), fresh).otherwise(joined).alias(c)

    rows = (log.groupBy(*t.keys).agg(*latest).where(F.coalesce("filled.batch_id", "grown.batch_id", "fresh.batch_id").isNotNull())
            .select(*t.keys, *map(value, values)))
    if t.name == "funnel":
        rows = rows.withColumn("cr_view_click", safe_ratio("click", "view")).withColumn("cr_click_purchase", safe_ratio("purchase", "click"))
    return rows


def _recomputed(spark: SparkSession, out: str, table: str, backfill: Backfill) -> DataFrame:
    """Rows of ``item`` or ``avg`` that a resumed stream changed: not sums, so taken from the counts per second and from the users."""
    if table == "avg":
        return kpis.avg_per_user(read_table(spark, out, "user"))
    counts = store.read_log(spark, table_folder(out, "item_counts"), TABLES["item_counts"].schema)
    changed = backfill.parts(counts, "item_counts").where("part = 'grown'").select("item_id").distinct()
    return kpis.item_stats(read_table(spark, out, "item_counts").join(changed, "item_id", "left_semi"))


def read_table(spark: SparkSession, out: str, table: str, stamped: bool = False) -> DataFrame:
    """The current contents of a stored KPI table: latest row per key.

    User, funnel and category rows come from the changelog of the keyed
    totals, pruned to their kind's partitions, and from the table's own.
    With ``stamped`` rows carry ``updated_at``: the time of the micro-batch
    that last changed the key, or when its row was written.
    A backfill replaces all that streams had stored; what they count after it
    comes on top (``_join_backfill``).
    """
    t = TABLES[table]
    cols = [f.name for f in t.schema.fields]
    backfill = newest_backfill(spark, out)
    parts = backfill.parts if backfill else lambda log, name: log
    log = parts(store.read_log(spark, table_folder(out, table), t.schema, stamped), table)
    if table in _FROM_TOTALS and store.exists(spark, table_folder(out, "totals")):
        totals = parts(_totals_log(spark, out, table), "totals")
        log = log.unionByName(totals if stamped else totals.drop("updated_at"))
    cols += ["updated_at"] * stamped
    if backfill is None:
        rows = store.latest(log, t.keys)
    elif table in ("item", "avg"):
        log = log.where("part IN ('filled', 'fresh')").drop("part")
        if backfill.resumed(spark, out, table):
            changed = _recomputed(spark, out, table, backfill).withColumn(store.BATCH, F.lit(backfill.batch_id + 1))
            if stamped:
                grown = parts(store.read_log(spark, table_folder(out, table), t.schema, stamped), table).where("part = 'grown'")
                changed = changed.join(grown.groupBy(*t.keys).agg(F.max("updated_at").alias("updated_at")), list(t.keys), "left")
            log = log.unionByName(changed.select(*log.columns))
        rows = store.latest(log, t.keys)
    else:
        rows = _join_backfill(log, t)
    rows = rows.select(*cols)
    return rows.where(F.col("item_id").isNotNull()) if table == "item_counts" else rows


def _write(rows: DataFrame, out: str, table: str, batch_id: int) -> tuple[DataFrame, int]:
    cols = [f.name for f in TABLES[table].schema.fields]
    return store.write_batch(rows.select(*cols), table_folder(out, table), batch_id)


# --- streaming aggregates (the stateful part of each query) -----------------

def item_second_counts(decoded: DataFrame, delay: str = WATERMARK) -> DataFrame:
    return kpis.item_counts(decoded.withWatermark("timestamp", delay))


def second_counts(decoded: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Events per (1-second window, item), with events without an item as
    one more group: the input of both the item KPI and events per second.
    Both share the window and the watermark, so they drop the same rows."""
    return (kpis.windowed(decoded.withWatermark("timestamp", delay), "1 second", "item_id")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), "item_id", "cnt"))


def funnel_counts(decoded: DataFrame) -> DataFrame:
    return kpis.funnel_counts(decoded)


def keyed_totals(decoded: DataFrame, kinds: tuple[str, ...] = ("user", "item", "category")) -> DataFrame:
    """Per-user, per-item funnel and per-category running totals in one
    stateful aggregate.

    Each event becomes up to three rows of one shape, (kind, key, counters),
    and a single ``groupBy(kind, key)`` keeps every running total.  One query
    and one state store then serve three KPI tables, instead of three queries
    each reading and decoding the topic.

    With users, a ``global`` row counts every event that has a user (one key,
    pre-combined on each task), and each key keeps the first and last batch
    time it was seen in: a user whose two are equal is new in this batch.
    That keeps the mean events per user up to date without reading the user
    table.
    """
    step = {s: (F.col("interaction_type") == F.lit(s)).cast("long") for s in ("view", "click", "add_to_cart",
                                                                              "purchase")}
    is_purchase = F.col("interaction_type") == F.lit(kpis.PURCHASE)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("double")

    def row(kind: str, key, events, view, click, cart, purchase, units, revenue):
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), events.alias("events"),
                        view.alias("view"), click.alias("click"), cart.alias("add_to_cart"),
                        purchase.alias("purchase"), units.alias("units"), revenue.alias("revenue"))

    one = F.lit(1).cast("long")
    by_kind = {
        "user": [row("user", F.col("user_id"), one, zero, zero, zero, zero, zero, none),
                 row("global", F.when(F.col("user_id").isNotNull(), F.lit("global")), one,
                     zero, zero, zero, zero, zero, none)],
        "item": [row("item", F.col("item_id"), one, step["view"], step["click"], step["add_to_cart"],
                     step["purchase"], zero, none)],
        "category": [row("category", F.when(is_purchase, F.col("category")), zero, zero, zero, zero, zero,
                         one, F.when(is_purchase, F.col("price_usd")))],
    }
    rows = F.array(*[r for k in kinds for r in by_kind[k]])
    counters = ("events", "view", "click", "add_to_cart", "purchase", "units", "revenue")
    return (decoded.select(F.inline(rows), F.current_timestamp().alias("_batch_time"))
            .where(F.col("key").isNotNull())
            .groupBy("kind", "key")
            .agg(*[F.sum(c).alias(c) for c in counters],
                 F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen")))


def user_totals_stream(decoded: DataFrame) -> DataFrame:
    """Running per-user totals (and the global record count) alone."""
    return keyed_totals(decoded, kinds=("user",))


def active_user_windows(decoded: DataFrame, delay: str = WATERMARK) -> DataFrame:
    return kpis.active_users(decoded.withWatermark("timestamp", delay), exact=False, rsd=SKETCH_RSD)


def revenue_windows(decoded: DataFrame, delay: str = WATERMARK) -> DataFrame:
    return kpis.revenue(decoded.withWatermark("timestamp", delay))


def category_totals(decoded: DataFrame) -> DataFrame:
    return kpis.category_sales(decoded)


def rps_windows(decoded: DataFrame, delay: str = WATERMARK) -> DataFrame:
    return kpis.event_rate(decoded.withWatermark("timestamp", delay))


# --- per-batch handlers (what each micro-batch writes) ----------------------

class _RunCache:
    """The last small state row a handler wrote in this run, by batch id.

    Within one run batches arrive in increasing order, so the row written by
    the latest earlier batch is the one stored; after a restart the cache is
    empty and the row is read back from storage instead.
    """

    def __init__(self) -> None:
        self.batch_id: int | None = None
        self.row = None

    def get(self, batch_id: int, load):
        if self.batch_id is not None and self.batch_id < batch_id:
            return self.row
        return load()

    def put(self, batch_id: int, row) -> None:
        self.batch_id, self.row = batch_id, row


def _counts_between(spark: SparkSession, out: str, batch_id: int, lo, hi, items_only: bool = True) -> DataFrame:
    """Latest per-second counts that the run of ``batch_id`` stored for windows
    starting in [lo, hi) (None: open end).  The bounds reach the Parquet scan, so old files are skipped.
    ``items_only`` leaves out the group of events without an item."""
    t = TABLES["item_counts"]
    log = (store.read_log(spark, table_folder(out, "item_counts"), t.schema)
           .where(F.col(store.BATCH).between(store.run_start(batch_id), store.run_start(batch_id) + store.RUN - 1)))
    if items_only:
        log = log.where(F.col("item_id").isNotNull())
    if lo is not None:
        log = log.where(F.col("window_start") >= F.lit(lo))
    if hi is not None:
        log = log.where(F.col("window_start") < F.lit(hi))
    latest = F.max(F.struct(store.BATCH, "cnt")).alias("_w")
    return log.groupBy("item_id", "window_start").agg(latest).select("item_id", "window_start", "_w.cnt")


def _merge_stats(*parts: DataFrame) -> DataFrame:
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("item_id").agg(F.max("max_per_sec").alias("max_per_sec"),
                                       F.min("min_per_sec").alias("min_per_sec"),
                                       F.sum("total_interactions").alias("total_interactions"))


def item_handler(out: str, scope: str = "cumulative", delay_seconds: int = DELAY,
                 window_seconds: int = 1, with_rps: bool = False) -> Callable[[DataFrame, int], None]:
    """Store the changed per-second counts, then refresh the stats of the
    items they touch.  ``scope="batch"`` instead computes the stats over the
    changed windows alone, at their running counts.

    Windows are split in two.  Closed windows, which the watermark has
    passed, never change again; their per-item max/min/total are folded
    into a snapshot table (``item_closed``), one partition per folding
    batch, of which only the newest is read.  Open windows are read from the
    per-second changelog by a range on ``window_start``.  A batch therefore
    reads the items' closed snapshot and the open horizon, never the whole
    history of per-second counts.

    Spark filters late rows with the watermark of the batch before the
    previous one; windows ending at or before (largest window start seen
    up to the previous batch - delay) can no longer change.

    With ``with_rps`` the input also holds the group of events without an
    item (``second_counts``), and the handler also stores events per second
    for every second the batch changed: the sum over that second's groups.
    """
    cache = _RunCache()

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        if scope == "batch":
            _write(kpis.item_stats(changed), out, "item", batch_id)
            return
        cols = [f.name for f in TABLES["item_counts"].schema.fields]
        observed = {"max_ws": F.max("window_start"), "min_ws": F.min("window_start")}
        written, n = store.write_batch(changed.select(*cols), table_folder(out, "item_counts"), batch_id,
                                       observed=observed)
        if not n:
            return
        if with_rps:
            seconds = written.select("window_start").distinct()
            span = _counts_between(spark, out, batch_id, observed["min_ws"],
                                   observed["max_ws"] + dt.timedelta(seconds=window_seconds), items_only=False)
            per_second = (span.join(seconds, "window_start", "left_semi")
                          .groupBy("window_start").agg(F.sum("cnt").alias("rps")))
            _write(per_second, out, "rps", batch_id)
            written = written.where(F.col("item_id").isNotNull())
        width = dt.timedelta(seconds=window_seconds)
        marks = cache.get(batch_id, lambda: store.latest_before(
            spark, table_folder(out, "item_marks"), TABLES["item_marks"].schema, batch_id))
        seen_before = marks["max_window_start"] if marks else None
        fold_prev = marks["fold_mark"] if marks else None
        fold = seen_before - dt.timedelta(seconds=delay_seconds) if seen_before is not None else None
        if fold_prev is not None and (fold is None or fold < fold_prev):
            fold = fold_prev
        seen_now = observed["max_ws"]
        seen = max(x for x in (seen_before, seen_now) if x is not None)
        t_closed = TABLES["item_closed"]
        closed = store.newest_partition(spark, table_folder(out, "item_closed"), t_closed.schema, batch_id)
        newly = None
        if fold is not None and fold != fold_prev:
            lo = fold_prev - width if fold_prev is not None else None
            newly = kpis.item_stats(_counts_between(spark, out, batch_id, lo, fold - width))
            merged = _merge_stats(newly, closed) if closed is not None else newly
            closed, _ = _write(merged, out, "item_closed", batch_id)
        marks_row = spark.createDataFrame([("global", seen, fold)], TABLES["item_marks"].schema)
        _write(marks_row, out, "item_marks", batch_id)
        cache.put(batch_id, {"max_window_start": seen, "fold_mark": fold})
        touched = written.select("item_id")
        if newly is not None:
            touched = touched.unionByName(newly.select("item_id"))
        touched = touched.distinct()
        open_lo = fold - width if fold is not None else None
        parts = [kpis.item_stats(_counts_between(spark, out, batch_id, open_lo, None).join(touched, "item_id", "left_semi"))]
        if closed is not None:
            parts.append(closed.join(touched, "item_id", "left_semi"))
        _write(_merge_stats(*parts), out, "item", batch_id)
    return handle


def _write_users(changed: DataFrame, out: str, batch_id: int) -> None:
    """Store changed per-user totals, then update the user count and the
    global mean; a micro-batch without users writes nothing.

    users = the previous batch's count + users first seen in this batch;
    records = the running count of events with a user.  Both come from one
    aggregate over the changed rows; the user table is never re-read.
    """
    spark = changed.sparkSession
    kind = F.col("kind")
    users = changed.where(kind == "user").select(F.col("key").alias("user_id"),
                                                 F.col("events").alias("total_interactions"))
    _, n = _write(users, out, "user", batch_id)
    if not n:
        return
    new_users, records = changed.agg(
        F.count_if((kind == "user") & (F.col("first_seen") == F.col("last_seen"))),
        F.max(F.when(kind == "global", F.col("events")))).first()
    _update_user_mean(spark, out, batch_id, new_users, records)


def _update_user_mean(spark: SparkSession, out: str, batch_id: int, new_users: int, records: int,
                      cache: "_RunCache | None" = None) -> None:
    """users = the previous batch's count + new users; mean = records / users."""
    def stored():
        return store.latest_before(spark, table_folder(out, "user_count"), TABLES["user_count"].schema, batch_id)

    previous = cache.get(batch_id, stored) if cache is not None else stored()
    total_users = (previous["users"] if previous else 0) + int(new_users)
    if cache is not None:
        cache.put(batch_id, {"users": total_users})
    rows = spark.createDataFrame([("global", total_users, int(records))], TABLES["user_count"].schema)
    _write(rows, out, "user_count", batch_id)
    _write(spark.createDataFrame([("global", records / total_users)], TABLES["avg"].schema), out, "avg", batch_id)


def user_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Store changed per-user totals and the global mean."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        try:
            _write_users(changed, out, batch_id)
        finally:
            changed.unpersist()
    return handle


def funnel_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Store changed funnel rows with rates from the running counts."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        rated = (changed.withColumn("cr_view_click", safe_ratio("click", "view"))
                 .withColumn("cr_click_purchase", safe_ratio("purchase", "click")))
        _write(rated, out, "funnel", batch_id)
    return handle


def totals_handler(out: str) -> Callable[[DataFrame, int], None]:
    """Store the changed keyed totals as one changelog partition (by kind),
    observing new users and the running record count during that write, then
    update the user count and the global mean."""
    cache = _RunCache()

    def handle(changed: DataFrame, batch_id: int) -> None:
        kind = F.col("kind")
        seen = Observation(f"totals_{uuid.uuid4().hex}")
        observed = changed.observe(
            seen,
            F.count_if(kind == "user").alias("users"),
            F.count_if((kind == "user") & (F.col("first_seen") == F.col("last_seen"))).alias("new_users"),
            F.max(F.when(kind == "global", F.col("events"))).alias("records"))
        cols = [f.name for f in TABLES["totals"].schema.fields if f.name != "updated_at"]
        rows = observed.where(kind != "global").select(*cols, F.col("last_seen").alias("updated_at"))
        store.write_batch(rows, table_folder(out, "totals"), batch_id, partition_by="kind")
        got = seen.get
        if got["users"]:
            _update_user_mean(changed.sparkSession, out, batch_id, got["new_users"], got["records"], cache)
    return handle


def upsert_handler(out: str, table: str) -> Callable[[DataFrame, int], None]:
    """Store the changed rows as they are."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        _write(changed, out, table, batch_id)
    return handle


def changed_rows(spark: SparkSession, out: str, table: str, batch_id: int) -> DataFrame:
    """Rows of ``table`` that micro-batch ``batch_id`` changed, as readers see them."""
    t = TABLES[table]
    name = table if store.exists(spark, store.partition_path(table_folder(out, table), batch_id)) or table not in _FROM_TOTALS else "totals"
    log = _totals_log(spark, out, table) if name == "totals" and store.exists(spark, table_folder(out, name)) else store.read_log(spark, table_folder(out, table), t.schema)
    rows = log.where(F.col(store.BATCH) == F.lit(batch_id)).select(*t.schema.names)
    if newest_backfill(spark, out) is None:
        return rows
    return read_table(spark, out, table).join(rows.select(*t.keys), list(t.keys), "left_semi")


def sending_handler(handle: Callable[[DataFrame, int], None], out: str, tables: tuple[str, ...],
                    send: Callable[[str, DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``handle``, then ``send`` the rows it changed in each of ``tables``."""
    def both(changed: DataFrame, batch_id: int) -> None:
        handle(changed, batch_id)
        for table in tables:
            send(table, changed_rows(changed.sparkSession, out, table, batch_id), batch_id)
    return both


@dataclass(frozen=True)
class StreamKpi:
    """A KPI stream: its streaming aggregate, its per-batch handler and the KPI tables it fills.

    The aggregate takes decoded events and a watermark delay, the handler the
    folder of tables and that delay in seconds.
    """
    aggregate: Callable[[DataFrame, str], DataFrame]
    handler: Callable[[str, int], Callable[[DataFrame, int], None]]
    tables: tuple[str, ...]


def _unwindowed(aggregate: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, str], DataFrame]:
    return lambda decoded, delay: aggregate(decoded)


def _upserts(table: str) -> Callable[[str, int], Callable[[DataFrame, int], None]]:
    return lambda out, delay: upsert_handler(out, table)


KPI_STREAMS: dict[str, StreamKpi] = {
    "item": StreamKpi(item_second_counts, lambda out, delay: item_handler(out, delay_seconds=delay), ("item",)),
    "user": StreamKpi(_unwindowed(user_totals_stream), lambda out, delay: user_handler(out), ("user", "avg")),
    "funnel": StreamKpi(_unwindowed(funnel_counts), lambda out, delay: funnel_handler(out), ("funnel",)),
    "active_users": StreamKpi(active_user_windows, _upserts("active_users"), ("active_users",)),
    "revenue": StreamKpi(revenue_windows, _upserts("revenue"), ("revenue",)),
    "category": StreamKpi(_unwindowed(category_totals), _upserts("category"), ("category",)),
    "rps": StreamKpi(rps_windows, _upserts("rps"), ("rps",)),
    "totals": StreamKpi(_unwindowed(keyed_totals), lambda out, delay: totals_handler(out), ("user", "avg", "funnel", "category")),
    "seconds": StreamKpi(second_counts, lambda out, delay: item_handler(out, delay_seconds=delay, with_rps=True), ("item", "rps")),
}

# The whole job: every KPI table, from four queries.
ALL_QUERIES: tuple[str, ...] = ("seconds", "totals", "active_users", "revenue")


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) with
    changelog checkpointing, so a commit uploads only the changed keys rather
    than a snapshot of the whole store.  Settings already made are kept."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, None) is None:
        spark.conf.set(changelog, "true")


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Have the session's shuffles make ``n`` partitions meanwhile (None: as before).  A stream keeps the settings it starts with."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if n:
        spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_kpi(decoded: DataFrame, kpi: str, out: str, checkpoint: str, available_now: bool = False,
              processing_time: str | None = None, handler: Callable[[DataFrame, int], None] | None = None,
              delay_seconds: int = DELAY, send: Callable[[str, DataFrame, int], None] | None = None,
              state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream of one KPI from decoded events.

    ``out`` is the folder of KPI tables and ``checkpoint`` this query's own
    checkpoint folder.  ``available_now`` processes what is there and stops;
    otherwise the query runs on ``processing_time`` (or as fast as it can).
    Windowed KPIs drop records that lag more than ``delay_seconds``.  ``send``
    gets each table's name and changed rows after every micro-batch, and its id.
    A new checkpoint's state has ``state_partitions`` partitions, or by default
    as many as the session's shuffles.
    """
    prefer_rocksdb(decoded.sparkSession)
    spec = KPI_STREAMS[kpi]
    handle = handler or spec.handler(out, delay_seconds)
    if send:
        handle = sending_handler(handle, out, spec.tables, send)
    first = store.run_of(decoded.sparkSession, checkpoint)
    writer = (spec.aggregate(decoded, f"{delay_seconds} seconds").writeStream.outputMode("update")
              .foreachBatch(lambda rows, batch_id: handle(rows, first + batch_id))
              .option("checkpointLocation", checkpoint)
              .queryName(f"kpi_{kpi}_{abs(hash(checkpoint)) % 10**8}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with shuffle_partitions(decoded.sparkSession, state_partitions):
        return writer.start()


def start_all(decoded: DataFrame, out: str, checkpoints: str, **options) -> list[StreamingQuery]:
    """Fan one decoded stream out to all eight KPI tables: the windowed KPIs
    each have their own query, the keyed totals share one; every query has
    its own checkpoint.  ``options`` are those of ``start_kpi``."""
    return [start_kpi(decoded, kpi, out, f"{checkpoints.rstrip('/')}/{kpi}", **options) for kpi in ALL_QUERIES]


def run_all(decoded: DataFrame, out: str, checkpoints: str, available_now: bool = False, **options) -> None:
    """Run the whole job: start every KPI query and block until one of them
    ends, then stop the others (a supervisor restarts the job, which resumes
    from the checkpoints).  With ``available_now`` every query finishes its
    available input first.  A failed query's error is raised."""
    queries = start_all(decoded, out, checkpoints, available_now=available_now, **options)
    try:
        if available_now:
            for q in queries:
                q.awaitTermination()
        else:
            while all(q.isActive for q in queries):  # the session's other streams don't matter
                queries[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def per_batch_handler(out: str) -> Callable[[DataFrame, int], None]:
    """The per-batch scope: user, average, funnel and category values taken
    from each micro-batch alone, each overwriting the key's stored row."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            users, _ = _write(kpis.user_totals(batch), out, "user", batch_id)
            _write(kpis.avg_per_user(users), out, "avg", batch_id)
            _write(kpis.funnel(batch), out, "funnel", batch_id)
            _write(kpis.category_sales(batch), out, "category", batch_id)
        finally:
            batch.unpersist()
    return handle


def start_per_batch(decoded: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the stateless per-batch-scope query over decoded events."""
    cols = ["user_id", "item_id", "category", "price_usd", "interaction_type"]
    handle, first = per_batch_handler(out), store.run_of(decoded.sparkSession, checkpoint)
    writer = (decoded.select(*cols).writeStream.foreachBatch(lambda rows, batch_id: handle(rows, first + batch_id))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_drops(stored_rate: DataFrame, decoded_records: DataFrame) -> DataFrame:
    """Per 1-second window: records that arrived, records the watermarked
    stream counted, and the difference it dropped as late."""
    arrived = kpis.event_rate(decoded_records).withColumnRenamed("rps", "arrived")
    return (arrived.join(stored_rate.withColumnRenamed("rps", "counted"), "window_start", "left")
            .select("window_start", "arrived", F.coalesce("counted", F.lit(0)).cast("long").alias("counted"))
            .withColumn("dropped", F.col("arrived") - F.col("counted")))
