"""Eleven events in two micro-batches through the KPI streams.

The events are made up for the test.  They touch window edges, a window hit
by both batches, zero denominators and a key missing from the second batch.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clickpulse.sources.topic import read_topic_files
from clickpulse.streaming import kpi_streams, landing

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
ROWS = [  # batch, event_id, session, user, item, category, price, type, seconds after T0
    (0, 1, "s1", "u1", "ELE-00000", "electronics", 10.00, "view", 0.1),
    (0, 2, "s2", "u2", "ELE-00000", "electronics", 10.00, "view", 0.9),
    (0, 3, "s1", "u1", "ELE-00000", "electronics", 10.00, "click", 1.0),
    (0, 4, "s1", "u1", "ELE-00000", "electronics", 10.00, "add_to_cart", 20.0),
    (0, 5, "s1", "u1", "ELE-00000", "electronics", 10.00, "purchase", 59.999),
    (0, 6, "s3", "u3", "FAS-00001", "fashion", 25.50, "view", 1.5),
    (1, 7, "s2", "u2", "ELE-00000", "electronics", 10.00, "click", 20.5),
    (1, 8, "s2", "u2", "ELE-00000", "electronics", 10.00, "add_to_cart", 40.0),
    (1, 9, "s2", "u2", "ELE-00000", "electronics", 10.00, "purchase", 60.0),
    (1, 10, "s4", "u1", "HOM-00002", "home", 7.25, "purchase", 90.0),
    (1, 11, "s5", "u4", "FAS-00001", "fashion", 25.50, "view", 300.0),
]


def _message(r) -> str:
    ts = (T0 + dt.timedelta(seconds=r[8])).isoformat(timespec="microseconds")
    return json.dumps({"event_id": r[1], "session_id": r[2], "user_id": r[3], "item_id": r[4],
                       "category": r[5], "price_usd": r[6], "interaction_type": r[7], "timestamp": ts})


@pytest.fixture(scope="module")
def topic_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden") / "topic")
    for batch in (0, 1):
        recs = [(None, bytearray(_message(r).encode()), "t", 0, r[1], T0, 0) for r in ROWS if r[0] == batch]
        df = spark.createDataFrame(recs, "key binary, value binary, topic string, partition int, offset long, "
                                         "timestamp timestamp, timestampType int")
        df.coalesce(1).write.mode("append").parquet(folder)
    return folder


def _run(spark, folder, tmp, kpi, handler=None):
    out = f"{tmp}/tables"
    decoded = landing.decode_topic(read_topic_files(spark, folder, max_files_per_trigger=1))
    q = kpi_streams.start_kpi(decoded, kpi, out, f"{tmp}/ckpt_{kpi}", available_now=True, handler=handler)
    q.awaitTermination()
    return out


def _by_key(df, key):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


def _secs(df):
    return {(r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() if r.window_start.tzinfo is None
            else (r.window_start - T0).total_seconds(): r[1] for r in df.collect()}


SEPARATE = ("item", "user", "funnel", "active_users", "revenue", "category", "rps")


@pytest.mark.parametrize("queries", [SEPARATE, kpi_streams.ALL_QUERIES], ids=["one_query_per_kpi", "shared_totals"])
def test_cumulative_tables(spark, topic_folder, tmp_path, queries):
    tmp = str(tmp_path)
    for kpi in queries:
        out = _run(spark, topic_folder, tmp, kpi)
    def read(t):
        return kpi_streams.read_table(spark, out, t)

    assert _by_key(read("item"), "item_id") == {
        "ELE-00000": (2, 1, 8), "FAS-00001": (1, 1, 2), "HOM-00002": (1, 1, 1)}
    assert _by_key(read("user"), "user_id") == {"u1": (5,), "u2": (4,), "u3": (1,), "u4": (1,)}
    assert _by_key(read("avg"), "doc_id") == {"global": (2.75,)}
    assert _by_key(read("funnel"), "item_id") == {
        "ELE-00000": (2, 2, 2, 2, 1.0, 1.0), "FAS-00001": (2, 0, 0, 0, 0.0, None),
        "HOM-00002": (0, 0, 0, 1, None, None)}
    assert _by_key(read("category"), "category") == {"electronics": (2, 20.0), "home": (1, 7.25)}
    assert _secs(read("active_users").select("window_start", "active_users")) == {0.0: 3, 300.0: 1}
    revenue = _secs(read("revenue"))
    assert revenue.keys() == {0.0, 60.0} and abs(revenue[0.0] - 10.0) < 1e-9 and abs(revenue[60.0] - 17.25) < 1e-9
    assert _secs(read("rps")) == {0.0: 2, 1.0: 2, 20.0: 2, 40.0: 1, 59.0: 1, 60.0: 1, 90.0: 1, 300.0: 1}


def test_per_batch_scope(spark, topic_folder, tmp_path):
    tmp = str(tmp_path)
    out = f"{tmp}/tables"
    decoded = landing.decode_topic(read_topic_files(spark, topic_folder, max_files_per_trigger=1))
    kpi_streams.start_per_batch(decoded, out, f"{tmp}/ckpt", available_now=True).awaitTermination()
    def read(t):
        return kpi_streams.read_table(spark, out, t)

    assert _by_key(read("user"), "user_id") == {"u1": (1,), "u2": (3,), "u3": (1,), "u4": (1,)}
    assert abs(read("avg").first().avg_interactions_per_user - 5 / 3) < 1e-12
    assert _by_key(read("funnel"), "item_id") == {
        "ELE-00000": (0, 1, 1, 1, None, 1.0), "FAS-00001": (1, 0, 0, 0, 0.0, None),
        "HOM-00002": (0, 0, 0, 1, None, None)}
    assert _by_key(read("category"), "category") == {"electronics": (1, 10.0), "home": (1, 7.25)}
    out2 = _run(spark, topic_folder, f"{tmp}/item", "item", kpi_streams.item_handler(f"{tmp}/item/tables", "batch"))
    assert _by_key(kpi_streams.read_table(spark, out2, "item"), "item_id") == {
        "ELE-00000": (2, 1, 4), "FAS-00001": (1, 1, 1), "HOM-00002": (1, 1, 1)}


def test_empty_batch_writes_nothing(spark, tmp_path):
    out = str(tmp_path / "tables")
    empty = spark.createDataFrame([], "kind string, key string, events long, first_seen timestamp, "
                                      "last_seen timestamp")
    kpi_streams.user_handler(out)(empty, 0)
    assert kpi_streams.read_table(spark, out, "user").count() == 0
    assert kpi_streams.read_table(spark, out, "avg").count() == 0


def test_keyed_rows_carry_update_time(spark, topic_folder, tmp_path):
    tmp = str(tmp_path)
    out = _run(spark, topic_folder, tmp, "totals")
    users = {r.user_id: r.updated_at for r in kpi_streams.read_table(spark, out, "user", stamped=True).collect()}
    # u3 appears only in the first batch, u4 only in the second
    assert users["u3"] < users["u4"]
    assert kpi_streams.read_table(spark, out, "user").columns == ["user_id", "total_interactions"]


def test_item_and_mean_rows_carry_update_time(spark, topic_folder, tmp_path):
    tmp = str(tmp_path)
    for kpi in ("item", "user"):
        out = _run(spark, topic_folder, tmp, kpi)
    items = {r.item_id: r.updated_at for r in kpi_streams.read_table(spark, out, "item", stamped=True).collect()}
    mean = kpi_streams.read_table(spark, out, "avg", stamped=True).first()
    assert items["ELE-00000"] == items["FAS-00001"] and None not in items.values() and mean.updated_at is not None
