"""Dimension checks on small made-up tables with odd rows."""

from __future__ import annotations

from clickpulse.operators import quality

EVENTS = "user_id string, item_id string, interaction_type string"


def test_inactive_shoppers_and_unknown_references(spark):
    # Made-up shoppers: one id registered twice, one only differing in case from an active id.
    shoppers = spark.createDataFrame([("ada.park0001",), ("ada.park0001",), ("Bo.lee0002",), ("bo.lee0002",),
                                      ("cy.kim0003",)], "user_id string")
    catalog = spark.createDataFrame([("ELE-00000", "electronics"), ("FAS-00001", "fashion")],
                                    "item_id string, category string")
    events = spark.createDataFrame([
        ("bo.lee0002", "ELE-00000", "view"), ("bo.lee0002", "ELE-00000", "view"),
        ("cy.kim0003 ", "FAS-00001", "click"), (None, "TOY-00009", "view"), ("cy.kim0003", None, "purchase"),
    ], EVENTS)
    inactive = {tuple(r) for r in quality.inactive_shoppers(shoppers, events).collect()}
    assert inactive == {("ada.park0001", 2), ("Bo.lee0002", 1)}
    unknown = {tuple(r) for r in quality.unknown_references(events, shoppers, catalog).collect()}
    assert unknown == {("user", "cy.kim0003 ", 1), ("item", "TOY-00009", 1)}


def test_items_never_viewed(spark):
    catalog = spark.createDataFrame([("ELE-00000", "electronics"), ("FAS-00001", "fashion"), ("HOM-00002", "home")],
                                    "item_id string, category string")
    events = spark.createDataFrame([
        ("u", "ELE-00000", "view"), ("u", "FAS-00001", "click"), ("u", "FAS-00001", "click"),
        ("u", "FAS-00001", "View"), ("u", "FAS-00001", None),
    ], EVENTS)
    got = {tuple(r) for r in quality.items_never_viewed(events, catalog).collect()}
    assert got == {("FAS-00001", "fashion", 4), ("HOM-00002", "home", 0)}


def test_dedup_keeps_first_arrival_and_separates_restarted_ids(spark):
    import datetime as dt

    t = dt.datetime(2025, 3, 3, 12, 0, 0)
    schema = ("event_id string, session_id string, user_id string, item_id string, category string, "
              "price_usd double, interaction_type string, timestamp timestamp, received_at timestamp")
    # Made-up landed events: a redelivery, an exact repeat, and a restarted producer reusing id 7.
    base = ("7", "s1", "u1", "ELE-00000", "electronics", 10.0, "view", t)
    rows = [base + (t + dt.timedelta(seconds=5),), base + (t + dt.timedelta(seconds=2),),
            base + (t + dt.timedelta(seconds=2),),
            ("7", "s9", "u9", "FAS-00001", "fashion", None, "click", t) + (t + dt.timedelta(seconds=1),),
            ("8", "s2", None, None, None, None, None, None, t)]
    got = quality.dedup_events(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 3
    first = [r for r in got if r.session_id == "s1"][0]
    assert first.received_at == t + dt.timedelta(seconds=2)


def test_duplicate_messages_tie_order(spark):
    import datetime as dt

    t = dt.datetime(2025, 3, 3, 12, 0, 0)
    # Made-up topic records: one payload three times (two at the same instant), one payload once, one empty.
    recs = [(bytearray(b'{"a": 1}'), 1, 10, t), (bytearray(b'{"a": 1}'), 0, 20, t),
            (bytearray(b'{"a": 1}'), 0, 5, t + dt.timedelta(seconds=9)), (bytearray(b'{"b": 2}'), 0, 6, t),
            (bytearray(b""), 0, 7, t), (bytearray(b""), 0, 8, t), (None, 0, 9, t), (None, 0, 11, t)]
    df = spark.createDataFrame(recs, "value binary, partition int, offset long, timestamp timestamp")
    got = [tuple(r) for r in quality.duplicate_messages(df).collect()]
    assert got == [(0, 20, 3, t + dt.timedelta(seconds=9))]
