"""Topic decoding rules and the encode/decode round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.sources.tables import shop_events
from clickpulse.sources.topic import decode_events, encode_events
from clickpulse.schema import EVENT_FIELDS

UTC = dt.timezone.utc


def _decode_one(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    row = decode_events(df).select(*EVENT_FIELDS, "is_corrupt",
                                   F.unix_micros("timestamp").alias("micros")).first()
    return row


def test_payload_rules(spark):
    # Payloads below are made up for the test.
    good = ('{"event_id": 7, "session_id": "0f3a9c2b7d1e4a56", "user_id": "ada.park0042", '
            '"item_id": "FAS-00001", "category": "fashion", "price_usd": 25.5, '
            '"interaction_type": "view", "timestamp": "2024-01-01T00:00:01.500000+00:00"}')
    r = _decode_one(spark, good)
    assert r.event_id == "7" and r.price_usd == 25.5 and not r.is_corrupt
    assert r.micros == 1704067201500000

    offset = _decode_one(spark, '{"item_id": "X", "timestamp": "2024-01-01T02:00:00+02:00"}')
    assert offset.micros == 1704067200000000 and not offset.is_corrupt

    zoneless = _decode_one(spark, '{"timestamp": "2024-01-01T00:00:00"}')
    assert zoneless.micros == 1704067200000000 and not zoneless.is_corrupt

    for price in ('"N/A"', '"12,50"', '""', '"12.5"'):
        bad = _decode_one(spark, '{"item_id": "X", "price_usd": %s}' % price)
        assert bad.price_usd is None and bad.item_id == "X" and bad.is_corrupt, price

    for ts in ("not-a-time", "0", "55177896-07-01T11:41:31+02:00", "2024-01-01"):
        bad = _decode_one(spark, '{"item_id": "X", "timestamp": "%s"}' % ts)
        assert bad.timestamp is None and bad.item_id == "X" and bad.is_corrupt, ts

    missing = _decode_one(spark, '{"item_id": "X", "extra": "' + "z" * 4000 + '"}')
    assert missing.user_id is None and not missing.is_corrupt

    for broken in ('{"event_id": 1365, "ses', "[1, 2]", "5", "  "):
        b = _decode_one(spark, broken)
        assert b.is_corrupt and all(getattr(b, f) is None for f in EVENT_FIELDS), broken

    for empty in ("", None):
        e = _decode_one(spark, empty)
        assert not e.is_corrupt and all(getattr(e, f) is None for f in EVENT_FIELDS)

    accented = _decode_one(spark, '{"user_id": "k\\u00e5b\\u00e5s.t\\u00e5mf\\u00f6rd9625"}')
    assert accented.user_id == "kåbås.tåmförd9625" and not accented.is_corrupt


def test_round_trip_is_exact(spark, sf001):
    left = shop_events(spark, sf001).select(*EVENT_FIELDS, "received_at")
    back = decode_events(encode_events(left), keep=("received_at",))
    assert back.where(F.col("is_corrupt")).count() == 0
    right = back.select(*EVENT_FIELDS, "received_at")
    assert right.exceptAll(left).count() == 0
    assert left.exceptAll(right).count() == 0


def test_encoded_timestamp_has_six_fraction_digits(spark, sf001):
    values = encode_events(shop_events(spark, sf001).where(F.col("timestamp").isNotNull()).limit(50), carry=())
    ts = values.select(F.get_json_object("value", "$.timestamp").alias("t"))
    assert ts.where(~F.col("t").rlike(r"T\d{2}:\d{2}:\d{2}\.\d{6}(Z|[+-]\d{2}:\d{2})$")).count() == 0
