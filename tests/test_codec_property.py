"""Encode then decode returns every field exactly, for arbitrary text and values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.schema import EVENT_FIELDS, EVENT_SCHEMA
from clickpulse.sources.topic import decode_events, encode_events

# Made-up events: any text, including quotes, backslashes, control characters and non-ASCII letters.
text = st.one_of(st.none(), st.text(max_size=40))
price = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64),
                  st.integers(-10**6, 10**6).map(lambda c: c / 100))
moment = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2200, 1, 1),
                                           timezones=st.just(dt.timezone.utc)))
event = st.tuples(text, text, text, text, text, price, text, moment)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(event, min_size=1, max_size=60))
def test_round_trip(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back = decode_events(encode_events(df, carry=()))
    assert back.where(F.col("is_corrupt")).count() == 0
    left = df.select(*EVENT_FIELDS)
    right = back.select(*EVENT_FIELDS)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
