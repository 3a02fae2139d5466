"""Abandoned carts and late drops on events made up for the test, over several runs from one checkpoint."""

from __future__ import annotations

import datetime as dt
import time

from clickpulse.streaming import drops, kpi_streams

SCHEMA = ("partition int, offset long, session_id string, user_id string, item_id string, price_usd double, "
          "interaction_type string, timestamp timestamp")
NOON = dt.datetime(2025, 1, 1, 12)


def append(spark, source: str, rows) -> None:
    """``rows`` are (session, type, minutes after noon)."""
    full = [(0, i, s, f"of {s}", None, 2.5, kind, NOON + dt.timedelta(minutes=m)) for i, (s, kind, m) in enumerate(rows)]
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def test_late_drops_are_counted_live(spark, tmp_path):
    source, listener = str(tmp_path / "source"), drops.LateDrops()
    append(spark, source, [("a", "view", 0), ("a", "view", 60)])
    time.sleep(0.01)
    append(spark, source, [("a", "view", 61)])
    append(spark, source, [("a", "view", m) for m in (1, 2, 3, 61.5)])
    spark.streams.addListener(listener)
    try:
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        query = kpi_streams.start_kpi(stream, "rps", str(tmp_path / "tables"), str(tmp_path / "checkpoint"), available_now=True)
        query.awaitTermination()
        for _ in range(100):
            if listener.dropped[query.name] == 3:
                break
            time.sleep(0.1)
        assert listener.dropped[query.name] == 3
    finally:
        spark.streams.removeListener(listener)
    assert kpi_streams.read_table(spark, str(tmp_path / "tables"), "rps").count() == 4
