"""KPI tables that several runs write: a stream with a new checkpoint, and a backfill, on made-up events."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from clickpulse.plans.streams import backfill
from clickpulse.streaming import kpi_streams

SCHEMA = "user_id string, item_id string, category string, price_usd double, interaction_type string, timestamp timestamp"
NOON = dt.datetime(2025, 1, 1, 12)


def events(spark, user: str, item: str, views: int, minute: int = 0):
    rows = [(user, item, f"about {item}", 2.0, "view" if i else "purchase", NOON + dt.timedelta(minutes=minute, seconds=i)) for i in range(views + 1)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def stream(spark, parts, out: str, checkpoint: str) -> None:
    """Run the whole job over ``parts``, a micro-batch each."""
    source = tempfile.mkdtemp(prefix="clickpulse-runs-")
    for part in parts:
        part.write.mode("append").parquet(source)
    kpi_streams.run_all(spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source), out, checkpoint, available_now=True)
    time.sleep(1)  # runs are told apart by the second they start in


def stored(spark, out: str, table: str) -> dict:
    return {r[0]: tuple(r)[1:] for r in kpi_streams.read_table(spark, out, table).collect()}


def test_newer_runs_win(spark):
    folder = tempfile.mkdtemp(prefix="clickpulse-store-")
    out = f"{folder}/tables"
    stream(spark, [events(spark, "u1", "A", 1), events(spark, "u2", "A", 2, 1), events(spark, "u3", "B", 1, 2)], out, f"{folder}/first")
    assert stored(spark, out, "funnel")["A"][0] == 3

    stream(spark, [events(spark, "u1", "A", 9)], out, f"{folder}/second")
    assert stored(spark, out, "funnel")["A"][0] == 9
    assert stored(spark, out, "item")["A"] == (1, 1, 10)
    assert stored(spark, out, "user")["u1"] == (10,)
    assert stored(spark, out, "avg") == {"global": (10.0,)}

    backfill(events(spark, "u9", "Z", 4, 9), out)
    for table, key in {"item": "Z", "user": "u9", "funnel": "Z", "category": "about Z", "avg": "global"}.items():
        assert set(stored(spark, out, table)) == {key}, table
    assert stored(spark, out, "avg") == {"global": (5.0,)}
    for table, rows in {"active_users": None, "revenue": 1, "rps": 5}.items():
        found = stored(spark, out, table)
        assert found and min(found) >= NOON + dt.timedelta(minutes=4), table
        assert rows in (None, len(found)), table


def test_backfill_lasts_when_streams_resume(spark):
    folder = tempfile.mkdtemp(prefix="clickpulse-store-")
    out, source = f"{folder}/tables", f"{folder}/source"

    def run(*parts):
        for part in parts:
            part.write.mode("append").parquet(source)
        kpi_streams.run_all(spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source), out, f"{folder}/checkpoint", available_now=True)
        time.sleep(1)

    first, missed = events(spark, "u1", "A", 2), events(spark, "u1", "A", 4)
    run(first, events(spark, "u2", "B", 1, 1))
    # The backfill also counts events that the streams never got, and leaves out u2.
    backfill(first.union(missed), out)
    assert stored(spark, out, "user") == {"u1": (8,)}
    run(events(spark, "u1", "A", 1, 2), events(spark, "u3", "C", 1, 3))
    assert stored(spark, out, "user") == {"u1": (10,), "u3": (2,)}
    assert stored(spark, out, "avg") == {"global": (6.0,)}
    assert stored(spark, out, "item") == {"A": (2, 1, 10), "C": (1, 1, 2)}
    assert {k: v[:4] for k, v in stored(spark, out, "funnel").items()} == {"A": (7, 0, 0, 3), "C": (1, 0, 0, 1)}
    assert stored(spark, out, "category") == {"about A": (3, 6.0), "about C": (1, 2.0)}
    assert stored(spark, out, "revenue") == {NOON: (4.0,), NOON + dt.timedelta(minutes=2): (2.0,), NOON + dt.timedelta(minutes=3): (2.0,)}
    assert sum(n for n, in stored(spark, out, "rps").values()) == 12
    before = {t: stored(spark, out, t) for t in ("item", "user", "avg", "funnel", "active_users", "revenue", "category", "rps")}
    run()
    assert before == {t: stored(spark, out, t) for t in before}
