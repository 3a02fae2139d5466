"""Write-log rules on a small made-up log: latest revision wins by time then
sequence, retried batches count once, null keys never reach the store."""

from __future__ import annotations

import datetime as dt

from clickpulse.schema import KPI_WRITES_SCHEMA
from clickpulse.sources import kpi_log

T = dt.datetime(2025, 3, 3, 12, 0, 0)


def _log(spark, rows):
    return spark.createDataFrame(rows, KPI_WRITES_SCHEMA)


def test_series_latest_breaks_ties_by_sequence(spark):
    w = '{"window_start": "2025-03-03T12:00:00.000000Z", "rps": %d}'
    log = _log(spark, [(1, 0, 0, T, "rps", "index", None, w % 3), (2, 0, 1, T, "rps", "index", None, w % 5),
                       (3, 0, 1, T - dt.timedelta(seconds=1), "rps", "index", None, w % 9)])
    (row,) = kpi_log.series_latest(log).collect()
    assert row.value == 5.0 and row.revisions == 3


def test_store_and_cumulative_totals(spark):
    u = '{"user_id": "u1", "total_interactions": %d}'
    log = _log(spark, [
        (1, 0, 0, T, "user", "upsert", "u1", u % 2),
        (2, 0, 1, T + dt.timedelta(seconds=1), "user", "upsert", "u1", u % 3),
        (3, 0, 1, T + dt.timedelta(seconds=4), "user", "upsert", "u1", u % 4),  # a retry of batch 1
        (4, 1, 0, T + dt.timedelta(seconds=9), "user", "upsert", "u1", u % 1),  # a new run of the job
        (5, 1, 0, T + dt.timedelta(seconds=9), "user", "upsert", None, '{"user_id": null, "total_interactions": 7}'),
    ])
    store = kpi_log.materialize_store(log).collect()
    assert len(store) == 1 and store[0].doc_id == "u1" and store[0].run_id == 1
    (tot,) = kpi_log.cumulative_totals(log, "user", ("total_interactions",), "user_id").collect()
    assert tot.total_interactions == 2 + 4 + 1 and tot.batches == 3
