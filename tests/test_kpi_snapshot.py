"""Snapshots of the write log, folded in steps, on a small log made up for the test."""

from __future__ import annotations

import datetime as dt

from clickpulse.schema import KPI_WRITES_SCHEMA
from clickpulse.sources import kpi_log, kpi_snapshot

T = dt.datetime(2025, 3, 3, 12, 0, 0)
USER = '{"user_id": "u1", "total_interactions": %d}'
RATE = '{"window_start": "2025-03-03T12:00:00.000000Z", "rps": %d}'


def _writes(spark, rows):
    return spark.createDataFrame([(seq, 0, batch, T + dt.timedelta(seconds=seq), target, operation, key, source)
                                  for seq, batch, target, operation, key, source in rows], KPI_WRITES_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_folding_in_steps_equals_the_whole_log(spark, tmp_path):
    folder = str(tmp_path)
    log = [(1, 0, "user", "upsert", "u1", USER % 2), (2, 0, "rps", "index", None, RATE % 1), (3, 0, "user", "upsert", None, USER % 9),
           (4, 1, "user", "upsert", "u1", USER % 3), (5, 1, "rps", "index", None, RATE % 4), (6, 2, "user", "upsert", "u1", USER % 1),
           (7, 2, "user", "upsert", "u1", USER % 1)]
    kpi_snapshot.compact(_writes(spark, log[:3]), folder)
    whole = _writes(spark, log)

    def reads_agree(snapshot):
        assert _rows(kpi_snapshot.keyed_store(snapshot)) == _rows(kpi_log.materialize_store(whole))
        assert _rows(kpi_snapshot.series_latest(snapshot)) == _rows(kpi_log.series_latest(whole))
        assert _rows(kpi_snapshot.cumulative_totals(snapshot, "user", "user_id")) == [("u1", 6, 3)]

    reads_agree(kpi_snapshot.current(whole, folder))
    reads_agree(kpi_snapshot.current(_writes(spark, log[3:]), folder))
    folded = kpi_snapshot.compact(whole, folder)
    reads_agree(folded)
    assert _rows(kpi_snapshot.compact(whole, folder)) == _rows(folded)

    # A folded batch that is written again counts as a revision, but isn't summed again.
    again = _writes(spark, [(8, 2, "user", "upsert", "u1", USER % 1)])
    (row,) = kpi_snapshot.current(again, folder).where("doc_key = 'u1'").collect()
    assert (row.revisions, row.batches, row.total_interactions, row.write_seq) == (5, 3, 6, 8)


def test_differences_are_found(spark):
    one = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, 1), (None, 3.0, 1)], "k string, x double, n int")
    assert kpi_snapshot.differences(one, one, ("k",)) == 0
    other = spark.createDataFrame([("a", 1.0 + 1e-13, None), ("b", 2.1, 1), ("c", 3.0, 1)], "k string, x double, n int")
    assert kpi_snapshot.differences(one, other, ("k",)) == 3
