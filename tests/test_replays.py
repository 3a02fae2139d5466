"""Multi-batch stream runs: restart, backfill between runs, search indices, late drops and per-batch scopes."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.plans import replays, streams
from clickpulse.streaming import kpi_streams, landing
from clickpulse.sources.tables import event_messages


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_equals_one_run(spark, sf001):
    restarted = replays.funnel_stream_restart(spark, sf001)
    whole = streams.funnel_stream(spark, sf001)
    assert _rows(restarted) == _rows(whole)


def test_rewriting_committed_batch_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "tables")
    decoded = landing.decode_topic(event_messages(spark, sf001))
    counts = kpi_streams.funnel_counts(decoded)
    handler = kpi_streams.funnel_handler(out)
    handler(counts, 0)
    first = _rows(kpi_streams.read_table(spark, out, "funnel"))
    handler(counts, 0)
    assert _rows(kpi_streams.read_table(spark, out, "funnel")) == first


def _fields(df):
    assert len(df.columns) == 5
    return {tuple(r)[:3]: (r.value, r.estimate) for r in df.collect()}


def _same_fields(got, want):
    assert len(got) > 1000 and got.keys() == want.keys()
    for key, (value, estimate) in want.items():
        assert got[key][0] == value or abs(got[key][0] - value) <= 1e-9 * abs(value), key
        assert (got[key][1] is None) == (estimate is None) and (estimate is None or abs(got[key][1] - estimate) <= 0.15 * estimate + 1), key


def test_backfill_and_indices_hold_what_one_run_does(spark, sf0001):
    whole = _fields(streams.kpi_stream_all(spark, sf0001))
    _same_fields(_fields(replays.kpi_backfill_resume(spark, sf0001)), whole)
    _same_fields(_fields(replays.kpi_index_stream(spark, sf0001)), whole)


def test_late_drops_account_for_every_record(spark, sf001):
    drops = replays.stream_late_drops(spark, sf001)
    assert drops.where(F.col("dropped") <= 0).count() == 0
    assert drops.where(F.col("counted") + F.col("dropped") != F.col("arrived")).count() == 0


def test_item_stats_per_batch_laws(spark, sf001):
    items = replays.item_stats_per_batch(spark, sf001)
    bad = items.where(~((F.col("min_per_sec") >= 1) & (F.col("min_per_sec") <= F.col("max_per_sec"))
                        & (F.col("max_per_sec") <= F.col("total_interactions"))))
    assert items.count() > 0 and bad.count() == 0


def test_per_batch_scope_has_every_target(spark, sf001):
    docs = replays.per_batch_scope_kpis(spark, sf001)
    targets = {r[0] for r in docs.select("index_name").distinct().collect()}
    assert targets == {"user", "avg", "funnel", "category"}


def test_landing_restart_keeps_every_record_once(spark, sf001, tmp_path):
    from clickpulse.plans import streams as stream_jobs
    from clickpulse.sources.topic import read_topic_files
    records = event_messages(spark, sf001)
    sizes = records.groupBy("partition").agg(F.count(F.lit(1)).alias("_n"))
    halves = records.join(sizes, "partition").withColumn("_first", F.col("offset") < F.col("_n") / 2)
    src, folder = str(tmp_path / "src"), str(tmp_path / "land")
    halves.where("_first").drop("_n", "_first").write.parquet(src)
    stream_jobs.land_events(spark, read_topic_files(spark, src), folder)
    halves.where("not _first").drop("_n", "_first").write.mode("append").parquet(src)
    landed = stream_jobs.land_events(spark, read_topic_files(spark, src), folder)
    rows = spark.read.parquet(landed)
    assert rows.count() == records.count()
    assert rows.select("partition", "offset").distinct().count() == records.count()
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    assert quarantined.count() == rows.where("is_corrupt").count()


def test_state_has_as_many_partitions_as_asked_for(spark, sf0001, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = kpi_streams.start_kpi(streams.topic_table_stream(spark, sf0001), "rps", str(tmp_path / "tables"), str(tmp_path / "ckpt"),
                                  available_now=True, state_partitions=3)
    query.awaitTermination()
    assert {op["numShufflePartitions"] for p in query.recentProgress for op in p["stateOperators"]} == {3}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != "3"
