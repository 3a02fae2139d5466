"""A topic table split into several files, payloads that only look like JSON objects, and the live job's end."""

from __future__ import annotations

import tempfile
import threading

import pytest

from clickpulse.plans import streams
from clickpulse.sources.topic import decode_events
from clickpulse.streaming import kpi_streams


@pytest.mark.parametrize("job", ["funnel_stream", "category_sales_stream", "event_rate_stream", "land_events_stream"])
def test_folder_gives_the_same_as_one_file(spark, sf0001, job):
    base = tempfile.mkdtemp(prefix="clickpulse-topic-")
    spark.read.parquet(f"{sf0001}/event_messages.parquet").repartition(3).write.parquet(f"{base}/event_messages.parquet")
    rows = lambda folder: sorted(map(str, getattr(streams, job)(spark, folder).collect()))
    from_folder = rows(base)
    assert from_folder and from_folder == rows(sf0001)


# Payloads made up to be almost JSON objects.
@pytest.mark.parametrize("text", ['{"item_id":"X"}{"item_id":"Y"}', "{'item_id':'X'}", '{"item_id":"X"},{"item_id":"Y"}', '[{"item_id":"X"}]', '{"item_id":"X"} tail'])
def test_text_that_is_no_single_object_is_corrupt(spark, text):
    row = decode_events(spark.createDataFrame([(text,), ('{"item_id":"X"}',)], "value string")).collect()
    assert row[0].is_corrupt and row[0].item_id is None
    assert not row[1].is_corrupt and row[1].item_id == "X"


def test_live_job_ignores_streams_that_ended_before(spark, sf0001):
    streams.event_rate_stream(spark, sf0001)  # a stream of this session that has ended
    folder = tempfile.mkdtemp(prefix="clickpulse-live-")
    decoded = streams.landing.decode_topic(streams.topic_table_stream(spark, sf0001))
    before = {q.id for q in spark.streams.active}
    job = threading.Thread(target=kpi_streams.run_all, args=(decoded, f"{folder}/tables", f"{folder}/checkpoints"))
    job.start()
    job.join(12)
    own = [q for q in spark.streams.active if q.id not in before]
    assert job.is_alive() and own
    own[0].stop()
    job.join(60)
    assert not job.is_alive() and not [q for q in spark.streams.active if q.id not in before]
