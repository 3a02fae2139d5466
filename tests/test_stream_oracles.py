"""Stream jobs over the whole topic table (one micro-batch) against SQL."""

from __future__ import annotations

import os

import pytest

from clickpulse.plans import streams
from tests.compare import assert_same

ORACLES = streams.stream_oracles()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(streams, name)(spark, base), base, ORACLES[name])


def test_fan_out_tables_match_sql(spark, sf001, tmp_path):
    """Land the topic once, fan the landed stream out to every KPI table, and
    compare each stored table with the SQL of its single-KPI stream."""
    from clickpulse.streaming import kpi_streams, landing

    folder = str(tmp_path)
    landed = streams.land_events(spark, streams.topic_table_stream(spark, sf001), folder)
    out = f"{folder}/tables"
    kpi_streams.run_all(landing.read_landed_stream(spark, landed), out, f"{folder}/ckpt", available_now=True)
    tables = {"item_rate_stream": "item", "user_activity_stream": "user", "funnel_stream": "funnel",
              "revenue_per_minute_stream": "revenue", "category_sales_stream": "category",
              "event_rate_stream": "rps"}
    for job, table in tables.items():
        assert_same(kpi_streams.read_table(spark, out, table), sf001, ORACLES[job])
    avg = kpi_streams.read_table(spark, out, "avg").first().avg_interactions_per_user
    users = kpi_streams.read_table(spark, out, "user")
    expected = users.agg({"total_interactions": "avg"}).first()[0]
    assert abs(avg - expected) < 1e-9
