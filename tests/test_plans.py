"""Physical plans: column pruning and filters reach the scan, aggregates are
split around the shuffle, and top-k never sorts the whole input."""

from __future__ import annotations

from clickpulse.operators import reports
from clickpulse.plans import events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_funnel_reads_two_columns_and_pushes_the_null_filter(spark, sf001):
    plan = _plan(events.funnel_conversion(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<item_id:string,interaction_type:string>" in scan
    assert "IsNotNull(item_id)" in scan
    assert "partial_count" in plan and "Exchange hashpartitioning(item_id" in plan


def test_revenue_filter_reaches_the_scan(spark, sf001):
    scan = next(line for line in _plan(events.revenue_per_minute(spark, sf001)).splitlines()
                if "FileScan parquet" in line)
    assert "EqualTo(interaction_type,purchase)" in scan


def test_top_k_is_a_bounded_take(spark, sf001):
    totals = events.user_totals(spark, sf001)
    plan = _plan(reports.top_k(totals, "user_id", "total_interactions", 100))
    assert "TakeOrderedAndProject(limit=100" in plan


def test_session_funnel_has_no_row_expansion(spark, sf001):
    plan = _plan(events.session_funnel(spark, sf001))
    assert "Expand" not in plan
