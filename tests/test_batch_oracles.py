"""Every batch job with a SQL statement of its result, against DuckDB."""

from __future__ import annotations

import pytest

from clickpulse.plans import events, quality, shoppers, store
from tests.compare import assert_same

CASES = [
    (events.item_counts, events.ITEM_COUNTS_SQL),
    (events.item_stats, events.ITEM_STATS_SQL),
    (events.user_totals, events.USER_TOTALS_SQL),
    (events.avg_per_user, events.AVG_PER_USER_SQL),
    (events.step_counts, events.STEP_COUNTS_SQL),
    (events.funnel_counts, events.FUNNEL_COUNTS_SQL),
    (events.funnel_conversion, events.FUNNEL_CONVERSION_SQL),
    (events.funnel_by_category, events.FUNNEL_BY_CATEGORY_SQL),
    (events.active_users, events.ACTIVE_USERS_SQL),
    (events.revenue_per_minute, events.REVENUE_PER_MINUTE_SQL),
    (events.category_sales, events.CATEGORY_SALES_SQL),
    (events.event_rate, events.EVENT_RATE_SQL),
    (events.purchase_events, events.PURCHASE_EVENTS_SQL),
    (events.peak_event_rate, events.PEAK_EVENT_RATE_SQL),
    (events.rps_histogram, events.RPS_HISTOGRAM_SQL),
    (events.top_users_by_events, events.TOP_USERS_BY_EVENTS_SQL),
    (events.category_revenue_share, events.CATEGORY_REVENUE_SHARE_SQL),
    (events.top_items_by_peak_rate, events.TOP_ITEMS_BY_PEAK_RATE_SQL),
    (events.daily_active_users, events.DAILY_ACTIVE_USERS_SQL),
    (events.hourly_category_revenue, events.HOURLY_CATEGORY_REVENUE_SQL),
    (events.session_funnel, events.SESSION_FUNNEL_SQL),
    (events.session_depth, events.SESSION_DEPTH_SQL),
    (events.view_to_purchase_time, events.VIEW_TO_PURCHASE_TIME_SQL),
    (events.cart_abandonment, events.CART_ABANDONMENT_SQL),
    (events.hourly_funnel, events.HOURLY_FUNNEL_SQL),
    (events.repeat_buyers, events.REPEAT_BUYERS_SQL),
    (quality.dedup_events, quality.DEDUP_EVENTS_SQL),
    (quality.unknown_references, quality.UNKNOWN_REFERENCES_SQL),
    (quality.items_never_viewed, quality.ITEMS_NEVER_VIEWED_SQL),
    (quality.inactive_shoppers, quality.INACTIVE_SHOPPERS_SQL),
    (quality.duplicate_messages, quality.DUPLICATE_MESSAGES_SQL),
    (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    (store.kpi_sink_materialize, store.KPI_SINK_MATERIALIZE_SQL),
    (store.kpi_revision_log, store.KPI_REVISION_LOG_SQL),
    (store.kpi_series_latest, store.KPI_SERIES_LATEST_SQL),
    (store.active_histogram, store.ACTIVE_HISTOGRAM_SQL),
    (store.trailing_range, store.TRAILING_RANGE_SQL),
    (store.headline_avg, store.HEADLINE_AVG_SQL),
    (store.peak_throughput, store.PEAK_THROUGHPUT_SQL),
    (store.top_categories, store.TOP_CATEGORIES_SQL),
    (store.top_items, store.TOP_ITEMS_SQL),
    (store.cumulative_user_totals, store.CUMULATIVE_USER_TOTALS_SQL),
    (store.cumulative_category_totals, store.CUMULATIVE_CATEGORY_TOTALS_SQL),
    (store.store_compaction, store.STORE_COMPACTION_SQL),
    (quality.clean_events, quality.CLEAN_EVENTS_SQL),
    (shoppers.shopper_visits, shoppers.SHOPPER_VISITS_SQL),
    (shoppers.related_items, shoppers.RELATED_ITEMS_SQL),
    (shoppers.recommended_items, shoppers.RECOMMENDED_ITEMS_SQL),
    (shoppers.trending_items, shoppers.TRENDING_ITEMS_SQL),
    (shoppers.retention_cohorts, shoppers.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, base), base, sql)


def test_zipf_weights_sql(spark):
    import os

    from clickpulse.plans import generation
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(generation.zipf_weights(spark, base), base, generation.ZIPF_WEIGHTS_SQL)
