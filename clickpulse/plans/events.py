"""Batch KPIs and analytics over landed events (``shop_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import analytics, kpis, reports, sessions
from clickpulse.sources.tables import shop_events

# --- KPI 1: per-item per-second counts and their max/min/total --------------

def item_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per item per 1-second window, all interaction types."""
    return kpis.item_counts(shop_events(spark, base, ["item_id", "timestamp"]))


ITEM_COUNTS_SQL = """
SELECT to_timestamp(epoch_us("timestamp") // 1000000) AS window_start, item_id, count(*)::BIGINT AS cnt
FROM shop_events WHERE item_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""


def item_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per item: busiest, quietest and total per-second counts."""
    return kpis.item_stats(item_counts(spark, base))


ITEM_STATS_SQL = f"""
SELECT item_id, max(cnt)::BIGINT AS max_per_sec, min(cnt)::BIGINT AS min_per_sec,
       sum(cnt)::BIGINT AS total_interactions
FROM ({ITEM_COUNTS_SQL}) GROUP BY item_id
"""

# --- KPIs 2 and 3: events per user and their mean ---------------------------

def user_totals(spark: SparkSession, base: str) -> DataFrame:
    """Events per user over the whole table."""
    return kpis.user_totals(shop_events(spark, base, ["user_id"]))


USER_TOTALS_SQL = """
SELECT user_id, count(*)::BIGINT AS total_interactions
FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def avg_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Mean events per user, one row keyed 'global'."""
    return kpis.avg_per_user(user_totals(spark, base))


AVG_PER_USER_SQL = """
SELECT 'global' AS doc_id, count(*)::DOUBLE / count(DISTINCT user_id) AS avg_interactions_per_user
FROM shop_events WHERE user_id IS NOT NULL HAVING count(*) > 0
"""

# --- KPI 4: the funnel -------------------------------------------------------

def step_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per item and interaction type, as stored."""
    return kpis.step_counts(shop_events(spark, base, ["item_id", "interaction_type"]))


STEP_COUNTS_SQL = """
SELECT item_id, interaction_type, count(*)::BIGINT AS cnt FROM shop_events
WHERE item_id IS NOT NULL AND interaction_type IS NOT NULL GROUP BY ALL
"""


def funnel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per item: one event count per funnel step."""
    return kpis.funnel_counts(shop_events(spark, base, ["item_id", "interaction_type"]))


def _funnel_counts_sql(key: str) -> str:
    steps = ", ".join(f"count(*) FILTER (WHERE interaction_type = '{s}')::BIGINT AS \"{s}\""
                      for s in ("view", "click", "add_to_cart", "purchase"))
    return f"SELECT {key}, {steps} FROM shop_events WHERE {key} IS NOT NULL GROUP BY {key}"


FUNNEL_COUNTS_SQL = _funnel_counts_sql("item_id")


def _with_rates_sql(counts_sql: str) -> str:
    return f"""
SELECT *, "click"::DOUBLE / nullif("view", 0) AS cr_view_click,
       "purchase"::DOUBLE / nullif("click", 0) AS cr_click_purchase
FROM ({counts_sql})
"""


def funnel_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Per item: funnel counts plus view-to-click and click-to-purchase rates."""
    return kpis.funnel(shop_events(spark, base, ["item_id", "interaction_type"]))


FUNNEL_CONVERSION_SQL = _with_rates_sql(FUNNEL_COUNTS_SQL)


def funnel_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The funnel rolled up to categories."""
    return kpis.funnel(shop_events(spark, base, ["category", "interaction_type"]), key="category")


FUNNEL_BY_CATEGORY_SQL = _with_rates_sql(_funnel_counts_sql("category"))

# --- KPI 5: active users per 5 minutes --------------------------------------

def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users per 5-minute window."""
    return kpis.active_users(shop_events(spark, base, ["user_id", "timestamp"]), exact=True)


ACTIVE_USERS_SQL = """
SELECT to_timestamp(epoch_us("timestamp") // 300000000 * 300) AS window_start,
       count(DISTINCT user_id)::BIGINT AS active_users
FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def active_users_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct users per 5-minute window (HyperLogLog++)."""
    return kpis.active_users(shop_events(spark, base, ["user_id", "timestamp"]), exact=False,
                             rsd=analytics.SKETCH_RSD)

# --- KPI 6, 7, 8: revenue per minute, category sales, events per second ------

def revenue_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Purchase revenue per 1-minute window."""
    return kpis.revenue(shop_events(spark, base, ["interaction_type", "price_usd", "timestamp"]))


REVENUE_PER_MINUTE_SQL = """
SELECT to_timestamp(epoch_us("timestamp") // 60000000 * 60) AS window_start, sum(price_usd) AS sum_price_usd
FROM shop_events WHERE interaction_type = 'purchase' AND "timestamp" IS NOT NULL GROUP BY ALL
"""


def category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units sold and revenue per category."""
    return kpis.category_sales(shop_events(spark, base, ["interaction_type", "category", "price_usd"]))


CATEGORY_SALES_SQL = """
SELECT category, count(*)::BIGINT AS total_units, sum(price_usd) AS total_revenue
FROM shop_events WHERE interaction_type = 'purchase' AND category IS NOT NULL GROUP BY category
"""


def event_rate(spark: SparkSession, base: str) -> DataFrame:
    """All events per 1-second window, as rps."""
    return kpis.event_rate(shop_events(spark, base, ["timestamp"]))


EVENT_RATE_SQL = """
SELECT to_timestamp(epoch_us("timestamp") // 1000000) AS window_start, count(*)::BIGINT AS rps
FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def purchase_events(spark: SparkSession, base: str) -> DataFrame:
    """Purchase events only, all nine columns, repeats kept."""
    return kpis.purchases(shop_events(spark, base))


PURCHASE_EVENTS_SQL = "SELECT * FROM shop_events WHERE interaction_type = 'purchase'"

# --- Reports computed straight from events -----------------------------------

def peak_event_rate(spark: SparkSession, base: str) -> DataFrame:
    """The busiest second of all events."""
    return reports.peak_event_rate(event_rate(spark, base))


PEAK_EVENT_RATE_SQL = f"""
WITH r AS ({EVENT_RATE_SQL}), p AS (SELECT max(rps) AS peak FROM r)
SELECT min(window_start) AS window_start, max(rps)::BIGINT AS peak_rps, count(*)::BIGINT AS seconds_at_peak
FROM r JOIN p ON r.rps = p.peak
"""


def rps_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Per minute: events, busiest second, seconds with events."""
    return reports.rps_histogram(event_rate(spark, base))


RPS_HISTOGRAM_SQL = f"""
SELECT to_timestamp(epoch_us(window_start) // 60000000 * 60) AS minute_start, sum(rps)::BIGINT AS events,
       max(rps)::BIGINT AS peak_rps, count(*)::BIGINT AS busy_seconds
FROM ({EVENT_RATE_SQL}) GROUP BY ALL
"""


def top_users_by_events(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most active shoppers."""
    return reports.top_users(user_totals(spark, base), k)


TOP_USERS_BY_EVENTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_interactions DESC, user_id ASC))::INT AS rank, user_id,
       total_interactions
FROM ({USER_TOTALS_SQL}) ORDER BY total_interactions DESC, user_id ASC LIMIT 100
"""


def category_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    """Top five categories by purchase revenue plus Other, with shares."""
    return reports.revenue_donut(category_sales(spark, base), k=5)


def _donut_sql(source_sql: str, k: int) -> str:
    return f"""
WITH s AS (SELECT category, total_revenue FROM ({source_sql}) WHERE total_revenue IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, category ASC) AS rn FROM s),
b AS (SELECT rn::INT AS rank, category, total_revenue FROM r WHERE rn <= {k}
      UNION ALL
      SELECT {k + 1} AS rank, 'Other' AS category, sum(total_revenue) FROM r WHERE rn > {k} HAVING count(*) > 0)
SELECT rank, category, total_revenue, total_revenue / sum(total_revenue) OVER () AS share FROM b
"""


CATEGORY_REVENUE_SHARE_SQL = _donut_sql(CATEGORY_SALES_SQL, 5)


def top_items_by_peak_rate(spark: SparkSession, base: str) -> DataFrame:
    """Ten items with the highest per-second peak plus an Other bar."""
    return reports.peak_bars(item_stats(spark, base), k=10, with_totals=True).select(
        "rank", "item_id", "max_per_sec", "total_interactions")


TOP_ITEMS_BY_PEAK_RATE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY max_per_sec DESC, item_id ASC) AS rn FROM ({ITEM_STATS_SQL}))
SELECT rn::INT AS rank, item_id, max_per_sec, total_interactions FROM r WHERE rn <= 10
UNION ALL
SELECT 11, 'Other', max(max_per_sec), sum(total_interactions)::BIGINT FROM r WHERE rn > 10 HAVING count(*) > 0
"""

# --- Time and category analytics ---------------------------------------------

def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: distinct users, events and purchases."""
    return analytics.daily_active_users(shop_events(spark, base, ["user_id", "interaction_type", "timestamp"]))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS active_users,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE interaction_type = 'purchase')::BIGINT AS purchases
FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def hourly_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and revenue per category per hour."""
    return analytics.hourly_category_revenue(
        shop_events(spark, base, ["interaction_type", "category", "price_usd", "timestamp"]))


HOURLY_CATEGORY_REVENUE_SQL = """
SELECT to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour_start, category,
       count(*)::BIGINT AS units, sum(price_usd) AS revenue
FROM shop_events WHERE interaction_type = 'purchase' AND category IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""


def purchase_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of purchase prices per category."""
    return analytics.purchase_price_quantiles(shop_events(spark, base, ["interaction_type", "category", "price_usd"]))


def item_reach_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per item: events and approximate distinct users."""
    return analytics.item_reach(shop_events(spark, base, ["item_id", "user_id"]))


def arrival_lag_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per day: approximate percentiles of arrival lag."""
    return analytics.arrival_lag_percentiles(shop_events(spark, base, ["timestamp", "received_at"]))

# --- Sessions ---------------------------------------------------------------

def session_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per item: distinct sessions reaching each funnel step."""
    return sessions.session_funnel(shop_events(spark, base, ["item_id", "session_id", "interaction_type"]))


SESSION_FUNNEL_SQL = """
SELECT item_id, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT session_id) FILTER (WHERE interaction_type = 'view')::BIGINT AS view_sessions,
       count(DISTINCT session_id) FILTER (WHERE interaction_type = 'click')::BIGINT AS click_sessions,
       count(DISTINCT session_id) FILTER (WHERE interaction_type = 'add_to_cart')::BIGINT AS cart_sessions,
       count(DISTINCT session_id) FILTER (WHERE interaction_type = 'purchase')::BIGINT AS purchase_sessions
FROM shop_events WHERE item_id IS NOT NULL GROUP BY item_id
"""


def session_depth(spark: SparkSession, base: str) -> DataFrame:
    """Sessions by number of distinct funnel steps reached."""
    return sessions.session_depth(shop_events(spark, base, ["session_id", "interaction_type"]))


SESSION_DEPTH_SQL = """
WITH d AS (
  SELECT session_id, count(DISTINCT interaction_type) FILTER (
           WHERE interaction_type IN ('view', 'click', 'add_to_cart', 'purchase'))::INT AS depth
  FROM shop_events GROUP BY session_id)
SELECT depth, count(*)::BIGINT AS sessions, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM d GROUP BY depth
"""


def view_to_purchase_time(spark: SparkSession, base: str) -> DataFrame:
    """Per buying session: time from first view to first purchase."""
    return sessions.view_to_purchase_time(
        shop_events(spark, base, ["session_id", "item_id", "interaction_type", "timestamp"]))


VIEW_TO_PURCHASE_TIME_SQL = """
WITH s AS (
  SELECT session_id, min(item_id) AS item_id,
         min("timestamp") FILTER (WHERE interaction_type = 'view') AS first_view,
         min("timestamp") FILTER (WHERE interaction_type = 'purchase') AS first_purchase
  FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY session_id)
SELECT session_id, item_id, first_view, first_purchase,
       (epoch_us(first_purchase) - epoch_us(first_view)) / 1e6 AS seconds
FROM s WHERE first_view IS NOT NULL AND first_purchase IS NOT NULL
"""


def cart_abandonment(spark: SparkSession, base: str) -> DataFrame:
    """Per item: carted sessions, purchased ones and the abandonment rate."""
    return sessions.cart_abandonment(shop_events(spark, base, ["item_id", "session_id", "interaction_type"]))


CART_ABANDONMENT_SQL = """
WITH s AS (
  SELECT item_id, session_id,
         bool_or(interaction_type = 'add_to_cart') AS carted, bool_or(interaction_type = 'purchase') AS bought
  FROM shop_events WHERE item_id IS NOT NULL AND session_id IS NOT NULL GROUP BY item_id, session_id)
SELECT item_id, count(*)::BIGINT AS cart_sessions, count(*) FILTER (WHERE bought)::BIGINT AS purchased_sessions,
       1.0 - (count(*) FILTER (WHERE bought))::DOUBLE / count(*) AS abandonment_rate
FROM s WHERE carted GROUP BY item_id
"""


def hourly_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: events of each funnel step and purchases per view."""
    return analytics.hourly_funnel(shop_events(spark, base, ["interaction_type", "timestamp"]))


HOURLY_FUNNEL_SQL = """
SELECT to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour_start,
       count(*) FILTER (WHERE interaction_type = 'view')::BIGINT AS "view",
       count(*) FILTER (WHERE interaction_type = 'click')::BIGINT AS "click",
       count(*) FILTER (WHERE interaction_type = 'add_to_cart')::BIGINT AS "add_to_cart",
       count(*) FILTER (WHERE interaction_type = 'purchase')::BIGINT AS "purchase",
       (count(*) FILTER (WHERE interaction_type = 'purchase'))::DOUBLE
         / nullif(count(*) FILTER (WHERE interaction_type = 'view'), 0) AS cr_view_purchase
FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def repeat_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Shoppers with purchases in at least two sessions."""
    return sessions.repeat_buyers(
        shop_events(spark, base, ["user_id", "session_id", "interaction_type", "price_usd"]))


REPEAT_BUYERS_SQL = """
SELECT user_id, count(DISTINCT session_id)::BIGINT AS purchase_sessions, count(*)::BIGINT AS purchases,
       sum(price_usd) AS spend
FROM shop_events
WHERE interaction_type = 'purchase' AND user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT session_id) >= 2
"""
