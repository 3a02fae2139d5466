"""Jobs on shoppers' behaviour over the landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import shoppers
from clickpulse.sources.tables import shop_events


def shopper_visits(spark: SparkSession, base: str) -> DataFrame:
    """Each shopper's visits across items, split by 30 minutes without an event."""
    return shoppers.visits(shop_events(spark, base, ["user_id", "session_id", "item_id", "interaction_type", "timestamp"]))


SHOPPER_VISITS_SQL = """
WITH e AS (SELECT * FROM shop_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
b AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER u <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM e WINDOW u AS (PARTITION BY user_id ORDER BY "timestamp")),
v AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit FROM b)
SELECT user_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*)::BIGINT AS event_count,
       count(DISTINCT item_id)::BIGINT AS items, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT session_id) FILTER (interaction_type = 'purchase')::BIGINT AS purchase_sessions
FROM v GROUP BY user_id, visit
"""


def _views(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The distinct (shopper, item) views, with items as numbers, and the items' ids; both written once for the steps that read them."""
    views = shoppers.item_views(shop_events(spark, base, ["user_id", "item_id", "interaction_type"]))
    items = shoppers.numbered_items(views)
    return shoppers.stored(views.join(items, "item_id").select("user_id", F.col("number").alias("item_id")), "item_views"), items


def related_items(spark: SparkSession, base: str) -> DataFrame:
    """For each item the ten most often viewed by the same shoppers."""
    views, items = _views(spark, base)
    return shoppers.with_ids(shoppers.related_items(views), items, "item_id", "related_item_id")


RELATED_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id FROM shop_events
           WHERE interaction_type = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL),
n AS (SELECT item_id, count(*) AS n FROM v GROUP BY item_id),
p AS (SELECT a.item_id, b.item_id AS related_item_id, count(*)::BIGINT AS shared_shoppers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
s AS (SELECT p.*, shared_shoppers::DOUBLE / (n.n + m.n - shared_shoppers) AS similarity
      FROM p JOIN n ON n.item_id = p.item_id JOIN n m ON m.item_id = related_item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id)::INT AS rank FROM s)
SELECT item_id, rank, related_item_id, shared_shoppers, similarity FROM r WHERE rank <= 10
"""


def recommended_items(spark: SparkSession, base: str) -> DataFrame:
    """For each shopper up to ten items they have not viewed, each with the viewed item that suggests it."""
    views, items = _views(spark, base)
    return shoppers.recommended_items(views, shoppers.related_items(views), items=items)


RECOMMENDED_ITEMS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, item_id FROM shop_events
           WHERE interaction_type = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL),
c AS (SELECT v.user_id, r.related_item_id AS item_id, r.item_id AS because_item_id, r.similarity,
             row_number() OVER (PARTITION BY v.user_id, r.related_item_id ORDER BY similarity DESC, r.item_id) AS best
      FROM v JOIN ({RELATED_ITEMS_SQL}) r ON r.item_id = v.item_id),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, item_id)::INT AS rank
      FROM c WHERE best = 1 AND NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = c.user_id AND v.item_id = c.item_id))
SELECT user_id, rank, item_id, because_item_id, similarity FROM n WHERE rank <= 10
"""


def trending_items(spark: SparkSession, base: str) -> DataFrame:
    """Per hour the ten items whose number of viewers grew most over the hour before."""
    return shoppers.trending_items(shop_events(spark, base, ["user_id", "item_id", "interaction_type", "timestamp"]))


TRENDING_ITEMS_SQL = """
WITH v AS (SELECT to_timestamp(epoch_us("timestamp") // 3600000000 * 3600) AS hour, item_id, count(DISTINCT user_id)::BIGINT AS viewers
           FROM shop_events WHERE interaction_type = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL AND "timestamp" IS NOT NULL
           GROUP BY ALL),
g AS (SELECT v.*, v.viewers - coalesce(b.viewers, 0) AS gain FROM v LEFT JOIN v b ON b.item_id = v.item_id AND b.hour = v.hour - INTERVAL 1 HOUR),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY gain DESC, viewers DESC, item_id)::INT AS rank FROM g WHERE gain > 0)
SELECT hour, rank, item_id, viewers, gain FROM r WHERE rank <= 10
"""


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many of the shoppers first seen on a day are active on each later day."""
    return shoppers.retention_cohorts(shop_events(spark, base, ["user_id", "timestamp"]))


RETENTION_COHORTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST("timestamp" AS DATE) AS day FROM shop_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM d),
a AS (SELECT cohort_day, (day - cohort_day)::INT AS days_after, count(*)::BIGINT AS active FROM c GROUP BY ALL),
s AS (SELECT cohort_day, count(DISTINCT user_id)::BIGINT AS shoppers FROM c GROUP BY ALL)
SELECT cohort_day, days_after, shoppers, active, active::DOUBLE / shoppers AS retention FROM a JOIN s USING (cohort_day)
"""
