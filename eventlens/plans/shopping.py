"""Reports on shopper behaviour over the Parquet tables, with SQL that states the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.columns import MONTHLY_TABLE_PATTERN
from eventlens.operators import shopping
from eventlens.operators.filters import filter_source_tables
from eventlens.plans.warehouse import BUILD_CUSTOMERS_SQL
from eventlens.sources.tables import read_table

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_session, product_id FROM shop_events
           WHERE event_type = 'purchase' AND product_id IS NOT NULL AND user_session IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
ab AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
       FROM b x JOIN b y ON x.user_session = y.user_session AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT user_session) FROM b) / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM ab JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""

CATEGORY_CONVERSION_SQL = """
WITH e AS (SELECT x.event_type, x.user_session, c.category_code FROM shop_events x
           LEFT JOIN (SELECT product_id, max(category_code) AS category_code FROM product_catalog GROUP BY 1) c USING (product_id)
           WHERE x.user_session IS NOT NULL),
s AS (SELECT category_code, user_session, coalesce(bool_or(event_type = 'view'), false) AS v,
             coalesce(bool_or(event_type = 'cart'), false) AS c, coalesce(bool_or(event_type = 'purchase'), false) AS p
      FROM e GROUP BY 1, 2)
SELECT category_code, count(*) FILTER (v) AS view_sessions, count(*) FILTER (c) AS cart_sessions,
       count(*) FILTER (p) AS purchase_sessions,
       CAST(count(*) FILTER (v AND p) AS DOUBLE) / nullif(count(*) FILTER (v), 0) AS conversion
FROM s GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month, price FROM ({BUILD_CUSTOMERS_SQL})
           WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort_month FROM p GROUP BY 1),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, month, any_value(cohort_size) AS cohort_size, count(DISTINCT user_id) AS buyers,
       CAST(count(DISTINCT user_id) AS DOUBLE) / any_value(cohort_size) AS retention, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM p JOIN f USING (user_id) JOIN z USING (cohort_month) GROUP BY 1, 2
"""

OPEN_CARTS_SQL = f"""
WITH c AS (SELECT * FROM ({BUILD_CUSTOMERS_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, product_id, event_time AS carted_at, price, category_code, brand FROM c AS x
WHERE event_type = 'cart' AND NOT EXISTS (
  SELECT 1 FROM c AS y WHERE y.user_id = x.user_id AND y.product_id = x.product_id
  AND (y.event_type = 'cart' AND y.event_time > x.event_time
       OR y.event_type IN ('remove_from_cart', 'purchase') AND y.event_time >= x.event_time))
"""

PEAK_ACTIVITY_SQL = f"""
WITH c AS (SELECT user_id, event_time FROM ({BUILD_CUSTOMERS_SQL}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
m AS (SELECT user_id, event_time, count(*) OVER (PARTITION BY user_id ORDER BY event_time
             RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECOND FOLLOWING) AS n FROM c)
SELECT user_id, count(*) AS events, max(n) AS peak_events,
       min(event_time) FILTER (n = top) AS peak_start
FROM (SELECT *, max(n) OVER (PARTITION BY user_id) AS top FROM m) GROUP BY 1
"""


def _monthly_events(spark: SparkSession, folder: str) -> DataFrame:
    return filter_source_tables(read_table(spark, folder, "shop_events"), MONTHLY_TABLE_PATTERN)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return shopping.bought_together(read_table(spark, folder, "shop_events"))


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return shopping.category_conversion(read_table(spark, folder, "shop_events"), read_table(spark, folder, "product_catalog"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return shopping.cohort_retention(_monthly_events(spark, folder))


def open_carts(spark: SparkSession, folder: str) -> DataFrame:
    return shopping.open_carts(_monthly_events(spark, folder), read_table(spark, folder, "product_catalog"))


def peak_activity(spark: SparkSession, folder: str) -> DataFrame:
    return shopping.peak_activity(_monthly_events(spark, folder))
