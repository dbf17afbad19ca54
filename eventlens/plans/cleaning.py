"""De-duplication and enrichment jobs, and the reports computed on de-duplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.columns import ITEM_COLUMNS
from eventlens.operators import aggregates as agg
from eventlens.operators import dedup
from eventlens.operators import enrich as enr
from eventlens.operators.filters import drop_empty_items as drop_empty
from eventlens.operators.filters import purchases
from eventlens.sources.tables import read_table


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_events")


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog")


_LAG_SQL = """
SELECT event_time, event_type, product_id, price, user_id, user_session,
       lag(event_time) OVER (PARTITION BY event_type, product_id, user_id
                             ORDER BY event_time ASC NULLS LAST, price ASC NULLS LAST,
                                      user_session ASC NULLS LAST) AS prev_time
FROM shop_events
"""

PREVIOUS_EVENT_TIME_SQL = _LAG_SQL

EVENT_GAP_SECONDS_SQL = f"""
SELECT event_time, event_type, product_id, price, user_id, user_session,
       CAST(epoch_us(event_time) - epoch_us(prev_time) AS DOUBLE) / 1000000.0 AS gap_seconds
FROM ({_LAG_SQL})
"""

DEDUP_EVENTS_SQL = f"""
SELECT event_time, event_type, product_id, price, user_id, user_session FROM ({_LAG_SQL})
WHERE prev_time IS NULL OR event_time > prev_time + INTERVAL 1 SECOND
"""

DEDUP_AUDIT_SQL = f"""
SELECT (SELECT count(*) FROM shop_events) AS count_before,
       (SELECT count(*) FROM ({DEDUP_EVENTS_SQL})) AS count_after,
       (SELECT count(*) FROM shop_events) - (SELECT count(*) FROM ({DEDUP_EVENTS_SQL})) AS removed
"""

CLEAN_EVENT_TYPE_COUNTS_SQL = f"SELECT event_type, count(*) AS count FROM ({DEDUP_EVENTS_SQL}) GROUP BY 1"

_CLEAN_REPORT = (
    f"(SELECT * FROM ({DEDUP_EVENTS_SQL}) WHERE event_type = 'purchase' AND event_time BETWEEN "
    "TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-02-28 00:00:00')"
)

CLEAN_DAILY_PURCHASES_SQL = (
    f"SELECT CAST(event_time AS DATE) AS date, count(*) AS number_of_purchases FROM {_CLEAN_REPORT} GROUP BY 1"
)

CLEAN_MONTHLY_SALES_SQL = (
    "SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month, "
    f"CAST(sum(price) AS DECIMAL(20,2)) AS total_sales FROM {_CLEAN_REPORT} GROUP BY 1, 2"
)

CLEAN_USER_FEATURES_SQL = f"""
SELECT user_id, count(*) AS purchase_frequency, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent
FROM ({DEDUP_EVENTS_SQL}) WHERE event_type = 'purchase' GROUP BY 1 HAVING sum(price) >= 0
"""


def previous_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.previous_event_time(_events(spark, folder))


def event_gap_seconds(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.event_gap_seconds(_events(spark, folder))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_events(_events(spark, folder))


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_audit(_events(spark, folder))


def clean_event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.event_type_counts(dedup.dedup_counted(_events(spark, folder)), weight="_n")


def _dedup_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Kept purchase events in counted form.

    ``event_type`` is part of the de-duplication key, so other event types never share
    a group with a purchase: selecting purchases before de-duplicating keeps exactly the
    same purchase rows, and the filter reaches the Parquet scan. Time and price filters
    are different: they would change which rows are neighbours, so they stay after.
    """
    return dedup.dedup_counted(purchases(_events(spark, folder)))


def clean_daily_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return agg.daily_purchases(_dedup_purchases(spark, folder), weight="_n")


def clean_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return agg.monthly_sales(_dedup_purchases(spark, folder), weight="_n")


def clean_user_features(spark: SparkSession, folder: str) -> DataFrame:
    return agg.user_features(_dedup_purchases(spark, folder), weight="_n")


HOT_KEYS = 20

DEDUP_HOT_KEYS_SQL = f"""
WITH k AS (SELECT event_type, product_id, user_id, count(*) AS rows FROM shop_events GROUP BY 1, 2, 3),
top AS (SELECT * FROM k ORDER BY rows DESC, event_type ASC NULLS LAST, product_id ASC NULLS LAST,
                                 user_id ASC NULLS LAST LIMIT {HOT_KEYS}),
kept AS (SELECT event_type, product_id, user_id, count(*) AS kept FROM ({DEDUP_EVENTS_SQL}) GROUP BY 1, 2, 3)
SELECT top.event_type, top.product_id, top.user_id, top.rows, coalesce(kept.kept, 0) AS kept,
       top.rows - coalesce(kept.kept, 0) AS removed,
       CAST(top.rows AS DOUBLE) / (SELECT count(*) FROM shop_events) AS share_of_rows
FROM top LEFT JOIN kept ON top.event_type IS NOT DISTINCT FROM kept.event_type
     AND top.product_id IS NOT DISTINCT FROM kept.product_id AND top.user_id IS NOT DISTINCT FROM kept.user_id
"""


def dedup_hot_keys(spark: SparkSession, folder: str, top: int = HOT_KEYS) -> DataFrame:
    """The keys holding the most events, with how many of their rows de-duplication keeps.

    A crawler or a hot product shows up here first. De-duplication works within one key,
    so de-duplicating only the rows of the top keys gives their exact kept counts; the
    top-key list is small and bounded by ``top``, so it is broadcast.
    """
    events = _events(spark, folder)
    keys = ["event_type", "product_id", "user_id"]
    per_key = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    hot = per_key.orderBy(*order).limit(top)
    hot_r = F.broadcast(hot.select(*[F.col(k).alias(f"_r_{k}") for k in keys]))
    rows = events.join(hot_r, [events[k].eqNullSafe(hot_r[f"_r_{k}"]) for k in keys], "left_semi")
    kept = dedup.dedup_counted(rows).groupBy(*keys).agg(F.sum("_n").alias("kept"))
    kept_r = kept.select(*[F.col(k).alias(f"_r_{k}") for k in keys], "kept")
    joined = hot.join(F.broadcast(kept_r), [hot[k].eqNullSafe(kept_r[f"_r_{k}"]) for k in keys], "left")
    total = events.agg(F.count(F.lit(1))).scalar()
    kept_n = F.coalesce(F.col("kept"), F.lit(0)).cast("long")
    return joined.select(
        *keys,
        F.col("rows").cast("long").alias("rows"),
        kept_n.alias("kept"),
        (F.col("rows") - kept_n).cast("long").alias("removed"),
        (F.col("rows") / total).cast("double").alias("share_of_rows"),
    )


DROP_EMPTY_ITEMS_SQL = (
    "SELECT * FROM product_catalog WHERE category_id IS NOT NULL OR category_code IS NOT NULL OR brand IS NOT NULL"
)

CONSOLIDATE_ITEMS_SQL = f"""
SELECT product_id, max(category_id) AS category_id, max(category_code) AS category_code, max(brand) AS brand
FROM ({DROP_EMPTY_ITEMS_SQL}) GROUP BY product_id
"""

ENRICH_EVENTS_SQL = f"""
SELECT e.event_time, e.event_type, e.product_id, e.price, e.user_id, e.user_session,
       i.category_id, i.category_code, i.brand
FROM shop_events e LEFT JOIN ({CONSOLIDATE_ITEMS_SQL}) i ON e.product_id = i.product_id
"""

ENRICHMENT_COVERAGE_SQL = f"SELECT count(*) AS total, count(category_id) AS with_category FROM ({ENRICH_EVENTS_SQL})"

CATEGORY_SALES_SQL = f"""
SELECT category_code, count(*) AS purchases, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM ({ENRICH_EVENTS_SQL}) WHERE event_type = 'purchase' GROUP BY 1
"""


def drop_empty_items(spark: SparkSession, folder: str) -> DataFrame:
    return drop_empty(_items(spark, folder)).select(*ITEM_COLUMNS)


def consolidate_items(spark: SparkSession, folder: str) -> DataFrame:
    return enr.consolidate_items(_items(spark, folder))


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    return enr.enrich_events(_events(spark, folder), _items(spark, folder))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return enr.coverage_of_events(_events(spark, folder), _items(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return enr.category_sales(_events(spark, folder), _items(spark, folder))

