"""Event-mix, sales and per-buyer report jobs over the raw event table.

Each job takes the session and the folder holding the Parquet tables, and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.columns import FREQUENCY_EDGES, FREQUENCY_LABELS, SHOP_COLUMNS, SPENDING_EDGES, SPENDING_LABELS
from eventlens.functions.calendar import calendar_parts as add_calendar_parts
from eventlens.functions.calendar import mid_month_date, sales_in_millions
from eventlens.operators import aggregates as agg
from eventlens.operators import filters
from eventlens.operators.ordering import preview_rows
from eventlens.sources.tables import read_table


def shop_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_events")


PURCHASES_SQL = "(SELECT * FROM shop_events WHERE event_type = 'purchase')"
REPORT_PURCHASES_SQL = (
    "(SELECT * FROM shop_events WHERE event_type = 'purchase' AND event_time BETWEEN "
    "TIMESTAMP '2022-10-01 00:00:00' AND TIMESTAMP '2023-02-28 00:00:00')"
)


ROW_COUNT_SQL = "SELECT count(*) AS records FROM shop_events"


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return agg.row_count(shop_events(spark, folder))


EVENT_TYPE_COUNTS_SQL = "SELECT event_type, count(*) AS count FROM shop_events GROUP BY event_type"


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.event_type_counts(shop_events(spark, folder))


EVENT_TYPE_SHARE_SQL = (
    "SELECT event_type, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percentage "
    "FROM shop_events GROUP BY event_type"
)


def event_type_share(spark: SparkSession, folder: str) -> DataFrame:
    return agg.event_type_share(shop_events(spark, folder))


EVENT_MIX_BY_MONTH_SQL = (
    "SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month, "
    "event_type, count(*) AS count FROM shop_events GROUP BY 1, 2, 3"
)


def event_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return agg.event_mix_by_month(shop_events(spark, folder))


TABLE_ROW_COUNTS_SQL = "SELECT source_table, count(*) AS records FROM shop_events GROUP BY source_table"


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return agg.table_row_counts(shop_events(spark, folder))


PURCHASE_EVENTS_SQL = "SELECT * FROM shop_events WHERE event_type = 'purchase'"


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    return filters.purchases(shop_events(spark, folder)).select(*SHOP_COLUMNS)


REPORT_PERIOD_EVENTS_SQL = (
    "SELECT * FROM shop_events WHERE event_time BETWEEN TIMESTAMP '2022-10-01 00:00:00' "
    "AND TIMESTAMP '2023-02-28 00:00:00'"
)


def report_period_events(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_time_range(shop_events(spark, folder)).select(*SHOP_COLUMNS)


PRICE_BAND_PURCHASES_SQL = "SELECT * FROM shop_events WHERE event_type = 'purchase' AND price BETWEEN 1.59 AND 5.40"


def price_band_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_price_band(filters.purchases(shop_events(spark, folder))).select(*SHOP_COLUMNS)


CALENDAR_PARTS_SQL = (
    "SELECT *, CAST(event_time AS DATE) AS date, CAST(year(event_time) AS INTEGER) AS year, "
    "CAST(month(event_time) AS INTEGER) AS month FROM shop_events"
)


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return add_calendar_parts(shop_events(spark, folder).select(*SHOP_COLUMNS))


DAILY_PURCHASES_SQL = (
    f"SELECT CAST(event_time AS DATE) AS date, count(*) AS number_of_purchases FROM {REPORT_PURCHASES_SQL} GROUP BY 1"
)


def daily_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return agg.daily_purchases(shop_events(spark, folder))


MONTHLY_SALES_SQL = (
    "SELECT CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month, "
    f"CAST(sum(price) AS DECIMAL(20,2)) AS total_sales FROM {REPORT_PURCHASES_SQL} GROUP BY 1, 2"
)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return agg.monthly_sales(shop_events(spark, folder))


MONTHLY_SALES_CHART_SQL = (
    "SELECT year, month, make_date(year, month, 15) AS date, total_sales, "
    f"CAST(total_sales AS DOUBLE) / 1000000.0 AS sales_millions FROM ({MONTHLY_SALES_SQL})"
)


def monthly_sales_chart(spark: SparkSession, folder: str) -> DataFrame:
    monthly = agg.monthly_sales(shop_events(spark, folder))
    return sales_in_millions(mid_month_date(monthly)).select("year", "month", "date", "total_sales", "sales_millions")


DAILY_AVERAGE_SPEND_SQL = (
    "SELECT CAST(event_time AS DATE) AS date, CAST(sum(price) AS DOUBLE) / count(price) AS average_spend "
    f"FROM {REPORT_PURCHASES_SQL} GROUP BY 1"
)


def daily_average_spend(spark: SparkSession, folder: str) -> DataFrame:
    return agg.daily_average_spend(shop_events(spark, folder))


USER_AVERAGE_BASKET_SQL = (
    f"SELECT user_id, CAST(sum(price) AS DOUBLE) / count(price) AS avg_basket_price FROM {PURCHASES_SQL} GROUP BY 1"
)


def user_average_basket(spark: SparkSession, folder: str) -> DataFrame:
    return agg.user_average_basket(shop_events(spark, folder))


USER_PURCHASE_FREQUENCY_SQL = f"SELECT user_id, count(*) AS purchase_frequency FROM {PURCHASES_SQL} GROUP BY 1"


def user_purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return agg.user_purchase_frequency(shop_events(spark, folder))


USER_TOTAL_SPENT_SQL = f"SELECT user_id, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent FROM {PURCHASES_SQL} GROUP BY 1"


def user_total_spent(spark: SparkSession, folder: str) -> DataFrame:
    return agg.user_total_spent(shop_events(spark, folder))


USER_FEATURES_SQL = (
    "SELECT user_id, count(*) AS purchase_frequency, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent "
    f"FROM {PURCHASES_SQL} GROUP BY 1 HAVING sum(price) >= 0"
)


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    return agg.user_features(shop_events(spark, folder))


FREQUENCY_SUMMARY_SQL = (
    "SELECT count(*) AS users, min(purchase_frequency) AS min_frequency, max(purchase_frequency) AS max_frequency, "
    f"avg(CAST(purchase_frequency AS DOUBLE)) AS mean_frequency FROM ({USER_PURCHASE_FREQUENCY_SQL})"
)


def frequency_summary(spark: SparkSession, folder: str) -> DataFrame:
    return agg.frequency_summary(shop_events(spark, folder))


SPENDING_SUMMARY_SQL = (
    "SELECT count(*) AS users, min(total_spent) AS min_spent, max(total_spent) AS max_spent, "
    f"CAST(sum(total_spent) AS DOUBLE) / count(total_spent) AS mean_spent FROM ({USER_TOTAL_SPENT_SQL})"
)


def spending_summary(spark: SparkSession, folder: str) -> DataFrame:
    return agg.spending_summary(shop_events(spark, folder))


FREQUENCY_BUCKETS_SQL = f"""
WITH f AS ({USER_PURCHASE_FREQUENCY_SQL}),
b AS (SELECT * FROM (VALUES (0, '0'), (1, '10'), (2, '20'), (3, '30'), (4, '40+')) t(bucket, label)),
x AS (SELECT CASE WHEN purchase_frequency > 0 AND purchase_frequency <= 10 THEN 0
                  WHEN purchase_frequency > 10 AND purchase_frequency <= 20 THEN 1
                  WHEN purchase_frequency > 20 AND purchase_frequency <= 30 THEN 2
                  WHEN purchase_frequency > 30 AND purchase_frequency <= 40 THEN 3
                  WHEN purchase_frequency > 40 THEN 4 END AS bucket FROM f)
SELECT b.bucket, b.label, count(x.bucket) AS customers FROM b LEFT JOIN x ON b.bucket = x.bucket GROUP BY 1, 2
"""


def frequency_buckets(spark: SparkSession, folder: str) -> DataFrame:
    freq = agg.user_purchase_frequency(shop_events(spark, folder))
    return agg.bucket_counts(freq, "purchase_frequency", FREQUENCY_EDGES, FREQUENCY_LABELS, right_closed=True)


SPENDING_BUCKETS_SQL = f"""
WITH f AS ({USER_TOTAL_SPENT_SQL}),
b AS (SELECT * FROM (VALUES (0, '0'), (1, '50'), (2, '100'), (3, '150'), (4, '200'), (5, '200+')) t(bucket, label)),
x AS (SELECT CASE WHEN total_spent >= 0 AND total_spent < 50 THEN 0
                  WHEN total_spent >= 50 AND total_spent < 100 THEN 1
                  WHEN total_spent >= 100 AND total_spent < 150 THEN 2
                  WHEN total_spent >= 150 AND total_spent < 200 THEN 3
                  WHEN total_spent >= 200 AND total_spent < 250 THEN 4
                  WHEN total_spent >= 250 THEN 5 END AS bucket FROM f)
SELECT b.bucket, b.label, count(x.bucket) AS customers FROM b LEFT JOIN x ON b.bucket = x.bucket GROUP BY 1, 2
"""


def spending_buckets(spark: SparkSession, folder: str) -> DataFrame:
    spent = agg.user_total_spent(shop_events(spark, folder))
    return agg.bucket_counts(spent, "total_spent", SPENDING_EDGES, SPENDING_LABELS, right_closed=False)


FIRST_EVENTS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time ASC NULLS LAST, event_type ASC NULLS LAST,
         product_id ASC NULLS LAST, price ASC NULLS LAST, user_id ASC NULLS LAST,
         user_session ASC NULLS LAST, source_table ASC NULLS LAST) AS INTEGER) AS position,
       event_time, event_type, product_id, price, user_id, user_session, source_table
FROM shop_events
ORDER BY position LIMIT 5
"""


def first_events_preview(spark: SparkSession, folder: str) -> DataFrame:
    return preview_rows(shop_events(spark, folder).select(*SHOP_COLUMNS), n=5, order_by=SHOP_COLUMNS)


UNION_MONTHLY_TABLES_SQL = (
    "SELECT event_time, event_type, product_id, price, user_id, user_session FROM shop_events "
    "WHERE source_table LIKE 'data_202%'"
)
