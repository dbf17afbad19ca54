"""Counts, sales series, per-buyer features and their summaries.

Every aggregate is a ``groupBy().agg()`` with built-in functions: Spark combines partial
aggregates on the map side, so a hot key (a crawler, a peak day) costs one row per task
in the shuffle. Money stays decimal until a mean is taken; means are
``sum(price) / count(price)`` in double, since a decimal ``avg`` keeps only six places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.columns import FREQUENCY_EDGES, FREQUENCY_LABELS, REPORT_END, REPORT_START, SPENDING_EDGES, SPENDING_LABELS
from eventlens.operators.filters import filter_nonnegative_spend, purchases, report_purchases

MONEY = "decimal(20,2)"


def exact_sum(col: str | Column, weight: str | Column | None = None) -> Column:
    """Exact decimal sum of a price column, optionally weighted by a copy count."""
    c = F.col(col) if isinstance(col, str) else col
    if weight is not None:
        w = F.col(weight) if isinstance(weight, str) else weight
        c = c * w
    return F.sum(c).cast(MONEY)


def mean_of(col: str, weight: str | None = None) -> Column:
    """Mean of the non-NULL values in double; NULL when there are none."""
    if weight is None:
        return F.try_divide(F.sum(F.col(col)).cast("double"), F.count(F.col(col)).cast("double"))
    w = F.col(weight)
    total = F.sum(F.col(col) * w).cast("double")
    count = F.sum(F.when(F.col(col).isNotNull(), w)).cast("double")
    return F.try_divide(total, count)


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``records``, the number of rows."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("records"))


def event_type_counts(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Events per exact ``event_type`` value; NULL is one group."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return events.groupBy("event_type").agg(n.cast("long").alias("count"))


def event_type_share(events: DataFrame) -> DataFrame:
    """Event mix with ``percentage = count * 100 / total``.

    The total is a scalar subquery (one aggregate, evaluated once), so no step gathers
    rows into a single partition, however many distinct types the data holds.
    """
    counts = event_type_counts(events)
    total = events.agg(F.count(F.lit(1))).scalar()
    return counts.select("event_type", "count", (F.col("count") * 100.0 / total).cast("double").alias("percentage"))


def event_mix_by_month(events: DataFrame) -> DataFrame:
    """Events per (year, month, event_type); a NULL time gives NULL year and month."""
    return events.groupBy(
        F.year("event_time").alias("year"), F.month("event_time").alias("month"), F.col("event_type")
    ).agg(F.count(F.lit(1)).cast("long").alias("count"))


def table_row_counts(events: DataFrame, col: str = "source_table") -> DataFrame:
    """Rows per source table."""
    return events.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("records"))


def daily_purchases(events: DataFrame, start: str = REPORT_START, end: str = REPORT_END, weight: str | None = None) -> DataFrame:
    """Purchase rows per calendar date in the report period (events, not buyers)."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    rows = report_purchases(events, start, end)
    return rows.groupBy(F.to_date("event_time").alias("date")).agg(n.cast("long").alias("number_of_purchases"))


def monthly_sales(events: DataFrame, start: str = REPORT_START, end: str = REPORT_END, weight: str | None = None) -> DataFrame:
    """Exact purchase revenue per (year, month) in the report period."""
    rows = report_purchases(events, start, end)
    return rows.groupBy(F.year("event_time").alias("year"), F.month("event_time").alias("month")).agg(
        exact_sum("price", weight).alias("total_sales")
    )


def daily_average_spend(events: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Mean purchase price per day over purchase rows (not per buyer)."""
    rows = report_purchases(events, start, end)
    return rows.groupBy(F.to_date("event_time").alias("date")).agg(mean_of("price").alias("average_spend"))


def user_average_basket(events: DataFrame) -> DataFrame:
    """Mean purchase price per buyer over purchase rows; NULL user is one buyer."""
    return purchases(events).groupBy("user_id").agg(mean_of("price").alias("avg_basket_price"))


def user_purchase_frequency(events: DataFrame) -> DataFrame:
    """Purchase rows per buyer, NULL prices included."""
    return purchases(events).groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("purchase_frequency"))


def user_total_spent(events: DataFrame) -> DataFrame:
    """Exact purchase revenue per buyer; may be negative or NULL."""
    return purchases(events).groupBy("user_id").agg(exact_sum("price").alias("total_spent"))


def user_totals(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Purchase count and spend per buyer in one aggregation, before any spend filter."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return purchases(events).groupBy("user_id").agg(
        n.cast("long").alias("purchase_frequency"), exact_sum("price", weight).alias("total_spent")
    )


def user_features(events: DataFrame, weight: str | None = None) -> DataFrame:
    """Per-buyer purchase count and spend, keeping buyers with spend of 0 or more."""
    return filter_nonnegative_spend(user_totals(events, weight))


def frequency_summary(events: DataFrame) -> DataFrame:
    """Buyers and the least, most and mean purchase count."""
    freq = user_purchase_frequency(events)
    return freq.agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.min("purchase_frequency").cast("long").alias("min_frequency"),
        F.max("purchase_frequency").cast("long").alias("max_frequency"),
        F.avg(F.col("purchase_frequency").cast("double")).alias("mean_frequency"),
    )


def spending_summary(events: DataFrame) -> DataFrame:
    """Buyers (NULL totals included) and the lowest, highest and mean non-NULL total."""
    spent = user_total_spent(events)
    return spent.agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.min("total_spent").cast(MONEY).alias("min_spent"),
        F.max("total_spent").cast(MONEY).alias("max_spent"),
        mean_of("total_spent").alias("mean_spent"),
    )


def _bucket_frame(spark, labels: Sequence[str]) -> DataFrame:
    rows = [(i, label) for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, "bucket int, label string")


def bucket_counts(values: DataFrame, col: str, edges: Sequence, labels: Sequence[str], right_closed: bool) -> DataFrame:
    """Rows per value range; every bucket is reported, empty ones with 0.

    ``edges`` has one more entry than ``labels``; ``None`` as the last edge is unbounded.
    Values outside every range, and NULLs, fall in no bucket.
    """
    x = F.col(col)
    expr = None
    for i in range(len(labels)):
        lo, hi = edges[i], edges[i + 1]
        if right_closed:
            cond = x > F.lit(lo)
            if hi is not None:
                cond = cond & (x <= F.lit(hi))
        else:
            cond = x >= F.lit(lo)
            if hi is not None:
                cond = cond & (x < F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    counted = (
        values.select(expr.alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).cast("long").alias("customers"))
    )
    # The bucket list has a fixed, tiny size, so it is broadcast.
    grid = F.broadcast(_bucket_frame(values.sparkSession, labels))
    return (
        counted.join(grid, "bucket", "right")
        .select(F.col("bucket").cast("int"), "label", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
    )


def frequency_buckets(events: DataFrame, edges: Sequence = FREQUENCY_EDGES, labels: Sequence[str] = FREQUENCY_LABELS) -> DataFrame:
    """Buyers per right-closed range of purchase counts."""
    return bucket_counts(user_purchase_frequency(events), "purchase_frequency", edges, labels, right_closed=True)


def spending_buckets(events: DataFrame, edges: Sequence = SPENDING_EDGES, labels: Sequence[str] = SPENDING_LABELS) -> DataFrame:
    """Buyers per left-closed range of total spend."""
    return bucket_counts(user_total_spent(events), "total_spent", edges, labels, right_closed=False)
