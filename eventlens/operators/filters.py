"""Row filters.

All predicates are plain column comparisons with typed literals, so Catalyst pushes
them into the Parquet scan (``PushedFilters``) and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.columns import ITEM_ATTRIBUTES, PRICE_BAND, PURCHASE, REPORT_END, REPORT_START


def ntz(value: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def filter_event_type(events: DataFrame, event_type: str = PURCHASE) -> DataFrame:
    """Rows whose ``event_type`` equals the value exactly (case and spaces count)."""
    return events.where(F.col("event_type") == F.lit(event_type))


def purchases(events: DataFrame) -> DataFrame:
    return filter_event_type(events, PURCHASE)


def filter_time_range(events: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Closed range on ``event_time``; NULL times are outside."""
    return events.where(F.col("event_time").between(ntz(start), ntz(end)))


def filter_price_band(events: DataFrame, lo: str = PRICE_BAND[0], hi: str = PRICE_BAND[1]) -> DataFrame:
    """Closed price range with decimal literals; NULL prices are outside."""
    return events.where(F.col("price").between(F.lit(lo).cast("decimal(10,2)"), F.lit(hi).cast("decimal(10,2)")))


def report_purchases(events: DataFrame, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Purchases inside the report period: the input of the time-series reports."""
    return filter_time_range(purchases(events), start, end)


def drop_empty_items(items: DataFrame) -> DataFrame:
    """Catalog rows with at least one non-NULL attribute; empty strings are values."""
    cond = None
    for c in ITEM_ATTRIBUTES:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return items.where(cond)


def filter_nonnegative_spend(users: DataFrame, col: str = "total_spent") -> DataFrame:
    """Keep zero and positive totals; negative and NULL totals are dropped."""
    return users.where(F.col(col) >= 0)


def filter_source_tables(events: DataFrame, pattern: str, col: str = "source_table") -> DataFrame:
    """Rows whose source table name matches a SQL LIKE pattern (``_`` one character, ``%`` any run)."""
    return events.where(F.col(col).like(pattern))
