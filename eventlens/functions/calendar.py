"""Calendar columns of zone-less event times and chart helpers for monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_parts(events: DataFrame) -> DataFrame:
    """Adds ``date``, ``year`` and ``month`` of ``event_time``; NULL for a NULL time."""
    return events.withColumns(
        {
            "date": F.to_date("event_time"),
            "year": F.year("event_time"),
            "month": F.month("event_time"),
        }
    )


def mid_month_date(monthly: DataFrame) -> DataFrame:
    """Adds ``date``, the 15th of each (year, month)."""
    return monthly.withColumn("date", F.make_date("year", "month", F.lit(15)))


def sales_in_millions(monthly: DataFrame, col: str = "total_sales") -> DataFrame:
    """Adds ``sales_millions = total_sales / 1,000,000`` as a double."""
    return monthly.withColumn("sales_millions", F.col(col).cast("double") / F.lit(1_000_000.0))
