"""Sorting and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Order rows by ``keys``; NULL sorts as the largest value in both directions."""
    cols = [F.col(k).desc_nulls_first() if descending else F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*cols)


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order, with ``position`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k: every task keeps only its best
    ``n`` rows, so only ``n`` rows per task reach the final merge.
    """
    keys = list(order_by or df.columns)
    top = sort_rows(df, keys).limit(n)
    position = F.row_number().over(Window.orderBy(*[F.col(k).asc_nulls_last() for k in keys])).cast("int")
    return top.select(position.alias("position"), *df.columns)
