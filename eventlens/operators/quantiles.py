"""Exact order statistics without gathering the values in one place.

``percentile`` keeps every value of a group in one buffer, which does not scale to a global
quantile over billions of rows. Here the values are read once and reduced to a stored table
of distinct values with their counts. That table is dealt into ranges of values; the ranges'
totals tell which of them holds a wanted rank, and a running sum within that range finds the
value. Only the totals and the values found reach Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import stored


def value_counts(values: DataFrame, col: str) -> DataFrame:
    """The distinct non-NULL values ``v`` of ``col`` and how often each occurs, ``n``; stored."""
    counts = values.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).groupBy("v")
    return stored(counts.agg(F.count(F.lit(1)).alias("n")), "value-counts")


def interpolation_ranks(n: int, probs: Sequence[float]) -> dict[float, tuple[int, int, float]]:
    """For each p: the 0-based ranks around position (n - 1) * p and the fraction between them."""
    out = {}
    for p in probs:
        pos = (n - 1) * p
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        out[p] = (lo, hi, pos - lo)
    return out


def _ranges(counts: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """The counts dealt into ranges of ascending values, and each range's number and total."""
    dealt = stored(counts.repartitionByRange("v").withColumn("range", F.spark_partition_id()), "value-ranges")
    totals = dealt.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    return dealt, [(row["range"], row["n"]) for row in totals]


def _at_ranks(dealt: DataFrame, totals: list[tuple[int, int]], ranks: Sequence[int]) -> dict[int, object]:
    first, wanted = 0, []
    for number, total in totals:
        wanted += [(rank, number, rank - first) for rank in set(ranks) if first <= rank < first + total]
        first += total
    running = F.sum("n").over(Window.partitionBy("range").orderBy("v"))
    summed = dealt.where(F.col("range").isin([number for _, number, _ in wanted])).withColumn("upto", running)
    asked = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(number).alias("range"), F.lit(place).alias("place")) for rank, number, place in wanted])
    hit = F.filter(asked, lambda a: (a["range"] == F.col("range")) & (a["place"] < F.col("upto")) & (a["place"] >= F.col("upto") - F.col("n")))
    return {row["rank"]: row["v"] for row in summed.select("v", F.explode(hit).alias("hit")).select("v", "hit.rank").collect()}


def order_statistics(counts: DataFrame, ranks: Sequence[int]) -> dict[int, object]:
    """The values at the given 0-based ranks, from :func:`value_counts`."""
    return _at_ranks(*_ranges(counts), ranks)


def exact_quantiles(counts: DataFrame, probs: Sequence[float]) -> tuple[int, dict[float, float | None]]:
    """Number of values and linear-interpolation quantiles at (n - 1) * p, from :func:`value_counts`."""
    dealt, totals = _ranges(counts)
    n = sum(total for _, total in totals)
    if n == 0:
        return 0, {p: None for p in probs}
    plan = interpolation_ranks(n, probs)
    found = _at_ranks(dealt, totals, [rank for low, high, _ in plan.values() for rank in (low, high)])
    return n, {p: float(found[low]) + (float(found[high]) - float(found[low])) * part for p, (low, high, part) in plan.items()}
