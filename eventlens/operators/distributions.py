"""Summary statistics, box-plot figures, outliers, sketches and equal-width histograms.

These are the numbers behind the price and basket charts, computed as Spark jobs. The
quartiles come from :mod:`eventlens.operators.quantiles`; everything else is one
aggregation over the same stored value counts, with the quartiles as literals, so that the
values are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from eventlens.columns import HISTOGRAM_BINS
from eventlens.operators.aggregates import user_average_basket
from eventlens.operators.quantiles import exact_quantiles, value_counts

QUARTILES = (0.25, 0.5, 0.75)
# Relative rank error of the quantile sketch is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _dbl(value) -> F.Column:
    return F.lit(value).cast("double")


def describe(values: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max of the non-NULL values."""
    counts = value_counts(values, col)
    _, q = exact_quantiles(counts, QUARTILES)
    v, n = F.col("v"), F.col("n")
    mean = counts.agg(F.try_divide(F.sum(v * n).cast("double"), F.sum(n).cast("double"))).first()[0]
    squares = F.sum(F.pow(v.cast("double") - _dbl(mean), F.lit(2)) * n)
    return counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("count"),
        _dbl(mean).alias("mean"),
        F.sqrt(F.try_divide(squares, F.sum(n).cast("double") - 1)).alias("std"),
        F.min(v).cast("double").alias("min"),
        _dbl(q[0.25]).alias("q1"),
        _dbl(q[0.5]).alias("median"),
        _dbl(q[0.75]).alias("q3"),
        F.max(v).cast("double").alias("max"),
    )


def _fences(counts: DataFrame) -> tuple[dict, F.Column, F.Column]:
    """Quartiles, and the values 1.5 interquartile ranges beyond the box; NULL without values."""
    n, q = exact_quantiles(counts, QUARTILES)
    reach = 1.5 * (q[0.75] - q[0.25]) if n else None
    return q, _dbl(q[0.25] - reach if n else None), _dbl(q[0.75] + reach if n else None)


def box_stats(values: DataFrame, col: str) -> DataFrame:
    """Whiskers, quartiles and outlier count of the non-NULL values of ``col``.

    A whisker is the most extreme value within its fence, clamped so that it never lies
    inside the box; outliers lie strictly beyond the whiskers. Since the lower whisker
    is the smallest value at or above the lower fence (or q1 when none lies in
    [fence, q1]), the values below it are exactly those below the fence, so a single
    aggregation gives whiskers and outliers together.
    """
    counts = value_counts(values, col)
    q, low, high = _fences(counts)
    v, q1, q3 = F.col("v").cast("double"), _dbl(q[0.25]), _dbl(q[0.75])
    stats = counts.agg(
        F.min(F.when(v >= low, v)).alias("_lo"),
        F.max(F.when(v <= high, v)).alias("_hi"),
        F.sum(F.when((v < low) | (v > high), F.col("n"))).alias("_out"),
    )
    return stats.select(
        F.least(F.coalesce("_lo", q1), q1).alias("whisker_lo"),
        q1.alias("q1"),
        _dbl(q[0.5]).alias("median"),
        q3.alias("q3"),
        F.greatest(F.coalesce("_hi", q3), q3).alias("whisker_hi"),
        F.coalesce("_out", F.lit(0)).cast("long").alias("n_outliers"),
    )


def outliers(values: DataFrame, col: str) -> DataFrame:
    """Each distinct value beyond the box-plot whiskers, with its number of occurrences."""
    counts = value_counts(values, col)
    _, low, high = _fences(counts)
    v = F.col("v").cast("double")
    return counts.where((v < low) | (v > high)).select(F.col("v").alias(col), F.col("n").cast("long").alias("count"))


def approx_quartiles(values: DataFrame, col: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact count and sketch quartiles: actual values within 1/accuracy of the exact rank."""
    v = F.col(col)
    sketch = F.percentile_approx(v, list(QUARTILES), accuracy)
    return values.agg(F.count(v).cast("long").alias("count"), sketch.alias("_q")).select(
        "count",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def histogram_long(long_values: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histograms of values in long form ``(column_name, value double)``.

    Per column: lo and hi are its minimum and maximum (lo - 0.5 and hi + 0.5 when equal,
    0 and 1 when it has no values), step = (hi - lo) / bins, and value x falls in the
    bin counting the inner edges lo + i * step (i = 1 .. bins - 1) that are <= x, so the
    last bin includes hi. Every (column, bin) is reported, empty bins with 0. Columns
    come from ``column_name`` values, so the job never needs the column list up front;
    the per-column range table has one row per column and is broadcast.
    """
    ranges = long_values.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("lo").isNull(), 0.0).when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("hi").isNull(), 1.0).when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    ranges = F.broadcast(ranges)
    x = F.col("value")
    edge_hits = [F.when(F.col("lo") + F.lit(i) * F.col("step") <= x, 1).otherwise(0) for i in range(1, bins)]
    binned = long_values.where(x.isNotNull()).join(ranges, "column_name").select(
        "column_name", sum(edge_hits[1:], edge_hits[0]).alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "hi", "step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("step")).alias("bin_lo"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("step")).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def numeric_histograms(df: DataFrame, bins: int = HISTOGRAM_BINS, exclude: Sequence[str] = ()) -> DataFrame:
    """Equal-width histograms of every numeric column of ``df`` except ``exclude``."""
    cols = numeric_columns(df, exclude)
    if not cols:
        raise ValueError("no numeric column to profile")
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long_values = wide.unpivot([], cols, "column_name", "value")
    return histogram_long(long_values, bins)


def _purchase_prices(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == F.lit("purchase")).select("price")


def price_describe(events: DataFrame) -> DataFrame:
    """Eight statistics of purchase prices (NULL prices left out)."""
    return describe(_purchase_prices(events), "price")


def price_box_stats(events: DataFrame) -> DataFrame:
    """Box-plot figures of all purchase prices."""
    return box_stats(_purchase_prices(events), "price")


def price_outliers(events: DataFrame) -> DataFrame:
    """Purchase prices beyond the whiskers, with multiplicity."""
    return outliers(_purchase_prices(events), "price")


def banded_price_box_stats(events: DataFrame, lo: str = "1.59", hi: str = "5.40") -> DataFrame:
    """Box-plot figures of purchase prices inside the closed band [lo, hi]."""
    band = F.col("price").between(F.lit(lo).cast("decimal(10,2)"), F.lit(hi).cast("decimal(10,2)"))
    return box_stats(_purchase_prices(events).where(band), "price")


def basket_box_stats(events: DataFrame) -> DataFrame:
    """Box-plot figures of the buyers' mean purchase prices."""
    return box_stats(user_average_basket(events), "avg_basket_price")
