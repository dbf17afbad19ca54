"""Price and basket distribution jobs, and profiling histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import aggregates as agg
from eventlens.operators import distributions as dist
from eventlens.operators.filters import filter_price_band, purchases
from eventlens.sources.tables import read_table


def _purchase_prices(spark: SparkSession, folder: str) -> DataFrame:
    return purchases(read_table(spark, folder, "shop_events")).select("price")


_PRICES = "(SELECT CAST(price AS DOUBLE) AS v FROM shop_events WHERE event_type = 'purchase' AND price IS NOT NULL)"
_BAND = (
    "(SELECT CAST(price AS DOUBLE) AS v FROM shop_events WHERE event_type = 'purchase' "
    "AND price BETWEEN 1.59 AND 5.40)"
)
_BASKETS = (
    "(SELECT CAST(sum(price) AS DOUBLE) / count(price) AS v FROM shop_events WHERE event_type = 'purchase' "
    "GROUP BY user_id HAVING count(price) > 0)"
)


def _box_sql(values: str) -> str:
    return f"""
WITH v AS {values},
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT least(coalesce((SELECT min(v) FROM v WHERE v >= f.lf), f.q1), f.q1) AS wl, q1, median, q3,
             greatest(coalesce((SELECT max(v) FROM v WHERE v <= f.hf), f.q3), f.q3) AS wh FROM f)
SELECT wl AS whisker_lo, q1, median, q3, wh AS whisker_hi,
       (SELECT count(*) FROM v WHERE v < w.wl OR v > w.wh) AS n_outliers FROM w
"""


PRICE_DESCRIBE_SQL = f"""
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
       max(v) AS max FROM {_PRICES}
"""
PRICE_BOX_STATS_SQL = _box_sql(_PRICES)
BANDED_PRICE_BOX_STATS_SQL = _box_sql(_BAND)
BASKET_BOX_STATS_SQL = _box_sql(_BASKETS)
PRICE_OUTLIERS_SQL = f"""
WITH b AS ({PRICE_BOX_STATS_SQL})
SELECT price, count(*) AS count FROM shop_events, b
WHERE event_type = 'purchase' AND (CAST(price AS DOUBLE) < b.whisker_lo OR CAST(price AS DOUBLE) > b.whisker_hi)
GROUP BY price
"""


def price_describe(spark: SparkSession, folder: str) -> DataFrame:
    return dist.describe(_purchase_prices(spark, folder), "price")


def price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dist.box_stats(_purchase_prices(spark, folder), "price")


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return dist.outliers(_purchase_prices(spark, folder), "price")


def banded_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    prices = filter_price_band(purchases(read_table(spark, folder, "shop_events"))).select("price")
    return dist.box_stats(prices, "price")


def basket_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return dist.basket_box_stats(read_table(spark, folder, "shop_events"))


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return dist.approx_quartiles(_purchase_prices(spark, folder), "price")


def approx_basket_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    means = agg.user_average_basket(read_table(spark, folder, "shop_events"))
    return dist.approx_quartiles(means, "avg_basket_price")


_TRAITS = ["agility", "stamina", "focus", "reflex", "power", "balance", "grade", "level_const", "unused_metric"]


def _histogram_sql(table: str, cols: list[str], bins: int = 20) -> str:
    unions = " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table}" for c in cols)
    edges = " + ".join(f"CASE WHEN r.lo + {i} * r.step <= l.value THEN 1 ELSE 0 END" for i in range(1, bins))
    return f"""
WITH l AS ({unions}),
m AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM l GROUP BY 1),
r0 AS (SELECT column_name,
              CASE WHEN lo IS NULL THEN 0.0 WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
              CASE WHEN hi IS NULL THEN 1.0 WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM m),
r AS (SELECT *, (hi - lo) / {float(bins)} AS step FROM r0),
c AS (SELECT l.column_name, {edges} AS bin, count(*) AS n FROM l JOIN r USING (column_name)
      WHERE l.value IS NOT NULL GROUP BY 1, 2),
g AS (SELECT r.*, b.bin FROM r, range(0, {bins}) b(bin))
SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * g.step AS bin_lo,
       CASE WHEN g.bin = {bins - 1} THEN g.hi ELSE g.lo + (g.bin + 1) * g.step END AS bin_hi,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""


NUMERIC_HISTOGRAMS_SQL = _histogram_sql("trait_scores", _TRAITS)


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return dist.numeric_histograms(read_table(spark, folder, "trait_scores"), exclude=["row_id"])

