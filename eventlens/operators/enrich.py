"""Item consolidation and event enrichment.

The catalog grows with the data, so no join forces a broadcast: Spark broadcasts the
consolidated items when their size allows it, and otherwise splits the skewed partitions of
hot products.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.columns import EVENT_COLUMNS, ITEM_ATTRIBUTES, PURCHASE
from eventlens.operators.aggregates import exact_sum
from eventlens.operators.filters import drop_empty_items

def consolidate_items(items: DataFrame) -> DataFrame:
    """One row per product: the largest non-NULL value of each attribute, chosen separately.

    Strings compare in binary UTF-8 order. Rows with no attribute are ignored first, so a
    product whose rows are all empty has no row.
    """
    return drop_empty_items(items).groupBy("product_id").agg(*[F.max(c).alias(c) for c in ITEM_ATTRIBUTES])


def enrich_events(
    events: DataFrame,
    items: DataFrame,
    extra: list[str] | None = None,
    places: Mapping[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Every event exactly once with its product's consolidated attributes.

    Events with a NULL or unknown product get NULL attributes. ``extra`` names further
    event columns to carry through after the attributes.

    Events that lie in ``partitions`` by some of their columns can stay there: ``places`` gives,
    for each of these columns, an array of the values with which a product may occur, and a copy
    of the item goes to each.
    """
    dim = consolidate_items(items)
    if places:
        copies = dim.select("*", F.col("product_id").alias("_product_id"))
        for name, values in places.items():
            copies = copies.withColumn(f"_product_id_{name}", F.explode(values))
        near = copies.drop("product_id").repartition(partitions, *[f"_product_id_{name}" for name in places]).hint("merge")
        joined = events.join(near, [F.col(name) == F.col(f"_product_id_{name}") for name in places] + [F.col("product_id") == F.col("_product_id")], "left")
    else:
        joined = events.join(dim, on="product_id", how="left")
    return joined.select(*EVENT_COLUMNS, *ITEM_ATTRIBUTES, *(extra or []))


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """All rows against rows with a ``category_id``."""
    return enriched.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count("category_id").cast("long").alias("with_category"),
    )


def category_sales(events: DataFrame, items: DataFrame) -> DataFrame:
    """Purchase rows and exact revenue per consolidated category code.

    Purchases are first reduced to one row per product, so the join sees products, not
    events, and a hot product costs one row.
    """
    per_product = (
        events.where(F.col("event_type") == F.lit(PURCHASE))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_revenue"))
    )
    codes = drop_empty_items(items).groupBy("product_id").agg(F.max("category_code").alias("category_code"))
    joined = per_product.join(codes, on="product_id", how="left")
    return joined.groupBy("category_code").agg(
        F.sum("_n").cast("long").alias("purchases"), exact_sum("_revenue").alias("revenue")
    )


def coverage_of_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`enrichment_coverage` of the enriched events, without enriching every row.

    Whether an event gains a category depends only on its product, so events are first
    counted per product; the join then sees one row per product, and a hot product
    costs one row.
    """
    per_product = events.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    categories = consolidate_items(items).select("product_id", "category_id")
    joined = per_product.join(categories, "product_id", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("category_id").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("with_category"),
    )
