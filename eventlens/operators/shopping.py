"""How shoppers behave: products bought together, conversion, retention, open carts and peaks.

Hot sessions, shoppers and products are reduced by map-side aggregation before any shuffle,
and what is left of one of them is split by blocks of products or by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.columns import ITEM_ATTRIBUTES, PURCHASE
from eventlens.operators.dedup import dedup_counted
from eventlens.operators.enrich import consolidate_items
from eventlens.session import fine_partitions, stored

VIEW, CART, REMOVE = "view", "cart", "remove_from_cart"
# Products of one basket that are paired within one row; larger baskets are cut up.
BLOCK_PRODUCTS = 500


def bought_together(events: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that share a session's purchases, with their lift.

    A session's different products are its basket. Baskets are cut into blocks of products,
    and every two blocks of a basket are paired on their own, wherever Spark puts them, so
    that a basket with very many products is paired by many tasks.
    """
    bought = events.where((F.col("event_type") == PURCHASE) & F.col("product_id").isNotNull() & F.col("user_session").isNotNull())
    sets = bought.groupBy("user_session").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    baskets = stored(sets, "baskets")

    blocks = F.sequence(F.lit(0), F.floor((F.size("products") - 1) / F.lit(block)))
    cells = baskets.where(F.size("products") > 1).withColumn("one", F.explode(blocks)).select("*", F.explode(F.filter(blocks, lambda b: b >= F.col("one"))).alias("other"))
    sides = [F.slice("products", (F.col(b) * block + 1).cast("int"), block).alias(name) for b, name in (("one", "left"), ("other", "right"))]
    dealt = cells.repartition("user_session", "one", "other").select(*sides)
    pairs = dealt.select("right", F.explode("left").alias("product_a")).select("product_a", F.explode("right").alias("product_b"))
    shared = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))

    each = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        shared = shared.join(each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    total = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("baskets").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return shared.select("product_a", "product_b", "baskets", lift.alias("lift"))


def category_conversion(events: DataFrame, items: DataFrame) -> DataFrame:
    """Sessions that view, cart and buy in each category, and the share of viewing ones that buy.

    Events are first reduced to one row per session and product.
    """
    steps = {"view": VIEW, "cart": CART, "purchase": PURCHASE}
    in_session = events.where(F.col("user_session").isNotNull()).groupBy("user_session", "product_id")
    seen = in_session.agg(*[F.coalesce(F.max(F.col("event_type") == kind), F.lit(False)).alias(step) for step, kind in steps.items()])
    codes = consolidate_items(items).select("product_id", "category_code")
    per_category = seen.join(codes, "product_id", "left").groupBy("category_code", "user_session").agg(*[F.max(step).alias(step) for step in steps])
    counts = per_category.groupBy("category_code").agg(
        *[F.count_if(F.col(step)).alias(f"{step}_sessions") for step in steps], F.count_if(F.col("view") & F.col("purchase")).alias("both")
    )
    conversion = F.try_divide(F.col("both").cast("double"), F.col("view_sessions").cast("double"))
    return counts.select("category_code", *[f"{step}_sessions" for step in steps], conversion.alias("conversion"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Buyers by month of their first purchase: how many buy in each month, and for how much.

    Repeated events are removed first. ``events`` may hold other event types as well.
    """
    kept = dedup_counted(events.where(F.col("event_type") == PURCHASE)).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    month = F.trunc(F.col("event_time").cast("date"), "month")
    monthly = kept.groupBy("user_id", month.alias("month")).agg(F.sum("price").alias("spent"))
    # One row per shopper and month, so no shopper has many.
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("buyers"), F.sum("spent").cast("decimal(20,2)").alias("revenue"))
    # In its first month, every shopper of a cohort buys.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select("cohort_month", "month", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"), "revenue")


def open_carts(events: DataFrame, items: DataFrame) -> DataFrame:
    """Products put into a shopper's cart and neither removed nor bought since.

    Repeated events are removed first. Only the open carts are joined with the catalog.
    """
    kept = dedup_counted(events.where(F.col("event_type").isin(CART, REMOVE, PURCHASE)))
    known = kept.where("user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL")
    is_cart = F.col("event_type") == CART
    last = known.groupBy("user_id", "product_id").agg(
        F.max(F.when(is_cart, F.struct("event_time", "price"))).alias("cart"), F.max(F.when(~is_cart, F.col("event_time"))).alias("closed")
    )
    still = last.where(F.col("cart").isNotNull() & (F.col("closed").isNull() | (F.col("cart.event_time") > F.col("closed"))))
    attributes = consolidate_items(items).select("product_id", *ITEM_ATTRIBUTES)
    return still.join(attributes, "product_id", "left").select("user_id", "product_id", F.col("cart.event_time").alias("carted_at"), "cart.price", "category_code", "brand")


def peak_activity(events: DataFrame, seconds: int = 60, bucket_seconds: int = 3600) -> DataFrame:
    """Each shopper's events, and the most of them within ``seconds``, with when those began.

    Repeated events are removed first. A shopper's time is cut into buckets, each of which
    also sees the events that follow within ``seconds``. Within a bucket, running counts at
    the start and at the end of each event's minute give the events in it.
    """
    width, reach = bucket_seconds * 1_000_000, seconds * 1_000_000
    kept = dedup_counted(events).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time)")
    timed = kept.select("user_id", "event_time", micros.alias("at")).withColumn("own", F.floor(F.col("at") / F.lit(width)))
    # An event also shows in the buckets whose last minutes it can belong to.
    buckets = F.sequence(F.floor((F.col("at") - reach) / F.lit(width)), F.col("own"))
    # One exchange serves all windows; the order they leave serves the totals.
    seen = timed.select("*", F.explode(buckets).alias("bucket")).repartition(fine_partitions(events.sparkSession), "user_id", "bucket")
    by_time = Window.partitionBy("user_id", "bucket").orderBy("at")
    before = seen.withColumn("before", F.rank().over(by_time) - 1)
    # Every event is counted at its time, and asks at the end of its minute for the count.
    event = F.struct(F.col("at").alias("point"), F.lit(False).alias("asks"))
    question = F.when(F.col("bucket") == F.col("own"), F.struct((F.col("at") + reach).alias("point"), F.lit(True).alias("asks")))
    points = before.select("user_id", "bucket", "event_time", "before", F.explode(F.array_compact(F.array(event, question))).alias("p"))
    upto = F.count_if(~F.col("p.asks")).over(Window.partitionBy("user_id", "bucket").orderBy("p.point", "p.asks").rowsBetween(Window.unboundedPreceding, 0))
    minutes = points.select("user_id", "event_time", "p.asks", (upto - F.col("before")).alias("n")).where("asks")
    first = F.min_by("event_time", F.struct(-F.col("n"), F.col("event_time"))).alias("peak_start")
    return minutes.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"), F.max("n").alias("peak_events"), first)
