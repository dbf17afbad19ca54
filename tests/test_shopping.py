"""Reports on shopper behaviour against SQL, and their handling of hot sessions and shoppers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from eventlens.operators import shopping
from eventlens.plans import shopping as jobs
from tests.compare import assert_same_rows

CASES = {
    "bought_together": (jobs.bought_together, jobs.BOUGHT_TOGETHER_SQL),
    "category_conversion": (jobs.category_conversion, jobs.CATEGORY_CONVERSION_SQL),
    "cohort_retention": (jobs.cohort_retention, jobs.COHORT_RETENTION_SQL),
    "open_carts": (jobs.open_carts, jobs.OPEN_CARTS_SQL),
    "peak_activity": (jobs.peak_activity, jobs.PEAK_ACTIVITY_SQL),
}
EVENT_TYPES = "event_time timestamp_ntz, event_type string, product_id bigint, price decimal(10,2), user_id bigint, user_session string"


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder_name):
    job, sql = CASES[name]
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("block", [1, 3, 500])
def test_large_baskets_are_paired_by_blocks(spark, block):
    # Made-up purchases: one session with 30 products, one with two of them, one with one.
    bought = [("big", p) for p in range(30)] + [("small", 3), ("small", 7), ("small", 7), ("one", 3)]
    rows = [(None, "purchase", product, None, None, session) for session, product in bought]
    pairs = {(r.product_a, r.product_b): (r.baskets, r.lift) for r in shopping.bought_together(spark.createDataFrame(rows, EVENT_TYPES), block).collect()}
    assert len(pairs) == 30 * 29 // 2
    assert pairs[3, 7] == (2, 2 * 3 / (3 * 2)) and pairs[0, 1] == (1, 3.0)


@pytest.mark.parametrize("bucket_seconds", [60, 90, 3600])
def test_minutes_may_cross_buckets(spark, bucket_seconds):
    start = dt.datetime(2022, 10, 31, 23, 59, 10)
    # Made-up events of different products: five within exactly a minute, then one too late.
    after = [0, 20, 40, 59.5, 60, 60.000001, 300]
    rows = [(start + dt.timedelta(seconds=s), "view", i, Decimal(1), 1, "s") for i, s in enumerate(after)]
    found = shopping.peak_activity(spark.createDataFrame(rows, EVENT_TYPES), bucket_seconds=bucket_seconds).collect()
    assert [tuple(row) for row in found] == [(1, 7, 5, start)]


def test_peaks_are_counted_in_small_partitions(spark, sf001):
    peaks = shopping.peak_activity(spark.read.parquet(f"{sf001}/shop_events.parquet"))
    plan = peaks._jdf.queryExecution().executedPlan().toString()
    # The windows over a shopper's hour share one exchange, finer than the usual one of 8 partitions.
    assert plan.count("Exchange hashpartitioning(user_id") == 2 and "bucket#" in plan
    assert len([line for line in plan.splitlines() if "Exchange hashpartitioning" in line and ", 64)" in line]) == 2
