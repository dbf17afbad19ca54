"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from eventlens.operators.ordering import sort_rows
from eventlens.plans import cleaning, distributions, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.monthly_sales, reports.daily_purchases, reports.user_features, cleaning.clean_monthly_sales, cleaning.clean_user_features],
)
def test_purchase_filter_reaches_the_scan(spark, sf001, job):
    scans = [line for line in _plan(job(spark, sf001)).splitlines() if "PushedFilters" in line]
    assert scans and all("EqualTo(event_type,purchase)" in line for line in scans)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.user_features(spark, sf001))
    assert "ReadSchema: struct<event_type:string,price:decimal(10,2),user_id:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.monthly_sales,
        reports.event_type_share,
        cleaning.dedup_events,
        cleaning.previous_event_time,
        cleaning.enrich_events,
        cleaning.category_sales,
        reports.frequency_buckets,
        distributions.numeric_histograms,
    ],
)
def test_no_python_in_report_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_item_side_is_broadcast_only_while_small(spark, sf001):
    assert "BroadcastHashJoin" in _plan(cleaning.enrich_events(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "BroadcastHashJoin" not in _plan(cleaning.enrich_events(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sorted_rows_have_nulls_as_the_largest(spark):
    rows = spark.createDataFrame([(2,), (None,), (1,)], "x int")
    assert [row.x for row in sort_rows(rows, ["x"]).collect()] == [1, 2, None]
    assert [row.x for row in sort_rows(rows, ["x"], descending=True).collect()] == [None, 2, 1]


def test_cluster_conf_sizes_partitions_from_input():
    from eventlens.session import cluster_conf

    conf = cluster_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(cluster_conf(1024, 8)["spark.sql.shuffle.partitions"]) == 24
