"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from eventlens.plans import cleaning, reports
from tests.compare import assert_same_rows

CASES = {
    "row_count": (reports.row_count, reports.ROW_COUNT_SQL),
    "event_type_counts": (reports.event_type_counts, reports.EVENT_TYPE_COUNTS_SQL),
    "event_type_share": (reports.event_type_share, reports.EVENT_TYPE_SHARE_SQL),
    "event_mix_by_month": (reports.event_mix_by_month, reports.EVENT_MIX_BY_MONTH_SQL),
    "table_row_counts": (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    "purchase_events": (reports.purchase_events, reports.PURCHASE_EVENTS_SQL),
    "report_period_events": (reports.report_period_events, reports.REPORT_PERIOD_EVENTS_SQL),
    "price_band_purchases": (reports.price_band_purchases, reports.PRICE_BAND_PURCHASES_SQL),
    "calendar_parts": (reports.calendar_parts, reports.CALENDAR_PARTS_SQL),
    "daily_purchases": (reports.daily_purchases, reports.DAILY_PURCHASES_SQL),
    "monthly_sales": (reports.monthly_sales, reports.MONTHLY_SALES_SQL),
    "monthly_sales_chart": (reports.monthly_sales_chart, reports.MONTHLY_SALES_CHART_SQL),
    "daily_average_spend": (reports.daily_average_spend, reports.DAILY_AVERAGE_SPEND_SQL),
    "user_average_basket": (reports.user_average_basket, reports.USER_AVERAGE_BASKET_SQL),
    "user_purchase_frequency": (reports.user_purchase_frequency, reports.USER_PURCHASE_FREQUENCY_SQL),
    "user_total_spent": (reports.user_total_spent, reports.USER_TOTAL_SPENT_SQL),
    "user_features": (reports.user_features, reports.USER_FEATURES_SQL),
    "frequency_summary": (reports.frequency_summary, reports.FREQUENCY_SUMMARY_SQL),
    "spending_summary": (reports.spending_summary, reports.SPENDING_SUMMARY_SQL),
    "frequency_buckets": (reports.frequency_buckets, reports.FREQUENCY_BUCKETS_SQL),
    "spending_buckets": (reports.spending_buckets, reports.SPENDING_BUCKETS_SQL),
    "first_events_preview": (reports.first_events_preview, reports.FIRST_EVENTS_PREVIEW_SQL),
    "previous_event_time": (cleaning.previous_event_time, cleaning.PREVIOUS_EVENT_TIME_SQL),
    "event_gap_seconds": (cleaning.event_gap_seconds, cleaning.EVENT_GAP_SECONDS_SQL),
    "dedup_events": (cleaning.dedup_events, cleaning.DEDUP_EVENTS_SQL),
    "dedup_audit": (cleaning.dedup_audit, cleaning.DEDUP_AUDIT_SQL),
    "clean_event_type_counts": (cleaning.clean_event_type_counts, cleaning.CLEAN_EVENT_TYPE_COUNTS_SQL),
    "clean_daily_purchases": (cleaning.clean_daily_purchases, cleaning.CLEAN_DAILY_PURCHASES_SQL),
    "clean_monthly_sales": (cleaning.clean_monthly_sales, cleaning.CLEAN_MONTHLY_SALES_SQL),
    "clean_user_features": (cleaning.clean_user_features, cleaning.CLEAN_USER_FEATURES_SQL),
    "drop_empty_items": (cleaning.drop_empty_items, cleaning.DROP_EMPTY_ITEMS_SQL),
    "consolidate_items": (cleaning.consolidate_items, cleaning.CONSOLIDATE_ITEMS_SQL),
    "enrich_events": (cleaning.enrich_events, cleaning.ENRICH_EVENTS_SQL),
    "enrichment_coverage": (cleaning.enrichment_coverage, cleaning.ENRICHMENT_COVERAGE_SQL),
    "category_sales": (cleaning.category_sales, cleaning.CATEGORY_SALES_SQL),
    "dedup_hot_keys": (cleaning.dedup_hot_keys, cleaning.DEDUP_HOT_KEYS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder_name):
    job, sql = CASES[name]
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_coverage_of_enriched_rows_equals_pre_aggregated_form(spark, sf001):
    from eventlens.operators import enrich

    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    items = spark.read.parquet(f"{sf001}/product_catalog.parquet")
    direct = enrich.enrichment_coverage(enrich.enrich_events(events, items)).first()
    assert tuple(direct) == tuple(enrich.coverage_of_events(events, items).first())
