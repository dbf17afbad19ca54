"""Customers build, safe table replacement, catalog unions and SQL reads."""

from __future__ import annotations

import pytest

from eventlens.columns import EVENT_COLUMNS
from eventlens.operators.dedup import dedup_events
from eventlens.operators.enrich import enrich_events
from eventlens.plans import cleaning, warehouse
from eventlens.session import scratch_database
from eventlens.sources.sql import read_sql
from eventlens.sources.tables import publish_table, read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_build_customers_matches_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(warehouse.build_customers(spark, folder), folder, warehouse.BUILD_CUSTOMERS_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stage_counts_match_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(warehouse.build_stage_counts(spark, folder), folder, warehouse.BUILD_STAGE_COUNTS_SQL)


def test_stage_counts_show_a_join_that_adds_rows(spark, sf0001, monkeypatch):
    db = scratch_database(spark, "eventlens_test_build")
    events, items = read_table(spark, sf0001, "shop_events"), read_table(spark, sf0001, "product_catalog")
    monkeypatch.setattr(warehouse, "enrich_events", lambda kept, _: enrich_events(kept.unionAll(kept), items))
    warehouse.build_customers_table(events, items, f"{db}.doubled")
    counts = {row.stage: row.row_count for row in warehouse.stage_counts(spark, f"{db}.doubled").collect()}
    assert counts["union"] == events.count() and counts["enrich"] == 2 * dedup_events(events).count()
    # Without any event, every stage has none.
    warehouse.build_customers_table(events.limit(0), items, f"{db}.doubled")
    assert [row.row_count for row in warehouse.stage_counts(spark, f"{db}.doubled").collect()] == [0, 0, 0]


class StoppingSession:
    """A session that stops the job after so many SQL statements, to see what readers find then."""

    def __init__(self, monkeypatch, spark, statements):
        self.left, run = statements, type(spark).sql

        def sql(session, *args, **kwargs):
            if self.left == 0:
                raise RuntimeError("made-up stop")
            self.left -= 1
            return run(session, *args, **kwargs)

        monkeypatch.setattr(type(spark), "sql", sql)


@pytest.mark.parametrize("published", [True, False])
def test_in_place_dedup_survives_a_stop_after_any_statement(spark, sf0001, monkeypatch, published):
    db = scratch_database(spark, "eventlens_test_inplace")
    events = read_table(spark, sf0001, "shop_events").select(*EVENT_COLUMNS)
    before, after = events.count(), dedup_events(events).count()
    for statements in range(6):
        table = f"{db}.customers_{published}_{statements}".lower()
        if published:
            publish_table(events, table)
        else:
            events.write.saveAsTable(table)
        with monkeypatch.context() as patch:
            StoppingSession(patch, spark, statements)
            try:
                warehouse.deduplicate_table_in_place(spark, table)
                finished = True
            except RuntimeError:
                finished = False
        # After the stop a reader finds a complete table: the old one or the new one.
        assert spark.table(table).count() in (before, after)
        if not finished:
            warehouse.deduplicate_table_in_place(spark, table)
        assert_same_rows(spark.table(table), sf0001, cleaning.DEDUP_EVENTS_SQL)
    assert finished


def test_new_columns_follow_and_others_are_refused(spark):
    table = f"{scratch_database(spark, 'eventlens_test_columns')}.t"
    publish_table(spark.range(3), table)
    publish_table(spark.range(4).selectExpr("id", "id * 2 AS twice"), table)
    assert spark.table(table).selectExpr("sum(twice)").first()[0] == 12
    with pytest.raises(ValueError, match="other columns"):
        publish_table(spark.range(4).selectExpr("id AS other"), table)
    assert spark.table(table).count() == 4


def test_union_leaves_table_untouched_without_match(spark, sf001):
    db = scratch_database(spark, "eventlens_test_union")
    table = f"{db}.customers"
    events = read_table(spark, sf001, "shop_events")
    publish_table(events.select(*EVENT_COLUMNS).limit(10), table)
    with pytest.raises(ValueError):
        publish_table(warehouse.union_monthly_rows(events, "nothing_like_this%"), table)
    assert spark.table(table).count() == 10


def test_union_matching_catalog_tables(spark):
    db = scratch_database(spark, "eventlens_test_catalog")
    row = "TIMESTAMP_NTZ'2022-10-01 00:00:00', 'view', 1L, CAST(1.00 AS DECIMAL(10,2)), 2L, 'x'"
    cols = ", ".join(EVENT_COLUMNS)
    for name in ("data_2022_oct", "datax2021", "data_2019"):
        spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
        spark.sql(f"CREATE TABLE {db}.{name} USING parquet AS SELECT * FROM VALUES ({row}) AS t({cols})")
    assert warehouse.union_matching_tables(spark, "data_202%", db).count() == 2


def test_read_sql_on_warehouse(spark, sf001):
    read_table(spark, sf001, "shop_events").createOrReplaceTempView("shop_events")
    got = read_sql(spark, "SELECT count(*) AS records FROM shop_events").first()["records"]
    assert got == spark.read.parquet(f"{sf001}/shop_events.parquet").count()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_union_monthly_tables_matches_sql(spark, data_root, folder_name):
    from eventlens.plans.reports import UNION_MONTHLY_TABLES_SQL

    folder = f"{data_root}/{folder_name}"
    assert_same_rows(warehouse.union_monthly_tables(spark, folder), folder, UNION_MONTHLY_TABLES_SQL)
    names = {r[0] for r in spark.read.parquet(f"{folder}/shop_events.parquet").select("source_table").distinct().collect()}
    assert "datax2021_misc" in names and "data_2019_archive" in names
