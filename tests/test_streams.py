"""Streaming jobs: rows arriving in several shuffled batches, with a stop and restart, end
with the same result as the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from eventlens.columns import EVENT_COLUMNS
from eventlens.plans import cleaning, reports, streams
from eventlens.plans.ingest import ingest_export_files
from eventlens.session import scratch_database
from eventlens.sources import export_files as ef
from eventlens.streaming import customers
from eventlens.streaming import ingest as singest
from eventlens.streaming import partials
from tests.compare import assert_same_rows


def _split_into_files(table_path: str, out_dir: str, parts: int, order_by: str) -> list[str]:
    """Write the table as ``parts`` Parquet files in a shuffled row order."""
    con = duckdb.connect()
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{table_path}') WHERE hash({order_by}) % {parts} = {i}) "
            f"TO '{path}' (FORMAT parquet)"
        )
        files.append(path)
    return files


def _run_in_two_phases(spark, table_path, order_by, start, schema_source, parts=6):
    """Deliver half of the files, stop, deliver the rest and restart on the same checkpoint."""
    staging = tempfile.mkdtemp(prefix="eventlens-src-")
    incoming = tempfile.mkdtemp(prefix="eventlens-in-")
    state = tempfile.mkdtemp(prefix="eventlens-state-")
    files = _split_into_files(table_path, staging, parts, order_by)
    schema = spark.read.parquet(schema_source).schema
    for phase in (files[: parts // 2], files[parts // 2 :]):
        for f in phase:
            os.link(f, os.path.join(incoming, os.path.basename(f)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(incoming)
        start(stream, state).awaitTermination()
    return state


def test_event_type_counts_stream(spark, sf001):
    path = f"{sf001}/shop_events.parquet"
    state = _run_in_two_phases(
        spark, path, "user_session, event_time", lambda s, st: partials.start_event_type_counts(s, f"{st}/out", f"{st}/ck"), path
    )
    assert_same_rows(partials.read_event_type_counts(spark, f"{state}/out"), sf001, reports.EVENT_TYPE_COUNTS_SQL)


def test_monthly_sales_stream(spark, sf001):
    path = f"{sf001}/shop_events.parquet"
    state = _run_in_two_phases(
        spark, path, "user_id, event_time", lambda s, st: partials.start_monthly_sales(s, f"{st}/out", f"{st}/ck"), path
    )
    assert_same_rows(partials.read_monthly_sales(spark, f"{state}/out"), sf001, reports.MONTHLY_SALES_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_dedup_stream_matches_batch(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    path = f"{folder}/shop_events.parquet"
    state = _run_in_two_phases(
        spark, path, "event_time, user_session", lambda s, st: customers.start_refresh(customers.arrivals(s), f"{st}/state", f"{st}/ck"), path
    )
    assert_same_rows(customers.read_customers(spark, f"{state}/state").select(*EVENT_COLUMNS), folder, cleaning.DEDUP_EVENTS_SQL)


def test_incremental_ingest_matches_batch(spark, sf001):
    path = f"{sf001}/export_lines.parquet"
    state = _run_in_two_phases(
        spark, path, "file_path", lambda s, st: singest.start_incremental_ingest(s, f"{st}/state", f"{st}/ck"), path, parts=4
    )
    lines = spark.read.parquet(path)
    expected = sorted(tuple(r) for r in ef.file_status(lines).collect())
    got = sorted(tuple(r) for r in singest.read_ingest_status(spark, f"{state}/state").collect())
    assert got == expected
    want_rows = sorted(tuple(r) for r in ef.event_file_rows(lines).collect())
    got_rows = sorted(tuple(r) for r in singest.read_ingested_rows(spark, f"{state}/state").collect())
    assert got_rows == want_rows


def test_unchanged_file_is_not_loaded_twice(spark, sf001):
    lines_path = f"{sf001}/export_lines.parquet"
    incoming = tempfile.mkdtemp(prefix="eventlens-in-")
    state = tempfile.mkdtemp(prefix="eventlens-state-")
    schema = spark.read.parquet(lines_path).schema
    for i in range(2):
        shutil.copyfile(lines_path, os.path.join(incoming, f"copy-{i}.parquet"))
        stream = spark.readStream.schema(schema).parquet(incoming)
        singest.start_incremental_ingest(stream, f"{state}/state", f"{state}/ck").awaitTermination()
    batches = singest.read_batches(spark, f"{state}/state/status", singest.STATUS_SCHEMA)
    assert batches.where("batch_id = 1").count() == 0
    once = ef.event_file_rows(spark.read.parquet(lines_path)).count()
    assert singest.read_ingested_rows(spark, f"{state}/state").count() == once


def test_named_tables_follow_the_latest_version_of_each_file(spark, tmp_path):
    database = scratch_database(spark, "eventlens_test_versions")
    path = "drop/item/2022 a-b.csv"

    def arrive(brand):
        # Made-up file: a header and one product, or a line that is no number.
        lines = [(1, path, 1, "product_id,category_id,category_code,brand"), (2, path, 2, f"{brand},5,x,{brand}")]
        spark.createDataFrame(lines, "line_id long, file_path string, line_no int, line string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("line_id long, file_path string, line_no int, line string").parquet(f"{tmp_path}/in")
        singest.start_incremental_ingest(stream, f"{tmp_path}/state", f"{tmp_path}/ck", database).awaitTermination()
        status = spark.table(f"{database}.{singest.STATUS_TABLE}").collect()
        return [row.product_id for row in spark.table(f"{database}.`2022_a_b`").collect()], [tuple(row) for row in status]

    for brand in (1, 2, 1):
        assert arrive(brand) == ([brand], [(path, "2022_a_b", "item", True)])
    assert arrive("none") == ([], [(path, "2022_a_b", "item", False)])


def test_incremental_ingest_fills_the_tables_of_the_batch_ingest(spark, sf0001):
    status = streams.incremental_ingest_files(spark, sf0001).collect()
    assert {tuple(row) for row in status} == {tuple(row) for row in ingest_export_files(spark, sf0001).collect()}
    for name in {row["table_name"] for row in status}:
        one, other = spark.table(f"eventlens_incremental.{name}"), spark.table(f"eventlens_ingest.{name}")
        assert one.schema.simpleString() == other.schema.simpleString()
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_batch_replayed_after_a_crash_counts_once(spark, sf001):
    path = f"{sf001}/shop_events.parquet"
    staging = tempfile.mkdtemp(prefix="eventlens-src-")
    state = tempfile.mkdtemp(prefix="eventlens-state-")
    _split_into_files(path, staging, 4, "user_session")
    schema = spark.read.parquet(path).schema
    crashed = {"done": False}

    def handle(batch, batch_id):
        partials.event_type_partial(batch).write.mode("overwrite").parquet(partials.batch_folder(f"{state}/out", batch_id))
        if batch_id == 1 and not crashed["done"]:
            crashed["done"] = True
            raise RuntimeError("made-up crash after the batch output was written")

    for _ in range(2):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staging)
        query = partials.start_batches(stream, handle, f"{state}/ck")
        try:
            query.awaitTermination()
        except StreamingQueryException:
            assert crashed["done"]
    assert crashed["done"]
    assert_same_rows(partials.read_event_type_counts(spark, f"{state}/out"), sf001, reports.EVENT_TYPE_COUNTS_SQL)


def test_table_of_part_files_is_read_whole_and_resumed(spark, sf0001):
    folder, state = tempfile.mkdtemp(prefix="eventlens-in-"), tempfile.mkdtemp(prefix="eventlens-state-")
    events = spark.read.parquet(f"{sf0001}/shop_events.parquet")
    events.repartition(4).write.parquet(f"{folder}/shop_events.parquet")
    assert {tuple(r) for r in streams.stream_event_type_counts(spark, folder, state).collect()} == {tuple(r) for r in reports.event_type_counts(spark, folder).collect()}
    events.limit(50).write.mode("append").parquet(f"{folder}/shop_events.parquet")
    assert {tuple(r) for r in streams.stream_event_type_counts(spark, folder, state).collect()} == {tuple(r) for r in reports.event_type_counts(spark, folder).collect()}
    assert partials.read_batches(spark, f"{state}/out", "event_type string").select("batch_id").distinct().count() == 2
