"""The maintained customers table equals the one built in one go, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.columns import ITEM_COLUMNS
from eventlens.operators.dedup import dedup_events
from eventlens.operators.enrich import enrich_events
from eventlens.plans import streams, warehouse
from eventlens.session import setting
from eventlens.streaming import customers
from tests.compare import assert_same_rows

ITEM_TYPES = "product_id bigint, category_id bigint, category_code string, brand string"


def made_up_rows(seed):
    """Events close together around the turn of two months, some without a time, and a catalog."""
    rng = random.Random(seed)
    events = []
    for _ in range(250):
        start = rng.choice([dt.datetime(2022, 11, 1), dt.datetime(2022, 12, 1)])
        time = None if rng.random() < 0.1 else start + dt.timedelta(seconds=rng.randrange(-8, 8) / 2)
        price = Decimal(rng.randrange(1, 3))
        events += [(time, rng.choice(["view", None]), rng.choice([1, 2, 3, None]), price, rng.choice([7, 8, 9, None]), rng.choice(["a", None]))] * rng.choice([1, 1, 2])
    items = [(rng.choice([1, 2, 4, None]), rng.choice([5, 6, None]), rng.choice(["x.y", "é", None]), rng.choice(["A", "b", None])) for _ in range(12)]
    return events, items


def deliver(spark, folder, files):
    for rows, types in files:
        spark.createDataFrame(rows, types).coalesce(1).write.mode("append").parquet(f"{folder}/{'items' if types == ITEM_TYPES else 'events'}")


def refresh(spark, folder, files_at_once=1):
    events, items = (spark.readStream.schema(types).option("maxFilesPerTrigger", files_at_once).parquet(f"{folder}/{name}") for name, types in (("events", customers.EVENT_TYPES), ("items", ITEM_TYPES)))
    return customers.start_refresh(customers.arrivals(events, items), f"{folder}/state", f"{folder}/checkpoint", buckets=3)


def built_at_once(spark, events, items):
    built = enrich_events(dedup_events(spark.createDataFrame(events, customers.EVENT_TYPES)), spark.createDataFrame(items, ITEM_TYPES).select(*ITEM_COLUMNS))
    return Counter(tuple(row) for row in built.collect())


def shuffled_files(events, items, seed):
    rng = random.Random(seed)
    rng.shuffle(events)
    files = [(events[i::4], customers.EVENT_TYPES) for i in range(4)] + [(items[i::3], ITEM_TYPES) for i in range(3)]
    rng.shuffle(files)
    return files


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_same_table(spark, tmp_path, seed):
    events, items = made_up_rows(seed)
    files = shuffled_files(events, items, seed)
    deliver(spark, tmp_path, [([], customers.EVENT_TYPES), ([], ITEM_TYPES)])
    for part in (files[:3], files[3:]):
        deliver(spark, tmp_path, part)
        refresh(spark, tmp_path).awaitTermination()
    found = Counter(tuple(row) for row in customers.read_customers(spark, f"{tmp_path}/state").collect())
    assert found == built_at_once(spark, events, items)


def test_a_stop_at_any_write_leaves_a_complete_table(spark, tmp_path, monkeypatch):
    events, items = made_up_rows(3)
    deliver(spark, tmp_path, [(events[:150], customers.EVENT_TYPES), (items[:6], ITEM_TYPES)])
    refresh(spark, tmp_path).awaitTermination()
    first = built_at_once(spark, events[:150], items[:6])
    deliver(spark, tmp_path, [(events[150:], customers.EVENT_TYPES), (items[6:], ITEM_TYPES)])
    folder_of = customers.batch_folder
    for stopped in ("events", "items", "parts", "versions"):

        def stopping(root, batch_id, stopped=stopped):
            if root.endswith(stopped):
                raise RuntimeError("made-up stop")
            return folder_of(root, batch_id)

        monkeypatch.setattr(customers, "batch_folder", stopping)
        with pytest.raises(StreamingQueryException):
            refresh(spark, tmp_path, 9).awaitTermination()
        assert Counter(tuple(row) for row in customers.read_customers(spark, f"{tmp_path}/state").collect()) == first
    monkeypatch.undo()
    refresh(spark, tmp_path, 9).awaitTermination()
    found = Counter(tuple(row) for row in customers.read_customers(spark, f"{tmp_path}/state").collect())
    assert found == built_at_once(spark, events, items)


def test_only_changed_parts_are_written_again(spark, tmp_path):
    events = [(dt.datetime(2022, month, 5), "view", product, Decimal(1), 1, "s") for month in (10, 11) for product in range(20)]
    deliver(spark, tmp_path, [(events, customers.EVENT_TYPES), ([(1, 5, None, None)], ITEM_TYPES)])
    refresh(spark, tmp_path).awaitTermination()
    deliver(spark, tmp_path, [([(1, 5, None, None)], ITEM_TYPES)])
    refresh(spark, tmp_path).awaitTermination()
    deliver(spark, tmp_path, [([(dt.datetime(2022, 11, 9), "view", 3, Decimal(1), 1, "s")], customers.EVENT_TYPES)])
    refresh(spark, tmp_path).awaitTermination()
    versions = Counter(row["batch_id"] for row in customers.part_versions(spark, f"{tmp_path}/state").where("month IS NOT NULL").collect())
    # All parts at first, none for a catalog row that changes nothing, one for the new event.
    assert sorted(versions.values()) == [1, 6] and len(customers._complete(spark, f"{tmp_path}/state")) == 3


def test_reloaded_export_replaces_its_rows_only(spark, tmp_path, monkeypatch):
    events, items = made_up_rows(4)
    sourced = [(*row, "ab"[i % 2]) for i, row in enumerate(events)]
    types = f"{customers.EVENT_TYPES}, source_table string"
    spark.createDataFrame(sourced, types).write.parquet(f"{tmp_path}/events")

    def stream():
        arrived = spark.readStream.schema(types).parquet(f"{tmp_path}/events")
        return customers.start_refresh(customers.arrivals(arrived), f"{tmp_path}/state", f"{tmp_path}/checkpoint", buckets=3)

    def table():
        return Counter(tuple(row) for row in customers.read_customers(spark, f"{tmp_path}/state").collect())

    stream().awaitTermination()
    corrected = [(row[0] and row[0] + dt.timedelta(seconds=1.5), *row[1:6]) for row in sourced if row[6] == "a"]
    frame = spark.createDataFrame(corrected, customers.EVENT_TYPES)
    others = [row[:6] for row in sourced if row[6] == "b"]
    before, after = table(), built_at_once(spark, others + corrected, items[:0])
    write = customers._write_parts
    with monkeypatch.context() as patch:
        # A made-up stop when the corrected rows have landed but no part is written.
        patch.setattr(customers, "_write_parts", lambda rows, path: write(rows, path) if "/events/" in path else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            customers.reload_export(frame, "a", f"{tmp_path}/state", buckets=3)
    assert table() == before
    for _ in range(2):
        customers.reload_export(frame, "a", f"{tmp_path}/state", buckets=3)
        assert table() == after
    late = [(dt.datetime(2022, 11, 1), "view", 9, Decimal(1), 1, "s")]
    spark.createDataFrame([(*late[0], "a")], types).write.mode("append").parquet(f"{tmp_path}/events")
    stream().awaitTermination()
    assert table() == built_at_once(spark, others + corrected + late, items[:0])


def counted_rows(spark, rows, types):
    """The rows as a table, and a count of how many were read from it."""
    read = spark.sparkContext.accumulator(0)

    def passed(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(passed), types), read


def test_changed_parts_and_their_sizes_take_one_look_at_the_new_events(spark):
    turn = dt.datetime(2022, 12, 1)
    times = [turn - dt.timedelta(seconds=0.5), turn - dt.timedelta(seconds=9), turn - dt.timedelta(seconds=9), None]
    rows = [(time, "view", 1, Decimal(1), None, "s", customers.TIMELESS if time is None else 202211, 2) for time in times]
    new, read = counted_rows(spark, rows, f"{customers.EVENT_TYPES}, {customers.PART_TYPES}")
    changed, sizes = customers._changed_by_events(new, new.limit(0))
    # The first event can make one of December a repeat.
    assert changed == {(202211, 2), (202212, 2), (customers.TIMELESS, 2)}
    assert sizes == {(202211, 2): 3, (customers.TIMELESS, 2): 1}
    assert read.value == len(rows)


def test_a_part_with_very_many_events_of_a_product_is_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(customers, "SLICE_ROWS", 10)
    counted, slices = [], customers._slices

    def watched(rows, cell, count):
        counted.append((rows.count(), slices(rows, cell, count)))
        return counted[-1][1]

    monkeypatch.setattr(customers, "_slices", watched)
    # One product has 90 events in November; the others have few.
    events = [(dt.datetime(2022, 11, 1, i % 24, i % 60), "view", 1, Decimal(i), None, "s") for i in range(90)]
    events += [(dt.datetime(2022, 10, 1), "view", product, Decimal(1), 7, None) for product in (1, 2, 3, None)]
    deliver(spark, tmp_path, [(events, customers.EVENT_TYPES), ([], ITEM_TYPES)])
    refresh(spark, tmp_path, 9).awaitTermination()
    [(looked_at, split)] = counted
    assert 90 <= looked_at < len(events) and max(split) == 1 + 90 // 20
    found = Counter(tuple(row) for row in customers.read_customers(spark, f"{tmp_path}/state").collect())
    assert found == built_at_once(spark, events, [])


def test_events_of_changed_parts_are_read_once(spark):
    turn = dt.datetime(2022, 12, 1)
    rows = [(turn + dt.timedelta(seconds=s), "view", 1, Decimal(1), 1, "s", 202211 if s < 0 else 202212, 2) for s in (-9, -1, -0.5, 0, 0.5)]
    landed = spark.createDataFrame(rows, f"{customers.EVENT_TYPES}, {customers.PART_TYPES}")
    assert customers._rows_that_decide(landed, {(202211, 2), (202212, 2)}).count() == len(rows)
    # November's last second still decides over December when only that changes.
    assert customers._rows_that_decide(landed, {(202212, 2)}).count() == 4


def test_catalog_rows_are_looked_up_in_unchanged_parts_only(spark, tmp_path, monkeypatch):
    looked_at, changed_by_items = [], customers._changed_by_items

    def watched(new, earlier, landed):
        looked_at.append(landed.count())
        return changed_by_items(new, earlier, landed)

    monkeypatch.setattr(customers, "_changed_by_items", watched)
    october, november = ((dt.datetime(2022, month, 5), "view", 1, Decimal(1), None, "s") for month in (10, 11))
    deliver(spark, tmp_path, [([october], customers.EVENT_TYPES), ([], ITEM_TYPES)])
    refresh(spark, tmp_path, 9).awaitTermination()
    deliver(spark, tmp_path, [([november], customers.EVENT_TYPES), ([(1, 5, None, "A")], ITEM_TYPES)])
    refresh(spark, tmp_path, 9).awaitTermination()
    # First no event is left to look at, then that of October, which gets its attributes too.
    assert looked_at == [0, 1]
    found = Counter(tuple(row) for row in customers.read_customers(spark, f"{tmp_path}/state").collect())
    assert found == built_at_once(spark, [october, november], [(1, 5, None, "A")])


def test_a_batch_of_the_event_stream_is_read_once(spark, sf0001, tmp_path, monkeypatch):
    events = made_up_rows(9)[0]
    types = f"{customers.EVENT_TYPES}, source_table string, is_item boolean, {customers.ITEM_TYPES}"
    batch, read = counted_rows(spark, [(*row, "a", False, None, None, None) for row in events], types)

    class Done:
        def awaitTermination(self):
            pass

    def at_once(stream, handle, checkpoint, available_now):
        handle(batch, 0)
        return Done()

    monkeypatch.setattr(customers, "start_batches", at_once)
    found = streams.stream_dedup_events(spark, sf0001, str(tmp_path))
    assert Counter(tuple(row) for row in found.collect()) == Counter(tuple(row) for row in dedup_events(spark.createDataFrame(events, customers.EVENT_TYPES)).collect())
    assert read.value == len(events)


def exchanges_of_events(monkeypatch):
    """The exchanges that carry sessions, and so whole events, in each later write of events or parts."""
    written, write = [], customers._write_parts

    def watched(rows, path):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        written.append(sum("Exchange " in line and "Broadcast" not in line and "product_id" not in line.split("Exchange ")[1].split(")")[0] for line in plan.splitlines()))
        write(rows, path)

    monkeypatch.setattr(customers, "_write_parts", watched)
    return written


def test_new_events_are_moved_once(spark, tmp_path, monkeypatch):
    events, items = made_up_rows(5)
    deliver(spark, tmp_path, [(events, customers.EVENT_TYPES), (items, ITEM_TYPES)])
    written = exchanges_of_events(monkeypatch)
    refresh(spark, tmp_path, 9).awaitTermination()
    # They land where they are read, and move to their parts.
    assert written == [0, 1]


def test_a_stream_without_a_catalog_moves_events_once(spark, tmp_path, monkeypatch):
    deliver(spark, tmp_path, [(made_up_rows(6)[0], customers.EVENT_TYPES)])
    written = exchanges_of_events(monkeypatch)
    arrived = spark.readStream.schema(customers.EVENT_TYPES).parquet(f"{tmp_path}/events")
    customers.start_refresh(customers.arrivals(arrived), f"{tmp_path}/state", f"{tmp_path}/checkpoint", buckets=3).awaitTermination()
    assert written == [0, 1]


def test_a_reloaded_export_moves_events_once(spark, tmp_path, monkeypatch):
    # Every made-up event has a time, so no other month is looked at.
    events = [row for row in made_up_rows(7)[0] if row[0]]
    deliver(spark, tmp_path, [(events, customers.EVENT_TYPES), ([], ITEM_TYPES)])
    refresh(spark, tmp_path, 9).awaitTermination()
    written = exchanges_of_events(monkeypatch)
    customers.reload_export(spark.createDataFrame(events[:50], customers.EVENT_TYPES), "a", f"{tmp_path}/state", buckets=3)
    assert written == [0, 1]


def test_a_large_catalog_does_not_move_the_events_again(spark, tmp_path, monkeypatch):
    events, items = made_up_rows(8)
    deliver(spark, tmp_path, [(events, customers.EVENT_TYPES), (items, ITEM_TYPES)])
    plans, write = [], customers._write_parts

    def watched(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, path)

    monkeypatch.setattr(customers, "_write_parts", watched)
    # As if the catalog were too large to send to every task.
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        refresh(spark, tmp_path, 9).awaitTermination()
    moved = [line.split("Exchange hashpartitioning(")[1] for line in plans[1].splitlines() if "Exchange hashpartitioning(" in line]
    # The events by their part, and catalog rows by product.
    assert sum(keys.startswith("month#") for keys in moved) == 1
    assert sum(keys.startswith("product_id#") for keys in moved) == 1


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_whole_tables_match_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(streams.refresh_customers(spark, folder), folder, warehouse.BUILD_CUSTOMERS_SQL)
