"""De-duplication edge cases: bucket boundaries, NULLs, copies and a hot key.

Buckets of two or three seconds put almost every predecessor in another bucket, so the
context rows and the per-bucket summary decide most rows; the results must still equal
a plain window over each whole key.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from eventlens.columns import EVENT_COLUMNS
from eventlens.operators import dedup

SCHEMA = (
    "event_time timestamp_ntz, event_type string, product_id bigint, price decimal(10,2), "
    "user_id bigint, user_session string"
)
BASE = dt.datetime(2022, 10, 1)

LAG = """
SELECT *, lag(event_time) OVER (PARTITION BY event_type, product_id, user_id
          ORDER BY event_time ASC NULLS LAST, price ASC NULLS LAST, user_session ASC NULLS LAST) AS prev_time
FROM t
"""


def _random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        t = None if rng.random() < 0.05 else BASE + dt.timedelta(seconds=rng.choice([0, 0.5, 1, 1.5, 2, 3]) + rng.randint(0, 12))
        row = (
            t,
            rng.choice(["view", "purchase", None]),
            rng.choice([1, 2, None]),
            None if rng.random() < 0.1 else Decimal(rng.choice(["1.00", "2.00", "5.00"])),
            rng.choice([7, 8]),
            rng.choice(["a", "b", None]),
        )
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(row)
    return rows


def _duck(rows, sql):
    con = duckdb.connect()
    con.execute(
        "CREATE TABLE t (event_time TIMESTAMP, event_type VARCHAR, product_id BIGINT, price DECIMAL(10,2), "
        "user_id BIGINT, user_session VARCHAR)"
    )
    con.executemany("INSERT INTO t VALUES (?, ?, ?, ?, ?, ?)", rows)
    return sorted(con.execute(sql).fetchall(), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", [2, 3, 3600])
def test_dedup_equals_plain_window(spark, seed, bucket):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in dedup.dedup_events(df, bucket_seconds=bucket).collect()), key=repr)
    sql = f"SELECT {', '.join(EVENT_COLUMNS)} FROM ({LAG}) WHERE prev_time IS NULL OR event_time > prev_time + INTERVAL 1 SECOND"
    assert got == _duck(rows, sql)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("bucket", [2, 5])
@pytest.mark.parametrize("copies_together", [1, 30_000])
def test_previous_time_equals_plain_window(spark, seed, bucket, copies_together):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = dedup.previous_event_time(df, bucket_seconds=bucket, copies_together=copies_together).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _duck(rows, LAG)


def rows_moved(frame):
    """The most rows that any exchange of an executed query wrote."""

    def walk(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return max([own, *(walk(children.apply(i)) for i in range(children.size()))])

    return walk(frame._jdf.queryExecution().executedPlan())


def _at(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


def test_boundary_fixture(spark):
    rows = [
        (_at(0), "view", 1, Decimal(5), 1, "s"),
        (_at(0), "view", 1, Decimal(5), 1, "s"),
        (_at(1), "view", 1, Decimal(5), 1, "s"),
        (_at(2), "view", 1, Decimal(5), 1, "s"),
        (_at(3.5), "view", 1, Decimal(5), 1, "s"),
        (_at(0), "view", 2, Decimal(9), 1, "s"),
        (_at(0), "view", 2, Decimal(7), 1, "s"),
        (_at(0), "view", 1, Decimal(5), None, "s"),
        (_at(1), "view", 1, Decimal(5), None, "s"),
        (_at(0), "view", 1, Decimal(5), 2, "s"),
        (_at(None), "view", 1, Decimal(1), 2, "s"),
        (_at(None), "view", 1, Decimal(2), 2, "s"),
    ]
    got = {(r["product_id"], r["user_id"], r["event_time"], r["price"]) for r in dedup.dedup_events(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        (1, 1, _at(0), Decimal(5)),
        (1, 1, _at(3.5), Decimal(5)),
        (2, 1, _at(0), Decimal(7)),
        (1, None, _at(0), Decimal(5)),
        (1, 2, _at(0), Decimal(5)),
        (1, 2, None, Decimal(2)),
    }


def test_hot_key_is_spread_over_buckets(spark):
    # Made-up crawler: one key with events every 0.7 s over three hours, plus copies.
    rows = [(BASE + dt.timedelta(seconds=0.7 * i), "view", 1, Decimal(1), 1, "s") for i in range(15000)]
    rows += rows[:2000]
    df = spark.createDataFrame(rows, SCHEMA)
    assert dedup.dedup_events(df).count() == 1


def test_very_many_copies_without_a_time(spark):
    # Made-up events: one repeated 100,000 times, after an event with a time.
    rows = spark.range(100_000).selectExpr("CAST(NULL AS TIMESTAMP_NTZ) AS event_time", "'view' AS event_type")
    rest = {"product_id": F.lit(1).cast("long"), "price": F.lit(1).cast("decimal(10,2)"), "user_id": F.lit(2).cast("long"), "user_session": F.lit("s")}
    copies = rows.withColumns(rest)
    events = copies.unionByName(copies.limit(1).withColumn("event_time", F.lit(BASE).cast("timestamp_ntz")))
    assert dedup.dedup_events(events, copies_together=4096).count() == 100_000
    prev = dedup.previous_event_time(events, copies_together=4096)
    assert prev.count() == 100_001 and prev.where("prev_time IS NOT NULL").count() == 1
    assert tuple(dedup.dedup_audit(events).first()) == (100_001, 100_000, 1)


@pytest.mark.parametrize("job", [dedup.dedup_events, dedup.previous_event_time, dedup.dedup_audit])
def test_events_are_read_once(spark, sf001, job):
    result = job(spark.read.parquet(f"{sf001}/shop_events.parquet"))
    result.collect()
    assert result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("FileScan") == 1


def test_deduplication_moves_the_events_once(spark, sf001):
    kept = dedup.dedup_events(spark.read.parquet(f"{sf001}/shop_events.parquet"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_rows_lie_together_by_their_places(spark):
    rows = [row for row in _random_rows(6) if row[1]]
    places = {"minute": F.minute("_start"), "odd": F.col("product_id") % 2}
    kept = dedup.dedup_events(spark.createDataFrame(rows, SCHEMA).repartition(3), bucket_seconds=2, places=places, partitions=5)
    plain = dedup.dedup_events(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(repr, kept.select(*EVENT_COLUMNS).collect())) == sorted(map(repr, plain.collect()))
    found = kept.select("minute", "odd", F.spark_partition_id().alias("partition")).distinct().collect()
    assert len(found) == len({(row["minute"], row["odd"]) for row in found})


def test_only_keys_with_an_event_without_a_time_send_marks(spark):
    timed = [(BASE + dt.timedelta(minutes=5), "view", product, Decimal(1), 1, "s") for product in range(200)]
    timeless = [(None, "view", product, Decimal(1), 1, "s") for product in (3, 500)]
    events = spark.createDataFrame(timed + timeless, SCHEMA)
    kept = dedup.dedup_events(events, without_time=events.where("event_time IS NULL"))
    kept.collect()
    # Rows that reach their places: all events, and one mark from product 3.
    assert rows_moved(kept) == len(timed) + len(timeless) + 1
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, dedup.dedup_events(events).collect()))
