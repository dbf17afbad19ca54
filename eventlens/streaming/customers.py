"""Keeps the finished customers table up to date while events and catalog rows arrive.

The table is split into parts: by the month of the event, and by a hash of its product. A new
event can only change its own part, or the next month's when it comes in a month's last
second, or the part of the events without a time when its shopper has one there. A catalog
row can only change the parts that hold its product. Every micro-batch therefore

1. lands its rows under ``batch_id=N``, with overwrite, so that a repeated batch counts once;
2. finds the parts that they change, and runs the batch rules over those parts' landed rows;
3. writes the new versions of these parts, and last of all the list of them.

Readers follow that list, so they see either all changes of a batch or none. A batch that
has its list is complete and is skipped if it is repeated after a stop. Once every row has
arrived, the table equals the one built in one go, whatever the order and the batches.

A corrected export replaces all earlier rows of its source table in the same way, as a batch
of its own between two of the stream.

The events without a time need one more look: whether their shopper has any other event of
the product. For the keys in question, that reads the key columns of all landed rows that
share their bucket.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.columns import CUSTOMER_COLUMNS, DEDUP_KEYS, DEDUP_SECONDS, EVENT_COLUMNS, ITEM_ATTRIBUTES, ITEM_COLUMNS, SOURCE_COLUMN
from eventlens.operators.dedup import dedup_events, mark_shared_keys
from eventlens.operators.enrich import consolidate_items, enrich_events
from eventlens.session import setting
from eventlens.streaming.partials import batch_folder, read_batches, start_batches

# Parts of one month. About a hundredth of a month's size in gigabytes suits large tables.
BUCKETS = 16
# Events of a part that are finished together; more are split over tasks, however large the part.
SLICE_ROWS = 100_000
# The month of events without a time.
TIMELESS = 0

EVENT_TYPES = "event_time timestamp_ntz, event_type string, product_id bigint, price decimal(10,2), user_id bigint, user_session string"
ITEM_TYPES = "category_id bigint, category_code string, brand string"
PART_TYPES = "month int, bucket int"
# Numbers left free after each batch of the stream, for reloaded exports.
BATCH_STEP = 1000

Part = tuple[int, int]


def arrivals(events: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Event and catalog streams as one, told apart by ``is_item``."""
    source = F.col(SOURCE_COLUMN) if SOURCE_COLUMN in events.columns else F.lit(None).cast("string")
    both = events.select(*EVENT_COLUMNS, source.alias(SOURCE_COLUMN), F.lit(False).alias("is_item"))
    if items is None:
        return both.withColumns({c.split()[0]: F.lit(None).cast(c.split()[1]) for c in ITEM_TYPES.split(", ")})
    return both.unionByName(items.select(*ITEM_COLUMNS, F.lit(True).alias("is_item")), allowMissingColumns=True)


def _month(time: Column) -> Column:
    return F.coalesce(F.year(time) * 100 + F.month(time), F.lit(TIMELESS))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("product_id"), F.lit(buckets)).cast("int")


def _within(parts: Iterable[Part]) -> str:
    """SQL condition on the partition columns that holds for exactly these parts."""
    by_month = defaultdict(list)
    for month, bucket in sorted(parts):
        by_month[month].append(str(bucket))
    return " OR ".join(f"(month = {month} AND bucket IN ({', '.join(buckets)}))" for month, buckets in by_month.items()) or "false"


def _parts(rows: DataFrame) -> set[Part]:
    """The parts that rows lie in: at most months times buckets."""
    return {tuple(row) for row in rows.select("month", "bucket").distinct().collect()}


def _semi(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose keys occur in ``right``, with NULL equal to NULL."""
    other = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    return left.join(other, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys], "left_semi")


def _write_parts(rows: DataFrame, path: str) -> None:
    # No exchange first: each task writes one file at most for every part that it has rows of.
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy("month", "bucket").parquet(path)


def _cell(buckets: int, cells: int) -> Column:
    """The products of a bucket are dealt into cells."""
    return F.pmod(F.xxhash64("product_id"), F.lit(buckets * cells)).cast("int")


def _slices(rows: DataFrame, cell: Column, count: int) -> list[int]:
    """Into how many slices the events of each cell are split: one, unless a product is very frequent."""
    most = rows.groupBy("month", cell.alias("_cell")).count().groupBy("_cell").agg(F.max("count").alias("most")).collect()
    slices = {row["_cell"]: 1 + row["most"] // (2 * SLICE_ROWS) for row in most}
    return [slices.get(i, 1) for i in range(count)]


def _places(buckets: int, cell: Column, slices: list[int]) -> dict[str, Column]:
    """Where finished rows lie together: by part and product, those of large cells also by shopper and hour."""
    slice_of = F.pmod(F.xxhash64(*DEDUP_KEYS, "_start"), F.lit(slices)[cell]).cast("int")
    return {"month": _month(F.col("_start")), "bucket": _bucket(buckets), "_cell": cell, "_slice": slice_of}


def _item_places(buckets: int, cell: Column, slices: list[int], parts: set[Part]) -> dict[str, Column]:
    """The values of :func:`_places` with which the events of a product can occur."""
    months = F.lit(sorted({month for month, _ in parts}))
    return {"month": months, "bucket": F.array(_bucket(buckets)), "_cell": F.array(cell), "_slice": F.sequence(F.lit(0), F.lit(slices)[cell] - 1)}


def _changed_by_events(new: DataFrame, earlier: DataFrame) -> tuple[set[Part], Counter[Part]]:
    """Parts of ``new`` events and those of ``earlier`` ones that they can make repeats; and how many new events each has."""
    gap = F.expr(f"make_dt_interval(0, 0, 0, {float(DEDUP_SECONDS)})")
    changed, sizes = set(), Counter()
    for month, bucket, later, count in new.groupBy("month", "bucket", _month(F.col("event_time") + gap).alias("later")).count().collect():
        changed |= {(month, bucket), (later, bucket)}
        sizes[month, bucket] += count
    timeless = earlier.where(F.col("month") == TIMELESS).where(f"NOT ({_within(changed)})")
    if changed and not timeless.isEmpty():
        changed |= _parts(_semi(timeless, mark_shared_keys(new, timeless).where("_shared"), DEDUP_KEYS))
    return changed, sizes


def _changed_by_items(new: DataFrame, earlier: DataFrame, landed: DataFrame) -> set[Part]:
    """Parts with a product of which some attribute is larger than before."""
    before = consolidate_items(_semi(earlier, new, ["product_id"])).select("product_id", *[F.col(c).alias(f"_old_{c}") for c in ITEM_ATTRIBUTES])
    grown = F.lit(False)
    for c in ITEM_ATTRIBUTES:
        grown = grown | F.coalesce(F.col(c) > F.col(f"_old_{c}"), F.col(c).isNotNull() & F.col(f"_old_{c}").isNull())
    changed = new.join(before, "product_id", "left").where(grown)
    buckets = [row["bucket"] for row in changed.select("bucket").distinct().collect()]
    return _parts(landed.where(F.col("bucket").isin(buckets)).join(changed.select("product_id"), "product_id", "left_semi"))


def _rows_that_decide(landed: DataFrame, parts: set[Part]) -> DataFrame:
    """The landed events of ``parts``, and those outside that can make one of them a repeat."""
    rows = landed.where(_within(parts))
    for month in {month for month, _ in parts if month != TIMELESS}:
        start = dt.datetime(month // 100, month % 100, 1)
        last = start - dt.timedelta(seconds=DEDUP_SECONDS)
        before = {(last.year * 100 + last.month, bucket) for m, bucket in parts if m == month} - parts
        if before:
            rows = rows.unionByName(landed.where(_within(before)).where(f"event_time >= TIMESTAMP_NTZ'{last}'"))
    rows = rows.select(*EVENT_COLUMNS)
    timeless = {part for part in parts if part[0] == TIMELESS}
    # Only whether a key has an event with a time counts, so one of those outside will do.
    same_bucket = landed.where((F.col("month") != TIMELESS) & F.col("bucket").isin([bucket for _, bucket in timeless])).where(f"NOT ({_within(parts)})")
    if timeless and not same_bucket.isEmpty():
        without_time = landed.where(_within(timeless))
        near = mark_shared_keys(same_bucket.select(*DEDUP_KEYS, "event_time"), without_time).where("_shared")
        timed = _semi(near, without_time, DEDUP_KEYS)
        first = timed.groupBy(*DEDUP_KEYS).agg(F.min("event_time").alias("event_time"))
        rows = rows.unionByName(first, allowMissingColumns=True)
    return rows


def _landed(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """The events of all complete batches and this one, without those of replaced exports."""
    counted = [*_complete(spark, state), batch_id]
    events = read_batches(spark, f"{state}/events", f"{EVENT_TYPES}, {SOURCE_COLUMN} string, {PART_TYPES}").where(F.col("batch_id").isin(counted))
    for source, replaced_by in read_batches(spark, f"{state}/replaced", f"{SOURCE_COLUMN} string").where(F.col("batch_id").isin(counted)).collect():
        events = events.where(~F.col(SOURCE_COLUMN).eqNullSafe(F.lit(source)) | (F.col("batch_id") >= replaced_by))
    return events


def _apply(new_events: DataFrame, new_items: DataFrame, batch_id: int, state: str, buckets: int, replaced: str | None = None) -> None:
    """Lands the rows of a batch and writes new versions of the parts that they change.

    With ``replaced``, they take the place of all earlier events of that source table.
    """
    spark = new_events.sparkSession
    placed = new_events.select(*EVENT_COLUMNS, SOURCE_COLUMN, _month(F.col("event_time")).alias("month"), _bucket(buckets).alias("bucket"))
    _write_parts(placed, batch_folder(f"{state}/events", batch_id))
    consolidate_items(new_items).withColumn("bucket", _bucket(buckets)).write.mode("overwrite").parquet(batch_folder(f"{state}/items", batch_id))
    changed = set()
    if replaced is not None:
        before = _landed(spark, state, batch_id).where(F.col("batch_id") < batch_id)
        changed, _ = _changed_by_events(before.where(F.col(SOURCE_COLUMN) == replaced), before)
        spark.createDataFrame([(replaced,)], f"{SOURCE_COLUMN} string").write.mode("overwrite").parquet(batch_folder(f"{state}/replaced", batch_id))

    landed = _landed(spark, state, batch_id)
    items = read_batches(spark, f"{state}/items", f"product_id bigint, {ITEM_TYPES}, bucket int")
    is_new = F.col("batch_id") == batch_id
    earlier = landed.where(~is_new)
    changed_by_events, sizes = _changed_by_events(landed.where(is_new), earlier)
    changed |= changed_by_events
    # Parts that are written anew anyway need no look at their products.
    parts = changed | _changed_by_items(items.where(is_new), items.where(~is_new), landed.where(f"NOT ({_within(changed)})"))

    if parts:
        for month, bucket, count in earlier.where(_within(parts)).groupBy("month", "bucket").count().collect():
            sizes[month, bucket] += count
        cells = 1 + sizes.total() // (SLICE_ROWS * len(parts))
        cell = _cell(buckets, cells)
        # Only a part with that many events can have a cell to split.
        large = [part for part, count in sizes.items() if count >= 2 * SLICE_ROWS]
        slices = _slices(landed.where(_within(large)), cell, buckets * cells)
        partitions = len(parts) * cells + sum(slices) - len(slices)
        without_time = landed.where(_within(part for part in parts if part[0] == TIMELESS))
        places = _places(buckets, cell, slices)
        kept = dedup_events(_rows_that_decide(landed, parts), places=places, partitions=partitions, without_time=without_time)
        in_reach = items.where(F.col("bucket").isin(sorted({bucket for _, bucket in parts})))
        # The catalog grows with the events, so its rows move to where these already are.
        enriched = enrich_events(kept.where(_within(parts)), in_reach, ["month", "bucket"], _item_places(buckets, cell, slices, parts), partitions)
        # Rows that lie together by a part of the join's columns need not move for it.
        with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            _write_parts(enriched, batch_folder(f"{state}/parts", batch_id))
    # The row without a part marks a batch as complete even if it changed none.
    versions = spark.createDataFrame([(None, None), *sorted(parts)], PART_TYPES).coalesce(1)
    versions.write.mode("overwrite").parquet(batch_folder(f"{state}/versions", batch_id))


def reload_export(corrected: DataFrame, source: str, state: str, table: str | None = None, buckets: int = BUCKETS) -> None:
    """Replaces all events of the source table ``source`` by ``corrected`` and updates the table.

    Only the parts with old or corrected events are written anew. Run it while no stream
    updates the same ``state``. Running it again, after a stop or not, gives the same table.
    """
    spark = corrected.sparkSession
    no_items = spark.createDataFrame([], f"product_id bigint, {ITEM_TYPES}")
    batch_id = max(_complete(spark, state), default=-BATCH_STEP) + 1
    _apply(corrected.withColumn(SOURCE_COLUMN, F.lit(source)), no_items, batch_id, state, buckets, source)
    if table:
        publish_view(spark, state, table)


def start_refresh(
    stream: DataFrame,
    state: str,
    checkpoint: str,
    table: str | None = None,
    buckets: int = BUCKETS,
    available_now: bool = True,
    has_items: bool = True,
) -> StreamingQuery:
    """Applies the rows of ``stream``, made by :func:`arrivals`, to the table kept in ``state``.

    ``table`` names a view in the catalog that always shows the current table. ``buckets``
    must stay the same for one ``state``. Without ``has_items``, for a stream made of events
    alone, no batch is read a second time for catalog rows.
    """

    def handle(batch: DataFrame, number: int) -> None:
        spark, batch_id = batch.sparkSession, number * BATCH_STEP
        if batch_id not in _complete(spark, state):
            items = batch.where("is_item") if has_items else batch.limit(0)
            _apply(batch.where(~F.col("is_item")), items, batch_id, state, buckets)
        if table:
            publish_view(spark, state, table)

    return start_batches(stream, handle, checkpoint, available_now)


def part_versions(spark: SparkSession, state: str) -> DataFrame:
    """Which batches wrote which parts; every complete batch also has a row without a part."""
    return read_batches(spark, f"{state}/versions", PART_TYPES)


def _complete(spark: SparkSession, state: str) -> list[int]:
    return [row["batch_id"] for row in part_versions(spark, state).where(F.col("month").isNull()).collect()]


def _current(spark: SparkSession, state: str) -> str:
    """SQL condition that holds for the latest version of every part."""
    latest = part_versions(spark, state).where(F.col("month").isNotNull()).groupBy("month", "bucket").agg(F.max("batch_id").alias("batch_id")).collect()
    by_batch = defaultdict(list)
    for month, bucket, batch_id in latest:
        by_batch[batch_id].append((month, bucket))
    return " OR ".join(f"(batch_id = {batch_id} AND ({_within(parts)}))" for batch_id, parts in sorted(by_batch.items())) or "false"


def read_customers(spark: SparkSession, state: str) -> DataFrame:
    """The customers table after the last complete batch."""
    # The list is read before the folders, so every version that it names is there.
    current = _current(spark, state)
    return read_batches(spark, f"{state}/parts", f"{EVENT_TYPES}, {ITEM_TYPES}, {PART_TYPES}").where(current).select(*CUSTOMER_COLUMNS)


def publish_view(spark: SparkSession, state: str, table: str) -> None:
    """Points the view ``table`` at the current parts, in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {', '.join(CUSTOMER_COLUMNS)} FROM parquet.`{state}/parts` WHERE {_current(spark, state)}")
