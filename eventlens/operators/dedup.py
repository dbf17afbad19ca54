"""Previous-event lookup and one-second de-duplication of events.

Semantics: events are grouped by (event_type, product_id, user_id) with NULL equal to
NULL and ordered by event_time, price, user_session ascending with NULLs last. An event
is dropped when the event just before it in that order has a non-NULL time and the
event's own time is NULL or at most ``seconds`` later. The comparison is always with the
previous input event, kept or not.

Both jobs read the events once, and hold up when one key has a third of all rows or one
event is repeated millions of times.

De-duplication needs only the second before an event, so it sends every event through one
exchange, to the hour of its key. An hour also sees the last events of the hour before. The
events of a key without a time are a group of their own, which every other event of the key
sends a mark, since all that counts for them is whether there is one. A caller that has the
events without a time at hand can pass them, and keys that have none then send no marks.

The previous time itself can lie any time back:

1. Copies of a row are counted with a map-side aggregation.
2. A window per key and hour finds the previous time within the hour. Events without a
   time are spread over a few groups per key instead.
3. Only the first row of each such group still lacks its predecessor. A second window
   orders these first rows per key; each carries the last time of its group, which is the
   previous time of the next. All other rows pass through this exchange spread evenly, and
   very many copies of one row are split over tasks on the way.

Counting jobs use the counted form (:func:`dedup_counted`) and never repeat rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.columns import DEDUP_KEYS, DEDUP_ORDER, DEDUP_SECONDS, EVENT_COLUMNS
from eventlens.session import fine_partitions

# Width of the time buckets that split one key's window.
BUCKET_SECONDS = 3600
# Groups over which the events of one key without a time are spread.
TIMELESS_GROUPS = 64
# Copies of one row that a task writes in one go.
COPIES_TOGETHER = 1 << 15
# Cells that keys are hashed to when sets of keys are compared: a bound on what every task gets.
KEY_CELLS = 1 << 20


def mark_shared_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """``rows`` with ``_shared``, which is false only where ``others`` has no row of the same key.

    It moves none of the rows, but is true for some keys that ``others`` lacks.
    """
    cell, name = F.pmod(F.xxhash64(*keys), F.lit(KEY_CELLS)), f"_cell_of_{'_'.join(keys)}"
    cells = others.select(cell.alias(name)).distinct()
    return rows.join(F.broadcast(cells), cell == F.col(name), "left").withColumn("_shared", F.col(name).isNotNull()).drop(name)


def _in_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in DEDUP_ORDER]


def _with_previous(events: DataFrame, keys: Sequence[str], bucket_seconds: float, copies_together: int) -> DataFrame:
    """Distinct events with ``_copies`` and ``_prev``, the time before the first copy.

    A row with more than ``copies_together`` copies comes in several pieces; ``_again``
    marks those whose predecessor is another copy of the same row.
    """
    counted = events.select(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time)")
    hour = F.floor(micros / F.lit(int(bucket_seconds * 1_000_000)))
    spread = F.pmod(F.xxhash64("price", "user_session"), F.lit(TIMELESS_GROUPS))
    grouped = counted.withColumns({"_timed": F.col("event_time").isNotNull(), "_group": F.coalesce(hour, spread)})

    group = Window.partitionBy(*keys, "_timed", "_group")
    grouped = grouped.withColumns(
        {
            "_prev": F.lag("event_time").over(group.orderBy(*_in_order())),
            "_first": F.row_number().over(group.orderBy(*_in_order())) == 1,
            "_last_time": F.max("event_time").over(group),
        }
    )
    pieces = F.sequence(F.lit(0), F.expr(f"(_copies - 1) div {copies_together}"))
    pieced = grouped.select("*", F.explode(pieces).alias("_piece")).withColumn("_again", F.col("_piece") > 0)
    size = F.least(F.lit(copies_together), F.col("_copies") - F.col("_piece") * copies_together)

    # First rows meet under a NULL; every other row is on its own.
    alone = F.when(~F.col("_first") | F.col("_again"), F.xxhash64(*EVENT_COLUMNS, "_piece"))
    before = F.lag("_last_time").over(Window.partitionBy(*keys, "_alone").orderBy(*_in_order()))
    linked = pieced.withColumns({"_alone": alone, "_copies": size}).withColumn("_before", before)
    prev = F.when(F.col("_again"), F.col("event_time")).when(F.col("_first"), F.col("_before")).otherwise(F.col("_prev"))
    return linked.select(*EVENT_COLUMNS, "_copies", "_again", prev.alias("_prev"))


def _repeated(df: DataFrame, n_col: str) -> DataFrame:
    """Every row ``n_col`` times, with its number from 0 as ``_i``."""
    copies = F.array_repeat(F.lit(True), F.col(n_col).cast("int"))
    return df.select("*", F.posexplode(copies).alias("_i", "_one")).drop("_one", n_col)


def _kept_copies(seconds: float) -> Column:
    """How many copies of a row stay: of timed ones the first at most, of others all but a repeat."""
    gap = F.expr(f"make_dt_interval(0, 0, 0, {float(seconds)})")
    timed = ~F.col("_again") & (F.col("_prev").isNull() | (F.col("event_time") > F.col("_prev") + gap))
    timeless = F.col("_copies") - F.col("_prev").isNotNull().cast("long")
    return F.when(F.col("event_time").isNotNull(), timed.cast("long")).otherwise(timeless)


def _shown(events: DataFrame, keys: Sequence[str], seconds: float, bucket_seconds: float, without_time: DataFrame | None) -> DataFrame:
    """Every event in its own time bucket, those that it can reach, and as a mark among those without a time."""
    width, reach = int(bucket_seconds * 1_000_000), round(seconds * 1_000_000)
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time)")
    own, last = F.floor(micros / F.lit(width)), F.floor((micros + F.lit(reach)) / F.lit(width))
    timeless = F.array(F.lit(None).cast("long"))
    mark = timeless
    if without_time is not None:
        events = mark_shared_keys(events, without_time, keys)
        mark = F.when(F.col("_shared"), timeless).otherwise(F.array().cast("array<bigint>"))
    return events.select(*EVENT_COLUMNS, own.alias("_own"), F.explode(F.coalesce(F.concat(F.sequence(own, last), mark), timeless)).alias("_bucket"))


def dedup_counted(
    events: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    seconds: float = DEDUP_SECONDS,
    bucket_seconds: float = BUCKET_SECONDS,
    copies_together: int = COPIES_TOGETHER,
    places: Mapping[str, Column] | None = None,
    partitions: int | None = None,
    without_time: DataFrame | None = None,
) -> DataFrame:
    """Kept events with ``_n``, the number of kept copies of each.

    An event without a time that is kept very often comes in several rows. ``places`` adds
    columns made of the keys and ``_start``, when the event's time bucket begins, and NULL
    for events without a time. Rows that agree in all of them then lie in one of the ``partitions``.
    ``without_time`` holds all events without a time, if they can be read apart from the others.
    """
    shown = _shown(events, keys, seconds, bucket_seconds, without_time)
    is_mark = F.col("_bucket").isNull() & F.col("_own").isNotNull()
    marked = {"event_time": F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "price": F.lit(None), "user_session": F.lit(None)}
    shown = shown.select(
        *[F.when(is_mark, marked[c]).otherwise(F.col(c)).alias(c) if c in marked else c for c in EVENT_COLUMNS],
        "_bucket",
        F.col("_bucket").eqNullSafe(F.col("_own")).alias("_is_own"),
    )
    if places:
        width = int(bucket_seconds * 1_000_000)
        start = F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, cast(_bucket * {width / 1_000_000}BD as decimal(18,6)))")
        shown = shown.withColumn("_start", start).withColumns(dict(places)).drop("_start")
    added = list(places or ())

    # Copies are counted after the exchange, so that it is the only one.
    near = shown.repartition(partitions or fine_partitions(events.sparkSession), *(added or [*keys, "_bucket"]))
    counted = near.groupBy(*EVENT_COLUMNS, "_bucket", "_is_own", *added).agg(F.count(F.lit(1)).alias("_copies"))
    before = F.lag("event_time").over(Window.partitionBy(*keys, "_bucket", *added).orderBy(*_in_order()))
    kept = counted.withColumns({"_prev": before, "_again": F.lit(False)}).where("_is_own").select(*EVENT_COLUMNS, *added, _kept_copies(seconds).alias("_n"))
    pieces = F.sequence(F.lit(0), F.expr(f"(_n - 1) div {copies_together}"))
    pieced = kept.where("_n > 0").select("*", F.explode(pieces).alias("_piece"))
    return pieced.select(*EVENT_COLUMNS, *added, F.least(F.lit(copies_together), F.col("_n") - F.col("_piece") * copies_together).alias("_n"))


def dedup_events(
    events: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    seconds: float = DEDUP_SECONDS,
    bucket_seconds: float = BUCKET_SECONDS,
    copies_together: int = COPIES_TOGETHER,
    places: Mapping[str, Column] | None = None,
    partitions: int | None = None,
    without_time: DataFrame | None = None,
) -> DataFrame:
    """The six event columns of every kept event, repeats kept, and those of ``places``."""
    counted = dedup_counted(events, keys, seconds, bucket_seconds, copies_together, places, partitions, without_time)
    return _repeated(counted, "_n").select(*EVENT_COLUMNS, *(places or ()))


def dedup_audit(events: DataFrame, keys: Sequence[str] = DEDUP_KEYS, seconds: float = DEDUP_SECONDS) -> DataFrame:
    """One row: rows before, rows kept and rows removed by :func:`dedup_events`."""
    ordered = _with_previous(events, keys, BUCKET_SECONDS, COPIES_TOGETHER)
    before, after = (F.coalesce(F.sum(n), F.lit(0)).cast("long") for n in (F.col("_copies"), _kept_copies(seconds)))
    totals = ordered.agg(before.alias("count_before"), after.alias("count_after"))
    return totals.withColumn("removed", F.col("count_before") - F.col("count_after"))


def previous_event_time(
    events: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    bucket_seconds: float = BUCKET_SECONDS,
    copies_together: int = COPIES_TOGETHER,
) -> DataFrame:
    """Every event with ``prev_time``, the time of the event before it in its key's order."""
    each = _repeated(_with_previous(events, keys, bucket_seconds, copies_together), "_copies")
    # A later copy follows an identical row.
    prev = F.when(F.col("_i") == 0, F.col("_prev")).otherwise(F.col("event_time"))
    return each.select(*EVENT_COLUMNS, prev.alias("prev_time"))


def event_gap_seconds(events: DataFrame, keys: Sequence[str] = DEDUP_KEYS, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Every event with ``gap_seconds`` since its predecessor, to the microsecond."""
    prev = previous_event_time(events, keys, bucket_seconds)
    gap = F.expr("timestampdiff(MICROSECOND, prev_time, event_time)") / F.lit(1_000_000.0)
    return prev.select(*EVENT_COLUMNS, gap.cast("double").alias("gap_seconds"))
