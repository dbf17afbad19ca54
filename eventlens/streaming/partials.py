"""Streaming aggregates kept as per-batch partial results.

Each micro-batch is reduced to a small partial aggregate and written to its own
``batch_id=N`` folder with overwrite. The stream's checkpoint records which batches
committed; after a stop, Spark replays the last uncommitted batch with the same id and
the same input, and the overwrite replaces whatever the interrupted attempt wrote. So
no row is counted twice or lost, without any state store. The current result merges the
partials with one more aggregation. Late rows need no watermark: a partial is keyed by
the row's own month, so a late row simply adds to the month it belongs to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from eventlens.operators import aggregates as agg


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All batch folders under ``root`` with their ``batch_id``; empty if none yet."""
    full = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    full = StructType(list(full.fields)).add("batch_id", "long")
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], full)


def start_batches(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle_batch(batch, batch_id)`` per micro-batch with a checkpoint."""
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to ``sink/batch_id=N``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    return start_batches(stream, handle, checkpoint, available_now)


def merge_partials(spark: SparkSession, sink: str, schema: str, keys: list[str], merged: list[Column]) -> DataFrame:
    return read_batches(spark, sink, schema).groupBy(*keys).agg(*merged)


EVENT_TYPE_PARTIAL_SCHEMA = "event_type string, count long"
MONTHLY_SALES_PARTIAL_SCHEMA = "year int, month int, total_sales decimal(20,2)"


def event_type_partial(batch: DataFrame) -> DataFrame:
    return agg.event_type_counts(batch)


def monthly_sales_partial(batch: DataFrame) -> DataFrame:
    return agg.monthly_sales(batch)


def start_event_type_counts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_partials(stream, event_type_partial, sink, checkpoint, available_now)


def read_event_type_counts(spark: SparkSession, sink: str) -> DataFrame:
    return merge_partials(
        spark, sink, EVENT_TYPE_PARTIAL_SCHEMA, ["event_type"], [F.sum("count").cast("long").alias("count")]
    )


def start_monthly_sales(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_partials(stream, monthly_sales_partial, sink, checkpoint, available_now)


def read_monthly_sales(spark: SparkSession, sink: str) -> DataFrame:
    return merge_partials(
        spark, sink, MONTHLY_SALES_PARTIAL_SCHEMA, ["year", "month"], [F.sum("total_sales").cast("decimal(20,2)").alias("total_sales")]
    )
