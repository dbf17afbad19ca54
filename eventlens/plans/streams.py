"""Streaming jobs over the Parquet tables, run to completion on what has arrived.

Each job reads its table as a file stream, runs with ``availableNow`` (all data present
now, in as many micro-batches as the source limits allow, then stop), keeps its
checkpoint and outputs under a fresh folder in the checkpoint root or the one given, and
returns the current result. The same ``start_*`` functions run continuously with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.columns import EVENT_COLUMNS, MONTHLY_TABLE_PATTERN
from eventlens.operators.filters import filter_source_tables
from eventlens.session import scratch_database, scratch_path
from eventlens.sources.tables import read_table
from eventlens.streaming import customers
from eventlens.streaming import ingest as singest
from eventlens.streaming import partials


def table_stream(spark: SparkSession, folder: str, name: str, max_batch_bytes: str | None = None) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, one file or a folder of part files, as a stream.

    A micro-batch takes all files that have arrived, or about ``max_batch_bytes`` of them.
    """
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{name}.parquet")
    # A file stream watches folders, so a single file is picked out of the one it lies in.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_event_type_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Events per type. With the ``state`` folder of an earlier call, only new files are read."""
    root = state or scratch_path(spark, "stream_event_type_counts")
    partials.start_event_type_counts(table_stream(spark, folder, "shop_events"), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return partials.read_event_type_counts(spark, f"{root}/out")


def stream_monthly_sales(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Sales per month. With the ``state`` folder of an earlier call, only new files are read."""
    root = state or scratch_path(spark, "stream_monthly_sales")
    partials.start_monthly_sales(table_stream(spark, folder, "shop_events"), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return partials.read_monthly_sales(spark, f"{root}/out")


def stream_dedup_events(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Events without repeats. With the ``state`` folder of an earlier call, only new files are read."""
    root = state or scratch_path(spark, "stream_dedup_events")
    stream = customers.arrivals(table_stream(spark, folder, "shop_events"))
    customers.start_refresh(stream, f"{root}/state", f"{root}/checkpoint", has_items=False).awaitTermination()
    return customers.read_customers(spark, f"{root}/state").select(*EVENT_COLUMNS)


def refresh_customers(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The customers table, updated by the events and catalog rows that have arrived.

    With the ``state`` folder of an earlier call, only new files are read.
    """
    root = state or scratch_path(spark, "refresh_customers")
    events = filter_source_tables(table_stream(spark, folder, "shop_events"), MONTHLY_TABLE_PATTERN)
    stream = customers.arrivals(events, table_stream(spark, folder, "product_catalog"))
    table = f"{scratch_database(spark, 'eventlens_refresh')}.customers"
    customers.start_refresh(stream, f"{root}/state", f"{root}/checkpoint", table).awaitTermination()
    return spark.table(table)


def incremental_ingest_files(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Status of every export file, whose rows go to the named tables of a scratch database.

    With the ``state`` folder of an earlier call, only new files are read.
    """
    root = state or scratch_path(spark, "incremental_ingest_files")
    database = scratch_database(spark, "eventlens_incremental")
    stream = table_stream(spark, folder, "export_lines")
    singest.start_incremental_ingest(stream, f"{root}/state", f"{root}/checkpoint", database).awaitTermination()
    return spark.table(f"{database}.{singest.STATUS_TABLE}")
