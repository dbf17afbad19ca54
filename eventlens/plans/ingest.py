"""Jobs over the raw export lines: file discovery, checking, typed loads and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.distributions import histogram_long
from eventlens.session import scratch_database
from eventlens.sources import export_files as ef
from eventlens.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every listed file into its named table in a scratch database; return the status."""
    database = scratch_database(spark, "eventlens_ingest")
    return ef.ingest(_lines(spark, folder), database).select("file", "table_name", "kind", "loaded")


def load_event_files(spark: SparkSession, folder: str) -> DataFrame:
    return ef.event_file_rows(_lines(spark, folder))


def load_item_files(spark: SparkSession, folder: str) -> DataFrame:
    return ef.item_file_rows(_lines(spark, folder))


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return ef.invalid_lines(_lines(spark, folder))


def profile_file_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return histogram_long(ef.profile_values(_lines(spark, folder)))
