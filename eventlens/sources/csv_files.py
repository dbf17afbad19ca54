"""CSV export files on disk: lines with exact line numbers, typed loads and folder ingest.

Files are read with the splittable text source, so a large file is read by many tasks.
Line numbers come from the read itself: a line's position inside its file block (rows
of a task arrive in file order, numbered by ``monotonically_increasing_id``) plus the
number of lines in the file's earlier blocks, a running sum over the small per-block
counts. The lines then go through the same checks as export lines held in a table
(:mod:`eventlens.sources.export_files`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventlens.sources import export_files as ef

# What comes before the path in a file's address, such as file:// or hdfs://host:port.
_STORE = r"^\w+:(//[^/]*)?"


def _below(root: str, uri: Column) -> Column:
    """The path of a file relative to ``root``, or whole if that is empty."""
    start = re.sub(_STORE, "", root).rstrip("/")
    path = F.regexp_replace(uri, _STORE, "")
    return F.substring(path, len(start) + 2, 1 << 30) if start else path


def _decoded(uri: Column) -> Column:
    """A file-source URI with percent escapes decoded (``+`` kept)."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def _numbered(raw: DataFrame) -> DataFrame:
    """``(line_id, file_path, line_no, line)`` of the lines that a text source reads."""
    raw = raw.select(
        F.regexp_replace("value", "\r$", "").alias("line"),
        _decoded(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks, ["file_path", "_block"])
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return numbered.select(F.col("_id").alias("line_id"), "file_path", line_no.alias("line_no"), "line")


def _is_found(spark: SparkSession, path: str, glob: str) -> bool:
    try:
        spark.read.option("pathGlobFilter", glob).text(path).schema
        return True
    except AnalysisException:
        return False


def read_lines(spark: SparkSession, paths: Sequence[str], glob: str = "*.csv") -> DataFrame:
    """``(line_id, file_path, line_no, line)`` for every line of the matching files.

    Lines end in LF or CRLF. Folders are listed without recursion; a missing folder is
    skipped.
    """
    existing = [p for p in paths if _is_found(spark, p, glob)]
    if not existing:
        raise ValueError(f"none of {list(paths)} holds a file matching {glob!r}")
    return _numbered(spark.read.option("pathGlobFilter", glob).text(existing, lineSep="\n"))


def load_events_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Typed event rows of the event CSV files under ``paths`` that load cleanly."""
    return ef.event_file_rows(read_lines(spark, paths), force_kind=ef.CUSTOMER)


def load_items_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Typed item rows of the item CSV files under ``paths`` that load cleanly."""
    return ef.item_file_rows(read_lines(spark, paths), force_kind=ef.ITEM)


def load_csv_folders(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Load all event and item CSV files below ``root`` into the tables named after them.

    Returns per file, named by its path below ``root``: ``file``, ``table_name``, ``kind``,
    ``loaded``, ``row_count`` and ``first_bad_line``, the number of the line that stopped it.
    Files are listed apart from reading them, so an empty file is reported as well. Fails
    when there is no event or item file at all. See :func:`eventlens.sources.export_files.ingest`
    for what the tables hold.
    """
    raw = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup="true").text(root, lineSep="\n")
    # Spark's driver lists the files to plan the read; an empty one has no row of its own.
    files = spark.createDataFrame([(uri,) for uri in raw.inputFiles()], "uri string")
    lines = _numbered(raw).withColumn("file_path", _below(root, F.col("file_path")))
    return ef.ingest(lines, database, files.select(_below(root, _decoded(F.col("uri"))).alias("file_path")))


def read_csv_inferred(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """Any header CSV with inferred column types; ``null_value`` and empty fields are NULL."""
    return spark.read.csv(path, header=True, inferSchema=True, nullValue=null_value)
