"""Loading export files as they arrive, each exactly once, surviving restarts.

All lines of a file arrive together. Every micro-batch:

1. signs each file by its line count and an order-independent hash of its lines, and drops
   those whose latest version has the same signature, so that a file that arrives again
   unchanged is not loaded twice;
2. checks and types the lines of the others once, and writes the rows of the files that
   load to ``events/batch_id=N`` and ``items/batch_id=N``, with overwrite;
3. writes the status of these files to ``status/batch_id=N``; with that, the batch is
   complete and is skipped if it is repeated after a stop;
4. brings the catalog up to date: every named table is a view of the rows whose file's
   latest version is loaded, up to this batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources import export_files as ef
from eventlens.sources.tables import quoted
from eventlens.streaming.partials import batch_folder, read_batches, start_batches

STATUS_SCHEMA = "file string, table_name string, kind string, loaded boolean, lines long, signature decimal(38,0)"
FOLDERS = {ef.CUSTOMER: "events", ef.ITEM: "items"}
ROW_SCHEMAS = {kind: f"table_name string, file_path string, line_no int, {columns}" for kind, columns in ef.SCHEMAS.items()}
# The view of every file's latest status.
STATUS_TABLE = "export_file_status"


def _signatures(lines: DataFrame) -> DataFrame:
    h = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.sum(h).alias("signature"))


def latest_status(spark: SparkSession, state: str) -> DataFrame:
    """The last version of every file: its status and the batch that brought it."""
    status = read_batches(spark, f"{state}/status", STATUS_SCHEMA)
    return status.groupBy("file").agg(F.max_by(F.struct(*status.columns[1:]), "batch_id").alias("last")).select("file", "last.*")


def _load(batch: DataFrame, batch_id: int, state: str) -> None:
    spark = batch.sparkSession
    known = latest_status(spark, state).select(F.col("file").alias("file_path"), "lines", "signature")
    new_files = _signatures(batch).join(known, ["file_path", "lines", "signature"], "left_anti")
    staged = ef.staged_lines(batch.join(new_files.select("file_path"), "file_path", "left_semi"))
    for kind, folder in FOLDERS.items():
        ef.loaded_rows(staged, kind).write.mode("overwrite").parquet(batch_folder(f"{state}/{folder}", batch_id))
    status = ef.load_status(staged).join(new_files.withColumnRenamed("file_path", "file"), "file")
    status.select("file", "table_name", "kind", "loaded", "lines", "signature").write.mode("overwrite").parquet(batch_folder(f"{state}/status", batch_id))


def _publish(spark: SparkSession, state: str, batch_id: int, database: str) -> None:
    """Creates or renews the views of all tables that the batch brought files for."""
    status = latest_status(spark, state)
    tables = status.groupBy("table_name").agg(F.collect_set("kind").alias("kinds"), F.max("batch_id").alias("batch_id")).where(F.col("batch_id") == batch_id)
    latest = f"SELECT file, max_by(struct(table_name, kind, loaded, batch_id), batch_id) AS last FROM parquet.`{state}/status` WHERE batch_id <= {batch_id} GROUP BY file"
    for row in tables.collect():
        if len(row["kinds"]) > 1:
            raise ValueError(f"event and item files share the table name {row['table_name']}")
        kind = row["kinds"][0]
        name = row["table_name"].replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{quoted(row['table_name'])} AS SELECT {', '.join(ef.COLUMNS[kind])} "
            f"FROM parquet.`{state}/{FOLDERS[kind]}` AS r LEFT SEMI JOIN ({latest}) AS s "
            f"ON r.file_path = s.file AND r.batch_id = s.last.batch_id WHERE r.table_name = '{name}'"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{STATUS_TABLE} AS SELECT file, last.table_name, last.kind, last.loaded FROM ({latest})")


def start_incremental_ingest(stream: DataFrame, state: str, checkpoint: str, database: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Loads the files of ``stream``, given as lines, into the tables kept in ``state``.

    With a ``database``, every named table and the status of all files are views there.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if read_batches(spark, f"{state}/status", STATUS_SCHEMA).where(F.col("batch_id") == batch_id).isEmpty():
            _load(batch, batch_id, state)
        if database:
            _publish(spark, state, batch_id, database)

    return start_batches(stream, handle, checkpoint, available_now)


def read_ingest_status(spark: SparkSession, state: str) -> DataFrame:
    """One row per file seen so far: file, table_name, kind, loaded."""
    return latest_status(spark, state).select("file", "table_name", "kind", "loaded")


def read_ingested_rows(spark: SparkSession, state: str, kind: str = ef.CUSTOMER) -> DataFrame:
    """Typed rows of the latest loaded version of every file of ``kind``."""
    current = latest_status(spark, state).where("loaded").select(F.col("file").alias("file_path"), "batch_id")
    rows = read_batches(spark, f"{state}/{FOLDERS[kind]}", ROW_SCHEMAS[kind])
    return rows.join(current, ["file_path", "batch_id"], "left_semi").select("table_name", "file_path", "line_no", *ef.COLUMNS[kind])
