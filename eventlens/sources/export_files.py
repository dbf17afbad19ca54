"""Loading CSV export files that arrive as lines in drop folders.

The input is one row per line of every file (``file_path``, ``line_no``, ``line``).
Files are found, checked and typed with DataFrame operations: each line is split and
validated independently, per-file results come from one aggregation, and only the
small per-file status ever reaches the driver (to create the named tables).

A file is listed when its name ends in ``.csv`` and the folder directly above it is
``customer`` (event files) or ``item`` (item files). Its table is the file name without
``.csv``, lower-cased, with ``-`` and spaces replaced by ``_``. Line 1 is the header;
fields bind by position. A file loads only if every line after the header is valid.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.columns import EVENT_COLUMNS, ITEM_COLUMNS
from eventlens.functions import csv_fields as cf
from eventlens.session import scratch_path, stored
from eventlens.sources.tables import quoted

# What counts as a number in a profiled column; a cast alone also takes "1d" and "2F".
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

CUSTOMER = "customer"
ITEM = "item"

# Field checks of each file kind, in field order.
CUSTOMER_CHECKS = [
    ("event_time", cf.valid_timestamp),
    ("event_type", lambda t: cf.valid_text(t, 50)),
    ("product_id", cf.valid_long),
    ("price", cf.valid_money),
    ("user_id", cf.valid_long),
    ("user_session", cf.valid_uuid),
]
ITEM_CHECKS = [
    ("product_id", cf.valid_long),
    ("category_id", cf.valid_long),
    ("category_code", lambda t: cf.valid_text(t, 255)),
    ("brand", lambda t: cf.valid_text(t, 255)),
]

EVENT_FILE_SCHEMA = (
    "event_time timestamp_ntz, event_type string, product_id bigint, price decimal(10,2), "
    "user_id bigint, user_session string"
)
ITEM_FILE_SCHEMA = "product_id bigint, category_id bigint, category_code string, brand string"
SCHEMAS = {CUSTOMER: EVENT_FILE_SCHEMA, ITEM: ITEM_FILE_SCHEMA}
COLUMNS = {CUSTOMER: EVENT_COLUMNS, ITEM: ITEM_COLUMNS}


def _name() -> Column:
    return F.element_at(F.split("file_path", "/"), -1)


def _folder() -> Column:
    parts = F.split("file_path", "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def file_kind(folder_names: tuple[str, ...] = (CUSTOMER, ITEM)) -> Column:
    """``customer``, ``item`` or NULL (not listed) from the file path."""
    listed = _name().endswith(".csv") & _folder().isin(*folder_names)
    return F.when(listed, _folder())


def table_name() -> Column:
    stem = F.regexp_replace(_name(), r"\.csv$", "")
    return F.lower(F.translate(stem, "- ", "__"))


def _first_problem(fields: Column, checks) -> Column:
    """0 for a wrong field count, else the 1-based position of the first invalid field."""
    expr = F.when(fields.isNull() | (F.size(fields) != len(checks)), F.lit(0))
    for i, (_, check) in enumerate(checks, start=1):
        expr = expr.when(~check(cf.field_text(fields, i)), F.lit(i))
    return expr


def checked_lines(lines: DataFrame, force_kind: str | None = None) -> DataFrame:
    """Data lines (after the header) of listed files with ``kind``, ``table_name``,
    ``fields`` and ``problem_at`` (NULL when the line is valid).

    ``force_kind`` treats every file as that kind instead of judging by its folder.
    """
    kind = F.lit(force_kind) if force_kind else file_kind()
    data = lines.where(F.col("line_no") > 1).withColumn("kind", kind).where(F.col("kind").isNotNull())
    data = data.withColumn("fields", cf.split_fields(F.col("line")))
    problem = F.when(
        F.col("kind") == CUSTOMER, _first_problem(F.col("fields"), CUSTOMER_CHECKS)
    ).otherwise(_first_problem(F.col("fields"), ITEM_CHECKS))
    return data.withColumn("table_name", table_name()).withColumn("problem_at", problem)


def staged_lines(lines: DataFrame, force_kind: str | None = None) -> DataFrame:
    """All lines of listed files, checked and typed once, and kept under the checkpoint root.

    Each has its file, table and number, ``problem_at``, and the typed columns of both
    kinds. The header has none of these values and no problem.
    """
    kind = F.lit(force_kind) if force_kind else file_kind()
    headers = lines.where(F.col("line_no") == 1).withColumn("kind", kind).where(F.col("kind").isNotNull())
    headers = headers.select("file_path", "line_no", "kind", table_name().alias("table_name"))
    is_event = F.col("kind") == CUSTOMER
    typed = checked_lines(lines, force_kind).select(
        "file_path",
        "line_no",
        "kind",
        "table_name",
        "problem_at",
        F.when(is_event, cf.timestamp_ntz_value(_t(1))).alias("event_time"),
        F.when(is_event, _t(2)).alias("event_type"),
        cf.long_value(F.when(is_event, _t(3)).otherwise(_t(1))).alias("product_id"),
        F.when(is_event, cf.money_value(_t(4))).alias("price"),
        F.when(is_event, cf.long_value(_t(5))).alias("user_id"),
        F.when(is_event, F.lower(_t(6))).alias("user_session"),
        F.when(~is_event, cf.long_value(_t(2))).alias("category_id"),
        F.when(~is_event, _t(3)).alias("category_code"),
        F.when(~is_event, _t(4)).alias("brand"),
    )
    # One folder per table, so that loading many tables reads the rows once in all.
    both = typed.unionByName(headers, allowMissingColumns=True).withColumn("folder", F.xxhash64("kind", "table_name"))
    path = scratch_path(lines.sparkSession, "export-lines")
    both.hint("rebalance", "folder").write.option("compression", "zstd").partitionBy("folder").parquet(path)
    return lines.sparkSession.read.schema(both.schema).parquet(path)


def load_status(staged: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per listed file: file, table_name, kind, loaded, row_count and first_bad_line.

    ``files`` has the paths of all files, so that those without any line are reported too.
    """
    found = staged.groupBy("file_path", "kind").agg(
        F.count_if(F.col("line_no") > 1).alias("rows"),
        F.min(F.when(F.col("problem_at").isNotNull(), F.col("line_no"))).cast("long").alias("first_bad_line"),
    )
    if files is not None:
        listed = files.select("file_path", file_kind().alias("kind")).where(F.col("kind").isNotNull())
        found = listed.join(found, ["file_path", "kind"], "left")
    loaded = F.col("first_bad_line").isNull()
    rows = F.when(loaded, F.coalesce("rows", F.lit(0))).otherwise(0).cast("long")
    return found.select(F.col("file_path").alias("file"), table_name().alias("table_name"), "kind", loaded.alias("loaded"), rows.alias("row_count"), "first_bad_line")


def file_status(lines: DataFrame) -> DataFrame:
    """One row per listed file: file, table_name, kind, loaded."""
    return load_status(staged_lines(lines)).select("file", "table_name", "kind", "loaded")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Every invalid data line of a listed file with the first problem found.

    ``problem`` is ``field_count`` or the header name of the first invalid field. Only
    the invalid lines are joined with their file's header.
    """
    bad = checked_lines(lines).where(F.col("problem_at").isNotNull()).select("file_path", "line_no", "kind", "problem_at")
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_path").alias("_hf"), cf.split_fields(F.col("line")).alias("_header")
    )
    joined = bad.join(headers, bad["file_path"] == headers["_hf"], "left")
    canonical_customer = F.array(*[F.lit(n) for n, _ in CUSTOMER_CHECKS])
    canonical_item = F.array(*[F.lit(n) for n, _ in ITEM_CHECKS])
    canonical = F.when(F.col("kind") == CUSTOMER, canonical_customer).otherwise(canonical_item)
    header_name = F.try_element_at(F.col("_header"), F.col("problem_at")).getField("text")
    problem = F.when(F.col("problem_at") == 0, F.lit("field_count")).otherwise(
        F.coalesce(header_name, F.try_element_at(canonical, F.col("problem_at")))
    )
    return joined.select("file_path", "line_no", problem.alias("problem"))


def _t(i: int) -> Column:
    return cf.field_text(F.col("fields"), i)


def loaded_rows(staged: DataFrame, kind: str) -> DataFrame:
    """Typed rows of every valid file of one kind, tagged with table, file and line."""
    rows = staged.where((F.col("kind") == kind) & (F.col("line_no") > 1))
    # Files with an invalid line contribute nothing.
    bad_files = staged.where(F.col("problem_at").isNotNull()).select("file_path").distinct()
    return rows.join(bad_files, "file_path", "left_anti").select("table_name", "file_path", "line_no", *COLUMNS[kind])


def event_file_rows(lines: DataFrame, force_kind: str | None = None) -> DataFrame:
    """Typed event rows of every valid customer file, tagged with table and line."""
    return loaded_rows(staged_lines(lines, force_kind), CUSTOMER)


def item_file_rows(lines: DataFrame, force_kind: str | None = None) -> DataFrame:
    """Typed item rows of every valid item file, tagged with table and line."""
    return loaded_rows(staged_lines(lines, force_kind), ITEM)


def ingest(lines: DataFrame, database: str, files: DataFrame | None = None) -> DataFrame:
    """Load every listed file into the table named after it; returns :func:`load_status`.

    Steps: every named table is created (empty) before any file is loaded; the rows of
    each loaded file are appended to its table; a failed file adds no rows and does not
    stop the others, so a table whose files all failed exists and is empty. The job
    fails when no file is listed. Only table names and one file of each reach Spark's
    driver.
    """
    spark = lines.sparkSession
    staged = staged_lines(lines)
    status = stored(load_status(staged, files), "load-status")
    named = status.groupBy("table_name").agg(F.collect_set("kind").alias("kinds"), F.min("file").alias("one"), F.max("file").alias("other")).collect()
    if not named:
        raise ValueError("no customer or item CSV file found in the drop folders")
    for row in named:
        if len(row["kinds"]) > 1:
            raise ValueError(f"event and item files share the table name {row['table_name']}: {row['one']}, {row['other']}")
    tables = {row["table_name"]: row["kinds"][0] for row in named}
    refused = []
    for name, kind in sorted(tables.items()):
        try:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{quoted(name)}")
            spark.sql(f"CREATE TABLE {database}.{quoted(name)} ({SCHEMAS[kind]}) USING parquet")
        except AnalysisException:
            refused.append(name)
            del tables[name]

    def insert(name: str) -> None:
        kind = tables[name]
        own = staged.where(F.col("folder") == F.xxhash64(F.lit(kind), F.lit(name))).where(F.col("table_name") == name)
        loaded_rows(own, kind).select(*COLUMNS[kind]).write.insertInto(f"{database}.{quoted(name)}")

    # The inserts are independent, each reading its own folder, so they run at the same time.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(insert, sorted(tables)))
    if refused:
        listed = ", ".join(row["one"] for row in named if row["table_name"] in refused)
        raise ValueError(f"all other files are loaded, but the catalog allows no table named after {listed}")
    return status


def profile_values(lines: DataFrame, folder_name: str = "profile", missing: tuple[str, ...] = ("NA",)) -> DataFrame:
    """Numeric columns of the profiling CSVs in long form ``(column_name, value)``.

    All profile files share the header on line 1. A field that is empty or one of
    ``missing`` is missing; a column is numeric if every other value parses as a number.
    Work stays in long form, so the column list is never needed up front.
    """
    prof = lines.where(file_kind((folder_name,)).isNotNull())
    header = (
        prof.where(F.col("line_no") == 1)
        .select(F.posexplode(cf.split_fields(F.col("line"))).alias("pos", "h"))
        .groupBy("pos")
        .agg(F.min(F.col("h").getField("text")).alias("column_name"))
    )
    cells = prof.where(F.col("line_no") > 1).select(F.posexplode(cf.split_fields(F.col("line"))).alias("pos", "f"))
    text = F.col("f").getField("text")
    cells = cells.select(
        "pos",
        F.when(text.isNull() | (text == "") | text.isin(*missing), None).otherwise(text).alias("text"),
    ).withColumn("value", F.when(F.col("text").rlike(NUMBER_PATTERN), F.col("text").try_cast("double")))
    numeric = cells.groupBy("pos").agg(
        F.bool_and(F.col("text").isNull() | F.col("value").isNotNull()).alias("numeric")
    ).where("numeric")
    # One row per header field: small and bounded by the header's width.
    columns = F.broadcast(header.join(numeric, "pos").select("pos", "column_name"))
    return cells.join(columns, "pos").select("column_name", "value")
