"""Warehouse jobs: stacking the monthly tables, building the customers table, SQL reads.

Writes go through :func:`eventlens.sources.tables.publish_table`, so a reader of the
customers name always sees a complete table and an earlier table is replaced only once
the new one is complete.
"""

from __future__ import annotations

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlens.columns import EVENT_COLUMNS, MONTHLY_TABLE_PATTERN
from eventlens.operators import dedup
from eventlens.operators.enrich import enrich_events
from eventlens.operators.filters import filter_source_tables
from eventlens.session import scratch_database
from eventlens.sources.csv_files import load_csv_folders
from eventlens.sources.export_files import CUSTOMER, EVENT_FILE_SCHEMA, ITEM, ITEM_FILE_SCHEMA
from eventlens.sources.sql import read_sql
from eventlens.sources.tables import publish_table, quoted, read_table, replace_table, table_properties

log = logging.getLogger(__name__)

# The stages of the customers build, and the table properties that hold their counts.
STAGES = ("union", "deduplicate", "enrich")
PROPERTY = "eventlens.stage"


def union_monthly_rows(events: DataFrame, pattern: str = MONTHLY_TABLE_PATTERN) -> DataFrame:
    """The six event columns of rows loaded into a table matching ``pattern``; fails if none match."""
    matched = filter_source_tables(events, pattern)
    if matched.limit(1).count() == 0:
        raise ValueError(f"no monthly table matches {pattern!r}")
    return matched.select(*EVENT_COLUMNS)


def union_matching_tables(spark: SparkSession, pattern: str = MONTHLY_TABLE_PATTERN, database: str | None = None) -> DataFrame:
    """Positional UNION ALL of the catalog tables whose name matches a SQL LIKE pattern."""
    names = [t.name for t in (spark.catalog.listTables(database) if database else spark.catalog.listTables())]
    if not names:
        raise ValueError("the catalog holds no table")
    listing = spark.createDataFrame([(n,) for n in names], "name string")
    matched = sorted(r["name"] for r in listing.where(F.col("name").like(pattern)).collect())
    if not matched:
        raise ValueError(f"no table matches {pattern!r}")
    frames = [spark.table(f"{database}.{n}" if database else n).select(*EVENT_COLUMNS) for n in matched]
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def _metrics(observation: Observation) -> dict[str, int]:
    """What was counted; nothing where Spark saw that a stage is empty and left it out."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def build_customers_table(events: DataFrame, items: DataFrame, table: str) -> None:
    """De-duplicate and enrich the united events, and publish them as ``table``.

    The rows of every stage are counted while the table is written, and the counts are
    stored with it; :func:`stage_counts` returns them.
    """
    counts = {stage: Observation() for stage in STAGES}
    rows, with_category = F.count(F.lit(1)).alias("rows"), F.count("category_id").alias("with_category")
    united = events.select(*EVENT_COLUMNS).observe(counts["union"], rows)
    kept = dedup.dedup_events(united).observe(counts["deduplicate"], rows)
    finished = enrich_events(kept, items).observe(counts["enrich"], rows, with_category)

    def measured() -> dict[str, str]:
        found = {f"{PROPERTY}.{stage}.rows": "0" for stage in STAGES} | {f"{PROPERTY}.enrich.with_category": "0"}
        found |= {f"{PROPERTY}.{stage}.{name}": str(n) for stage, count in counts.items() for name, n in _metrics(count).items()}
        log.info("customers table %s: %s", table, found)
        return found

    publish_table(finished, table, "build", measured)


def stage_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows after each stage of the build that wrote ``table``, as stored with it."""
    known = table_properties(spark, table)
    rows = []
    for stage in STAGES:
        with_category = known.get(f"{PROPERTY}.{stage}.with_category")
        rows.append((stage, int(known[f"{PROPERTY}.{stage}.rows"]), None if with_category is None else int(with_category)))
    return spark.createDataFrame(rows, "stage string, row_count bigint, with_category bigint")


BUILD_CUSTOMERS_SQL = """
WITH u AS (SELECT event_time, event_type, product_id, price, user_id, user_session FROM shop_events
           WHERE source_table LIKE 'data_202%'),
o AS (SELECT *, lag(event_time) OVER (PARTITION BY event_type, product_id, user_id
                   ORDER BY event_time ASC NULLS LAST, price ASC NULLS LAST, user_session ASC NULLS LAST) AS prev_time
      FROM u),
d AS (SELECT * FROM o WHERE prev_time IS NULL OR event_time > prev_time + INTERVAL 1 SECOND),
i AS (SELECT product_id, max(category_id) AS category_id, max(category_code) AS category_code, max(brand) AS brand
      FROM product_catalog WHERE category_id IS NOT NULL OR category_code IS NOT NULL OR brand IS NOT NULL
      GROUP BY product_id)
SELECT d.event_time, d.event_type, d.product_id, d.price, d.user_id, d.user_session,
       i.category_id, i.category_code, i.brand
FROM d LEFT JOIN i ON d.product_id = i.product_id
"""


BUILD_STAGE_COUNTS_SQL = f"""
WITH customers AS ({BUILD_CUSTOMERS_SQL})
SELECT 'union' AS stage, count(*) AS row_count, CAST(NULL AS BIGINT) AS with_category FROM shop_events WHERE source_table LIKE 'data_202%'
UNION ALL SELECT 'deduplicate', count(*), NULL FROM customers
UNION ALL SELECT 'enrich', count(*), count(category_id) FROM customers
"""


def _build(spark: SparkSession, folder: str, database: str) -> str:
    table = f"{scratch_database(spark, database)}.customers"
    events = filter_source_tables(read_table(spark, folder, "shop_events"), MONTHLY_TABLE_PATTERN)
    build_customers_table(events, read_table(spark, folder, "product_catalog"), table)
    return table


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customers table in a scratch database and return its rows."""
    return spark.table(_build(spark, folder, "eventlens_build"))


def build_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customers table and return the rows counted after each stage."""
    return stage_counts(spark, _build(spark, folder, "eventlens_stages"))


def union_monthly_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stack the monthly tables into the customers table of a scratch database."""
    database = scratch_database(spark, "eventlens_union")
    table = f"{database}.customers"
    publish_table(union_monthly_rows(read_table(spark, folder, "shop_events")), table)
    return spark.table(table)


def _dedup_rows(current: DataFrame) -> DataFrame:
    return dedup.dedup_events(current.select(*EVENT_COLUMNS))


def deduplicate_table_in_place(spark: SparkSession, table: str) -> None:
    """Replace ``table`` with its own de-duplicated rows (six event columns).

    Readers of the name see the complete old or the complete new table throughout; a
    rerun after a stop finishes with the new table, and a second run changes nothing
    for rows with non-NULL times.
    """
    replace_table(_dedup_rows, spark, table, "deduplicate")


def build_customers_from_folders(spark: SparkSession, root: str, database: str, table: str = "customers", pattern: str = MONTHLY_TABLE_PATTERN) -> DataFrame:
    """The whole build from the CSV files below ``root``: load, unite, de-duplicate, enrich.

    Every event and item file is loaded into the table named after it in ``database``. The
    event tables whose name matches ``pattern`` are united, and take their attributes from
    the table ``item``. The result is published as ``table`` in the same database. A rerun
    after a stop loads the files anew and replaces what the stopped run left.
    """
    status = load_csv_folders(spark, root, database)
    loaded = status.where(F.col("kind") == CUSTOMER).where(F.col("table_name").like(pattern))
    names = [row["table_name"] for row in loaded.select("table_name").distinct().orderBy("table_name").collect()]
    events = reduce(DataFrame.unionByName, (spark.table(f"{database}.{quoted(name)}") for name in names)) if names else spark.createDataFrame([], EVENT_FILE_SCHEMA)
    has_items = not status.where((F.col("kind") == ITEM) & (F.col("table_name") == "item")).isEmpty()
    items = spark.table(f"{database}.item") if has_items else spark.createDataFrame([], ITEM_FILE_SCHEMA)
    build_customers_table(events, items, f"{database}.{table}")
    return spark.table(f"{database}.{table}")


EXTERNAL_REPORT_SQL = """
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS shoppers
FROM shop_events GROUP BY event_type
"""


def read_external_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run a report query on the warehouse, where ``shop_events`` is a registered view."""
    read_table(spark, folder, "shop_events").createOrReplaceTempView("shop_events")
    return read_sql(spark, EXTERNAL_REPORT_SQL)
