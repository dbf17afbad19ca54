"""Reading the Parquet tables and writing warehouse tables safely.

The rows of a new version are written to a folder of their own, next to the table's earlier
ones, and one catalog call then points the table at that folder. Readers of the name always
find a complete old or a complete new table. The folders of earlier versions stay, for
queries that still read them, until the warehouse is cleaned up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Table properties: the folder of a version that is complete but may not be the current one
# yet, and the job that wrote it.
NEXT_FOLDER = "eventlens.next_folder"
NEXT_STEP = "eventlens.next_step"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and column pruning reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> str:
    """A table name's part as SQL text, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _properties_sql(properties: Mapping[str, str]) -> str:
    return ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())


def _write_version(df: DataFrame, name: str) -> str:
    """Writes the rows to a new folder in the table's database and returns it."""
    catalog = df.sparkSession.catalog
    database, _, table = name.rpartition(".")
    location = catalog.getDatabase(database or catalog.currentDatabase()).locationUri
    folder = f"{location}/{table.strip('`')}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return folder


def _add_new_columns(df: DataFrame, name: str) -> None:
    """Adds the columns that only ``df`` has; refuses any other change of the columns."""
    spark = df.sparkSession
    known = [(field.name, field.dataType) for field in spark.table(name).schema]
    wanted = [(field.name, field.dataType) for field in df.schema]
    if wanted[: len(known)] != known:
        raise ValueError(f"{name} has other columns than its new version; write that under another name")
    if added := wanted[len(known) :]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'{quoted(column)} {kind.simpleString()}' for column, kind in added)})")


def _switch(spark: SparkSession, name: str, folder: str) -> None:
    """Points the table at a complete folder, then forgets that this was still to do."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{NEXT_FOLDER}', '{NEXT_STEP}')")


def publish_table(df: DataFrame, name: str, step: str = "publish", properties: Callable[[], Mapping[str, str]] = dict) -> None:
    """Makes ``df`` the content of the table ``name``, which it may read itself.

    An existing table keeps its columns, and new ones may follow them. ``properties`` is
    called once the rows are written and gives table properties to store with them.
    """
    spark = df.sparkSession
    folder = _write_version(df, name)
    if not spark.catalog.tableExists(name):
        stored = _properties_sql({"eventlens.step": step, **properties()})
        columns = ", ".join(f"{quoted(field.name)} {field.dataType.simpleString()}" for field in df.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}' TBLPROPERTIES ({stored})")
        return
    _add_new_columns(df, name)
    record = _properties_sql({**properties(), NEXT_FOLDER: folder, NEXT_STEP: step})
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({record})")
    _switch(spark, name, folder)


def replace_table(rewrite: Callable[[DataFrame], DataFrame], spark: SparkSession, name: str, step: str = "rewrite") -> None:
    """Replaces the rows of a table by ``rewrite`` of them.

    After a stop at any point the table is complete, and running the same ``step`` again
    finishes the job. A result that was already complete is not computed twice, so a
    rewrite that would change its own result is applied once.
    """
    known = table_properties(spark, name)
    if known.get(NEXT_STEP) == step:
        _switch(spark, name, known[NEXT_FOLDER])
    else:
        publish_table(rewrite(spark.table(name)), name, step)
