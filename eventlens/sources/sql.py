"""SQL queries on the warehouse or on an outside database, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    query: str,
    url: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``query`` on the session's catalog, or on the JDBC database at ``url``.

    For an outside database the query becomes a derived table; with a numeric
    ``partition_column`` and bounds, Spark reads it in ``num_partitions`` parallel
    ranges instead of through one connection. Connection details come from the caller.
    """
    if url is None:
        return spark.sql(query)
    table = f"({query}) AS q"
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 1,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})
