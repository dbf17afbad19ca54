"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["shop_events", "product_catalog", "export_lines", "trait_scores"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v), None)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    return ("s", v)


def _key(row):
    return tuple((x[0], round(x[1], 6)) if x[0] == "n" else x if x[1] is not None else ("0", "") for x in row)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    """Fail unless both results hold the same multiset of rows with the same column names."""
    cols, expected = duck_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(([_norm(v) for v in r] for r in actual), key=_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert all(_close(x, y) for x, y in zip(ra, re_)), (ra, re_)
