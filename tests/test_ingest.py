"""Export-file jobs against a brute-force Python re-implementation of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from eventlens.plans import ingest
from eventlens.session import scratch_database
from eventlens.sources import export_files as ef

TS = re.compile(r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)\s*(?:UTC|GMT|Z|[+-]\d{2}(?::?\d{2})?)?$")
UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def split(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            tok = line[i:] if j < 0 else line[i:j]
            if '"' in tok:
                return None
            fields.append(tok or None)
            if j < 0:
                return fields
            i = j + 1


def ts(t):
    m = TS.match(t)
    return dt.datetime.fromisoformat(m.group(1).replace("T", " ")) if m else None


def long_(t):
    if not re.match(r"^[+-]?\d+$", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def money(t):
    if not re.match(r"^[+-]?(?:\d+\.?\d*|\.\d+)$", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < 10**8 else None


def typed(check):
    return lambda t: t is None or (t != "" and check(t) is not None)


CUSTOMER = [typed(ts), lambda t: t is None or len(t) <= 50, typed(long_), typed(money), typed(long_), typed(lambda t: UUID.match(t))]
ITEM = [typed(long_), typed(long_), lambda t: t is None or len(t) <= 255, lambda t: t is None or len(t) <= 255]


def expected(folder):
    rows = duckdb.sql(f"SELECT file_path, line_no, line FROM '{folder}/export_lines.parquet'").fetchall()
    files = {}
    for path, no, line in rows:
        files.setdefault(path, {})[no] = line
    status, invalid, events, items = {}, [], [], []
    for path, lines in files.items():
        parts = path.split("/")
        kind = parts[-2] if len(parts) >= 2 and parts[-1].endswith(".csv") and parts[-2] in ("customer", "item") else None
        if kind is None:
            continue
        table = parts[-1][:-4].lower().replace("-", "_").replace(" ", "_")
        checks = CUSTOMER if kind == "customer" else ITEM
        header = split(lines.get(1, "")) or []
        good = []
        for no in sorted(n for n in lines if n > 1):
            fields = split(lines[no])
            if fields is None or len(fields) != len(checks):
                invalid.append((path, no, "field_count"))
                continue
            bad = next((i for i, (c, f) in enumerate(zip(checks, fields)) if not c(f)), None)
            if bad is not None:
                invalid.append((path, no, header[bad] if bad < len(header) else None))
                continue
            good.append((no, fields))
        loaded = len(good) == len([n for n in lines if n > 1])
        status[path] = (path, table, kind, loaded)
        if not loaded:
            continue
        for no, f in good:
            if kind == "customer":
                t = ts(f[0]) if f[0] is not None else None
                events.append((table, path, no, t, f[1], long_(f[2]) if f[2] else None, money(f[3]) if f[3] else None,
                               long_(f[4]) if f[4] else None, f[5].lower() if f[5] is not None else None))
            else:
                items.append((table, path, no, long_(f[0]) if f[0] else None, long_(f[1]) if f[1] else None, f[2], f[3]))
    return sorted(status.values()), sorted(invalid), events, items


def _key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.001"])
def test_export_jobs_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    status, invalid, events, items = expected(folder)
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    assert sorted(tuple(r) for r in ef.file_status(lines).collect()) == status
    assert sorted(tuple(r) for r in ingest.validate_export_files(spark, folder).collect()) == invalid
    got_events = sorted((tuple(r) for r in ingest.load_event_files(spark, folder).collect()), key=_key)
    assert got_events == sorted(events, key=_key)
    got_items = sorted((tuple(r) for r in ingest.load_item_files(spark, folder).collect()), key=_key)
    assert got_items == sorted(items, key=_key)


def test_ingest_writes_named_tables(spark, sf001):
    status = {r["file"]: r for r in ingest.ingest_export_files(spark, sf001).collect()}
    rows = ingest.load_event_files(spark, sf001).groupBy("table_name").count().collect()
    loaded_counts = {r["table_name"]: r["count"] for r in rows}
    for r in status.values():
        table = spark.table(f"eventlens_ingest.{r['table_name']}")
        if r["kind"] == "customer":
            assert table.count() == loaded_counts.get(r["table_name"], 0)
        assert table.columns[0] in ("event_time", "product_id")


def test_ingest_fails_without_listed_files(spark):
    # Made-up lines of a folder that holds no event or item CSV.
    lines = spark.createDataFrame([(1, "drop/other/a.csv", 1, "x")], "line_id long, file_path string, line_no int, line string")
    with pytest.raises(ValueError):
        ef.ingest(lines, "default")


def test_split_fields_quoting(spark):
    # Made-up CSV lines covering quoting edge cases.
    cases = ['a,"b,c",,"", "x""y"', 'a,"b""c",d', 'a"b,c', '"open,1', "1,2,"]
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    from eventlens.functions.csv_fields import split_fields
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(split_fields(F.col("line")).alias("f")).collect()]
    for case, fields in zip(cases, got):
        exp = split(case)
        assert (fields is None) == (exp is None), case
        if fields is not None:
            assert [f["text"] for f in fields] == exp, case


def _profile_expected(folder):
    rows = duckdb.sql(
        f"SELECT file_path, line_no, line FROM '{folder}/export_lines.parquet' "
        "WHERE regexp_matches(file_path, '(^|/)profile/[^/]*[.]csv$') ORDER BY file_path, line_no"
    ).fetchall()
    header = next(split(line) for _, no, line in rows if no == 1)
    cells = {i: [] for i in range(len(header))}
    numeric = {i: True for i in range(len(header))}
    for _, no, line in rows:
        if no == 1:
            continue
        for i, f in enumerate(split(line) or []):
            if f is None or f == "" or f == "NA" or i not in cells:
                continue
            try:
                cells[i].append(float(f))
            except ValueError:
                numeric[i] = False
    out = {}
    for i, name in enumerate(header):
        if not numeric[i]:
            continue
        v = cells[i]
        lo, hi = (min(v), max(v)) if v else (0.0, 1.0)
        if v and lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        step = (hi - lo) / 20
        counts = [0] * 20
        for x in v:
            counts[sum(1 for k in range(1, 20) if lo + k * step <= x)] += 1
        for b in range(20):
            out[(name, b)] = (lo + b * step, hi if b == 19 else lo + (b + 1) * step, counts[b])
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_profile_histograms_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    want = _profile_expected(folder)
    got = {(r["column_name"], r["bin"]): (r["bin_lo"], r["bin_hi"], r["count"]) for r in ingest.profile_file_histograms(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (lo, hi, n) in want.items():
        g = got[key]
        assert g[2] == n and abs(g[0] - lo) < 1e-9 and abs(g[1] - hi) < 1e-9, key


# Invented export lines for files that once stopped a whole load.
EVENT_HEADER = "event_time,event_type,product_id,price,user_id,user_session"
EVENT_LINE = "2022-10-01 00:00:00 UTC,cart,5,1.50,7,26dd6e6e-4dac-4778-8d2c-92e149dab885"
ITEM_HEADER = "product_id,category_id,category_code,brand"


def export_lines(spark, files):
    rows = [(n, path, i + 1, line) for n, (path, lines) in enumerate(files.items()) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_path string, line_no int, line string")


def test_very_long_quoted_field_fails_its_file_only(spark):
    long_line = '5,6,"' + "x" * 1_000_000 + '",brand'
    lines = export_lines(spark, {"d/item/long.csv": [ITEM_HEADER, long_line], "d/customer/good.csv": [EVENT_HEADER, EVENT_LINE]})
    status = ef.ingest(lines, scratch_database(spark, "eventlens_test_long"))
    assert status.count() == 2 and spark.table("eventlens_test_long.good").count() == 1
    assert spark.table("eventlens_test_long.long").count() == 0


def test_name_that_the_catalog_refuses_is_named_after_the_rest_is_loaded(spark):
    lines = export_lines(spark, {"d/customer/Data (1).csv": [EVENT_HEADER, EVENT_LINE], "d/customer/good.csv": [EVENT_HEADER, EVENT_LINE]})
    with pytest.raises(ValueError, match="Data"):
        ef.ingest(lines, scratch_database(spark, "eventlens_test_names"))
    assert spark.table("eventlens_test_names.good").count() == 1


def test_table_name_shared_by_both_kinds_is_refused(spark):
    lines = export_lines(spark, {"d/customer/a.csv": [EVENT_HEADER, EVENT_LINE], "d/item/A.csv": [ITEM_HEADER, "5,6,x,y"]})
    with pytest.raises(ValueError, match="share the table name a"):
        ef.ingest(lines, scratch_database(spark, "eventlens_test_shared"))


def test_codes_are_not_numbers(spark):
    lines = export_lines(spark, {"d/profile/p.csv": ["code,size", "1d,1.5", "2F,-2e3"]})
    assert {row.column_name for row in ef.profile_values(lines).collect()} == {"size"}
