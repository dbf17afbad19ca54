"""CSV files on disk: an exact round trip of the export lines, folder ingest and inferred reads."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from eventlens.sources import csv_files
from eventlens.sources import export_files as ef
from eventlens.session import scratch_database


def _write_files(folder: str) -> str:
    """Write every export line back into its file under a new folder."""
    root = tempfile.mkdtemp(prefix="eventlens-drop-")
    rows = duckdb.sql(f"SELECT file_path, line FROM '{folder}/export_lines.parquet' ORDER BY file_path, line_no").fetchall()
    files: dict[str, list[str]] = {}
    for path, line in rows:
        files.setdefault(path, []).append(line)
    for path, lines in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


@pytest.fixture(scope="module")
def drop_root(sf001):
    return _write_files(sf001)


def _relative(root: str, uri: str) -> str:
    return uri.split(root.rstrip("/") + "/", 1)[1]


def test_lines_round_trip_with_small_splits(spark, sf001, drop_root):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        drops = sorted(os.listdir(drop_root))
        paths = [os.path.join(drop_root, d, sub) for d in drops for sub in ("customer", "item", "profile")]
        got = {(_relative(drop_root, r["file_path"]), r["line_no"], r["line"]) for r in csv_files.read_lines(spark, paths).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = duckdb.sql(
        f"SELECT file_path, line_no, line FROM '{sf001}/export_lines.parquet' "
        "WHERE regexp_matches(file_path, '/(customer|item|profile)/[^/]*[.]csv$')"
    ).fetchall()
    assert got == set(want)


def test_load_of_folders_matches_table_ingest(spark, sf001, drop_root):
    db = scratch_database(spark, "eventlens_test_folders")
    status = csv_files.load_csv_folders(spark, drop_root, db).select("file", "table_name", "kind", "loaded")
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    assert {tuple(r) for r in status.collect()} == {tuple(r) for r in ef.file_status(lines).collect()}


# Made-up files; the number names the first bad line.
HEADER = "product_id,category_id,category_code,brand"
ODD_FILES = {
    "a/item/2022.csv": (f"{HEADER}\r\n1,2,x,\"\"\r\n3,,,", (True, 2, None)),
    "a/item/1e5.csv": (f"{HEADER}\n1,2,x,y\n\n3,4,x\n", (False, 0, 3)),
    "a/item/empty.csv": ("", (True, 0, None)),
    "a/item/header only.csv": (HEADER, (True, 0, None)),
    "a +%20é/customer/Data-2022 Dec.csv": ("h\n2022-10-01 00:00:00 UTC,view,1,2.005,3,\nx,view,1,2,3,\n", (False, 0, 3)),
    "a/item/old/item.csv": ("not listed", None),
    "a/item/notes.txt": ("not listed", None),
    "b/item/long.csv": (HEADER + "\n" + "1,2,x,y\n" * 5_000 + "x,2,x,y\n" * 2, (False, 0, 5_002)),
}


def test_odd_files_and_their_first_bad_line(spark, tmp_path):
    for path, (content, _) in ODD_FILES.items():
        os.makedirs(os.path.dirname(tmp_path / path), exist_ok=True)
        (tmp_path / path).write_bytes(content.encode())
    db = scratch_database(spark, "eventlens_test_odd_files")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = {row.file: (row.loaded, row.row_count, row.first_bad_line) for row in csv_files.load_csv_folders(spark, f"file://{tmp_path}/", db).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {path: status for path, (_, status) in ODD_FILES.items() if status}
    assert {tuple(row) for row in spark.table(f"{db}.`2022`").collect()} == {(1, 2, "x", ""), (3, None, None, None)}
    assert all(spark.table(f"{db}.`{name}`").isEmpty() for name in ("1e5", "empty", "header_only", "long", "data_2022_dec"))


def test_missing_folders_fail_clearly(spark):
    with pytest.raises(ValueError):
        csv_files.read_lines(spark, ["/nonexistent/customer"])


def test_read_csv_inferred(spark):
    folder = tempfile.mkdtemp(prefix="eventlens-csv-")
    # Made-up profiling rows with a missing marker.
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("a,b,c\n1,2.5,x\nNA,3.5,y\n")
    df = csv_files.read_csv_inferred(spark, folder)
    assert [f.dataType.typeName() for f in df.schema.fields] == ["integer", "double", "string"]
    assert df.where("a IS NULL").count() == 1


def test_build_customers_from_folders(spark, drop_root):
    from eventlens.operators import dedup
    from eventlens.operators.enrich import enrich_events
    from eventlens.plans.warehouse import build_customers_from_folders

    db = scratch_database(spark, "eventlens_test_build_folders")
    drops = [os.path.join(drop_root, d) for d in sorted(os.listdir(drop_root))]
    built = build_customers_from_folders(spark, drop_root, db)
    events = csv_files.load_events_csv(spark, [os.path.join(d, "customer") for d in drops])
    events = events.where("table_name LIKE 'data_202%'").select(*built.columns[:6])
    items = csv_files.load_items_csv(spark, [os.path.join(d, "item") for d in drops]).where("table_name = 'item'")
    expected = enrich_events(dedup.dedup_events(events), items)
    assert built.exceptAll(expected).count() == 0 and expected.exceptAll(built).count() == 0


def test_windows_line_endings_are_not_part_of_lines(spark):
    root = tempfile.mkdtemp(prefix="eventlens-crlf-")
    os.makedirs(os.path.join(root, "item"))
    # Made-up item file written with CRLF line ends.
    with open(os.path.join(root, "item", "item.csv"), "w", newline="") as fh:
        fh.write("product_id,category_id,category_code,brand\r\n1,2,a.b,acme\r\n3,,,\r\n")
    rows = sorted((r["line_no"], r["line"]) for r in csv_files.read_lines(spark, [os.path.join(root, "item")]).collect())
    assert rows == [(1, "product_id,category_id,category_code,brand"), (2, "1,2,a.b,acme"), (3, "3,,,")]
    loaded = csv_files.load_items_csv(spark, [os.path.join(root, "item")]).collect()
    assert [(r["product_id"], r["brand"]) for r in sorted(loaded, key=lambda r: r["line_no"])] == [(1, "acme"), (3, None)]
