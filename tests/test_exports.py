"""Export-file parsing against Python's csv module, and the file-name rules."""

from __future__ import annotations

import csv
import io
from collections import Counter

import duckdb
import pytest

from ledgerlink.sources import exports


def python_records(path: str, content: str) -> list[tuple]:
    """Brute-force parse: Python's csv reader over the text as a file would give it."""
    reader = csv.reader(io.StringIO(content, newline=None))
    out = []
    for i, fields in enumerate(reader):
        if i < 3 or len(fields) == 0:
            continue
        pick = [fields[j] if j < len(fields) else "" for j in (0, 1, 3, 4)]
        out.append((path, *[v.strip() for v in pick]))
    return out


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, content string")


def test_parse_matches_python_csv_on_stored_exports(spark, data_root):
    table = data_root / "sf0.01" / "portal_exports.parquet"
    rows = duckdb.sql(f"SELECT path, content FROM '{table}'").fetchall()
    want = Counter()
    for path, content in rows:
        if "/" in path or not path.endswith(".csv") or path[0] in "~_.":
            continue
        want.update(python_records(path, content))
    got = Counter(tuple(r) for r in exports.parse_exports(spark.read.parquet(str(table))).collect())
    assert got == want
    assert sum(got.values()) > 1000


# Contents below are made up for the test.
ODD_FILES = [
    ("a.csv", "Title\n\nHeader\nG1,N1,x,01-04-2023,10\n\nG2,N2,x,02-04-2023,20"),
    ("b.csv", 'T\r\nR\r\nH\r\n"G3","N,3",x,03-04-2023,"3""0",extra,fields\r\nG4,"N\n4",x,04-04-2023,40\r\n'),
    ("c.csv", "T\nR\nH\n"),
    ("d.csv", "T\nR\nH\nG5,O'Neil,x\n"),
    ("e.csv", "T\rR\rH\rG6,N6,x,06-04-2023,60\r"),
    ("~a.csv", "T\nR\nH\nG9,N9,x,09-04-2023,90\n"),
    ("a.CSV", "T\nR\nH\nG9,N9,x,09-04-2023,90\n"),
    ("sub/a.csv", "T\nR\nH\nG9,N9,x,09-04-2023,90\n"),
    ("a.sql", "DELETE FROM x;\n"),
    ("_a.csv", "T\nR\nH\nG9,N9,x,09-04-2023,90\n"),
]


def test_odd_files(spark):
    got = Counter(tuple(r) for r in exports.parse_exports(_files(spark, ODD_FILES)).collect())
    want = Counter()
    for path, content in ODD_FILES:
        if "/" in path or not path.endswith(".csv") or path[0] in "~_.":
            continue
        want.update(python_records(path, content))
    assert got == want
    assert ("b.csv", "G3", "N,3", "03-04-2023", '3"0') in got
    assert ("d.csv", "G5", "O'Neil", "", "") in got
    assert not any(r[0] == "c.csv" for r in got)


def test_scan_rule(spark):
    listed = {r.path for r in exports.scan_export_dir(_files(spark, ODD_FILES)).collect()}
    assert listed == {"a.csv", "b.csv", "c.csv", "d.csv", "e.csv"}


def test_layout_and_duplicates(spark):
    files = _files(
        spark,
        [
            ("x.csv", "Title\nGSTIN of recipient,27R,Tax period,012024\nGSTIN of supplier,Invoice number,Invoice type,Invoice Date,Invoice Value\nG,1,t,01-01-2024,5\n"),
            ("x (1).csv", "Title\nGSTIN of recipient,27R,Tax period,012024\nGSTIN of supplier,Invoice number,Invoice type,Invoice Date,Invoice Value\nG,1,t,01-01-2024,5\n"),
            ("y.csv", "Title\n\nwrong header\n"),
        ],
    )
    lay = {r.path: (r.header_ok, r.recipient, r.records) for r in exports.layout_check(files).collect()}
    assert lay == {"x.csv": (True, "27R", 1), "x (1).csv": (True, "27R", 1), "y.csv": (False, None, 0)}
    dup = {r.path: (r.same_as, r.copies) for r in exports.duplicate_files(files).collect()}
    assert dup == {"x.csv": ("x (1).csv", 2), "x (1).csv": ("x (1).csv", 2)}


def test_folder_round_trip(spark, scratch):
    for path, content in ODD_FILES:
        target = scratch / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode("utf-8"))
    read = exports.read_export_folder(spark, str(scratch))
    assert sorted(r.path for r in read.collect()) == ["a.csv", "b.csv", "c.csv", "d.csv", "e.csv"]
    got = Counter(tuple(r) for r in exports.parse_exports(read).collect())
    want = Counter(tuple(r) for r in exports.parse_exports(_files(spark, ODD_FILES)).collect())
    assert got == want


@pytest.mark.parametrize("name", ["a (1).csv", "a+b.csv", "ü%20.csv"])
def test_folder_names_are_kept(spark, scratch, name):
    (scratch / name).write_text("T\nR\nH\nG,N,x,01-01-2024,1\n", encoding="utf-8")
    assert [r.path for r in exports.read_export_folder(spark, str(scratch)).collect()] == [name]
