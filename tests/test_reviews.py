"""Settlement, close history, period coverage and exception reasons against plain models."""

from __future__ import annotations

import csv
import datetime
import io
import re
from collections import Counter

import duckdb
import pytest

from ledgerlink.operators import diagnostics, settlement, taxes
from ledgerlink.plans import reconciliation, reviews
from ledgerlink.plans.reference_sql import (
    rule_digit_prefix,
    rule_first_segment,
    rule_last_segment,
    rule_leading_zeros,
    like_rule,
    with_staged,
)
from ledgerlink.sources import exports
from tests.compare import duckdb_rows

PORTAL = "gstin string, number string, date string, value string"
LEDGER = (
    "workbook string, sheet_row int, date string, particulars string, supplier string, "
    "invoice_number string, gstin string, value string, gross_total string"
)


def _ledger_rows(spark, rows):
    """Staged ledger rows from (number, gstin, date, total), made up for the test."""
    full = [("w.xlsx", 8 + i, d, "None", "S", n, g, t, t) for i, (n, g, d, t) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_settlement_is_the_greedy_choice(spark, data_root, scale):
    folder = data_root / scale
    rules = (rule_leading_zeros, rule_first_segment, rule_last_segment, like_rule, rule_digit_prefix)
    whens = " ".join(f"WHEN {r('tally_invoice_number', 'gst_invoice_number')} THEN {i}" for i, r in enumerate(rules, 1))
    try:
        _, pairs = duckdb_rows(
            folder,
            with_staged(f"SELECT CASE {whens} END AS rule, ledger_invoice_number, gst_invoice_number FROM matched_pairs"),
        )
        _, numbers = duckdb_rows(
            folder,
            with_staged("SELECT 'l', ledger_invoice_number FROM ledger_side UNION ALL SELECT 'p', p FROM portal_side"),
        )
    except (duckdb.ConversionException, duckdb.InvalidInputException):
        with pytest.raises(Exception, match="cannot read"):
            reviews.settled_invoices(spark, str(folder)).collect()
        return
    taken, want = set(), Counter()
    for rule, l, p in sorted(pairs, key=lambda r: (r[0], r[1].encode(), r[2].encode())):
        if ("l", l) not in taken and ("p", p) not in taken:
            taken |= {("l", l), ("p", p)}
            want[(l, p, rule, "settled")] += 1
    linked = {("l", l) for _, l, _ in pairs} | {("p", p) for _, _, p in pairs}
    for side, n in set(numbers) - taken:
        status = "surplus" if (side, n) in linked else "open"
        want[(n, None, None, status) if side == "l" else (None, n, None, status)] += 1
    got = reviews.settled_invoices(spark, str(folder)).collect()
    assert Counter((r.ledger_invoice_number, r.gst_invoice_number, r.rule, r.status) for r in got) == want


def test_settlement_of_a_large_equal_group(spark):
    rows = [(f"{n:04d} / {s}", "G", "2023-04-03", "100") for n in range(60) for s in "AB"]
    portal = spark.createDataFrame([("G", str(n), "03-04-2023", "100") for n in range(1, 60)], PORTAL)
    got = settlement.settle_invoices(portal, _ledger_rows(spark, rows)).collect()
    assert len({r.gst_invoice_number for r in got if r.status == "settled"}) == 59
    assert sum(r.ledger_invoice_number is not None for r in got) == 120


def test_close_history_repeats_each_close(spark, data_root):
    folder = data_root / "sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    got = reviews.close_history(spark, str(folder)).orderBy("close_month").collect()
    assert len(got) > 12
    open_before: set[str] = set()
    for row in got:
        after = (row.close_month + datetime.timedelta(days=32)).replace(day=1)
        for table, at in (("portal_invoices", "received_at"), ("ledger_rows", "exported_at")):
            con.execute(
                f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet') "
                f"WHERE {at} < TIMESTAMPTZ '{after} 00:00:00+00'"
            )
        rows = con.execute(
            with_staged("SELECT ledger_invoice_number, gst_invoice_number, tally_gross_total, gst_invoice_value FROM all_invoices")
        ).fetchall()
        matched = [r for r in rows if r[0] is not None and r[1] is not None]
        ledger_open = [r for r in rows if r[1] is None]
        portal_open = [r for r in rows if r[0] is None]
        cleared = open_before & {r[0] for r in matched}
        assert tuple(row)[1:] == (
            len(matched),
            len(ledger_open),
            len(portal_open),
            sum(r[2] for r in ledger_open),
            sum(r[3] for r in portal_open),
            len(cleared),
        ), row.close_month
        open_before = {r[0] for r in ledger_open}


def test_period_coverage_counts_files_and_records(spark, data_root):
    folder = data_root / "sf0.01"
    _, files = duckdb_rows(folder, "SELECT path, content FROM portal_exports")
    _, periods = duckdb_rows(folder, f"SELECT recipient, period FROM read_parquet('{folder}/return_periods.parquet')")
    want = {k: [True, 0, 0] for k in periods}
    for path, content in files:
        name = re.fullmatch(r"GSTR2A_([^_]*)_([^_]*)_[^/]*\.csv", path)
        if name is None:
            continue
        want.setdefault(name.groups(), [False, 0, 0])[1] += 1
        for record in list(csv.reader(io.StringIO(content, newline="")))[3:]:
            if record:
                _, month, year = re.split("[-/.]", record[3].strip())
                want.setdefault((name[1], f"{int(month):02d}{year}"), [False, 0, 0])[2] += 1
    got = {(r.recipient, r.period): [r.expected, r.files, r.records] for r in reviews.period_coverage(spark, str(folder)).collect()}
    assert got == want


def test_period_coverage_of_unusual_files(spark):
    # Made-up exports: an unreadable date, an unlisted period, and a name of another form.
    head = "t\n\nh\n"
    files = spark.createDataFrame(
        [
            ("GSTR2A_R_042023_a.csv", head + "G,1,R,31-05-2023,1\nG,2,R,99-99-2023,1\n"),
            ("GSTR2A_R_062023_a.csv", head),
            ("GSTR2A_R_072023.csv", head + "G,3,R,01-07-2023,1\n"),
        ],
        "path string, content string",
    )
    expected = spark.createDataFrame([("R", p) for p in ("042023", "052023", "072023")], "recipient string, period string")
    got = {r.period: tuple(r)[2:] for r in exports.period_coverage(files, expected).collect()}
    assert got == {
        "042023": (True, 1, 0, False),
        "052023": (True, 0, 1, False),
        "062023": (False, 1, 0, False),
        "072023": (True, 0, 0, True),
    }


def test_reasons_with_a_dominant_supplier(spark):
    portal = [("BIG", f"P{i}", "03-04-2023", "10") for i in range(200)]
    portal += [("BIG", "A1", "04-04-2023", "50"), ("BIG", "A2", "05-04-2023", "60"), ("BIG", "A3", "06-04-2023", "70")]
    portal += [("NEW", "N1", "03-04-2023", "10")]
    ledger = [("A1", "BIG", "2023-04-04", "51"), ("A2", "BIG", "2023-04-09", "60"), ("A3", "BIG", "2023-04-09", "71")]
    ledger += [("Z9", "BIG", "2023-04-03", "10")]
    got = diagnostics.exceptions_by_reason(spark.createDataFrame(portal, PORTAL), _ledger_rows(spark, ledger)).collect()
    assert len(got) == 208
    reasons = {(r.side, r.invoice_number): r.reason for r in got}
    for number, reason in (("A1", "amount"), ("A2", "date"), ("A3", "date_and_amount")):
        assert reasons[("ledger", number)] == reasons[("portal", number)] == reason
    assert reasons[("ledger", "Z9")] == "no_counterpart"
    assert reasons[("portal", "P7")] == "no_counterpart"
    assert reasons[("portal", "N1")] == "unknown_supplier"


def test_taxes_add_rates_and_skip_repeats(spark):
    # One invoice with two tax rates, one of them reported twice; made up for the test.
    record = ("G", "1", "03-04-2023", "100")
    figures = [("5", "10", "", "0.25", "0.25", None), ("5.0", "10.00", "", ".25", "0.25", ""), ("18", "80", "", "7.25", "7.25", "")]
    schema = PORTAL + ", rate string, taxable_value string, integrated_tax string, central_tax string, state_tax string, cess string"
    portal = spark.createDataFrame([record + f for f in figures], schema)
    entries = spark.createDataFrame(
        [("w.xlsx", 8, 1, "Input igst 18%", "15"), ("w.xlsx", 8, 2, "Round Off", "0.4")],
        "workbook string, sheet_row int, entry_no int, tax_ledger string, amount string",
    )
    ledger = _ledger_rows(spark, [("1", "G", "2023-04-03", "100")])
    (row,) = taxes.reconcile_taxes(portal, ledger, entries).collect()
    # 7.5 rounds to the even 8 on both heads; the exact totals are both 15.
    assert tuple(row)[3:] == (15.0, 0.0, 0.0, 0.0, 0.0, 8.0, 8.0, 0.0, "head")
    bad = spark.createDataFrame([record + ("5", "10", "", "x1", "", "")], schema)
    with pytest.raises(Exception, match="cannot read a tax amount from text 'x1'"):
        taxes.reconcile_taxes(bad, ledger, entries).collect()
