"""Diagnostics on small feeds with results worked out by hand. All feeds are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from ledgerlink.operators import diagnostics
from ledgerlink.plans import ingest

RECEIVED = datetime.datetime(2023, 6, 1)
ALL_INVOICES = (
    "supplier string, gstin string, gst_date date, tally_date date, gst_invoice_number string, tally_invoice_number string, "
    "tally_invoice_value double, tally_gross_total double, gst_invoice_value double, number_mismatch boolean"
)


def _day(month, day):
    return datetime.date(2023, month, day)


def _rows(df):
    """The rows as sorted tuples, so that repeats count."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _portal(spark, rows):
    """Staged portal rows from (gstin, number, date, value) and, if given, filing period, file and invoice type."""
    full = [(*r, *("042023", "a.csv", "Regular")[len(r) - 4 :], RECEIVED) for r in rows]
    return spark.createDataFrame(
        full, "gstin string, number string, date string, value string, filing_period string, export_file string, invoice_type string, received_at timestamp"
    )


def _ledger(spark, rows):
    """Staged ledger rows from (number, gstin, date, total) and, if given, supplier and workbook."""
    full = []
    for i, r in enumerate(rows):
        number, gstin, date, total, supplier, workbook = (*r, *("S", "w.xlsx")[len(r) - 4 :])
        full.append((workbook, 8 + i, date, "None", supplier, number, gstin, total, total))
    return spark.createDataFrame(
        full,
        "workbook string, sheet_row int, date string, particulars string, supplier string, "
        "invoice_number string, gstin string, value string, gross_total string",
    )


@pytest.fixture(scope="module")
def reconciled(spark):
    rows = [
        ("S", "G", _day(4, 3), _day(4, 3), "1", "1", 9.0, 10.0, 10.0, False),
        ("S", "G", _day(5, 3), _day(5, 3), "2", "2", 18.0, 20.0, 20.0, True),
        ("S", "G", None, _day(5, 9), None, "3", 27.0, 30.0, None, False),
        ("S", "G", _day(4, 30), None, "4", None, None, None, 40.0, False),
        (None, "H", _day(6, 1), None, "5", None, None, None, 7.0, False),
        (None, "H", _day(6, 9), None, "6", None, None, None, 8.0, False),
    ]
    return spark.createDataFrame(rows, ALL_INVOICES)


def test_value_conflicts_name_the_value_that_is_kept(spark):
    day = "01-04-2023"
    # 10.5 rounds to the even 10, so the first number has two values and the last only one.
    feed = [("A", "1", day, "10.4"), ("A", "1", day, "10.5"), ("A", "1", day, "11"), ("B", "1", day, "20"), ("B", "1", day, "21")]
    feed += [("A", "2", day, "5"), ("A", "2", day, "5.2")]
    assert _rows(diagnostics.portal_value_conflicts(_portal(spark, feed))) == [
        ("A", "1", 2, 10.0, 11.0, 3, 10.0),
        ("B", "1", 2, 20.0, 21.0, 2, None),
    ]


def test_duplicate_vouchers_cut_the_number_suffix(spark):
    feed = [("61 / A", "G", "2023-04-03", "10", "S", "a.xlsx"), ("61 / B", "G", "2023-04-03", "10", "S", "b.xlsx"), ("61", "G", "2023-04-03", "11")]
    assert _rows(diagnostics.ledger_duplicate_vouchers(_ledger(spark, feed))) == [("G", "61", _day(4, 3), 10.0, 2, 2, 2)]


def test_near_misses_with_a_dominant_supplier(spark):
    ledger = [(f"{i:04d}", "BIG", "2023-04-03", "100") for i in range(1, 121)] + [("x500", "SMALL", "2023-04-03", "7")]
    portal = [("BIG", str(i), "04-04-2023", str(i)) for i in range(1, 121)] + [("SMALL", "500", "03-04-2023", "9")]
    got = _rows(diagnostics.near_miss_pairs(_portal(spark, portal), _ledger(spark, ledger)))
    # Of these plain numbers, a rule holds where one contains the other.
    want = [(n, p, "BIG", n, _day(4, 3), _day(4, 4), 100.0, float(p), 1, 100.0 - float(p)) for n, *_ in ledger[:-1] for _, p, *_ in portal[:-1] if p in n]
    want.append(("x500", "500", "SMALL", "x500", _day(4, 3), _day(4, 3), 7.0, 9.0, 0, -2.0))
    assert got == sorted(want, key=repr)


def test_gstins_that_differ_in_case(spark):
    ledger = [("7", "abc", "2023-04-03", "10"), ("8", "ABC", "2023-04-03", "10"), ("9", "abd", "2023-04-03", "10")]
    portal = [("ABC", "7", "03-04-2023", "10"), ("ABC", "8", "03-04-2023", "10"), ("ABC", "9", "03-04-2023", "10")]
    got = diagnostics.gstin_case_near_misses(_portal(spark, portal), _ledger(spark, ledger))
    assert _rows(got) == [("7", "7", "abc", "ABC", _day(4, 3), 10.0)]


def test_amounts_that_round_apart(spark):
    # Listed, equal after rounding, exactly one apart, and far apart.
    ledger = [(n, "G", "2023-04-03", t) for n, t in (("7", "10.5"), ("8", "2.5"), ("5", "20"), ("9", "3.4"))]
    portal = [("G", n, "03-04-2023", t) for n, t in (("7", "10.6"), ("8", "1.5"), ("5", "21"), ("9", "4.6"))]
    got = diagnostics.rounding_sensitive_pairs(_portal(spark, portal), _ledger(spark, ledger))
    assert _rows(got) == [("7", "7", "G", _day(4, 3), 10.5, 10.6, 10.0, 11.0)]


def test_late_records_and_filing_delays(spark):
    periods = {"1": "052023", "2": "042023", "3": "012024", "4": "132023", "5": None}
    feed = _portal(spark, [("G", n, "15-04-2023", "1", p) for n, p in periods.items()])
    assert _rows(diagnostics.late_portal_records(feed)) == [
        ("G", "1", _day(4, 15), "052023", 1, "a.csv"),
        ("G", "3", _day(4, 15), "012024", 9, "a.csv"),
    ]
    assert _rows(diagnostics.supplier_filing_delays(feed)) == [("G", 5, 3, 2, 9, 5.0, 2 / 3)]


def test_gstins_of_the_wrong_form(spark):
    lower, good = "27aaaaa0000a1z5", "27AAAAA0000A1Z5"
    feed = [("1", lower, "2023-04-03", "10.5", "S"), ("2", lower, "2023-04-03", "1", "T"), ("3", good, "2023-04-03", "5"), ("4", "None", "2023-04-03", "6")]
    assert _rows(diagnostics.gstin_format_issues(_ledger(spark, feed))) == [(lower, 2, 2, 11.0), ("None", 1, 1, 6.0)]


def test_fan_out_on_either_side(spark):
    pairs = [("p1", "l1", "G", 10.0), ("p1", "l2", "G", 10.0), ("p2", "l3", "G", 20.0), ("p3", "l3", "G", 20.0), ("p4", "l3", "G", 20.0)]
    found = diagnostics.fan_out_matches(spark.createDataFrame(pairs, "gst_invoice_number string, ledger_invoice_number string, gstin string, amount double"))
    assert _rows(found) == [("ledger", "l3", "G", 20.0, 3, 40.0), ("portal", "p1", "G", 10.0, 2, 10.0)]


def test_numbers_that_several_suppliers_use(spark):
    portal = [("B", "1", "01-04-2023", "1"), ("A", "1", "02-04-2023", "2"), ("B", "1", "03-04-2023", "3"), ("A", "9", "03-04-2023", "3")]
    ledger = [("2", "g", "2023-04-03", "1"), ("2", "G", "2023-04-03", "1"), ("3", "G", "2023-04-03", "1"), ("3", "G", "2023-04-03", "1")]
    assert _rows(diagnostics.dedupe_losses(_portal(spark, portal), _ledger(spark, ledger))) == [("ledger", "2", 2, 2, "G"), ("portal", "1", 3, 2, "A")]


def test_repeated_records(spark):
    same = ("G", "1", "01-04-2023", "10", "042023")
    feed = [(*same, "a.csv"), (*same, "a.csv"), (*same, "b.csv"), ("G", "1", "01-04-2023", "10.0")]
    assert _rows(diagnostics.duplicate_portal_records(_portal(spark, feed))) == [("G", "1", "01-04-2023", "10", 3, 2)]


def test_supplier_names(spark):
    feed = [("1", "G", "2023-04-03", "1", "b"), ("2", "G", "2023-04-03", "1", "B"), ("3", "G", "2023-04-03", "1", "b"), ("4", "H", "2023-04-03", "1", "c")]
    assert _rows(diagnostics.supplier_name_variants(_ledger(spark, feed))) == [("G", 2, 3, "B")]


def test_amended_records(spark):
    amended = ("042023", "b.csv", "Regular, Amended")
    feed = [("G", "1", "01-04-2023", "10"), ("G", "1", "01-04-2023", "12", *amended), ("G", "2", "01-04-2023", "10"), ("G", "3", "01-04-2023", "1", *amended)]
    assert _rows(diagnostics.amended_invoice_changes(_portal(spark, feed))) == [("G", "1", "01-04-2023", "10", "01-04-2023", "12", True, False, "original")]


def test_unreadable_values_are_listed(spark):
    ledger = _ledger(spark, [("1", "G", "2023-13-01", "-nan"), ("2", "G", "2023-04-03", "1e3")])
    portal = _portal(spark, [("G", "1", "31-02-2023", "1,000"), ("G", "2", "3/4/2023", ".5")])
    assert _rows(diagnostics.validate_staged_feeds(portal, ledger)) == [
        ("ledger", "w.xlsx", 8, "date", "2023-13-01"),
        ("ledger", "w.xlsx", 8, "gross_total", "-nan"),
        ("ledger", "w.xlsx", 8, "value", "-nan"),
        ("portal", "a.csv", None, "date", "31-02-2023"),
        ("portal", "a.csv", None, "value", "1,000"),
    ]


def test_reports_on_reconciled_invoices(reconciled):
    assert _rows(diagnostics.unknown_supplier_invoices(reconciled)) == [("H", 2, 15.0, _day(6, 1), _day(6, 9))]
    assert _rows(diagnostics.match_rate_by_supplier(reconciled)) == [("S", "G", 2, 1, 1, 1, 0.5), (None, "H", 0, 0, 2, 0, 0.0)]
    assert _rows(diagnostics.credit_at_risk_by_period(reconciled)) == [(_day(5, 1), "S", "G", 1, 27.0, 30.0, 3.0)]
    assert _rows(diagnostics.period_supplier_stats(reconciled)) == [
        (_day(4, 1), "S", "G", 10.0, 50.0, -40.0, 400.0),
        (_day(5, 1), "S", "G", 50.0, 20.0, 30.0, 60.0),
        (_day(6, 1), None, "H", 0.0, 15.0, -15.0, 100.0),
    ]


def test_audit_and_last_rows_of_the_files_read(spark, scratch):
    lead = "Title\nRecipient\nHeader\n"
    record = "G,1,Regular,01-04-2023,10,27-X,N,18,9,1,0,0,0\n"
    files = {"a.csv": lead + record * 2, "empty.csv": lead, "~$a.csv": lead + record, "sub/b.csv": lead + record}
    spark.createDataFrame([(p, c, RECEIVED) for p, c in files.items()], "path string, content string, downloaded_at timestamp").write.parquet(f"{scratch}/portal_exports.parquet")
    cells = [(w, i, "2023-04-03", None, "S", str(i), "G", "1", "2", last, RECEIVED) for w, last in (("w.xlsx", 11), ("~$w.xlsx", 11), ("short.xlsx", 8)) for i in range(1, last)]
    cells += [("w.xlsx", 11, None, "Grand Total", None, None, None, "3", "6", 11, RECEIVED), ("short.xlsx", 8, "2023-04-05", "x", "S", "8", "G", "1", "2", 8, RECEIVED)]
    schema = (
        "workbook string, sheet_row int, date string, particulars string, supplier string, invoice_number string, "
        "gstin string, value string, gross_total string, last_row int, exported_at timestamp"
    )
    spark.createDataFrame(cells, schema).write.parquet(f"{scratch}/ledger_rows.parquet")
    assert _rows(ingest.audit_of_ingest(spark, str(scratch))) == [
        ("ledger", "short.xlsx", 0),
        ("ledger", "w.xlsx", 3),
        ("portal", "a.csv", 2),
        ("portal", "empty.csv", 0),
    ]
    assert _rows(ingest.last_rows(spark, str(scratch))) == [
        ("short.xlsx", 8, "2023-04-05", "x", "2", True),
        ("w.xlsx", 11, None, "Grand Total", "6", False),
    ]
