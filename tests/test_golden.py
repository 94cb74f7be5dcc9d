"""The hand-made case end to end: all five results and the audit flag."""

from __future__ import annotations

from collections import Counter

from ledgerlink.operators.reconcile import (
    ALL_INVOICES_COLUMNS,
    DETAIL_COLUMNS,
    all_invoices,
    invoices_matched,
    invoices_not_matched,
    long_number_portal_only,
    one_sided_invoices,
)
from tests import golden


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_all_invoices(spark):
    got = all_invoices(golden.staged_portal(spark), golden.staged_ledger(spark))
    assert tuple(got.columns) == ALL_INVOICES_COLUMNS
    expected = Counter(golden.typed(r, list(ALL_INVOICES_COLUMNS)) for r in golden.rows(golden.ALL_INVOICES_CSV))
    assert _bag(got) == expected


def test_detail_tables(spark):
    all_inv = all_invoices(golden.staged_portal(spark), golden.staged_ledger(spark))
    rows = golden.rows(golden.ALL_INVOICES_CSV)
    cols = list(DETAIL_COLUMNS)
    matched = Counter(golden.typed(r, cols) for r in rows if r["also_in"] == "matched")
    not_matched = Counter(golden.typed(r, cols) for r in rows if r["also_in"] == "not_matched")
    assert _bag(invoices_matched(all_inv)) == matched
    assert _bag(invoices_not_matched(all_inv)) == not_matched
    assert sum(_bag(one_sided_invoices(all_inv)).values()) == 10
    long_rows = long_number_portal_only(all_inv).collect()
    assert [r.gst_invoice_number for r in long_rows] == ["LONGNUMBER000016"]

