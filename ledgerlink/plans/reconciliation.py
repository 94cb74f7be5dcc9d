"""Reconciliation queries over a folder of stored feeds.

Each function takes a session and the folder holding ``portal_invoices`` and
``ledger_rows`` and returns a lazy DataFrame. The ``*_SQL`` constants are
DuckDB formulations of the same results, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.operators import dedupe, ordering, reconcile, staging, summaries
from ledgerlink.plans.reference_sql import DETAIL, percent, with_staged
from ledgerlink.sources import tables


def staged_portal(spark: SparkSession, folder: str) -> DataFrame:
    """Portal records with gstin, number, date and value trimmed (NULL as '')."""
    return staging.stage_portal(tables.portal_records(spark, folder))


def staged_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of the purchase-register sheets a run reads, as seven texts."""
    return staging.stage_ledger_sheets(tables.ledger_sheet_rows(spark, folder))


def normalized_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_ledger(staged_ledger(spark, folder)).select(
        "workbook",
        "sheet_row",
        "gstin",
        "supplier",
        "invoice_number",
        "tally_invoice_number",
        "tally_date",
        "tally_invoice_value",
        "tally_gross_total",
    )


NORMALIZE_LEDGER_SQL = with_staged(
    """SELECT workbook, sheet_row, gstin, supplier, invoice_number, tally_invoice_number, tally_date,
              tally_invoice_value, tally_gross_total FROM ledger_typed_all"""
)


def normalized_portal(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_portal(staged_portal(spark, folder)).select(
        "gstin", "gst_invoice_number", "gst_date", "gst_invoice_value"
    )


NORMALIZE_PORTAL_SQL = with_staged("SELECT gstin, gst_invoice_number, gst_date, gst_invoice_value FROM portal_typed_all")


def deduplicated_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_ledger(staged_ledger(spark, folder)).select(
        "invoice_number", "date", "particulars", "supplier", "gstin", "value", "gross_total"
    )


DEDUPE_LEDGER_SQL = with_staged("SELECT * FROM dedup_ledger")


def deduplicated_portal(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_portal(staged_portal(spark, folder)).select("number", "gstin", "date", "value")


DEDUPE_PORTAL_SQL = with_staged("SELECT * FROM dedup_portal")


def supplier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.portal_supplier_names(staged_portal(spark, folder), staged_ledger(spark, folder))


LOOKUP_SUPPLIER_SQL = with_staged(
    "SELECT g.gstin, n.supplier FROM (SELECT DISTINCT gstin FROM staged_portal) g LEFT JOIN names n USING (gstin)"
)


def candidates(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.candidate_pairs(staged_portal(spark, folder), staged_ledger(spark, folder))


CANDIDATE_PAIRS_SQL = with_staged("SELECT * FROM candidates")


def reconciled(spark: SparkSession, folder: str) -> DataFrame:
    """All invoices: matched pairs plus unmatched rows of either side, with the audit flag."""
    return reconcile.all_invoices(staged_portal(spark, folder), staged_ledger(spark, folder))


ALL_INVOICES_SQL = with_staged(f"SELECT {DETAIL}, number_mismatch FROM all_invoices")


def matched(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.invoices_matched(reconciled(spark, folder))


INVOICES_MATCHED_SQL = with_staged(
    f"SELECT {DETAIL} FROM all_invoices WHERE tally_invoice_number IS NOT NULL AND gst_invoice_number IS NOT NULL"
)


def not_matched(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.invoices_not_matched(reconciled(spark, folder))


INVOICES_NOT_MATCHED_SQL = with_staged(f"SELECT {DETAIL} FROM invoices_not_matched")


def one_sided(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.one_sided_invoices(reconciled(spark, folder))


ONE_SIDED_INVOICES_SQL = with_staged(
    f"SELECT {DETAIL} FROM all_invoices WHERE tally_invoice_number IS NULL OR gst_invoice_number IS NULL"
)


def long_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.long_number_portal_only(reconciled(spark, folder))


LONG_NUMBER_PORTAL_ONLY_SQL = with_staged(
    """SELECT supplier, gstin, gst_date, gst_invoice_number, gst_invoice_value FROM all_invoices
       WHERE tally_invoice_number IS NULL AND gst_invoice_number IS NOT NULL AND length(gst_invoice_number) >= 16"""
)


def all_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.all_invoices_stats(reconciled(spark, folder))


def _stats_sql(source: str, ledger_total: str, portal_total: str) -> str:
    diff = "(sum(coalesce(tally_gross_total, 0)) - sum(coalesce(gst_invoice_value, 0)))"
    return f"""SELECT supplier, gstin,
           sum(coalesce(tally_gross_total, 0)) AS {ledger_total},
           sum(coalesce(gst_invoice_value, 0)) AS {portal_total},
           {diff} AS tally_diff_gst_value,
           {percent(diff, 'sum(tally_gross_total)')} AS ptg_diff,
           sum(tally_gross_total) AS _ledger_sum, sum(gst_invoice_value) AS _portal_sum
    FROM {source} GROUP BY supplier, gstin"""


ALL_INVOICES_STATS_SQL = with_staged(
    "SELECT * EXCLUDE (_ledger_sum, _portal_sum) FROM ("
    + _stats_sql("all_invoices", "all_tally_invoices_total", "all_gst_invoices_total")
    + ")"
)


def not_matched_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.not_matched_invoices_stats(not_matched(spark, folder))


NOT_MATCHED_INVOICES_STATS_SQL = with_staged(
    "SELECT * EXCLUDE (_ledger_sum, _portal_sum) FROM ("
    + _stats_sql("invoices_not_matched", "tally_invoice_not_matched_total", "gst_invoice_not_matched_total")
    + ")"
)


def details_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """All invoices with their publishing position."""
    return ordering.with_position(reconciled(spark, folder), ordering.detail_order())


SORT_DETAILS_SQL = with_staged(
    f"""SELECT row_number() OVER (ORDER BY coalesce(gst_date, tally_date) NULLS LAST, gstin NULLS LAST,
           gst_invoice_number NULLS LAST, tally_invoice_number NULLS LAST, tally_gross_total NULLS LAST,
           tally_invoice_value NULLS LAST, gst_invoice_value NULLS LAST, supplier NULLS LAST) AS position,
           {DETAIL}, number_mismatch
    FROM all_invoices"""
)


def suppliers_by_total(spark: SparkSession, folder: str) -> DataFrame:
    stats = summaries.all_invoices_stats(reconciled(spark, folder), keep_sort_value=True)
    out = ordering.with_position(stats, ordering.suppliers_by_total_order())
    return out.drop("_ledger_sum", "_portal_sum")


SORT_SUPPLIERS_BY_TOTAL_SQL = with_staged(
    "SELECT row_number() OVER (ORDER BY coalesce(_ledger_sum, _portal_sum) DESC NULLS LAST, "
    "supplier NULLS LAST, gstin NULLS LAST) AS position, * EXCLUDE (_ledger_sum, _portal_sum) FROM ("
    + _stats_sql("all_invoices", "all_tally_invoices_total", "all_gst_invoices_total")
    + ")"
)


def suppliers_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    stats = summaries.not_matched_invoices_stats(not_matched(spark, folder))
    return ordering.with_position(stats, ordering.suppliers_by_gap_order())


SORT_SUPPLIERS_BY_GAP_SQL = with_staged(
    "SELECT row_number() OVER (ORDER BY abs(tally_diff_gst_value) DESC NULLS LAST, "
    "tally_invoice_not_matched_total DESC NULLS LAST, supplier NULLS LAST, gstin NULLS LAST) AS position, "
    "* EXCLUDE (_ledger_sum, _portal_sum) FROM ("
    + _stats_sql("invoices_not_matched", "tally_invoice_not_matched_total", "gst_invoice_not_matched_total")
    + ")"
)

