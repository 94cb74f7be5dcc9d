"""Month-end review queries over a folder of stored feeds: taxes, settlement,
corrections to the books, and the history of the closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import closes, corrections, settlement, staging, taxes
from ledgerlink.plans.reconciliation import staged_ledger, staged_portal
from ledgerlink.plans.reference_sql import WS, rule_any, with_staged
from ledgerlink.sources import exports, tables


def settled_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice once: settled one-to-one, surplus, or open."""
    return settlement.settle_invoices(staged_portal(spark, folder), staged_ledger(spark, folder))


def ledger_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Per unmatched ledger invoice, the one field whose correction would make it match."""
    return corrections.ledger_correction_list(staged_portal(spark, folder), staged_ledger(spark, folder))


_TESTS = {
    "number": "l_gstin = p_gstin AND tally_date = gst_date AND tally_gross_total = gst_invoice_value",
    "gstin": f"tally_date = gst_date AND tally_gross_total = gst_invoice_value AND {rule_any('l', 'p')}",
    "amount": f"l_gstin = p_gstin AND tally_date = gst_date AND {rule_any('l', 'p')}",
    "date": f"l_gstin = p_gstin AND tally_gross_total = gst_invoice_value AND {rule_any('l', 'p')}",
}

LEDGER_CORRECTION_LIST_SQL = with_staged(
    "SELECT ledger_invoice_number, field, l_gstin AS ledger_gstin, p AS gst_invoice_number, p_gstin AS portal_gstin,"
    " gst_date, gst_invoice_value FROM ("
    + " UNION ALL ".join(
        f"SELECT *, {i} AS choice, '{field}' AS field FROM unmatched_ledger JOIN unmatched_portal ON {test}"
        for i, (field, test) in enumerate(_TESTS.items())
    )
    + ") QUALIFY row_number() OVER (PARTITION BY ledger_invoice_number ORDER BY choice, p) = 1"
)


def tax_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per reconciled invoice, the tax booked and the tax reported, head by head."""
    return taxes.reconcile_taxes(
        staged_portal(spark, folder), staged_ledger(spark, folder), tables.tax_entries(spark, folder)
    )


def _money(column: str) -> str:
    return f"CAST(coalesce(nullif(trim({column}, {WS}), ''), '0') AS DECIMAL(28, 8))"


def _head_sum(head: str) -> str:
    return f"sum(CASE WHEN contains(upper(tax_ledger), '{head.upper()}') THEN {_money('amount')} ELSE 0 END) AS l_{head}"


def _whole(total: str) -> str:
    """A decimal rounded to a whole number, halves to even."""
    low = f"floor({total})"
    return (
        f"CAST(CASE WHEN {total} - {low} > 0.5 OR ({total} - {low} = 0.5 AND {low} % 2 <> 0) "
        f"THEN {low} + 1 ELSE {low} END AS DOUBLE)"
    )


_SUMS = {s: " + ".join(f"{s}_{h}" for h in taxes.HEADS) for s in ("l", "p")}

RECONCILE_TAXES_SQL = with_staged(
    f""", voucher AS (
        SELECT invoice_number, workbook, sheet_row FROM staged_ledger
        QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY gstin, date, gross_total, value, supplier,
            particulars, workbook, sheet_row) = 1),
    booked AS (
        SELECT invoice_number, {', '.join(_head_sum(h) for h in taxes.HEADS)}
        FROM voucher JOIN ledger_tax_entries USING (workbook, sheet_row) GROUP BY invoice_number),
    reported AS (
        SELECT number, {', '.join(f'sum({c}) AS p_{h}' for h, c in taxes.HEADS.items())} FROM (
            SELECT DISTINCT d.number, {', '.join(f'{_money(f"r.{c}")} AS {c}' for c in
                ('rate', 'taxable_value', *taxes.HEADS.values()))}
            FROM dedup_portal d JOIN portal_invoices r
              ON trim(r.number, {WS}) = d.number AND trim(r.gstin, {WS}) = d.gstin
             AND trim(r.date, {WS}) = d.date AND trim(r.value, {WS}) = d.value)
        GROUP BY number),
    both_sides AS (
        SELECT ledger_invoice_number, gst_invoice_number, gstin,
               {', '.join(f'coalesce({s}_{h}, 0) AS {s}_{h}' for s in _SUMS for h in taxes.HEADS)}
        FROM all_invoices LEFT JOIN booked b ON b.invoice_number = ledger_invoice_number
        LEFT JOIN reported r ON r.number = gst_invoice_number)
    SELECT ledger_invoice_number, gst_invoice_number, gstin,
           {', '.join(f'{_whole(f"l_{h}")} AS ledger_{h}' for h in taxes.HEADS)},
           {', '.join(f'{_whole(f"p_{h}")} AS portal_{h}' for h in taxes.HEADS)},
           CASE WHEN gst_invoice_number IS NULL THEN 'ledger_only' WHEN ledger_invoice_number IS NULL THEN 'portal_only'
                WHEN {' AND '.join(f'{_whole(f"l_{h}")} = {_whole(f"p_{h}")}' for h in taxes.HEADS)} THEN 'equal'
                WHEN {_whole(f'({_SUMS["l"]})')} = {_whole(f'({_SUMS["p"]})')} THEN 'head'
                ELSE 'amount' END AS result
    FROM both_sides"""
)


def close_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was matched and what stayed open at each month's end, from the files received by then."""
    records, sheets = tables.portal_records(spark, folder), tables.ledger_sheet_rows(spark, folder)
    arrived = records.select(F.col("received_at").alias("at")).unionByName(sheets.select(F.col("exported_at").alias("at")))
    month = closes.month_number(F.col("at"))
    first, last = arrived.agg(F.min(month), F.max(month)).first()
    if first is None:
        first, last = 0, -1
    return closes.monthly_close_history(
        staging.stage_portal(records), staging.stage_ledger_sheets(sheets, keep=["exported_at"]), first, last
    )


def period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which expected return periods have no portal export yet, per registration."""
    return exports.period_coverage(tables.export_files(spark, folder), tables.return_periods(spark, folder))
