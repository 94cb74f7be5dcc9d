"""Queries over what a reconciliation leaves open, and over credit, amendments and supplier names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.operators import amendments, assignment, bulk, credit, linkage, staging, supplier_names
from ledgerlink.plans.reconciliation import staged_ledger, staged_portal
from ledgerlink.plans.reference_sql import with_staged, z
from ledgerlink.sources import tables


def dated_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Staged ledger rows with the time at which their workbook was exported."""
    return staging.stage_ledger_sheets(tables.ledger_sheet_rows(spark, folder), keep=["exported_at"])


def overtaken_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Vouchers whose invoice has another value on the portal now than when they were booked."""
    return amendments.overtaken_vouchers(staged_portal(spark, folder), dated_ledger(spark, folder))


OVERTAKEN_VOUCHERS_SQL = with_staged(
    f""", reported AS (
        SELECT gstin, {z('number')} AS number, received_at, round_even(CAST(value AS DOUBLE), 0) + 0.0 AS value FROM staged_portal),
    booked AS (
        SELECT l.*, r.exported_at FROM ledger_typed_all l JOIN ledger_rows r USING (workbook, sheet_row)),
    valued AS (
        SELECT b.workbook, b.sheet_row, b.gstin, tally_invoice_number, tally_gross_total,
               max(struct_pack(t := received_at, v := r.value)) FILTER (received_at <= exported_at).v AS value_when_booked,
               max(struct_pack(t := received_at, v := r.value)).v AS value_now
        FROM booked b JOIN reported r ON r.gstin = b.gstin AND r.number = {z('b.tally_invoice_number')}
        GROUP BY ALL)
    SELECT * FROM valued WHERE value_when_booked <> value_now"""
)


def bulk_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Vouchers that book several portal invoices at once, with the invoices each one covers."""
    return bulk.bulk_vouchers(staged_portal(spark, folder), staged_ledger(spark, folder))


def duplicate_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Different GSTINs whose typed supplier names are nearly the same."""
    return supplier_names.duplicate_suppliers(staged_ledger(spark, folder))


DUPLICATE_SUPPLIERS_SQL = with_staged(
    r""", named AS (
        SELECT DISTINCT upper(gstin) AS gstin, trim(regexp_replace(lower(supplier), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) AS name
        FROM staged_ledger WHERE supplier NOT IN ('None', '') AND gstin NOT IN ('None', '')),
    spellings AS (SELECT DISTINCT name FROM named WHERE name <> ''),
    grams AS (
        SELECT name, gram, count(*) AS n FROM (
            SELECT name, unnest(list_transform(range(1, length(name) + 1), lambda i: substring(' ' || name || ' ', i, 3))) AS gram FROM spellings)
        GROUP BY ALL),
    weighted AS (
        SELECT name, gram, n * ln((SELECT count(*) FROM spellings) / count(*) OVER (PARTITION BY gram)) AS w FROM grams),
    sized AS (SELECT name, gram, w / nullif(sqrt(sum(w * w) OVER (PARTITION BY name)), 0) AS w FROM weighted),
    alike AS (
        SELECT a.name AS a, b.name AS b, sum(a.w * b.w) AS similarity FROM sized a JOIN sized b USING (gram)
        WHERE a.name <> b.name GROUP BY ALL
        UNION ALL SELECT name, name, 1.0 FROM spellings)
    SELECT x.gstin AS gstin_a, y.gstin AS gstin_b, round(max(similarity), 9) AS similarity,
           substring(x.gstin, 3, 10) = substring(y.gstin, 3, 10) AS same_pan
    FROM alike JOIN named x ON x.name = a JOIN named y ON y.name = b
    WHERE similarity >= 0.7 AND x.gstin < y.gstin GROUP BY ALL"""
)


def monthly_credit_claim(spark: SparkSession, folder: str) -> DataFrame:
    """The tax credit to claim in each month, and what is carried forward."""
    return credit.monthly_credit_claim(staged_portal(spark, folder), dated_ledger(spark, folder), tables.tax_entries(spark, folder))


def settled_open_items(spark: SparkSession, folder: str) -> DataFrame:
    """What the reconciliation left open, paired one-to-one on the best total evidence."""
    return assignment.settle_open_invoices(staged_portal(spark, folder), staged_ledger(spark, folder))


def match_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each doubtful pair of open invoices is the same invoice."""
    return linkage.match_probabilities(staged_portal(spark, folder), staged_ledger(spark, folder))
