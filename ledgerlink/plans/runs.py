"""Whole-job queries over a folder of stored feeds.

Each writes a complete run (staged feeds, five published results, manifest)
into a new folder under the session's shared checkpoint folder, replaces the
staged feeds of the job's last run, and returns rows read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.operators import staging
from ledgerlink.plans import pipeline
from ledgerlink.session import job_dir
from ledgerlink.sources import exports, tables

# Columns of the staged portal table: the four fields plus their provenance.
STAGED_PORTAL_COLUMNS = ("gstin", "number", "date", "value", "export_file", "received_at")

# An example of a user report: per supplier, how many invoices matched, how
# many are exceptions and what share of the ledger total the gap is.
EXAMPLE_REPORT_SQL = """
SELECT s.supplier, s.gstin,
       coalesce(m.matched_rows, 0) AS matched_rows,
       s.tally_invoice_not_matched_total, s.gst_invoice_not_matched_total, s.ptg_diff
FROM not_matched_invoices_stats s
LEFT JOIN (SELECT supplier, gstin, count(*) AS matched_rows FROM invoices_matched GROUP BY supplier, gstin) m
  ON m.gstin = s.gstin AND m.supplier <=> s.supplier
"""


def staged_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    portal = staging.stage_portal(tables.portal_records(spark, folder)).select(*STAGED_PORTAL_COLUMNS)
    ledger = staging.stage_ledger_sheets(tables.ledger_sheet_rows(spark, folder))
    return portal, ledger


def run_from_tables(spark: SparkSession, folder: str, job: str = "reconcile") -> pipeline.Run:
    portal, ledger = staged_feeds(spark, folder)
    return pipeline.run_reconciliation(spark, portal, ledger, job_dir(spark, job))


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job on the stored feeds; returns the published all_invoices rows."""
    run = run_from_tables(spark, folder)
    return spark.read.parquet(f"{run.folder}/work/all_invoices")


def reconcile_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job with the portal feed parsed from the raw export files."""
    portal = exports.parse_exports(tables.export_files(spark, folder))
    ledger = staging.stage_ledger_sheets(tables.ledger_sheet_rows(spark, folder))
    run = pipeline.run_reconciliation(spark, portal, ledger, job_dir(spark, "reconcile-from-exports"))
    return spark.read.parquet(f"{run.folder}/work/all_invoices")


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one run; returns position, dataset name and rows written per dataset."""
    run = run_from_tables(spark, folder, "report")
    return pipeline.report_rows(spark, run)


def custom_sql_report(spark: SparkSession, folder: str, sql: str = EXAMPLE_REPORT_SQL) -> DataFrame:
    """A user's SQL over one run's staged feeds and five results."""
    run = run_from_tables(spark, folder, "custom-report")
    return pipeline.custom_report(spark, run, sql)
