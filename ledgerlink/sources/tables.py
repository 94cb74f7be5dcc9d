"""Reading the stored feeds: portal records, decoded ledger sheets, export files.

Each table is one Parquet dataset named ``<name>.parquet`` in a folder.
Reads are lazy: Catalyst prunes the columns a job needs and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PORTAL_RECORDS = "portal_invoices"
LEDGER_SHEET_ROWS = "ledger_rows"
EXPORT_FILES = "portal_exports"
TAX_ENTRIES = "ledger_tax_entries"
RETURN_PERIODS = "return_periods"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def portal_records(spark: SparkSession, folder: str) -> DataFrame:
    """Portal records as parsed from the CSV exports, before trimming."""
    return read_table(spark, folder, PORTAL_RECORDS)


def ledger_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase-register sheet rows decoded cell by cell, title and total rows included."""
    return read_table(spark, folder, LEDGER_SHEET_ROWS)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw portal export files: path under the export folder and whole content."""
    return read_table(spark, folder, EXPORT_FILES)


def tax_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Tax and rounding lines of the ledger's vouchers, one per account booked."""
    return read_table(spark, folder, TAX_ENTRIES)


def return_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations and the return periods for which an export is expected."""
    return read_table(spark, folder, RETURN_PERIODS)
