"""Ingest queries: which files a run reads, what each contributes, and checks
on the layout of export files and ledger sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions.parse import LEDGER_DATE_PREFIX
from ledgerlink.functions.text import strip_whitespace
from ledgerlink.operators import staging
from ledgerlink.plans.reference_sql import WS, with_staged
from ledgerlink.session import job_dir
from ledgerlink.sources import exports, tables
from ledgerlink.sources.staged import replace_table


def export_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The export files a run reads, with their size in bytes."""
    return exports.scan_export_dir(tables.export_files(spark, folder))


SCAN_EXPORT_DIR_SQL = """
SELECT path, CAST(octet_length(encode(content)) AS BIGINT) AS bytes FROM portal_exports
WHERE NOT contains(path, '/') AND suffix(path, '.csv')
  AND NOT (starts_with(path, '~') OR starts_with(path, '_') OR starts_with(path, '.'))
"""


def portal_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staged portal table by the rows of every export file a run reads."""
    return replace_table(exports.parse_exports(tables.export_files(spark, folder)), f"{job_dir(spark, 'ingest')}/portal")


def ledger_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staged ledger table by the data rows of the sheets a run reads, as seven stripped texts."""
    return replace_table(staging.stage_ledger_sheets(tables.ledger_sheet_rows(spark, folder)), f"{job_dir(spark, 'ingest')}/ledger")


INGEST_LEDGER_SHEETS_SQL = with_staged(
    "SELECT workbook, sheet_row, date, particulars, supplier, invoice_number, gstin, value, gross_total FROM staged_ledger"
)


def audit_of_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per file read, how many rows it adds to its staged table (zero included)."""
    files = exports.select_export_files(tables.export_files(spark, folder))
    portal_counts = exports.parse_exports(files).groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    portal = (
        files.select("path")
        .join(portal_counts, "path", "left")
        .select(F.lit("portal").alias("side"), F.col("path").alias("source"), F.coalesce("n", F.lit(0)).alias("staged_rows"))
    )
    rows = tables.ledger_sheet_rows(spark, folder)
    read = rows.where(staging.workbook_is_read(F.col("workbook")))
    in_window = (F.col("sheet_row") >= staging.FIRST_DATA_ROW) & (F.col("sheet_row") < F.col("last_row"))
    ledger = read.groupBy("workbook").agg(F.count_if(in_window).alias("n")).select(
        F.lit("ledger").alias("side"), F.col("workbook").alias("source"), F.col("n").alias("staged_rows")
    )
    return portal.unionByName(ledger).withColumn("staged_rows", F.col("staged_rows").cast("bigint"))


def export_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Per file read: header as expected, recipient GSTIN, number of data records."""
    return exports.layout_check(tables.export_files(spark, folder))


def duplicate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Files read whose content is identical to another file read."""
    return exports.duplicate_files(tables.export_files(spark, folder))


DUPLICATE_EXPORT_FILES_SQL = f"""
WITH sel AS ({SCAN_EXPORT_DIR_SQL.replace("CAST(octet_length(encode(content)) AS BIGINT) AS bytes", "content")}),
g AS (SELECT content, min(path) AS same_as, count(*) AS copies FROM sel GROUP BY content HAVING count(*) >= 2)
SELECT path, same_as, CAST(copies AS BIGINT) AS copies FROM sel JOIN g USING (content)
"""


def last_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The last row of every sheet read, which every run drops: does it hold a voucher?"""
    rows = tables.ledger_sheet_rows(spark, folder)
    read = rows.where(staging.workbook_is_read(F.col("workbook")))
    last = F.when(
        F.col("sheet_row") == F.col("last_row"), F.struct(F.col("date"), F.col("particulars"), F.col("gross_total"))
    )
    per = read.groupBy("workbook").agg(F.max("last_row").alias("last_row"), F.max(last).alias("_last"))
    date = F.col("_last.date")
    looks = F.coalesce(F.regexp_like(strip_whitespace(date), F.lit(LEDGER_DATE_PREFIX)), F.lit(False))
    return per.select(
        "workbook",
        "last_row",
        date.alias("date"),
        F.col("_last.particulars").alias("particulars"),
        F.col("_last.gross_total").alias("gross_total"),
        looks.alias("looks_like_voucher"),
    )


DROPPED_LAST_ROWS_SQL = with_staged(
    f"""SELECT workbook, max(last_row) AS last_row,
              max(CASE WHEN sheet_row = last_row THEN date END) AS date,
              max(CASE WHEN sheet_row = last_row THEN particulars END) AS particulars,
              max(CASE WHEN sheet_row = last_row THEN gross_total END) AS gross_total,
              coalesce(max(CASE WHEN sheet_row = last_row
                  THEN regexp_matches(trim(date, {WS}), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') END), false)
                AS looks_like_voucher
       FROM ledger_rows
       WHERE suffix(workbook, '.xlsx') AND NOT starts_with(workbook, '~') AND NOT contains(workbook, '/')
       GROUP BY workbook"""
)
