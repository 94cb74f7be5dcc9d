"""Diagnostic queries over a folder of stored feeds, with DuckDB reference SQL
where the result is exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.operators import components, diagnostics, reconcile
from ledgerlink.plans import reference_sql as sql
from ledgerlink.plans.reconciliation import reconciled, staged_ledger, staged_portal
from ledgerlink.plans.reference_sql import with_staged

R = "round_even(TRY_CAST(value AS DOUBLE), 0) + 0.0"


def value_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.portal_value_conflicts(staged_portal(spark, folder))


PORTAL_VALUE_CONFLICTS_SQL = with_staged(
    f"""SELECT g.gstin, g.number, g."values", g.low, g.high, g.reports, k.kept_value FROM (
          SELECT gstin, number, CAST(count(DISTINCT {R}) AS BIGINT) AS "values", min({R}) AS low, max({R}) AS high,
                 CAST(count(*) AS BIGINT) AS reports
          FROM staged_portal GROUP BY gstin, number HAVING count(DISTINCT {R}) >= 2) g
       LEFT JOIN (SELECT number, gstin, {R} AS kept_value FROM dedup_portal) k
         ON k.number = g.number AND k.gstin = g.gstin"""
)


def duplicate_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.ledger_duplicate_vouchers(staged_ledger(spark, folder))


LEDGER_DUPLICATE_VOUCHERS_SQL = with_staged(
    """SELECT gstin, tally_invoice_number, tally_date, tally_gross_total, CAST(count(*) AS BIGINT) AS entries,
              CAST(count(DISTINCT invoice_number) AS BIGINT) AS raw_numbers,
              CAST(count(DISTINCT workbook) AS BIGINT) AS workbooks
       FROM ledger_typed_all GROUP BY gstin, tally_invoice_number, tally_date, tally_gross_total
       HAVING count(*) >= 2"""
)


def reasons(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.exceptions_by_reason(staged_portal(spark, folder), staged_ledger(spark, folder))


_COUNTERPARTS = f"""counter AS (
    SELECT ul.ledger_invoice_number, up.p, ul.tally_date = up.gst_date AS same_date,
           ul.tally_gross_total = up.gst_invoice_value AS same_amount
    FROM unmatched_ledger ul JOIN unmatched_portal up
      ON ul.l_gstin = up.p_gstin AND {sql.rule_any('ul.l', 'up.p')})"""

EXCEPTIONS_BY_REASON_SQL = with_staged(
    f""", {_COUNTERPARTS},
    lr AS (SELECT ledger_invoice_number, bool_or(same_date) AS d, bool_or(same_amount) AS a
           FROM counter GROUP BY ledger_invoice_number),
    pr AS (SELECT p, bool_or(same_date) AS d, bool_or(same_amount) AS a FROM counter GROUP BY p)
    SELECT 'ledger' AS side, ul.ledger_invoice_number AS invoice_number, ul.l_gstin AS gstin,
           CASE WHEN lr.d THEN 'amount' WHEN lr.a THEN 'date' WHEN lr.d IS NOT NULL THEN 'date_and_amount'
                ELSE 'no_counterpart' END AS reason
    FROM unmatched_ledger ul LEFT JOIN lr USING (ledger_invoice_number)
    UNION ALL
    SELECT 'portal', up.p, up.p_gstin,
           CASE WHEN pr.d THEN 'amount' WHEN pr.a THEN 'date' WHEN pr.d IS NOT NULL THEN 'date_and_amount'
                WHEN up.p_gstin NOT IN (SELECT gstin FROM staged_ledger) THEN 'unknown_supplier'
                ELSE 'no_counterpart' END
    FROM unmatched_portal up LEFT JOIN pr USING (p)"""
)


def near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.near_miss_pairs(staged_portal(spark, folder), staged_ledger(spark, folder))


NEAR_MISS_PAIRS_SQL = with_staged(
    f"""SELECT ul.ledger_invoice_number, up.p AS gst_invoice_number, ul.l_gstin AS gstin, ul.l AS tally_invoice_number,
              ul.tally_date, up.gst_date, ul.tally_gross_total, up.gst_invoice_value,
              CAST(date_diff('day', ul.tally_date, up.gst_date) AS INTEGER) AS day_gap,
              ul.tally_gross_total - up.gst_invoice_value AS amount_gap
       FROM unmatched_ledger ul JOIN unmatched_portal up
         ON ul.l_gstin = up.p_gstin AND {sql.rule_any('ul.l', 'up.p')}"""
)


def case_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.gstin_case_near_misses(staged_portal(spark, folder), staged_ledger(spark, folder))


_UPPER = "translate({}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

GSTIN_CASE_NEAR_MISSES_SQL = with_staged(
    f"""SELECT ul.ledger_invoice_number, up.p AS gst_invoice_number, ul.l_gstin AS ledger_gstin, up.p_gstin AS portal_gstin,
              ul.tally_date AS invoice_date, ul.tally_gross_total AS amount
       FROM unmatched_ledger ul JOIN unmatched_portal up
         ON {_UPPER.format('ul.l_gstin')} = {_UPPER.format('up.p_gstin')} AND ul.l_gstin <> up.p_gstin
        AND ul.tally_date = up.gst_date AND ul.tally_gross_total = up.gst_invoice_value
        AND {sql.rule_any('ul.l', 'up.p')}"""
)


def rounding_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.rounding_sensitive_pairs(staged_portal(spark, folder), staged_ledger(spark, folder))


ROUNDING_SENSITIVE_PAIRS_SQL = with_staged(
    f"""SELECT ul.ledger_invoice_number, up.p AS gst_invoice_number, ul.l_gstin AS gstin, ul.tally_date AS invoice_date,
              ul.ledger_amount, up.portal_amount, ul.tally_gross_total, up.gst_invoice_value
       FROM unmatched_ledger ul JOIN unmatched_portal up
         ON ul.l_gstin = up.p_gstin AND ul.tally_date = up.gst_date
        AND abs(ul.ledger_amount - up.portal_amount) < 1.0 AND ul.tally_gross_total <> up.gst_invoice_value
        AND {sql.rule_any('ul.l', 'up.p')}"""
)


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.late_portal_records(staged_portal(spark, folder))


LATE_PORTAL_RECORDS_SQL = with_staged(
    """SELECT * FROM (
         SELECT gstin, number, d AS gst_date, filing_period,
                CAST(CASE WHEN regexp_matches(filing_period, '^(0[1-9]|1[0-2])[0-9]{4}$')
                     THEN CAST(substr(filing_period, 3, 4) AS INTEGER) * 12 + CAST(substr(filing_period, 1, 2) AS INTEGER)
                          - (year(d) * 12 + month(d)) END AS INTEGER) AS months_late,
                export_file
         FROM (SELECT *, CAST(try_strptime(regexp_replace(date, '[/.]', '-', 'g'), '%d-%m-%Y') AS DATE) AS d
               FROM staged_portal))
       WHERE months_late >= 1"""
)


def gstin_issues(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.gstin_format_issues(staged_ledger(spark, folder))


GSTIN_FORMAT_ISSUES_SQL = with_staged(
    """SELECT gstin, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT supplier) AS BIGINT) AS suppliers,
              sum(round_even(TRY_CAST(gross_total AS DOUBLE), 0) + 0.0) AS total
       FROM staged_ledger WHERE NOT regexp_matches(gstin, '^[A-Z0-9]{15}$') GROUP BY gstin"""
)


def approx_distinct_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.approx_distinct_numbers(staged_portal(spark, folder))


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.approx_amount_quantiles(staged_portal(spark, folder))


def fan_out(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.fan_out_matches(reconcile.matched_pairs(staged_portal(spark, folder), staged_ledger(spark, folder)))


FAN_OUT_MATCHES_SQL = with_staged(
    """SELECT 'portal' AS side, gst_invoice_number AS invoice_number, min(gstin) AS gstin, min(amount) AS amount,
              CAST(count(*) AS BIGINT) AS matches, min(amount) * (count(*) - 1) AS excess_amount
       FROM matched_pairs GROUP BY gst_invoice_number HAVING count(*) >= 2
       UNION ALL
       SELECT 'ledger', ledger_invoice_number, min(gstin), min(amount), CAST(count(*) AS BIGINT),
              min(amount) * (count(*) - 1)
       FROM matched_pairs GROUP BY ledger_invoice_number HAVING count(*) >= 2"""
)


def losses(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.dedupe_losses(staged_portal(spark, folder), staged_ledger(spark, folder))


DEDUPE_LOSSES_SQL = with_staged(
    """SELECT 'ledger' AS side, invoice_number, CAST(count(*) AS BIGINT) AS rows,
              CAST(count(DISTINCT gstin) AS BIGINT) AS gstins,
              (SELECT d.gstin FROM dedup_ledger d WHERE d.invoice_number = s.invoice_number) AS kept_gstin
       FROM staged_ledger s GROUP BY invoice_number HAVING count(DISTINCT gstin) >= 2
       UNION ALL
       SELECT 'portal', number, CAST(count(*) AS BIGINT), CAST(count(DISTINCT gstin) AS BIGINT),
              (SELECT d.gstin FROM dedup_portal d WHERE d.number = s.number)
       FROM staged_portal s GROUP BY number HAVING count(DISTINCT gstin) >= 2"""
)


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.duplicate_portal_records(staged_portal(spark, folder))


DUPLICATE_PORTAL_RECORDS_SQL = with_staged(
    """SELECT gstin, number, date, value, CAST(count(*) AS BIGINT) AS copies,
              CAST(count(DISTINCT export_file) AS BIGINT) AS files
       FROM staged_portal GROUP BY gstin, number, date, value HAVING count(*) >= 2"""
)


def unknown_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.unknown_supplier_invoices(reconciled(spark, folder))


UNKNOWN_SUPPLIER_INVOICES_SQL = with_staged(
    """SELECT gstin, CAST(count(*) AS BIGINT) AS invoices, sum(gst_invoice_value) AS total_value,
              min(gst_date) AS first_date, max(gst_date) AS last_date
       FROM all_invoices WHERE supplier IS NULL GROUP BY gstin"""
)


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.supplier_name_variants(staged_ledger(spark, folder))


SUPPLIER_NAME_VARIANTS_SQL = with_staged(
    """SELECT gstin, CAST(count(DISTINCT supplier) AS BIGINT) AS names, CAST(count(*) AS BIGINT) AS rows,
              min(supplier) AS chosen
       FROM staged_ledger GROUP BY gstin HAVING count(DISTINCT supplier) >= 2"""
)


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.match_rate_by_supplier(reconciled(spark, folder))


MATCH_RATE_BY_SUPPLIER_SQL = with_staged(
    """SELECT supplier, gstin,
              CAST(count_if(tally_invoice_number IS NOT NULL AND gst_invoice_number IS NOT NULL) AS BIGINT) AS matched,
              CAST(count_if(gst_invoice_number IS NULL) AS BIGINT) AS ledger_only,
              CAST(count_if(tally_invoice_number IS NULL) AS BIGINT) AS portal_only,
              CAST(count_if(tally_invoice_number IS NOT NULL AND gst_invoice_number IS NOT NULL AND number_mismatch)
                   AS BIGINT) AS flagged,
              count_if(tally_invoice_number IS NOT NULL AND gst_invoice_number IS NOT NULL) / count(*) AS matched_share
       FROM all_invoices GROUP BY supplier, gstin"""
)


def period_stats(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.period_supplier_stats(reconciled(spark, folder))


_PERIOD_DIFF = "(sum(coalesce(tally_gross_total, 0)) - sum(coalesce(gst_invoice_value, 0)))"

PERIOD_SUPPLIER_STATS_SQL = with_staged(
    f"""SELECT CAST(date_trunc('month', coalesce(gst_date, tally_date)) AS DATE) AS month, supplier, gstin,
              sum(coalesce(tally_gross_total, 0)) AS ledger_total, sum(coalesce(gst_invoice_value, 0)) AS portal_total,
              {_PERIOD_DIFF} AS difference, {sql.percent(_PERIOD_DIFF, 'sum(tally_gross_total)')} AS ptg_diff
       FROM all_invoices GROUP BY 1, supplier, gstin"""
)


def staged_value_problems(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.validate_staged_feeds(staged_portal(spark, folder), staged_ledger(spark, folder))


_AMOUNT_OK = "(regexp_matches({0}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(lower({0}), '^[+-]?(infinity|inf|nan)$'))"
_LEDGER_DATE_OK = "(try_strptime(regexp_extract({0}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '%Y-%m-%d') IS NOT NULL)"
_PORTAL_DATE_OK = "(regexp_matches({0}, '^[0-9]{{1,2}}[-/.][0-9]{{1,2}}[-/.][0-9]{{4}}$') AND try_strptime(regexp_replace({0}, '[/.]', '-', 'g'), '%d-%m-%Y') IS NOT NULL)"

VALIDATE_STAGED_FEEDS_SQL = with_staged(
    f"""SELECT 'ledger' AS side, workbook AS source, CAST(sheet_row AS INTEGER) AS sheet_row, 'date' AS field, date AS text
       FROM staged_ledger WHERE NOT {_LEDGER_DATE_OK.format('date')}
       UNION ALL SELECT 'ledger', workbook, sheet_row, 'value', value FROM staged_ledger WHERE NOT {_AMOUNT_OK.format('value')}
       UNION ALL SELECT 'ledger', workbook, sheet_row, 'gross_total', gross_total FROM staged_ledger
                 WHERE NOT {_AMOUNT_OK.format('gross_total')}
       UNION ALL SELECT 'portal', export_file, CAST(NULL AS INTEGER), 'date', date FROM staged_portal
                 WHERE NOT {_PORTAL_DATE_OK.format('date')}
       UNION ALL SELECT 'portal', export_file, CAST(NULL AS INTEGER), 'value', value FROM staged_portal
                 WHERE NOT {_AMOUNT_OK.format('value')}"""
)


def groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of the match graph, one row per matched node."""
    pairs = reconcile.matched_pairs(staged_portal(spark, folder), staged_ledger(spark, folder))
    return components.connected_groups(pairs)



def credit_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.credit_at_risk_by_period(reconciled(spark, folder))


CREDIT_AT_RISK_BY_PERIOD_SQL = with_staged(
    """SELECT CAST(date_trunc('month', tally_date) AS DATE) AS month, supplier, gstin,
              CAST(count(*) AS BIGINT) AS invoices, sum(tally_invoice_value) AS taxable_value,
              sum(tally_gross_total) AS gross_total, sum(tally_gross_total - tally_invoice_value) AS tax_at_risk
       FROM all_invoices WHERE tally_invoice_number IS NOT NULL AND gst_invoice_number IS NULL
       GROUP BY 1, supplier, gstin"""
)


def filing_delays(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.supplier_filing_delays(staged_portal(spark, folder))


SUPPLIER_FILING_DELAYS_SQL = with_staged(
    """SELECT gstin, CAST(count(*) AS BIGINT) AS records, CAST(count(m) AS BIGINT) AS dated_records,
              CAST(count_if(m >= 1) AS BIGINT) AS late_records,
              CAST(max(CASE WHEN m >= 1 THEN m END) AS INTEGER) AS max_months_late,
              avg(CASE WHEN m >= 1 THEN m END) AS mean_months_late,
              CASE WHEN count(m) > 0 THEN count_if(m >= 1) / count(m) END AS late_share
       FROM (SELECT gstin,
                    CASE WHEN regexp_matches(filing_period, '^(0[1-9]|1[0-2])[0-9]{4}$')
                    THEN CAST(substr(filing_period, 3, 4) AS INTEGER) * 12 + CAST(substr(filing_period, 1, 2) AS INTEGER)
                         - (year(d) * 12 + month(d)) END AS m
             FROM (SELECT *, CAST(try_strptime(regexp_replace(date, '[/.]', '-', 'g'), '%d-%m-%Y') AS DATE) AS d
                   FROM staged_portal))
       GROUP BY gstin"""
)


def amended_changes(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.amended_invoice_changes(staged_portal(spark, folder))


_TYPE = f"trim(coalesce(invoice_type, ''), {sql.WS})"

AMENDED_INVOICE_CHANGES_SQL = with_staged(
    f""", o AS (
        SELECT gstin, number, date, value FROM staged_portal_typed WHERE NOT amended
        QUALIFY row_number() OVER (PARTITION BY gstin, number ORDER BY received_at, date, value) = 1),
    a AS (
        SELECT gstin, number, date, value FROM staged_portal_typed WHERE amended
        QUALIFY row_number() OVER (PARTITION BY gstin, number ORDER BY received_at DESC, date DESC, value DESC) = 1)
    SELECT o.gstin, o.number, o.date AS original_date, o.value AS original_value,
           a.date AS amended_date, a.value AS amended_value,
           (round_even(TRY_CAST(o.value AS DOUBLE), 0) + 0.0) IS DISTINCT FROM
               (round_even(TRY_CAST(a.value AS DOUBLE), 0) + 0.0) AS value_changed,
           CAST(try_strptime(regexp_replace(o.date, '[/.]', '-', 'g'), '%d-%m-%Y') AS DATE) IS DISTINCT FROM
               CAST(try_strptime(regexp_replace(a.date, '[/.]', '-', 'g'), '%d-%m-%Y') AS DATE) AS date_changed,
           CASE WHEN k.number IS NULL THEN NULL
                WHEN k.date = a.date AND k.value = a.value THEN 'amended'
                WHEN k.date = o.date AND k.value = o.value THEN 'original'
                ELSE 'other' END AS kept
    FROM o JOIN a USING (gstin, number)
    LEFT JOIN dedup_portal k ON k.number = o.number AND k.gstin = o.gstin"""
)
