"""Shared building blocks of the DuckDB reference SQL.

The reference SQL states what each reconciliation query returns over the
stored tables ``portal_invoices``, ``ledger_rows`` and ``portal_exports``
(registered as views under those names). It is written independently of the
Spark plans (window ``row_number`` instead of struct minima, a plain full
outer join) so the tests compare two different formulations of one rule set.
"""

from __future__ import annotations

from ledgerlink.functions.text import UNICODE_WHITESPACE

# The white-space characters as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def strip(expr: str, empty: str) -> str:
    return f"trim(coalesce({expr}, '{empty}'), {WS})"


def z(expr: str) -> str:
    return f"ltrim({expr}, '0')"


def after_first(expr: str) -> str:
    return f"(CASE WHEN contains({expr}, '/') THEN substr({expr}, instr({expr}, '/') + 1) ELSE {expr} END)"


def digits(expr: str) -> str:
    return f"nullif(regexp_extract({expr}, '[0-9]+'), '')"


def like_rule(l: str, p: str) -> str:
    pattern = f"regexp_replace({p}, '(\\\\[\\\\%_])|\\\\', '\\1', 'g')"
    return f"({l} LIKE '%' || {pattern} || '%' ESCAPE '\\')"


def rule_leading_zeros(l: str, p: str) -> str:
    return f"({z(l)} = {z(p)})"


def rule_first_segment(l: str, p: str) -> str:
    return f"({z(f'split_part({l}, {chr(39)}/{chr(39)}, 1)')} = {z(f'split_part({p}, {chr(39)}/{chr(39)}, 1)')})"


def rule_last_segment(l: str, p: str) -> str:
    return f"({z(f'split_part({l}, {chr(39)}/{chr(39)}, -1)')} = {z(f'split_part({p}, {chr(39)}/{chr(39)}, -1)')})"


def rule_digit_prefix(l: str, p: str) -> str:
    return f"starts_with({l}, {digits(p)})"


def rule_any(l: str, p: str) -> str:
    return (
        f"({rule_leading_zeros(l, p)} OR {rule_first_segment(l, p)} OR {rule_last_segment(l, p)} "
        f"OR {like_rule(l, p)} OR coalesce({rule_digit_prefix(l, p)}, false))"
    )


def audit_mismatch(l: str, p: str) -> str:
    tests = (
        f"{l} = {p} OR {z(l)} = {z(p)} OR {rule_first_segment(l, p)} "
        f"OR {z(after_first(l))} = {z(after_first(p))} OR contains({l}, {p}) "
        f"OR coalesce({rule_digit_prefix(l, p)}, false)"
    )
    return (
        f"NOT coalesce({l} IS NOT NULL AND {p} IS NOT NULL AND length({l}) > 0 "
        f"AND length({p}) > 0 AND ({tests}), false)"
    )


def percent(diff: str, ledger_sum: str) -> str:
    d = f"abs(CAST({diff} AS HUGEINT))"
    t = f"abs(CAST({ledger_sum} AS HUGEINT))"
    return (
        f"(CASE WHEN {ledger_sum} IS NULL OR {ledger_sum} = 0 THEN 100.0 "
        f"ELSE CAST((2000 * {d} + {t}) // (2 * {t}) AS DOUBLE) / 10.0 END)"
    )


STAGED = f"""
staged_portal AS (
    SELECT {strip('gstin', '')} AS gstin, {strip('number', '')} AS number,
           {strip('date', '')} AS date, {strip('value', '')} AS value,
           export_file, received_at, filing_period
    FROM portal_invoices
),
staged_portal_typed AS (
    SELECT *, {strip('invoice_type', '')} = 'Regular, Amended' AS amended FROM (
        SELECT {strip('gstin', '')} AS gstin, {strip('number', '')} AS number,
               {strip('date', '')} AS date, {strip('value', '')} AS value, invoice_type, received_at
        FROM portal_invoices)
),
staged_ledger AS (
    SELECT workbook, sheet_row,
           {strip('date', 'None')} AS date, {strip('particulars', 'None')} AS particulars,
           {strip('supplier', 'None')} AS supplier, {strip('invoice_number', 'None')} AS invoice_number,
           {strip('gstin', 'None')} AS gstin, {strip('value', 'None')} AS value,
           {strip('gross_total', 'None')} AS gross_total
    FROM ledger_rows
    WHERE suffix(workbook, '.xlsx') AND NOT starts_with(workbook, '~') AND NOT contains(workbook, '/')
      AND sheet_row >= 8 AND sheet_row < last_row
),
portal_typed_all AS (
    SELECT gstin, number AS gst_invoice_number,
           CAST(strptime(regexp_replace(date, '[/.]', '-', 'g'), '%d-%m-%Y') AS DATE) AS gst_date,
           round_even(CAST(value AS DOUBLE), 0) + 0.0 AS gst_invoice_value
    FROM staged_portal
),
ledger_typed_all AS (
    SELECT workbook, sheet_row, gstin, supplier, invoice_number,
           split_part(invoice_number, ' / ', 1) AS tally_invoice_number,
           CAST(strptime(regexp_extract(date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '%Y-%m-%d') AS DATE) AS tally_date,
           round_even(CAST(value AS DOUBLE), 0) + 0.0 AS tally_invoice_value,
           round_even(CAST(gross_total AS DOUBLE), 0) + 0.0 AS tally_gross_total
    FROM staged_ledger
),
dedup_ledger AS (
    SELECT invoice_number, date, particulars, supplier, gstin, value, gross_total
    FROM staged_ledger
    QUALIFY row_number() OVER (
        PARTITION BY invoice_number ORDER BY gstin, date, gross_total, value, supplier, particulars) = 1
),
dedup_portal AS (
    SELECT number, gstin, date, value
    FROM staged_portal
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY gstin, date, value) = 1
),
names AS (
    SELECT gstin, min(supplier) AS supplier FROM staged_ledger GROUP BY gstin
),
ledger_side AS (
    SELECT gstin AS l_gstin, supplier AS l_supplier, invoice_number AS ledger_invoice_number,
           split_part(invoice_number, ' / ', 1) AS l,
           CAST(strptime(regexp_extract(date, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '%Y-%m-%d') AS DATE) AS tally_date,
           round_even(CAST(value AS DOUBLE), 0) + 0.0 AS tally_invoice_value,
           round_even(CAST(gross_total AS DOUBLE), 0) + 0.0 AS tally_gross_total,
           CAST(gross_total AS DOUBLE) AS ledger_amount
    FROM dedup_ledger
),
portal_side AS (
    SELECT gstin AS p_gstin, number AS p,
           CAST(strptime(regexp_replace(date, '[/.]', '-', 'g'), '%d-%m-%Y') AS DATE) AS gst_date,
           round_even(CAST(value AS DOUBLE), 0) + 0.0 AS gst_invoice_value,
           CAST(value AS DOUBLE) AS portal_amount
    FROM dedup_portal
),
candidates AS (
    SELECT ledger_invoice_number, p AS gst_invoice_number, l_gstin AS gstin, tally_date AS invoice_date,
           tally_gross_total AS amount, l AS tally_invoice_number
    FROM ledger_side JOIN portal_side
      ON l_gstin = p_gstin AND tally_date = gst_date AND tally_gross_total = gst_invoice_value
),
joined AS (
    SELECT * FROM ledger_side FULL OUTER JOIN portal_side
      ON l_gstin = p_gstin AND tally_date = gst_date AND tally_gross_total = gst_invoice_value
     AND {rule_any('l', 'p')}
),
all_invoices AS (
    SELECT coalesce(l_supplier, n.supplier) AS supplier, coalesce(l_gstin, p_gstin) AS gstin,
           gst_date, tally_date, p AS gst_invoice_number, l AS tally_invoice_number,
           tally_invoice_value, tally_gross_total, gst_invoice_value,
           {audit_mismatch('l', 'p')} AS number_mismatch,
           ledger_invoice_number
    FROM joined LEFT JOIN names n ON l_gstin IS NULL AND n.gstin = p_gstin
),
unmatched_ledger AS (
    SELECT * FROM ledger_side l WHERE NOT EXISTS (
        SELECT 1 FROM portal_side p
        WHERE l.l_gstin = p.p_gstin AND l.tally_date = p.gst_date AND l.tally_gross_total = p.gst_invoice_value
          AND {rule_any('l.l', 'p.p')})
),
unmatched_portal AS (
    SELECT * FROM portal_side p WHERE NOT EXISTS (
        SELECT 1 FROM ledger_side l
        WHERE l.l_gstin = p.p_gstin AND l.tally_date = p.gst_date AND l.tally_gross_total = p.gst_invoice_value
          AND {rule_any('l.l', 'p.p')})
),
matched_pairs AS (
    SELECT * FROM candidates WHERE {rule_any('tally_invoice_number', 'gst_invoice_number')}
),
invoices_not_matched AS (
    SELECT * FROM all_invoices
    WHERE (tally_invoice_number IS NULL OR gst_invoice_number IS NULL)
      AND (gst_invoice_number IS NULL OR length(gst_invoice_number) < 16)
)
"""

DETAIL = (
    "supplier, gstin, gst_date, tally_date, gst_invoice_number, tally_invoice_number, "
    "tally_invoice_value, tally_gross_total, gst_invoice_value"
)


def with_staged(body: str) -> str:
    """A full query: the shared CTEs followed by ``body``."""
    return f"WITH {STAGED.strip()}\n{body.strip()}\n"
