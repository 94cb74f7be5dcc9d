"""Each query against its DuckDB reference SQL over the stored tables.

The core reconciliation runs at two scales and on the odd copy (nulls,
repeated rows and keys); the rest at the smaller scale.
"""

from __future__ import annotations

import duckdb
import pytest

from ledgerlink.plans import diagnostics, ingest, number_rules, reconciliation, reviews
from tests.compare import bag, diff_report, duckdb_rows

CORE = {
    "normalize_ledger": (reconciliation.normalized_ledger, reconciliation.NORMALIZE_LEDGER_SQL),
    "normalize_portal": (reconciliation.normalized_portal, reconciliation.NORMALIZE_PORTAL_SQL),
    "dedupe_ledger": (reconciliation.deduplicated_ledger, reconciliation.DEDUPE_LEDGER_SQL),
    "dedupe_portal": (reconciliation.deduplicated_portal, reconciliation.DEDUPE_PORTAL_SQL),
    "lookup_supplier": (reconciliation.supplier_lookup, reconciliation.LOOKUP_SUPPLIER_SQL),
    "all_invoices": (reconciliation.reconciled, reconciliation.ALL_INVOICES_SQL),
    "all_invoices_stats": (reconciliation.all_stats, reconciliation.ALL_INVOICES_STATS_SQL),
    "not_matched_invoices_stats": (reconciliation.not_matched_stats, reconciliation.NOT_MATCHED_INVOICES_STATS_SQL),
    "ledger_correction_list": (reviews.ledger_corrections, reviews.LEDGER_CORRECTION_LIST_SQL),
    "reconcile_taxes": (reviews.tax_reconciliation, reviews.RECONCILE_TAXES_SQL),
}

OTHERS = {
    "candidate_pairs": (reconciliation.candidates, reconciliation.CANDIDATE_PAIRS_SQL),
    "invoices_matched": (reconciliation.matched, reconciliation.INVOICES_MATCHED_SQL),
    "invoices_not_matched": (reconciliation.not_matched, reconciliation.INVOICES_NOT_MATCHED_SQL),
    "one_sided_invoices": (reconciliation.one_sided, reconciliation.ONE_SIDED_INVOICES_SQL),
    "long_number_portal_only": (reconciliation.long_numbers, reconciliation.LONG_NUMBER_PORTAL_ONLY_SQL),
    "sort_details": (reconciliation.details_in_order, reconciliation.SORT_DETAILS_SQL),
    "sort_suppliers_by_total": (reconciliation.suppliers_by_total, reconciliation.SORT_SUPPLIERS_BY_TOTAL_SQL),
    "sort_suppliers_by_gap": (reconciliation.suppliers_by_gap, reconciliation.SORT_SUPPLIERS_BY_GAP_SQL),
    "match_leading_zeros": (number_rules.leading_zeros, number_rules.MATCH_LEADING_ZEROS_SQL),
    "match_first_segment": (number_rules.first_segment, number_rules.MATCH_FIRST_SEGMENT_SQL),
    "match_last_segment": (number_rules.last_segment, number_rules.MATCH_LAST_SEGMENT_SQL),
    "match_contains": (number_rules.contains, number_rules.MATCH_CONTAINS_SQL),
    "match_digit_prefix": (number_rules.digit_prefix, number_rules.MATCH_DIGIT_PREFIX_SQL),
    "match_any_rule": (number_rules.any_rule, number_rules.MATCH_ANY_RULE_SQL),
    "audit_number_mismatch": (number_rules.audit, number_rules.AUDIT_NUMBER_MISMATCH_SQL),
    "rule_attribution": (number_rules.attribution, number_rules.RULE_ATTRIBUTION_SQL),
    "flagged_matches": (number_rules.flagged, number_rules.FLAGGED_MATCHES_SQL),
    "number_match_keys": (number_rules.match_keys, number_rules.NUMBER_MATCH_KEYS_SQL),
    "scan_export_dir": (ingest.export_scan, ingest.SCAN_EXPORT_DIR_SQL),
    "ingest_ledger_sheets": (ingest.ledger_sheets, ingest.INGEST_LEDGER_SHEETS_SQL),
    "duplicate_export_files": (ingest.duplicate_exports, ingest.DUPLICATE_EXPORT_FILES_SQL),
    "dropped_last_rows": (ingest.last_rows, ingest.DROPPED_LAST_ROWS_SQL),
    "portal_value_conflicts": (diagnostics.value_conflicts, diagnostics.PORTAL_VALUE_CONFLICTS_SQL),
    "ledger_duplicate_vouchers": (diagnostics.duplicate_vouchers, diagnostics.LEDGER_DUPLICATE_VOUCHERS_SQL),
    "exceptions_by_reason": (diagnostics.reasons, diagnostics.EXCEPTIONS_BY_REASON_SQL),
    "near_miss_pairs": (diagnostics.near_misses, diagnostics.NEAR_MISS_PAIRS_SQL),
    "gstin_case_near_misses": (diagnostics.case_near_misses, diagnostics.GSTIN_CASE_NEAR_MISSES_SQL),
    "rounding_sensitive_pairs": (diagnostics.rounding_pairs, diagnostics.ROUNDING_SENSITIVE_PAIRS_SQL),
    "late_portal_records": (diagnostics.late_records, diagnostics.LATE_PORTAL_RECORDS_SQL),
    "gstin_format_issues": (diagnostics.gstin_issues, diagnostics.GSTIN_FORMAT_ISSUES_SQL),
    "fan_out_matches": (diagnostics.fan_out, diagnostics.FAN_OUT_MATCHES_SQL),
    "dedupe_losses": (diagnostics.losses, diagnostics.DEDUPE_LOSSES_SQL),
    "duplicate_portal_records": (diagnostics.duplicate_records, diagnostics.DUPLICATE_PORTAL_RECORDS_SQL),
    "unknown_supplier_invoices": (diagnostics.unknown_suppliers, diagnostics.UNKNOWN_SUPPLIER_INVOICES_SQL),
    "supplier_name_variants": (diagnostics.name_variants, diagnostics.SUPPLIER_NAME_VARIANTS_SQL),
    "match_rate_by_supplier": (diagnostics.match_rate, diagnostics.MATCH_RATE_BY_SUPPLIER_SQL),
    "period_supplier_stats": (diagnostics.period_stats, diagnostics.PERIOD_SUPPLIER_STATS_SQL),
    "validate_staged_feeds": (diagnostics.staged_value_problems, diagnostics.VALIDATE_STAGED_FEEDS_SQL),
    "credit_at_risk_by_period": (diagnostics.credit_at_risk, diagnostics.CREDIT_AT_RISK_BY_PERIOD_SQL),
    "supplier_filing_delays": (diagnostics.filing_delays, diagnostics.SUPPLIER_FILING_DELAYS_SQL),
    "amended_invoice_changes": (diagnostics.amended_changes, diagnostics.AMENDED_INVOICE_CHANGES_SQL),
}


def _check(spark, folder, fn, sql):
    try:
        cols, rows = duckdb_rows(folder, sql)
    except (duckdb.ConversionException, duckdb.InvalidInputException):
        # A staged value that cannot be typed: the query must stop, not guess.
        with pytest.raises(Exception, match="cannot read"):
            fn(spark, str(folder)).collect()
        return
    df = fn(spark, str(folder))
    got = bag(df.collect())
    assert df.columns == cols
    want = bag(rows)
    assert got == want, diff_report(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CORE))
def test_core(spark, data_root, scale, name):
    fn, sql = CORE[name]
    _check(spark, data_root / scale, fn, sql)


@pytest.mark.parametrize("name", sorted(OTHERS))
def test_others(spark, data_root, name):
    fn, sql = OTHERS[name]
    _check(spark, data_root / "sf0.01", fn, sql)
