"""Number-rule queries: each rule over the candidate pairs, the audit, and keys.

The candidate pairs (same GSTIN, day and rounded amount) are the domain of the
rules; each output row is keyed by the raw ledger number and the portal
number, which identify a pair because each side has one row per number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions import rules
from ledgerlink.operators import reconcile
from ledgerlink.plans import reconciliation
from ledgerlink.plans import reference_sql as sql
from ledgerlink.plans.reference_sql import with_staged



def _l() -> Column:
    return F.col("tally_invoice_number")


def _p() -> Column:
    return F.col("gst_invoice_number")


def _rule_over_candidates(spark: SparkSession, folder: str, result: Column) -> DataFrame:
    pairs = reconciliation.candidates(spark, folder)
    return pairs.select("ledger_invoice_number", "gst_invoice_number", "tally_invoice_number", result.alias("result"))


def _rule_sql(expr: str) -> str:
    return with_staged(
        f"""SELECT ledger_invoice_number, gst_invoice_number, tally_invoice_number,
                  {expr} AS result FROM candidates"""
    )


def leading_zeros(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_over_candidates(spark, folder, rules.match_leading_zeros(_l(), _p()))


MATCH_LEADING_ZEROS_SQL = _rule_sql(sql.rule_leading_zeros("tally_invoice_number", "gst_invoice_number"))


def first_segment(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_over_candidates(spark, folder, rules.match_first_segment(_l(), _p()))


MATCH_FIRST_SEGMENT_SQL = _rule_sql(sql.rule_first_segment("tally_invoice_number", "gst_invoice_number"))


def last_segment(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_over_candidates(spark, folder, rules.match_last_segment(_l(), _p()))


MATCH_LAST_SEGMENT_SQL = _rule_sql(sql.rule_last_segment("tally_invoice_number", "gst_invoice_number"))


def contains(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_over_candidates(spark, folder, rules.match_contains(_l(), _p()))


MATCH_CONTAINS_SQL = _rule_sql(sql.like_rule("tally_invoice_number", "gst_invoice_number"))


def digit_prefix(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_over_candidates(spark, folder, rules.match_digit_prefix(_l(), _p()))


MATCH_DIGIT_PREFIX_SQL = _rule_sql(sql.rule_digit_prefix("tally_invoice_number", "gst_invoice_number"))


def any_rule(spark: SparkSession, folder: str) -> DataFrame:
    return _rule_over_candidates(spark, folder, rules.match_any_rule(_l(), _p()))


MATCH_ANY_RULE_SQL = _rule_sql(sql.rule_any("tally_invoice_number", "gst_invoice_number"))


def audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit flag per distinct (portal number, cut ledger number) of all invoices."""
    pairs = reconciliation.reconciled(spark, folder).select("gst_invoice_number", "tally_invoice_number").distinct()
    return pairs.withColumn("number_mismatch", rules.number_mismatch(_l(), _p()))


AUDIT_NUMBER_MISMATCH_SQL = with_staged(
    f"""SELECT gst_invoice_number, tally_invoice_number,
              {sql.audit_mismatch('tally_invoice_number', 'gst_invoice_number')} AS number_mismatch
       FROM (SELECT DISTINCT gst_invoice_number, tally_invoice_number FROM all_invoices)"""
)


def attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the five rules hold for every matched pair."""
    pairs = reconciliation.candidates(spark, folder)
    flags = {
        "leading_zeros": rules.match_leading_zeros(_l(), _p()),
        "first_segment": rules.match_first_segment(_l(), _p()),
        "last_segment": rules.match_last_segment(_l(), _p()),
        "contains_pattern": rules.match_contains(_l(), _p()),
        "digit_prefix": F.coalesce(rules.match_digit_prefix(_l(), _p()), F.lit(False)),
    }
    out = pairs.select("ledger_invoice_number", "gst_invoice_number", "gstin", "invoice_date", "amount", *[c.alias(n) for n, c in flags.items()])
    held = sum((F.col(n).cast("int") for n in flags), F.lit(0))
    return out.withColumn("rules_held", held).where(F.col("rules_held") > 0)


RULE_ATTRIBUTION_SQL = with_staged(
    f"""SELECT * FROM (
         SELECT *, (leading_zeros::INT + first_segment::INT + last_segment::INT + contains_pattern::INT
                    + digit_prefix::INT) AS rules_held
         FROM (SELECT ledger_invoice_number, gst_invoice_number, gstin, invoice_date, amount,
                      {sql.rule_leading_zeros('tally_invoice_number', 'gst_invoice_number')} AS leading_zeros,
                      {sql.rule_first_segment('tally_invoice_number', 'gst_invoice_number')} AS first_segment,
                      {sql.rule_last_segment('tally_invoice_number', 'gst_invoice_number')} AS last_segment,
                      {sql.like_rule('tally_invoice_number', 'gst_invoice_number')} AS contains_pattern,
                      coalesce({sql.rule_digit_prefix('tally_invoice_number', 'gst_invoice_number')}, false)
                        AS digit_prefix
               FROM candidates))
       WHERE rules_held > 0"""
)


def flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Matched rows failing the audit, with the rule that let them through."""
    all_inv = reconciliation.reconciled(spark, folder)
    both = reconcile.has_ledger_side() & reconcile.has_portal_side()
    doubtful = all_inv.where(both & F.col("number_mismatch"))
    last_only = rules.match_last_segment(_l(), _p()) & ~rules.match_leading_zeros(_l(), _p()) & ~rules.match_first_segment(_l(), _p())
    pattern_only = rules.match_contains(_l(), _p()) & ~F.contains(_l(), _p())
    return doubtful.select(
        "supplier",
        "gstin",
        "gst_date",
        "gst_invoice_number",
        "tally_invoice_number",
        "tally_gross_total",
        "gst_invoice_value",
        last_only.alias("last_segment_only"),
        pattern_only.alias("pattern_only"),
    )


FLAGGED_MATCHES_SQL = with_staged(
    f"""SELECT supplier, gstin, gst_date, gst_invoice_number, tally_invoice_number, tally_gross_total, gst_invoice_value,
              ({sql.rule_last_segment('tally_invoice_number', 'gst_invoice_number')}
               AND NOT {sql.rule_leading_zeros('tally_invoice_number', 'gst_invoice_number')}
               AND NOT {sql.rule_first_segment('tally_invoice_number', 'gst_invoice_number')}) AS last_segment_only,
              ({sql.like_rule('tally_invoice_number', 'gst_invoice_number')}
               AND NOT contains(tally_invoice_number, gst_invoice_number)) AS pattern_only
       FROM all_invoices
       WHERE tally_invoice_number IS NOT NULL AND gst_invoice_number IS NOT NULL AND number_mismatch"""
)


def _keys(number: Column, base: Column) -> list[Column]:
    return [
        number.alias("number"),
        base.alias("base"),
        rules.stripped_key(base).alias("stripped"),
        rules.first_segment_key(base).alias("first_segment"),
        rules.last_segment_key(base).alias("last_segment"),
        rules.after_first_slash_key(base).alias("after_first_slash"),
        rules.first_digit_run(base).alias("digit_run"),
        F.length(base).alias("length"),
    ]


def match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per side and distinct number, the keys the rules and the audit compare."""
    ledger_numbers = reconciliation.staged_ledger(spark, folder).select("invoice_number").distinct()
    portal_numbers = reconciliation.staged_portal(spark, folder).select("number").distinct()
    raw = F.col("invoice_number")
    led = ledger_numbers.select(F.lit("ledger").alias("side"), *_keys(raw, rules.cut_ledger_number(raw)))
    por = portal_numbers.select(F.lit("portal").alias("side"), *_keys(F.col("number"), F.col("number")))
    return led.unionByName(por)


def _keys_sql(number: str, base: str) -> str:
    return (
        f"{number} AS number, {base} AS base, {sql.z(base)} AS stripped, "
        f"{sql.z(f'split_part({base}, {chr(39)}/{chr(39)}, 1)')} AS first_segment, "
        f"{sql.z(f'split_part({base}, {chr(39)}/{chr(39)}, -1)')} AS last_segment, "
        f"{sql.z(sql.after_first(base))} AS after_first_slash, {sql.digits(base)} AS digit_run, "
        f"CAST(length({base}) AS INTEGER) AS length"
    )


NUMBER_MATCH_KEYS_SQL = with_staged(
    f"""SELECT 'ledger' AS side, {_keys_sql('invoice_number', "split_part(invoice_number, ' / ', 1)")}
       FROM (SELECT DISTINCT invoice_number FROM staged_ledger)
       UNION ALL
       SELECT 'portal' AS side, {_keys_sql('number', 'number')}
       FROM (SELECT DISTINCT number FROM staged_portal)"""
)
