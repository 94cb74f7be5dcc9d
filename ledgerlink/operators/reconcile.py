"""The reconciliation join and the detail tables derived from it.

A ledger row and a portal row match when their GSTIN texts are equal, the
dates are the same day, the rounded amounts are equal, and any of the five
number rules holds. Matching is many-to-many.

Plan shape: the three equalities are the join keys, so Spark hash-partitions
both deduplicated sides on (gstin, date, amount) and evaluates the number
rules only within one key group; the rule keys are computed once per row
before the shuffle. A left join yields the matched pairs and the unmatched
ledger rows, an anti join the unmatched portal rows. Unlike one full outer
join, both can be split by adaptive execution where a key group is very large,
so the same plan serves every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.parse import parse_amount
from ledgerlink.functions.rules import (
    ledger_rule_keys,
    match_any_rule,
    match_any_rule_keyed,
    number_mismatch,
    portal_rule_keys,
)
from ledgerlink.operators.dedupe import dedupe_ledger, dedupe_portal, lookup_supplier
from ledgerlink.operators.staging import normalize_ledger, normalize_portal
from ledgerlink.session import checkpointed

DETAIL_COLUMNS = (
    "supplier",
    "gstin",
    "gst_date",
    "tally_date",
    "gst_invoice_number",
    "tally_invoice_number",
    "tally_invoice_value",
    "tally_gross_total",
    "gst_invoice_value",
)
ALL_INVOICES_COLUMNS = DETAIL_COLUMNS + ("number_mismatch",)

# Portal-only numbers this long or longer are left out of the exceptions.
LONG_NUMBER = 16


def ledger_side(
    staged_ledger: DataFrame, raw_amount: bool = False, deduplicated: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicated, typed ledger rows with their rule keys, ready to join.

    With ``raw_amount`` the unrounded gross total is kept as ``ledger_amount``;
    ``deduplicated`` says the rows are survivors already, whose columns
    ``keep`` then pass through.
    """
    typed = normalize_ledger(staged_ledger if deduplicated else dedupe_ledger(staged_ledger.drop("particulars")))
    l = F.col("tally_invoice_number")
    extra = [parse_amount(F.col("gross_total")).alias("ledger_amount")] if raw_amount else []
    return typed.select(
        *keep,
        *extra,
        F.col("gstin").alias("l_gstin"),
        F.col("supplier").alias("l_supplier"),
        F.col("invoice_number").alias("ledger_invoice_number"),
        "tally_invoice_number",
        "tally_date",
        "tally_invoice_value",
        "tally_gross_total",
        *[c.alias(n) for n, c in ledger_rule_keys(l).items()],
    )


def portal_side(
    staged_portal: DataFrame, raw_amount: bool = False, deduplicated: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicated, typed portal rows with their rule keys, ready to join.

    With ``raw_amount`` the unrounded value is kept as ``portal_amount``;
    ``deduplicated`` says the rows are survivors already, whose columns
    ``keep`` then pass through.
    """
    typed = normalize_portal(staged_portal if deduplicated else dedupe_portal(staged_portal))
    p = F.col("gst_invoice_number")
    extra = [parse_amount(F.col("value")).alias("portal_amount")] if raw_amount else []
    return typed.select(
        *keep,
        *extra,
        F.col("gstin").alias("p_gstin"),
        "gst_invoice_number",
        "gst_date",
        "gst_invoice_value",
        *[c.alias(n) for n, c in portal_rule_keys(p).items()],
    )


def equal_keys(led: DataFrame, por: DataFrame) -> Column:
    """The equality part of the match: GSTIN text, day and rounded amount."""
    return (
        (led["l_gstin"] == por["p_gstin"])
        & (led["tally_date"] == por["gst_date"])
        & (led["tally_gross_total"] == por["gst_invoice_value"])
    )


def match_condition(led: DataFrame, por: DataFrame) -> Column:
    """The whole match: equal keys and any number rule."""
    return equal_keys(led, por) & number_rule(led, por)


def number_rule(led: DataFrame, por: DataFrame) -> Column:
    """The residual of the match: any number rule, over precomputed keys."""
    lk = {k: led[k] for k in ("l_z", "l_first", "l_last")}
    pk = {k: por[k] for k in ("p_z", "p_first", "p_last", "p_digits")}
    return match_any_rule_keyed(led["tally_invoice_number"], por["gst_invoice_number"], lk, pk)


def with_names(portal_only: DataFrame, names: DataFrame) -> DataFrame:
    """Portal rows without a ledger side, with the supplier that the books name for their GSTIN."""
    n = names.select(F.col("gstin").alias("n_gstin"), F.col("supplier").alias("l_supplier"))
    return portal_only.join(n, F.col("p_gstin") == F.col("n_gstin"), "left").drop("n_gstin")


def detail_rows(sides: DataFrame) -> DataFrame:
    """The ``all_invoices`` columns of joined sides."""
    return sides.select(
        F.col("l_supplier").alias("supplier"),
        F.coalesce("l_gstin", "p_gstin").alias("gstin"),
        "gst_date",
        "tally_date",
        "gst_invoice_number",
        "tally_invoice_number",
        "tally_invoice_value",
        "tally_gross_total",
        "gst_invoice_value",
        number_mismatch(F.col("tally_invoice_number"), F.col("gst_invoice_number")).alias("number_mismatch"),
    )


def reconcile_sides(led: DataFrame, por: DataFrame, names: DataFrame) -> DataFrame:
    """Full reconciliation of prepared sides: the ``all_invoices`` rows.

    ``names`` maps GSTIN to supplier, for portal rows without a ledger side.
    """
    with_ledger = led.join(por, match_condition(led, por), "left")
    portal_only = por.join(led, match_condition(led, por), "left_anti")
    return detail_rows(with_ledger.unionByName(with_names(portal_only, names), allowMissingColumns=True))


def all_invoices(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Every matched pair plus every unmatched deduplicated row of either side."""
    return reconcile_sides(ledger_side(staged_ledger), portal_side(staged_portal), lookup_supplier(staged_ledger))


def has_ledger_side() -> Column:
    return F.col("tally_invoice_number").isNotNull()


def has_portal_side() -> Column:
    return F.col("gst_invoice_number").isNotNull()


def invoices_matched(all_inv: DataFrame) -> DataFrame:
    """Rows with both sides, without the audit flag."""
    return all_inv.where(has_ledger_side() & has_portal_side()).select(*DETAIL_COLUMNS)


def one_sided_invoices(all_inv: DataFrame) -> DataFrame:
    """Rows lacking a ledger side or a portal side, with no length filter."""
    return all_inv.where(~(has_ledger_side() & has_portal_side())).select(*DETAIL_COLUMNS)


def invoices_not_matched(all_inv: DataFrame, long_number: int = LONG_NUMBER) -> DataFrame:
    """Exceptions: one-sided rows, less portal-only rows with long numbers."""
    short = ~has_portal_side() | (F.length("gst_invoice_number") < long_number)
    return one_sided_invoices(all_inv).where(short)


def long_number_portal_only(all_inv: DataFrame, long_number: int = LONG_NUMBER) -> DataFrame:
    """Portal-only rows whose number has ``long_number`` or more characters."""
    return all_inv.where(
        ~has_ledger_side() & has_portal_side() & (F.length("gst_invoice_number") >= long_number)
    ).select("supplier", "gstin", "gst_date", "gst_invoice_number", "gst_invoice_value")


def candidate_pairs(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Pairs agreeing on GSTIN, date and rounded amount, before any number rule."""
    led = ledger_side(staged_ledger)
    por = portal_side(staged_portal)
    return led.join(por, equal_keys(led, por), "inner").select(
        "ledger_invoice_number",
        "gst_invoice_number",
        F.col("l_gstin").alias("gstin"),
        F.col("tally_date").alias("invoice_date"),
        F.col("tally_gross_total").alias("amount"),
        "tally_invoice_number",
    )


def matched_pairs(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Candidate pairs for which a number rule holds: the graph of matches."""
    pairs = candidate_pairs(staged_portal, staged_ledger)
    return pairs.where(match_any_rule(F.col("tally_invoice_number"), F.col("gst_invoice_number")))


def unmatched_sides(
    staged_portal: DataFrame, staged_ledger: DataFrame, raw_amount: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Deduplicated ledger and portal rows that have no match, as two frames.

    These are the one-sided rows of ``all_invoices`` with each side's own
    columns (including the raw ledger number), found with anti joins on the
    same condition as the reconciliation. Both sides grow with the feeds, and
    compressed files make them look small, so neither is broadcast. Each side
    takes part in both joins, so it is deduplicated and typed once and stored.
    """
    led = checkpointed(ledger_side(staged_ledger, raw_amount))
    por = checkpointed(portal_side(staged_portal, raw_amount))
    cond = match_condition(led, por)
    return led.hint("merge").join(por, cond, "left_anti"), por.hint("merge").join(led, cond, "left_anti")
