"""Settling each invoice once: many-to-many matches reduced to one-to-one pairs.

Pairs are taken greedily, best evidence first. Which pair wins depends on all
better pairs of the same invoices, so the choice within one key group (GSTIN,
date and amount, which both invoices of a pair share) is sequential. Spark
distributes the groups and sorts each by rank; a task then passes over its
sorted pairs once and remembers only the invoices settled in the current
group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import rules
from ledgerlink.operators.reconcile import ledger_side, matched_pairs, portal_side
from ledgerlink.session import checkpointed

# The number rules from the strongest evidence to the weakest; a pair's rule
# is the position (from 1) of the first that holds.
RULES_BY_STRENGTH = (
    rules.match_leading_zeros,
    rules.match_first_segment,
    rules.match_last_segment,
    rules.match_contains,
    rules.match_digit_prefix,
)
GROUP = ["gstin", "invoice_date", "amount"]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mark the settled pairs of a partition sorted by group and rank."""
    group, ledger_taken, portal_taken = None, set(), set()
    for pairs in batches:
        settled = []
        for key, l, p in zip(
            zip(*(pairs[c] for c in GROUP)), pairs["ledger_invoice_number"], pairs["gst_invoice_number"]
        ):
            if key != group:
                group, ledger_taken, portal_taken = key, set(), set()
            free = l not in ledger_taken and p not in portal_taken
            if free:
                ledger_taken.add(l)
                portal_taken.add(p)
            settled.append(free)
        yield pairs[["ledger_invoice_number", "gst_invoice_number", "rule"]].assign(settled=settled)


def settled_pairs(pairs: DataFrame) -> DataFrame:
    """Every matched pair with its ``rule`` and whether it is ``settled``.

    A pair is settled when neither of its invoices is in a settled pair ranked
    before it, by rule, ledger number and portal number.
    """
    l, p = F.col("tally_invoice_number"), F.col("gst_invoice_number")
    rule = F.coalesce(*[F.when(holds(l, p), F.lit(i)) for i, holds in enumerate(RULES_BY_STRENGTH, 1)])
    # As text, so that Python compares keys as Spark does (NaN equals itself).
    group = [F.col(c).cast("string").alias(c) for c in GROUP]
    ranked = pairs.select(*group, "ledger_invoice_number", "gst_invoice_number", rule.alias("rule"))
    in_order = ranked.repartition(*GROUP).sortWithinPartitions(
        *GROUP, "rule", "ledger_invoice_number", "gst_invoice_number"
    )
    return in_order.mapInPandas(
        _settle, "ledger_invoice_number string, gst_invoice_number string, rule int, settled boolean"
    )


def settle_invoices(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """One row per settled pair and per deduplicated row left over on either side.

    A row left over is ``surplus`` when it has a match that went to another
    invoice, else ``open``.
    """
    pairs = checkpointed(settled_pairs(matched_pairs(staged_portal, staged_ledger)))

    def partners(key: str, other: str) -> DataFrame:
        partner = F.max(F.when(F.col("settled"), F.struct(other, "rule")))
        return pairs.groupBy(key).agg(partner.alias("_with"), F.lit(True).alias("_paired"))

    status = F.when(F.col("_with").isNotNull(), "settled").when(F.col("_paired"), "surplus").otherwise("open")
    led = ledger_side(staged_ledger).join(
        partners("ledger_invoice_number", "gst_invoice_number"), "ledger_invoice_number", "left"
    )
    # A settled pair agrees on the rounded amount, so the ledger row has it.
    from_ledger = led.select(
        "ledger_invoice_number",
        F.col("_with.gst_invoice_number").alias("gst_invoice_number"),
        F.col("l_gstin").alias("gstin"),
        "tally_gross_total",
        F.when(F.col("_with").isNotNull(), F.col("tally_gross_total")).alias("gst_invoice_value"),
        F.col("_with.rule").alias("rule"),
        status.alias("status"),
    )
    por = portal_side(staged_portal).join(
        partners("gst_invoice_number", "ledger_invoice_number"), "gst_invoice_number", "left"
    )
    left_over = por.where(F.col("_with").isNull()).select(
        F.lit(None).cast("string").alias("ledger_invoice_number"),
        "gst_invoice_number",
        F.col("p_gstin").alias("gstin"),
        F.lit(None).cast("double").alias("tally_gross_total"),
        "gst_invoice_value",
        F.lit(None).cast("int").alias("rule"),
        status.alias("status"),
    )
    return from_ledger.unionByName(left_over)
