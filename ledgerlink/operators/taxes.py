"""Reconciling the tax of each invoice: what the books claim against what the portal reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.parse import AMOUNT
from ledgerlink.functions.text import staged_text
from ledgerlink.operators.dedupe import LEDGER_SURVIVOR_ORDER, PORTAL_SURVIVOR_ORDER, keep_first
from ledgerlink.operators.reconcile import ledger_side, match_condition, portal_side

# Tax heads, with the portal column that reports each.
HEADS = {"igst": "integrated_tax", "cgst": "central_tax", "sgst": "state_tax", "cess": "cess"}
# Exact type for tax amounts and their sums.
MONEY = "decimal(28,8)"


def _money_or_null(text: Column) -> Column:
    """An exact amount; blank is 0, and text that is no finite number is NULL."""
    return F.when(text == "", F.lit(0).cast(MONEY)).when(F.regexp_like(text, F.lit(AMOUNT)), text.try_cast(MONEY))


def _require(value: Column, bad_text: Column) -> Column:
    message = F.concat(F.lit("cannot read a tax amount from text '"), bad_text, F.lit("'"))
    return F.when(bad_text.isNull(), value).otherwise(F.raise_error(message))


def booked_taxes(tax_entries: DataFrame) -> DataFrame:
    """Exact tax per voucher (workbook, sheet_row) and head, from the names of the tax accounts."""
    text = staged_text(F.col("amount"), "")
    name = F.upper("tax_ledger")
    lines = tax_entries.select(
        "workbook", "sheet_row", name.alias("_name"), _money_or_null(text).alias("_amount"), text.alias("_text")
    )
    is_tax = F.lit(False)
    for head in HEADS:
        is_tax = is_tax | F.contains("_name", F.lit(head.upper()))
    return lines.where(is_tax).groupBy("workbook", "sheet_row").agg(
        *[F.sum(F.when(F.contains("_name", F.lit(h.upper())), F.col("_amount"))).alias(f"l_{h}") for h in HEADS],
        F.min(F.when(F.col("_amount").isNull(), F.col("_text"))).alias("l_bad"),
    )


def reported_taxes(staged_portal: DataFrame) -> DataFrame:
    """The surviving portal row per number with its exact tax per head.

    An invoice has one record per tax rate. Records of the surviving row that
    agree in rate, taxable value and all taxes are repeats and count once.
    """
    figures = ("rate", "taxable_value", *HEADS.values())
    texts = {c: staged_text(F.col(c), "") for c in figures}
    bad = F.coalesce(*[F.when(_money_or_null(t).isNull(), t) for t in texts.values()])
    records = staged_portal.select(
        "number", *PORTAL_SURVIVOR_ORDER, *[_money_or_null(t).alias(c) for c, t in texts.items()], bad.alias("p_bad")
    ).distinct()
    rows = records.groupBy("number", *PORTAL_SURVIVOR_ORDER).agg(
        *[F.sum(c).alias(f"p_{h}") for h, c in HEADS.items()], F.min("p_bad").alias("p_bad")
    )
    return keep_first(rows, ["number"], [*PORTAL_SURVIVOR_ORDER, *[f"p_{h}" for h in HEADS], "p_bad"])


def reconcile_taxes(staged_portal: DataFrame, staged_ledger: DataFrame, tax_entries: DataFrame) -> DataFrame:
    """Per reconciled invoice, the tax of each head on both sides and how they compare.

    ``result`` is ``ledger_only``, ``portal_only``, ``equal`` (every head
    agrees), ``head`` (only the totals agree: tax booked under the wrong head)
    or ``amount``. ``staged_portal`` carries the tax columns of the records.
    """
    voucher = ["workbook", "sheet_row"]
    survivors = keep_first(staged_ledger, ["invoice_number"], [*LEDGER_SURVIVOR_ORDER, *voucher])
    booked = survivors.join(booked_taxes(tax_entries), voucher, "left")
    led = ledger_side(booked, deduplicated=True, keep=[*[f"l_{h}" for h in HEADS], "l_bad"])
    taxes = [f"p_{h}" for h in HEADS]
    por = portal_side(reported_taxes(staged_portal), deduplicated=True, keep=[*taxes, "p_bad"])
    cond = match_condition(led, por)
    rows = led.join(por, cond, "left").unionByName(por.join(led, cond, "left_anti"), allowMissingColumns=True)

    def exact(side: str, head: str) -> Column:
        return F.coalesce(_require(F.col(f"{side}_{head}"), F.col(f"{side}_bad")), F.lit(0).cast(MONEY))

    def rounded(x: Column) -> Column:
        return F.bround(x, 0).cast("double")

    out = {f"{name}_{h}": rounded(exact(side, h)) for side, name in (("l", "ledger"), ("p", "portal")) for h in HEADS}
    heads_agree = F.lit(True)
    for h in HEADS:
        heads_agree = heads_agree & (out[f"ledger_{h}"] == out[f"portal_{h}"])
    totals = [rounded(sum((exact(side, h) for h in HEADS), F.lit(0).cast(MONEY))) for side in ("l", "p")]
    result = (
        F.when(F.col("gst_invoice_number").isNull(), "ledger_only")
        .when(F.col("ledger_invoice_number").isNull(), "portal_only")
        .when(heads_agree, "equal")
        .when(totals[0] == totals[1], "head")
        .otherwise("amount")
    )
    return rows.select(
        "ledger_invoice_number",
        "gst_invoice_number",
        F.coalesce("l_gstin", "p_gstin").alias("gstin"),
        *[c.alias(n) for n, c in out.items()],
        result.alias("result"),
    )
