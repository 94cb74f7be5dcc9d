"""A second pass over what a reconciliation leaves open.

Open invoices of one supplier pair up if they are a few days or rupees apart
or a number is mistyped. Every such difference takes from the evidence for a
pair. Each invoice settles once, so that the evidence of all pairs together is
as high as it can be.

Pairs hang together only through shared invoices. Each connected group of them
is an assignment problem of its own, solved by augmenting paths.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from ledgerlink.functions.text import strip_leading_zeros
from ledgerlink.operators.components import connected_components
from ledgerlink.operators.reconcile import unmatched_sides
from ledgerlink.session import checkpointed

# Evidence for two equal invoices; each day, rupee and mistyped character takes one away.
FULL_EVIDENCE = 10
MOST_EDITS = 2


def best_assignment(pairs: list[tuple[str, str, int]]) -> list[bool]:
    """Which of ``pairs`` (a, b, evidence above 0) make up the one-to-one set with the highest total evidence.

    Of sets with equal totals it is the one that has the least pair on which they differ.
    """
    # Below the evidence each pair has a bit of its own, the least pair the highest.
    order = sorted(range(len(pairs)), key=lambda i: pairs[i][:2])
    weight = {pairs[i][:2]: (pairs[i][2] << len(pairs)) + (1 << len(pairs) - 1 - rank) for rank, i in enumerate(order)}
    partners: dict[str, list[str]] = {}
    for a, b in weight:
        partners.setdefault(a, []).append(b)
    of_a: dict[str, str] = {}
    of_b: dict[str, str] = {}
    while True:
        # Gains of the best alternating path to each a; it starts at one that is still free.
        gain = {a: 0 for a in partners if a not in of_a}
        came: dict[str, str] = {}
        reached: dict[str, int] = {}
        queue = deque(gain)
        while queue:
            a = queue.popleft()
            for b in partners[a]:
                if of_a.get(a) == b or gain[a] + weight[a, b] <= reached.get(b, 0):
                    continue
                reached[b], came[b] = gain[a] + weight[a, b], a
                if (other := of_b.get(b)) is not None and reached[b] - weight[other, b] > gain.get(other, -1 << len(pairs) + 64):
                    gain[other] = reached[b] - weight[other, b]
                    queue.append(other)
        free = [b for b in reached if b not in of_b]
        if not free:
            return [of_a.get(a) == b for a, b, _ in pairs]
        b = max(free, key=reached.__getitem__)
        while b is not None:
            a = came[b]
            of_b[b], of_a[a], b = a, b, of_a.get(a)


@F.pandas_udf(ArrayType(BooleanType()))
def _chosen(groups: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for ledger, portal, evidence in groups:
        yield pd.Series([best_assignment(list(zip(a, b, map(int, e), strict=True))) for a, b, e in zip(ledger, portal, evidence, strict=True)])


def upper_case(text: Column) -> Column:
    """a-z as A-Z; all other characters stay."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def edits(ledger_number: Column, portal_number: Column) -> Column:
    """Characters to change between two numbers, or -1 for more than ``MOST_EDITS``; none if the first contains the second."""
    l, p = strip_leading_zeros(upper_case(ledger_number)), strip_leading_zeros(upper_case(portal_number))
    return F.when((p != "") & F.contains(l, p), 0).otherwise(F.levenshtein(l, p, MOST_EDITS))


def near_rows(led: DataFrame, por: DataFrame) -> DataFrame:
    """Open invoices of one supplier less than ``FULL_EVIDENCE`` days and rupees apart, with both sides' columns, ``days`` and ``rupees``.

    Dates and amounts are cut into steps as wide as two invoices can be apart,
    so that only rows in the same or the next step are compared.
    """

    def step(value: Column) -> Column:
        return F.floor(value / FULL_EVIDENCE)

    def around(at: Column) -> Column:
        return F.explode(F.sequence(at - 1, at + 1))

    a = led.where(F.abs("tally_gross_total") < float("inf")).withColumn("day_step", around(step(F.unix_date("tally_date")))).withColumn("amount_step", around(step(F.col("tally_gross_total"))))
    b = por.where(F.abs("gst_invoice_value") < float("inf")).withColumns({"p_day": step(F.unix_date("gst_date")), "p_amount": step(F.col("gst_invoice_value"))})
    same = (upper_case(a["l_gstin"]) == upper_case(b["p_gstin"])) & (a["day_step"] == b["p_day"]) & (a["amount_step"] == b["p_amount"])
    days, rupees = F.datediff("gst_date", "tally_date"), F.col("gst_invoice_value") - F.col("tally_gross_total")
    return a.join(b, same).withColumns({"days": days, "rupees": rupees}).where(F.abs("days") + F.abs("rupees") < FULL_EVIDENCE)


def near_pairs(led: DataFrame, por: DataFrame) -> DataFrame:
    """Pairs of open invoices with some evidence: both numbers, days, rupees, edits and evidence."""
    compared = near_rows(led, por).withColumn("edits", edits(F.col("tally_invoice_number"), F.col("gst_invoice_number"))).where("edits >= 0")
    evidence = (FULL_EVIDENCE - F.abs("days") - F.abs("rupees") - F.col("edits")).cast("int")
    return compared.withColumn("evidence", evidence).where("evidence > 0").select("ledger_invoice_number", "gst_invoice_number", "days", "rupees", "edits", "evidence")


def settle_open_invoices(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """One row per pair settled in the second pass, and one per invoice that stays open on either side."""
    led, por = (checkpointed(side) for side in unmatched_sides(staged_portal, staged_ledger))
    pairs = checkpointed(near_pairs(led, por))
    a, b = F.concat(F.lit("l"), "ledger_invoice_number"), F.concat(F.lit("p"), "gst_invoice_number")
    heads = connected_components(pairs.select(a.alias("a"), b.alias("b")))
    grouped = pairs.withColumn("node", a).join(heads, "node", "left").withColumn("group", F.coalesce("head", "node"))
    lists = grouped.groupBy("group").agg(F.collect_list(F.struct(*pairs.columns)).alias("pairs"))
    marked = lists.withColumn("chosen", _chosen("pairs.ledger_invoice_number", "pairs.gst_invoice_number", "pairs.evidence"))
    chosen = checkpointed(marked.select(F.explode(F.arrays_zip("pairs", "chosen")).alias("c")).where("c.chosen").select("c.pairs.*").drop("evidence"))

    from_ledger = led.select("ledger_invoice_number", F.col("l_gstin").alias("gstin")).join(chosen, "ledger_invoice_number", "left")
    left_over = por.select("gst_invoice_number", F.col("p_gstin").alias("gstin")).join(chosen, "gst_invoice_number", "left_anti")
    columns = ["ledger_invoice_number", "gst_invoice_number", "gstin", "days", "rupees", "edits"]
    return from_ledger.unionByName(left_over, allowMissingColumns=True).select(columns)
