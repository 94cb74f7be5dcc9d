"""The one field of an unmatched ledger invoice whose correction would make it match.

Matching makes four tests: equal GSTIN, equal date, equal rounded amount, and
a number rule. Two unmatched rows never pass all four, so rows that pass
three of them fail exactly the remaining one, which is joined on the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.operators.reconcile import unmatched_sides
from ledgerlink.operators.rule_join import rule_pairs
from ledgerlink.session import checkpointed

COUNTERPART = ("gst_invoice_number", "p_gstin", "gst_date", "gst_invoice_value")


def ledger_correction_list(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Per unmatched ledger row with a counterpart: the field to correct and the counterpart.

    Fields are preferred in the order number, gstin, amount, date, then the
    least portal number. Ledger rows without a counterpart are left out.
    """
    led, por = (checkpointed(side) for side in unmatched_sides(staged_portal, staged_ledger))
    # Equal in everything but the number: any portal row of the key group
    # serves, so only the least of each group is joined.
    least = por.groupBy("p_gstin", "gst_date", "gst_invoice_value").agg(
        F.min("gst_invoice_number").alias("gst_invoice_number")
    )
    same_keys = (
        (F.col("l_gstin") == F.col("p_gstin"))
        & (F.col("tally_date") == F.col("gst_date"))
        & (F.col("tally_gross_total") == F.col("gst_invoice_value"))
    )
    by_field = {
        "number": led.hint("merge").join(least, same_keys),
        "gstin": rule_pairs(led, por, ["tally_date", "tally_gross_total"], ["gst_date", "gst_invoice_value"]),
        "amount": rule_pairs(led, por, ["l_gstin", "tally_date"], ["p_gstin", "gst_date"]),
        "date": rule_pairs(led, por, ["l_gstin", "tally_gross_total"], ["p_gstin", "gst_invoice_value"]),
    }
    found = [
        pairs.select(
            "ledger_invoice_number",
            "l_gstin",
            F.struct(F.lit(order).alias("order"), *COUNTERPART, F.lit(field).alias("field")).alias("_c"),
        )
        for order, (field, pairs) in enumerate(by_field.items())
    ]
    best = reduce(DataFrame.unionByName, found).groupBy("ledger_invoice_number", "l_gstin").agg(F.min("_c").alias("_c"))
    return best.select(
        "ledger_invoice_number",
        F.col("_c.field").alias("field"),
        F.col("l_gstin").alias("ledger_gstin"),
        F.col("_c.gst_invoice_number").alias("gst_invoice_number"),
        F.col("_c.p_gstin").alias("portal_gstin"),
        F.col("_c.gst_date").alias("gst_date"),
        F.col("_c.gst_invoice_value").alias("gst_invoice_value"),
    )
