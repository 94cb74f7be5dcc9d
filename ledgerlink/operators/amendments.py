"""Vouchers overtaken by an amendment: the portal's value has changed since the books were exported.

The values that the portal gave for an invoice form a history, each valid from
the time it was received until the next one. A voucher is joined to the value
that was valid when its workbook was exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.text import strip_leading_zeros
from ledgerlink.operators.staging import normalize_ledger, normalize_portal


def value_history(staged_portal: DataFrame) -> DataFrame:
    """The values of each portal invoice (p_gstin, p_number): ``since`` (inclusive), ``until`` (exclusive, null if still valid), and the present one.

    Numbers count without leading zeros. Of values received at one time the
    highest holds.
    """
    values = (
        normalize_portal(staged_portal)
        .groupBy(F.col("gstin").alias("p_gstin"), strip_leading_zeros(F.col("number")).alias("p_number"), F.col("received_at").alias("since"))
        .agg(F.max("gst_invoice_value").alias("value_then"))
    )
    in_time = Window.partitionBy("p_gstin", "p_number").orderBy("since")
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return values.withColumn("until", F.lead("since").over(in_time)).withColumn("value_now", F.last("value_then").over(whole))


def overtaken_vouchers(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Vouchers whose invoice had a value when their workbook was exported that isn't its value now.

    ``staged_portal`` carries ``received_at`` and ``staged_ledger``
    ``exported_at``. Every voucher counts, also those that deduplication drops.
    """
    outdated = value_history(staged_portal).where("value_then != value_now")
    valid = (
        (F.col("gstin") == F.col("p_gstin"))
        & (strip_leading_zeros(F.col("tally_invoice_number")) == F.col("p_number"))
        & (F.col("exported_at") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("exported_at") < F.col("until")))
    )
    return (
        normalize_ledger(staged_ledger)
        .join(outdated, valid)
        .select("workbook", "sheet_row", "gstin", "tally_invoice_number", "tally_gross_total", F.col("value_then").alias("value_when_booked"), "value_now")
    )
