"""The tax credit to claim each month.

The credit of an invoice is due once it is both booked and reported, and is
carried forward until then. Invoices are those that settle one-to-one, so no
credit counts twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.operators.closes import month_number
from ledgerlink.operators.dedupe import LEDGER_SURVIVOR_ORDER, PORTAL_SURVIVOR_ORDER, keep_first
from ledgerlink.operators.settlement import settle_invoices
from ledgerlink.operators.taxes import HEADS, reconcile_taxes
from ledgerlink.session import checkpointed


def first_arrivals(staged: DataFrame, number: str, order: Sequence[str], arrived: str) -> DataFrame:
    """Per ``number``, the month in which a row equal to its survivor first arrived.

    The survivor is least in ``order``, as in deduplication, so the least row with its
    arrival behind these columns is the earliest of those equal to it. Rows without a time come last.
    """
    times = staged.withColumn("_untimed", F.col(arrived).isNull())
    return keep_first(times, [number], [*order, "_untimed", arrived]).select(number, month_number(F.col(arrived)).alias("month"))


def _month_start(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def monthly_credit_claim(staged_portal: DataFrame, staged_ledger: DataFrame, tax_entries: DataFrame) -> DataFrame:
    """One row per month, without gaps: invoices and taxes to claim, and the booked tax carried forward.

    ``staged_portal`` carries ``received_at`` and the tax columns of the
    records, ``staged_ledger`` carries ``exported_at``. A month without claims
    has zeros.
    """
    taxes = checkpointed(reconcile_taxes(staged_portal, staged_ledger, tax_entries))
    booked_tax = reduce(Column.__add__, [F.col(f"ledger_{h}") for h in HEADS])
    # An invoice with several matches has one row for each, all with the same taxes of its own.
    by_ledger = taxes.where("ledger_invoice_number IS NOT NULL").groupBy("ledger_invoice_number").agg(F.max(booked_tax).alias("booked_tax"))
    by_portal = taxes.where("gst_invoice_number IS NOT NULL").groupBy("gst_invoice_number").agg(*[F.max(f"portal_{h}").alias(h) for h in HEADS])

    booked = first_arrivals(staged_ledger, "invoice_number", LEDGER_SURVIVOR_ORDER, "exported_at")
    booked = checkpointed(booked.select(F.col("invoice_number").alias("ledger_invoice_number"), F.col("month").alias("booked")).join(by_ledger, "ledger_invoice_number"))
    reported = first_arrivals(staged_portal, "number", PORTAL_SURVIVOR_ORDER, "received_at")
    reported = checkpointed(reported.select(F.col("number").alias("gst_invoice_number"), F.col("month").alias("reported")))

    settled = settle_invoices(staged_portal, staged_ledger).where("status = 'settled'").select("ledger_invoice_number", "gst_invoice_number")
    claims = settled.join(booked, "ledger_invoice_number").join(reported, "gst_invoice_number").join(by_portal, "gst_invoice_number")
    claimed = claims.groupBy(F.greatest("booked", "reported").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), *[F.sum(h).alias(h) for h in HEADS], (-F.sum("booked_tax")).alias("change")
    )
    added = booked.groupBy(F.col("booked").alias("month")).agg(F.sum("booked_tax").alias("change"))
    seen = booked.select(F.col("booked").alias("month")).union(reported.select("reported"))
    months = seen.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("month"))

    changes = claimed.unionByName(added, allowMissingColumns=True).unionByName(months, allowMissingColumns=True)
    by_month = changes.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("invoices", *HEADS, "change")])
    so_far = F.sum("change").over(Window.orderBy("month"))
    return by_month.select(_month_start(F.col("month")).alias("month"), "invoices", *[F.col(h).cast("double").alias(h) for h in HEADS], so_far.cast("double").alias("carried_forward"))
