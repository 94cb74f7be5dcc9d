"""Replaying the monthly closes of a reconciliation from the rows' arrival times.

At each month's end a run sees only the rows received by then. Running the
reconciliation once per month would read everything again for each close.
Instead every surviving row gets the span of months over which it survives,
both sides are matched once over all their survivors, and a pair counts in
the months that its two spans share. Months are numbered (year * 12 + month - 1),
and a row holds at most one entry per month, so groups stay small whatever
the number of rows behind an invoice number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.operators.dedupe import LEDGER_SURVIVOR_ORDER, PORTAL_SURVIVOR_ORDER
from ledgerlink.operators.reconcile import ledger_side, match_condition, portal_side
from ledgerlink.session import checkpointed


def month_number(arrived: Column) -> Column:
    """The UTC calendar month of a timestamp, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(arrived) / 86400).cast("int"))
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def survivors_over_time(staged: DataFrame, key: str, order: Sequence[str], arrived: str, last_month: int) -> DataFrame:
    """Each row that survives deduplication at some close, with its months ``since`` to ``until``.

    The survivor at a close is the row least in ``order`` among those arrived
    by then, so it changes only in a month that brings a lesser row.
    """
    by_month = staged.groupBy(key, month_number(F.col(arrived)).alias("since")).agg(
        F.min(F.struct(*order)).alias("_new")
    )
    so_far = Window.partitionBy(key).orderBy("since")
    best = by_month.withColumn("_before", F.min("_new").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    changes = best.where(F.col("_before").isNull() | (F.col("_new") < F.col("_before")))
    until = F.coalesce(F.lead("since").over(so_far) - 1, F.lit(last_month))
    return changes.withColumn("until", until).select(key, *[F.col("_new")[c].alias(c) for c in order], "since", "until")


def _months_by_state(side: DataFrame, pairs: DataFrame, key: str, since: str, until: str) -> DataFrame:
    """``side`` with the months in which each survivor is matched and those in which it is open."""
    spans = pairs.groupBy(key, since).agg(F.collect_set(F.struct("from", "to")).alias("_spans"))
    matched = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["from"], s["to"]))))
    joined = side.join(spans, [key, since], "left").withColumn(
        "matched", F.coalesce(matched, F.array().cast("array<int>"))
    )
    return joined.withColumn("open", F.array_except(F.sequence(since, until), F.col("matched")))


def monthly_close_history(staged_portal: DataFrame, staged_ledger: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """One row per month from ``first_month`` to ``last_month``: matched pairs, open rows and their totals.

    ``staged_portal`` carries ``received_at`` and ``staged_ledger``
    ``exported_at``. ``cleared`` counts the raw ledger numbers that were open
    at the previous close and are matched at this one.
    """
    ledger = survivors_over_time(staged_ledger, "invoice_number", LEDGER_SURVIVOR_ORDER, "exported_at", last_month)
    portal = survivors_over_time(staged_portal, "number", PORTAL_SURVIVOR_ORDER, "received_at", last_month)
    ledger = ledger.withColumnsRenamed({"since": "l_since", "until": "l_until"})
    portal = portal.withColumnsRenamed({"since": "p_since", "until": "p_until"})
    led = checkpointed(ledger_side(ledger, deduplicated=True, keep=["l_since", "l_until"]))
    por = checkpointed(portal_side(portal, deduplicated=True, keep=["p_since", "p_until"]))
    together = (led["l_since"] <= por["p_until"]) & (por["p_since"] <= led["l_until"])
    pairs = checkpointed(
        led.join(por, match_condition(led, por) & together).select(
            "ledger_invoice_number",
            "gst_invoice_number",
            "l_since",
            "p_since",
            F.greatest("l_since", "p_since").alias("from"),
            F.least("l_until", "p_until").alias("to"),
        )
    )
    led = checkpointed(_months_by_state(led, pairs, "ledger_invoice_number", "l_since", "l_until"))
    por = _months_by_state(por, pairs, "gst_invoice_number", "p_since", "p_until")

    # A number's survivor may change between two closes, so clearing is
    # judged over all survivors of the number.
    numbers = led.groupBy("ledger_invoice_number").agg(
        F.flatten(F.collect_list("matched")).alias("matched"), F.flatten(F.collect_list("open")).alias("open")
    )
    cleared = F.filter("matched", lambda m: F.array_contains("open", m - 1))

    def count(rows: DataFrame, months: Column, name: str) -> DataFrame:
        return rows.select(F.explode(months).alias("month")).groupBy("month").agg(F.count(F.lit(1)).alias(name))

    def count_open(rows: DataFrame, amount: str, name: str) -> DataFrame:
        months = rows.select(F.explode("open").alias("month"), F.col(amount).alias("_amount")).groupBy("month")
        return months.agg(F.count(F.lit(1)).alias(name), F.sum("_amount").alias(f"{name}_total"))

    out = staged_portal.sparkSession.range(first_month, last_month + 1).select(F.col("id").cast("int").alias("month"))
    for part in (
        count(pairs, F.sequence("from", "to"), "matched"),
        count_open(led, "tally_gross_total", "ledger_open"),
        count_open(por, "gst_invoice_value", "portal_open"),
        count(numbers, cleared, "cleared"),
    ):
        out = out.join(part, "month", "left")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    counts = ("matched", "ledger_open", "portal_open")
    return out.select(
        first_day.alias("close_month"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("ledger_open_total", "portal_open_total")],
        F.coalesce("cleared", F.lit(0)).cast("bigint").alias("cleared"),
    )
