"""Single vouchers that book several portal invoices at once.

Which invoices a voucher pays is a subset-sum question: which of the
supplier's open invoices of the past month add up to its total? The sums that
one supplier's invoices can reach are kept as two bit sets, one for sums that
some set of invoices has and one for sums that several have. They are worked
out once for all vouchers of a day, and no further than until every total is
known to be ambiguous, which many invoices soon make it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ledgerlink.operators.reconcile import unmatched_sides
from ledgerlink.session import checkpointed

# A voucher covers invoices of so many days before it.
DAYS_BACK = 31
# Totals above this are searched sum by sum, since a bit set would be too large.
LARGEST_BIT_SET = 1 << 32


def _sums(values: Sequence[int], totals: set[int]) -> dict[int, int]:
    """In how many ways ``values`` add up to each total: none, one, or 2 for more."""
    largest = max(totals)
    if largest > LARGEST_BIT_SET:
        ways, left = {0: 1}, sum(values)
        for v in values:
            left -= v
            longer = dict(ways)
            for s, n in ways.items():
                if s + v <= largest:
                    longer[s + v] = min(2, longer.get(s + v, 0) + n)
            ways = {s: n for s, n in longer.items() if s + left >= min(totals)}
        return {t: ways.get(t, 0) for t in totals}
    inside, asked = (1 << largest + 1) - 1, sum(1 << t for t in totals)
    some, several = 1, 0
    for v in values:
        moved = some << v & inside
        several |= several << v & inside | some & moved
        some |= moved
        if several & asked == asked:
            break
    return {t: (some >> t & 1) + (several >> t & 1) for t in totals}


def _only_set(values: Sequence[int], total: int) -> list[int]:
    """The places of the one set of ``values`` that adds up to ``total``."""
    chosen, stop = [], len(values)
    while total:
        # The last value of the set is the first without which the total can't be reached.
        low, high = 0, stop
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if _sums(values[:middle], {total})[total] else (middle, high)
        chosen.append(low)
        total, stop = total - values[low], low
    return chosen


def covered_places(values: Sequence[int], totals: Sequence[int]) -> list[list[int] | None]:
    """For each total, the places of the only set of ``values`` (positive) that adds up to it; null if there is none, or more than one."""
    order = sorted((v, i) for i, v in enumerate(values) if v <= max(totals))
    ordered = [v for v, _ in order]
    reachable = {t for t in totals if 0 < t <= sum(ordered)}
    ways = _sums(ordered, reachable) if reachable else {}
    return [[order[i][1] for i in _only_set(ordered, t)] if ways.get(t) == 1 else None for t in totals]


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def _covered(values: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for choices, totals in values:
        yield pd.Series([covered_places([int(v) for v in c], [int(t) for t in some]) for c, some in zip(choices, totals, strict=True)])


def bulk_vouchers(staged_portal: DataFrame, staged_ledger: DataFrame, days_back: int = DAYS_BACK) -> DataFrame:
    """One row per portal invoice that an unmatched voucher covers together with others.

    A voucher is listed if exactly one set of its supplier's unmatched invoices
    dated up to ``days_back`` days before it adds up to its total, and that set
    has two invoices or more.
    """
    led, por = unmatched_sides(staged_portal, staged_ledger)
    finite = F.abs("tally_gross_total") < float("inf")
    led = checkpointed(led.where((F.col("tally_gross_total") > 0) & finite).select(F.col("l_gstin").alias("gstin"), "tally_date", "ledger_invoice_number", "tally_gross_total"))
    por = por.where((F.col("gst_invoice_value") > 0) & (F.col("gst_invoice_value") < float("inf")))

    # Dates in one span of days_back + 1 days, or in the next, are never further apart than they may be by much.
    def span(date: str):
        return F.floor(F.unix_date(date) / (days_back + 1))

    days = led.select("gstin", "tally_date").distinct().withColumn("span", F.explode(F.array(span("tally_date"), span("tally_date") - 1)))
    choices = por.select(F.col("p_gstin").alias("gstin"), span("gst_date").alias("span"), F.struct("gst_invoice_number", "gst_date", "gst_invoice_value").alias("invoice"))
    back = F.datediff("tally_date", "invoice.gst_date")
    offered = days.join(choices, ["gstin", "span"]).where(back.between(0, days_back)).groupBy("gstin", "tally_date").agg(F.collect_list("invoice").alias("invoices"))
    asked = led.groupBy("gstin", "tally_date").agg(F.collect_list(F.struct("ledger_invoice_number", "tally_gross_total")).alias("vouchers"))
    groups = offered.where(F.size("invoices") > 1).join(asked, ["gstin", "tally_date"])
    whole = [F.transform(F.col(c), lambda v: v.cast("decimal(38,0)").cast("string")) for c in ("invoices.gst_invoice_value", "vouchers.tally_gross_total")]
    found = groups.withColumn("places", _covered(*whole))
    each = found.select("gstin", "tally_date", "invoices", F.explode(F.arrays_zip("vouchers", "places")).alias("v")).where(F.size("v.places") > 1)
    covered = each.select("gstin", "tally_date", "v.vouchers.*", F.explode(F.transform("v.places", lambda i: F.get("invoices", i))).alias("i"))
    return covered.select("ledger_invoice_number", "i.gst_invoice_number", "gstin", "tally_date", "i.gst_date", "tally_gross_total", "i.gst_invoice_value")
