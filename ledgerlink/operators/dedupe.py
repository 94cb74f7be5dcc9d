"""One row per invoice number on each side, with a fixed survivor.

Deduplication keeps the row that sorts first on a fixed list of text columns
(binary order). It is expressed as ``min`` of a struct per number, a plain
hash aggregate: Spark combines map-side before the shuffle, so a number held
by a large share of the rows (such as ``'None'`` from empty cells) is reduced
to one row per task before it moves, and no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Survivor order for ledger rows sharing an invoice number.
LEDGER_SURVIVOR_ORDER = ("gstin", "date", "gross_total", "value", "supplier", "particulars")
# Survivor order for portal rows sharing a number.
PORTAL_SURVIVOR_ORDER = ("gstin", "date", "value")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row least in ``order`` (binary text order).

    Rows tied on ``order`` must agree on every returned column; the result then
    does not depend on partitioning or arrival order.
    """
    best = F.min(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in order])


def dedupe_ledger(staged: DataFrame, keys: Sequence[str] = ("invoice_number",)) -> DataFrame:
    """One staged ledger row per raw invoice number across all suppliers and workbooks.

    ``particulars`` come last in the order, so rows without them have the same survivors.
    """
    return keep_first(staged, keys, [c for c in LEDGER_SURVIVOR_ORDER if c not in keys and c in staged.columns])


def dedupe_portal(staged: DataFrame, keys: Sequence[str] = ("number",)) -> DataFrame:
    """One staged portal row per number across all suppliers, files and periods."""
    return keep_first(staged, keys, [c for c in PORTAL_SURVIVOR_ORDER if c not in keys])


def lookup_supplier(staged_ledger: DataFrame) -> DataFrame:
    """Supplier name per ledger GSTIN: the least staged supplier text.

    Computed from every staged ledger row, before deduplication. One row per
    distinct ledger GSTIN, so its size follows the number of suppliers, not of
    invoices.
    """
    return staged_ledger.groupBy("gstin").agg(F.min("supplier").alias("supplier"))


def portal_supplier_names(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """One row per distinct portal GSTIN with its looked-up supplier, NULL if unknown."""
    gstins = staged_portal.select("gstin").distinct()
    return gstins.join(lookup_supplier(staged_ledger), "gstin", "left")
