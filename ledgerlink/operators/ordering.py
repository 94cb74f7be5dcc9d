"""Publishing order of the result tables, and a distributed row position.

Positions are assigned without a single-partition window: the rows are range
partitioned and sorted, materialized once, and each row's position is its
index within its partition plus the sizes of all earlier partitions. Only the
per-partition counts (one row per partition) are combined on one side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import checkpointed

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def detail_order() -> list[Column]:
    """Invoice date (portal, else ledger), GSTIN, then a total tie-break, NULLs last."""
    return [
        F.coalesce("gst_date", "tally_date").asc_nulls_last(),
        F.col("gstin").asc_nulls_last(),
        F.col("gst_invoice_number").asc_nulls_last(),
        F.col("tally_invoice_number").asc_nulls_last(),
        F.col("tally_gross_total").asc_nulls_last(),
        F.col("tally_invoice_value").asc_nulls_last(),
        F.col("gst_invoice_value").asc_nulls_last(),
        F.col("supplier").asc_nulls_last(),
    ]


def suppliers_by_total_order() -> list[Column]:
    """Ledger total descending (portal total for suppliers absent from the books)."""
    return [
        F.coalesce("_ledger_sum", "_portal_sum").desc_nulls_last(),
        F.col("supplier").asc_nulls_last(),
        F.col("gstin").asc_nulls_last(),
    ]


def suppliers_by_gap_order(ledger_total: str = "tally_invoice_not_matched_total") -> list[Column]:
    """Absolute gap descending, then ledger total descending, then supplier and GSTIN."""
    return [
        F.abs("tally_diff_gst_value").desc_nulls_last(),
        F.col(ledger_total).desc_nulls_last(),
        F.col("supplier").asc_nulls_last(),
        F.col("gstin").asc_nulls_last(),
    ]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order``.

    The sort is a range-partitioned distributed sort. Each row's partition
    and index within it are taken from ``monotonically_increasing_id`` right
    after the sort and stored with the row, so the counts and offsets do not
    depend on how the stored rows are read back.
    """
    sorted_rows = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    sorted_rows = checkpointed(sorted_rows)
    part = F.shiftright("_rid", _PARTITION_SHIFT)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over them is tiny.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    local = F.col("_rid") - F.shiftleft(part, _PARTITION_SHIFT)
    out = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    out = out.select((F.col("_offset") + local + 1).alias(name), *[F.col(c) for c in df.columns])
    return out
