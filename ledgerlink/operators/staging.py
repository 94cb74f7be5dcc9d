"""Staging and typing of the two feeds.

Staged feeds are all text and never NULL: an empty portal field is ``''`` and
an empty ledger cell is the text ``'None'``, as the exports are read. That
matters downstream: presence of a side in the reconciliation is decided by
NULLs that only the outer join produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.parse import (
    parse_amount,
    parse_ledger_date,
    parse_portal_date,
    round_amount,
)
from ledgerlink.functions.rules import cut_ledger_number
from ledgerlink.functions.text import staged_text

PORTAL_FIELDS = ("gstin", "number", "date", "value")
LEDGER_CELLS = ("date", "particulars", "supplier", "invoice_number", "gstin", "value", "gross_total")

# Sheet rows 1-7 hold titles and headers; the last row of a sheet is dropped.
FIRST_DATA_ROW = 8


def stage_portal(records: DataFrame) -> DataFrame:
    """Trim the four portal fields (NULL read as ``''``); other columns pass through."""
    return records.withColumns({c: staged_text(F.col(c), "") for c in PORTAL_FIELDS})


def workbook_is_read(name: Column) -> Column:
    """Workbook names a run reads: directly in the folder, ``.xlsx``, not a ``~`` lock file."""
    return name.endswith(".xlsx") & ~name.startswith("~") & ~F.contains(name, F.lit("/"))


def stage_ledger_sheets(
    sheet_rows: DataFrame, first_row: int = FIRST_DATA_ROW, keep: Sequence[str] = ()
) -> DataFrame:
    """Data rows of decoded purchase-register sheets as seven stripped texts.

    ``sheet_rows`` has one row per sheet row with ``workbook``, ``sheet_row``,
    ``last_row`` and the cells A to G. Rows ``first_row <= sheet_row < last_row``
    of workbooks that a run reads are kept; an empty cell becomes ``'None'``.
    Further columns named in ``keep`` pass through.
    """
    kept = sheet_rows.where(
        workbook_is_read(F.col("workbook"))
        & (F.col("sheet_row") >= first_row)
        & (F.col("sheet_row") < F.col("last_row"))
    )
    return kept.select(
        "workbook",
        "sheet_row",
        *[staged_text(F.col(c), "None").alias(c) for c in LEDGER_CELLS],
        *keep,
    )


def normalize_ledger(staged: DataFrame) -> DataFrame:
    """Type staged ledger rows: date, cut number and both amounts rounded half to even."""
    return staged.withColumns(
        {
            "tally_invoice_number": cut_ledger_number(F.col("invoice_number")),
            "tally_date": parse_ledger_date(F.col("date")),
            "tally_invoice_value": round_amount(parse_amount(F.col("value"))),
            "tally_gross_total": round_amount(parse_amount(F.col("gross_total"))),
        }
    )


def normalize_portal(staged: DataFrame) -> DataFrame:
    """Type staged portal rows: day-first date and the value rounded half to even."""
    return staged.withColumns(
        {
            "gst_invoice_number": F.col("number"),
            "gst_date": parse_portal_date(F.col("date")),
            "gst_invoice_value": round_amount(parse_amount(F.col("value"))),
        }
    )
