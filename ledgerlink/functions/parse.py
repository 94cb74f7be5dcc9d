"""Typing of staged text: dates, amounts, rounding and the percent gap.

Staged feeds are all text. These functions read them with explicit grammars
and fail loudly: a value that cannot be read raises an error that names the
value instead of silently becoming NULL, because a NULL amount or date would
quietly turn a matched invoice into an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first portal dates: one- or two-digit day and month, four-digit year,
# each separated by '-', '/' or '.' ('03-04-2023', '3/4/2023', '03.04.2023').
PORTAL_DATE = r"^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})$"

# Year-first ledger dates: the leading 'YYYY-M-D' prefix; a time may follow.
LEDGER_DATE_PREFIX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# A decimal floating-point literal without surrounding white space: optional
# sign, digits with an optional fraction (or a bare fraction), optional
# exponent; or NaN / Infinity.
AMOUNT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:infinity|inf|nan)$"


def portal_date_or_null(text: Column) -> Column:
    """The portal date, or NULL when ``text`` is not a valid day-first date."""
    dashed = F.regexp_replace(text, r"[/.]", "-")
    return F.when(F.regexp_like(text, F.lit(PORTAL_DATE)), F.try_to_date(dashed, "d-M-yyyy"))


def ledger_date_or_null(text: Column) -> Column:
    """The ledger date from its ``YYYY-M-D`` prefix, or NULL when there is none."""
    prefix = F.regexp_extract(text, LEDGER_DATE_PREFIX, 0)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-M-d"))


def amount_or_null(text: Column) -> Column:
    """``text`` read as a 64-bit float, or NULL when it is not a number."""
    return F.when(F.regexp_like(text, F.lit(AMOUNT)), text.try_cast("double"))


def _or_fail(value: Column, text: Column, what: str, never: Column) -> Column:
    """``value``, or an error naming ``text`` when it is NULL.

    Written as ``coalesce(value, raise_error(...), never)``: the error is
    raised before ``never`` (a literal of the same type) could be reached, and
    the literal makes the result non-nullable, so the optimizer infers no
    ``IS NOT NULL`` filter on it that would evaluate the parsing a second time.
    """
    message = F.concat(F.lit(f"cannot read {what} from staged text '"), F.coalesce(text, F.lit("NULL")), F.lit("'"))
    return F.coalesce(value, F.raise_error(message), never)


def parse_portal_date(text: Column) -> Column:
    """Day-first portal date; raises an error naming the text if it is unreadable."""
    return _or_fail(portal_date_or_null(text), text, "a day-first date", F.to_date(F.lit("1900-01-01")))


def parse_ledger_date(text: Column) -> Column:
    """Year-first ledger date; raises an error naming the text if it is unreadable."""
    return _or_fail(ledger_date_or_null(text), text, "a year-first date", F.to_date(F.lit("1900-01-01")))


def parse_amount(text: Column) -> Column:
    """Amount as a double; raises an error naming the text if it is unreadable."""
    return _or_fail(amount_or_null(text), text, "an amount", F.lit(0.0))


def round_amount(x: Column) -> Column:
    """Round to a whole number with halves to even; ``-0.0`` is written as ``0.0``."""
    return F.rint(x) + F.lit(0.0)


def percent_gap(diff: Column, ledger_sum: Column) -> Column:
    """``|diff| * 100 / ledger_sum`` to one decimal, halves away from zero.

    ``diff`` and ``ledger_sum`` are sums of whole numbers, so the quotient is
    computed exactly in integer arithmetic: ``(2000|d| + |t|) div (2|t|) / 10``.
    The result is 100.0 when ``ledger_sum`` is 0 or NULL.
    """
    d = F.abs(diff.cast("decimal(38,0)"))
    t = F.abs(ledger_sum.cast("decimal(38,0)"))
    tenths = F.call_function("div", d * F.lit(2000) + t, t * F.lit(2))
    return F.when(ledger_sum.isNull() | (ledger_sum == 0), F.lit(100.0)).otherwise(
        tenths.cast("double") / F.lit(10.0)
    )
