"""Invoice-number rules.

``l`` is the ledger number after the ``' / '`` cut and ``p`` the portal
number. ``z(x)`` removes leading zeros. All comparisons are case-sensitive and
exact on code points.

The five matching rules decide which candidate pairs (same GSTIN, date and
rounded amount) reconcile; the audit is a stricter second opinion whose
failures are flagged on the published rows. The per-side keys are computed once
per row (``ledger_rule_keys`` / ``portal_rule_keys``) so a join evaluates only
cheap comparisons per pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlink.functions.text import (
    after_first,
    after_last,
    before_first,
    contains_pattern,
    first_digit_run,
    strip_leading_zeros,
)

LEDGER_SUFFIX_SEP = " / "


def cut_ledger_number(raw: Column) -> Column:
    """Ledger number up to its first ``' / '``, or the whole text."""
    return before_first(raw, LEDGER_SUFFIX_SEP)


def stripped_key(x: Column) -> Column:
    """``z(x)``: the key compared by the leading-zeros rule."""
    return strip_leading_zeros(x)


def first_segment_key(x: Column) -> Column:
    """``z`` of the text before the first ``/`` (whole text if none)."""
    return strip_leading_zeros(before_first(x, "/"))


def last_segment_key(x: Column) -> Column:
    """``z`` of the text after the last ``/`` (whole text if none)."""
    return strip_leading_zeros(after_last(x, "/"))


def after_first_slash_key(x: Column) -> Column:
    """``z`` of the text after the first ``/`` (whole text if none); audit only."""
    return strip_leading_zeros(after_first(x, "/"))


def match_leading_zeros(l: Column, p: Column) -> Column:
    return stripped_key(l) == stripped_key(p)


def match_first_segment(l: Column, p: Column) -> Column:
    return first_segment_key(l) == first_segment_key(p)


def match_last_segment(l: Column, p: Column) -> Column:
    return last_segment_key(l) == last_segment_key(p)


def match_contains(l: Column, p: Column) -> Column:
    """``l LIKE '%' || p || '%'`` with ``p``'s wildcards and escapes."""
    return contains_pattern(l, p)


def match_digit_prefix(l: Column, p: Column) -> Column:
    """``l`` starts with the first digit run of ``p``; NULL when ``p`` has no digit."""
    return F.startswith(l, first_digit_run(p))


def match_any_rule(l: Column, p: Column) -> Column:
    """OR of the five rules; a NULL from the digit-prefix rule counts as false."""
    return (
        match_leading_zeros(l, p)
        | match_first_segment(l, p)
        | match_last_segment(l, p)
        | match_contains(l, p)
        | F.coalesce(match_digit_prefix(l, p), F.lit(False))
    )


def audit_passes(l: Column, p: Column) -> Column:
    """The stricter audit: both numbers present and non-empty, and any of six tests.

    Exact equality, equal ``z``, equal ``z`` of the part before the first
    ``/``, equal ``z`` of the part after the first ``/``, literal containment,
    or ``l`` starting with ``p``'s first digit run. Never NULL.
    """
    digits = first_digit_run(p)
    tests = (
        (l == p)
        | (stripped_key(l) == stripped_key(p))
        | (first_segment_key(l) == first_segment_key(p))
        | (after_first_slash_key(l) == after_first_slash_key(p))
        | F.contains(l, p)
        | (digits.isNotNull() & F.coalesce(F.startswith(l, digits), F.lit(False)))
    )
    present = l.isNotNull() & p.isNotNull() & (F.length(l) > 0) & (F.length(p) > 0)
    return F.coalesce(present & tests, F.lit(False))


def number_mismatch(l: Column, p: Column) -> Column:
    """True when the audit does not pass, so every one-sided row is flagged."""
    return ~audit_passes(l, p)


# Names of the precomputed per-side key columns used by the reconciliation join.
LEDGER_KEYS = ("l_z", "l_first", "l_last")
PORTAL_KEYS = ("p_z", "p_first", "p_last", "p_digits")


def ledger_rule_keys(l: Column) -> dict[str, Column]:
    """Per-row ledger keys for the matching rules."""
    return {"l_z": stripped_key(l), "l_first": first_segment_key(l), "l_last": last_segment_key(l)}


def portal_rule_keys(p: Column) -> dict[str, Column]:
    """Per-row portal keys for the matching rules."""
    return {
        "p_z": stripped_key(p),
        "p_first": first_segment_key(p),
        "p_last": last_segment_key(p),
        "p_digits": first_digit_run(p),
    }


def match_any_rule_keyed(l: Column, p: Column, lk: dict[str, Column], pk: dict[str, Column]) -> Column:
    """``match_any_rule`` over precomputed keys; same result, cheaper per pair."""
    return (
        (lk["l_z"] == pk["p_z"])
        | (lk["l_first"] == pk["p_first"])
        | (lk["l_last"] == pk["p_last"])
        | contains_pattern(l, p)
        | F.coalesce(F.startswith(l, pk["p_digits"]), F.lit(False))
    )
