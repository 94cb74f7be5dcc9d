"""Text functions on Spark columns.

Every function maps Columns to a Column built from Spark built-ins, so the
expressions stay inside whole-stage code generation. The names describe the
exact semantics the reconciliation needs, which often differ from the
same-named Spark function (for example ``F.trim`` only removes spaces).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts, in code point order:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators 0x1C-0x1F, space, next line, no-break space,
# ogham space mark, the spaces 0x2000-0x200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regular-expression metacharacters of a LIKE pattern.
LIKE_META = r"[%_\\]"


def strip_whitespace(col: Column) -> Column:
    """Remove Unicode white space at both ends, like Python's ``str.strip()``."""
    return F.trim(col, F.lit(UNICODE_WHITESPACE))


def staged_text(col: Column, empty: str) -> Column:
    """A staged text cell: NULL becomes ``empty``, then both ends are stripped."""
    return strip_whitespace(F.coalesce(col, F.lit(empty)))


def split_part(col: Column, sep: str, n: int) -> Column:
    """Field ``n`` (1-based, negative from the end) of ``col`` split at the literal ``sep``.

    The whole text when ``sep`` does not occur.
    """
    return F.split_part(col, F.lit(sep), F.lit(n))


def before_first(col: Column, sep: str) -> Column:
    """Text up to the first ``sep``, or the whole text."""
    return split_part(col, sep, 1)


def after_last(col: Column, sep: str) -> Column:
    """Text after the last ``sep``, or the whole text."""
    return split_part(col, sep, -1)


def after_first(col: Column, sep: str) -> Column:
    """Text after the first ``sep``, or the whole text (Python's ``s.split(sep, 1)[-1]``)."""
    return F.element_at(F.split(col, re.escape(sep), 2), -1)


def strip_leading_zeros(col: Column) -> Column:
    """Drop every leading ``'0'``; ``'000'`` becomes the empty text."""
    return F.ltrim(col, F.lit("0"))


def first_digit_run(col: Column) -> Column:
    """The first maximal run of ASCII digits, or NULL when there is none."""
    return F.regexp_substr(col, F.lit("[0-9]+"))


def like_pattern(col: Column) -> Column:
    """The containment pattern ``'%' || p || '%'`` with needless backslashes dropped.

    A backslash before another backslash, ``%`` or ``_`` keeps that character
    literal; any other backslash is dropped, so Spark's LIKE (which rejects
    unknown escapes) reads the pattern the way the number rules define it.
    """
    cleaned = F.regexp_replace(col, r"(\\[\\%_])|\\", "$1")
    return F.concat(F.lit("%"), cleaned, F.lit("%"))


def has_like_meta(col: Column) -> Column:
    """True when the text holds a LIKE metacharacter (``%``, ``_`` or a backslash)."""
    return F.regexp_like(col, F.lit(LIKE_META))


def contains_pattern(text: Column, pattern_source: Column) -> Column:
    """``text LIKE '%' || pattern_source || '%'``, with a literal fast path.

    Spark compiles a non-literal LIKE pattern for every row, so sources without
    metacharacters use a plain substring test, which gives the same answer.
    """
    return F.when(~has_like_meta(pattern_source), F.contains(text, pattern_source)).otherwise(
        F.like(text, like_pattern(pattern_source))
    )


def literal_segments(col: Column) -> Column:
    """The runs of a LIKE pattern source that hold no metacharacter.

    Each run is a literal piece of the pattern, so any text that the pattern
    matches contains every run. Used to turn containment into equality keys.
    """
    return F.filter(F.split(col, LIKE_META), lambda s: F.length(s) > 0)


def longest_literal_segment(col: Column) -> Column:
    """The longest literal run of a pattern source (first on ties), or NULL if none."""
    segs = literal_segments(col)
    best = F.array_max(
        F.transform(
            segs,
            lambda s, i: F.struct(F.length(s).alias("n"), (-i).alias("i"), s.alias("s")),
        )
    )
    return best.getField("s")
