"""Column functions on small edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlink.functions import parse, rules, text


def _one(spark, col, rows, schema="s string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(col).collect()]


def test_strip_whitespace(spark):
    got = _one(spark, text.strip_whitespace(F.col("s")), ["\ta\xa0", "　b c ", "\x1cd\x1f", "", "  "])
    assert got == ["a", "b c", "d", "", ""]


def test_split_helpers(spark):
    assert _one(spark, text.after_last(F.col("s"), "/"), ["a/b/c", "abc", "a/"]) == ["c", "abc", ""]
    assert _one(spark, text.after_first(F.col("s"), "/"), ["a/b/c", "abc"]) == ["b/c", "abc"]
    assert _one(spark, text.strip_leading_zeros(F.col("s")), ["0070", "000"]) == ["70", ""]
    assert _one(spark, text.first_digit_run(F.col("s")), ["A007/9", "ABC"]) == ["007", None]
    assert _one(spark, rules.cut_ledger_number(F.col("s")), ["61 / A", "61/A", "a / b / c"]) == ["61", "61/A", "a"]


def test_dates(spark):
    got = _one(spark, parse.portal_date_or_null(F.col("s")), ["1-4-2023", "03/04/2023", "03.04.2023", "31-02-2023", "1-4-23", ""])
    assert got == [datetime.date(2023, 4, 1), datetime.date(2023, 4, 3), datetime.date(2023, 4, 3), None, None, None]
    got = _one(spark, parse.ledger_date_or_null(F.col("s")), ["2023-04-01 00:00:00", "2023-4-1", "None", "01-04-2023"])
    assert got == [datetime.date(2023, 4, 1), datetime.date(2023, 4, 1), None, None]
    with pytest.raises(Exception, match="31-02-2023"):
        _one(spark, parse.parse_portal_date(F.col("s")), ["31-02-2023"])
    with pytest.raises(Exception, match="None"):
        _one(spark, parse.parse_ledger_date(F.col("s")), ["None"])


def test_amounts_and_rounding(spark):
    got = _one(spark, parse.amount_or_null(F.col("s")), ["16777217", "1e3", "None", "1,000.5", "12d", "-5.25", ".5"])
    assert got == [16777217.0, 1000.0, None, None, None, -5.25, 0.5]
    got = _one(spark, parse.round_amount(F.col("s").cast("double")), ["100.5", "101.5", "-0.4", "2.5000001"])
    assert got == [100.0, 102.0, 0.0, 3.0]
    assert str(got[2]) == "0.0"
    with pytest.raises(Exception, match="1,000.5"):
        _one(spark, parse.parse_amount(F.col("s")), ["1,000.5"])


def test_percent_gap(spark):
    df = spark.createDataFrame([(1.0, 4.0), (-1.0, 4.0), (23.0, 2000.0), (5.0, 0.0), (5.0, None), (-69.0, 969.0)], "d double, t double")
    got = [r[0] for r in df.select(parse.percent_gap(F.col("d"), F.col("t"))).collect()]
    assert got == [25.0, 25.0, 1.2, 100.0, 100.0, 7.1]
    df = spark.createDataFrame([(1.0, 400.0), (-1.0, 400.0)], "d double, t double")
    assert [r[0] for r in df.select(parse.percent_gap(F.col("d"), F.col("t"))).collect()] == [0.3, 0.3]


def _rule(spark, fn, pairs):
    df = spark.createDataFrame(pairs, "l string, p string")
    return [r[0] for r in df.select(fn(F.col("l"), F.col("p"))).collect()]


def test_number_rules(spark):
    assert _rule(spark, rules.match_leading_zeros, [("0042", "42"), ("000", ""), ("000", "0"), ("42", "420")]) == [True, True, True, False]
    assert _rule(spark, rules.match_first_segment, [("X7/A", "X7/B"), ("42", "042/24-25"), ("A/1", "B/1")]) == [True, True, False]
    assert _rule(spark, rules.match_last_segment, [("A/23/77", "B/24/77"), ("12/23-24", "13/23-24"), ("a/", "b/")]) == [True, True, True]
    got = _rule(spark, rules.match_contains, [("INV555X", "555"), ("W-5", "W_5"), ("MH123", "MH\\123"), ("x", ""), ("AB", "A\\B"), ("A\\B", "A\\B"), ("a%b", "a\\%b"), ("ab", "a\\%b")])
    assert got == [True, True, True, True, True, False, True, False]
    assert _rule(spark, rules.match_digit_prefix, [("88-A", "INV88"), ("199", "1"), ("X1", "1"), ("L9", "ABC")]) == [True, True, False, None]
    assert _rule(spark, rules.match_any_rule, [("anything", ""), ("L9", "ABC")]) == [True, False]


def test_audit(spark):
    pairs = [("A/B/X", "C/D/X"), ("0042", "42"), ("W-5", "W_5"), ("", ""), (None, "1"), ("INV555X", "555"), ("L9", "ABC"), ("7/A", "7/B")]
    got = _rule(spark, rules.number_mismatch, pairs)
    assert got == [True, False, True, True, True, False, True, False]
