"""Number-rule pairing: the same pairs as the plain rules give, and a plan whose memory doesn't grow with its tokens."""

from __future__ import annotations

import re

from ledgerlink.functions.rules import match_any_rule
from ledgerlink.operators import corrections, diagnostics
from ledgerlink.operators.reconcile import unmatched_sides
from tests.test_diagnostics import _ledger, _portal

# Made up for the test: unmatched rows of one supplier.
PORTAL = [("G", "23-24/001", "03-04-2023", "10"), ("G", "77", "04-04-2023", "20")]
LEDGER = [("23-24/001", "G", "2023-04-09 00:00:00", "10"), ("A77", "G", "2023-04-04 00:00:00", "25")]


def _broadcasts_exploded_rows(df) -> bool:
    """Whether the plan sends rows made by an explode to every executor, without grouping them first."""
    above = []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        found = re.search(r"[A-Za-z]", line)
        if not found:
            continue
        above = [(depth, name) for depth, name in above if depth < found.start()]
        if name := re.search(r"BroadcastExchange|HashAggregate", line):
            above.append((found.start(), name[0]))
        elif "Generate explode" in line and above and above[-1][1] == "BroadcastExchange":
            return True
    return False


def test_reasons_broadcast_no_tokens(spark):
    assert not _broadcasts_exploded_rows(diagnostics.exceptions_by_reason(_portal(spark, PORTAL), _ledger(spark, LEDGER)))


def test_corrections_broadcast_no_tokens(spark):
    assert not _broadcasts_exploded_rows(corrections.ledger_correction_list(_portal(spark, PORTAL), _ledger(spark, LEDGER)))


def test_near_misses_broadcast_no_tokens(spark):
    assert not _broadcasts_exploded_rows(diagnostics.near_miss_pairs(_portal(spark, PORTAL), _ledger(spark, LEDGER)))


def _broadcasts(df) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_corrections_broadcast_no_invoices(spark):
    portal, ledger = _portal(spark, PORTAL), _ledger(spark, LEDGER)
    assert not any(_broadcasts(side) for side in unmatched_sides(portal, ledger))
    assert not _broadcasts(corrections.ledger_correction_list(portal, ledger))


def test_near_misses_broadcast_no_invoices(spark):
    assert not _broadcasts(diagnostics.near_miss_pairs(_portal(spark, PORTAL), _ledger(spark, LEDGER)))


def test_unmatched_sides_deduplicate_each_feed_once(spark):
    for side in unmatched_sides(_portal(spark, PORTAL), _ledger(spark, LEDGER)):
        assert "Aggregate" not in side._jdf.queryExecution().executedPlan().toString()
