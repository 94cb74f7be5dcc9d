"""Alerts for open items: falling due, clearing, late rows, repeats and restarts."""

from __future__ import annotations

import datetime
import random

import pytest

from ledgerlink.streaming import alerts

PORTAL = "gstin string, number string, date string, value string, received_at timestamp"
LEDGER = (
    "workbook string, sheet_row int, date string, particulars string, supplier string, invoice_number string, "
    "gstin string, value string, gross_total string, last_row int, exported_at timestamp"
)
UTC = datetime.timezone.utc


def _day(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1, tzinfo=UTC) + datetime.timedelta(days=n)


# Made-up feeds: (number, invoice day, days after 1 January on which a row arrives).
PORTAL_ROWS = [("1", 1, 5), ("1", 1, 2), ("2", 2, 0), ("3", 3, 50), ("5", 5, 90), ("6", 6, 31), ("6", 6, 31)]
LEDGER_ROWS = [("1", 1, 3), ("2", 2, 31), ("3", 3, 20), ("4", 4, 10), ("6", 6, 1), ("title", None, 80)]

# Item 3 of the ledger opens on day 20 and its portal record comes exactly on day 50, in time;
# so does ledger item 6, from day 1 to 31. Portal item 2 waits from day 0 to 31, too long.
EXPECTED = {("portal", "2"): (0, 31), ("ledger", "4"): (10, None)}


def _feeds(spark, portal, ledger):
    records = [(" G1 ", n, f"{d:02d}-01-2024", "100.4", _day(t)) for n, d, t in portal]
    sheets = [
        ("a.xlsx", 9 if d else 1, f"2024-01-{d:02d} 00:00:00" if d else "Purchase register", "Purchase", "Alpha", n, "G1", "90", "100", 99, _day(t))
        for n, d, t in ledger
    ]
    return alerts.both_feeds(spark.createDataFrame(records, PORTAL), spark.createDataFrame(sheets, LEDGER))


def _found(df):
    return {
        (r.side, r.invoice_number): tuple(t and (t.astimezone(UTC) - _day(0)).days for t in (r.opened_at, r.cleared_at))
        for r in df.collect()
    }


def _replayed(changes):
    state = {}
    for r in sorted(changes.collect(), key=lambda r: r.batch):
        key = r.side, r.invoice_number
        assert (key in state) == (r.change != "raised")
        state[key] = tuple(t and (t.astimezone(UTC) - _day(0)).days for t in (r.opened_at, r.cleared_at))
        if r.change == "withdrawn":
            del state[key]
    return state


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_order_and_batches_change_nothing(spark, scratch, seed):
    out = str(scratch / "alerts")
    rows = [("portal", r) for r in PORTAL_ROWS] + [("ledger", r) for r in LEDGER_ROWS]
    size = len(rows)
    if seed is not None:
        random.Random(seed).shuffle(rows)
        size = 4
    for batch, at in enumerate(range(0, len(rows), size)):
        some = rows[at : at + size]
        feeds = _feeds(spark, [r for s, r in some if s == "portal"], [r for s, r in some if s == "ledger"])
        assert alerts.apply_batch(spark, feeds, out, batch)
        assert not alerts.apply_batch(spark, feeds, out, batch)
        assert _replayed(alerts.alert_changes(spark, out)) == _found(alerts.open_item_alerts(spark, out))
    assert _found(alerts.open_item_alerts(spark, out)) == EXPECTED


def test_alerts_are_raised_when_due_then_cleared_or_withdrawn(spark, scratch):
    out = str(scratch / "alerts")
    batches = [
        ([("7", 7, 0)], []),  # one feed alone raises nothing
        ([("8", 8, 45)], [("title", None, 29)]),  # the ledger has not come far enough
        ([], [("title", None, 30)]),  # no invoice arrives, but one falls due
        ([], [("7", 7, 40)]),
        ([], [("7", 7, 12)]),  # an earlier export, found later
    ]
    seen = []
    for batch, (portal, ledger) in enumerate(batches):
        alerts.apply_batch(spark, _feeds(spark, portal, ledger), out, batch)
        seen.append(_found(alerts.open_item_alerts(spark, out)))
    assert seen == [{}, {}, {("portal", "7"): (0, None)}, {("portal", "7"): (0, 40)}, {}]
    changes = alerts.alert_changes(spark, out).orderBy("batch").collect()
    assert [(r.batch, r.change) for r in changes] == [(2, "raised"), (3, "cleared"), (4, "withdrawn")]


def test_a_stopped_batch_leaves_no_trace(spark, scratch, monkeypatch):
    out = str(scratch / "alerts")
    alerts.apply_batch(spark, _feeds(spark, PORTAL_ROWS[:3], LEDGER_ROWS[3:]), out, 0)
    before = _found(alerts.open_item_alerts(spark, out)), alerts.alert_changes(spark, out).count()
    rest = _feeds(spark, PORTAL_ROWS[3:], LEDGER_ROWS[:3])

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(alerts, "replace_text", stop)
        with pytest.raises(RuntimeError):
            alerts.apply_batch(spark, rest, out, 1)
    assert (_found(alerts.open_item_alerts(spark, out)), alerts.alert_changes(spark, out).count()) == before
    assert alerts.apply_batch(spark, rest, out, 1)
    assert _found(alerts.open_item_alerts(spark, out)) == EXPECTED
    assert _replayed(alerts.alert_changes(spark, out)) == EXPECTED
