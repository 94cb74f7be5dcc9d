"""Generated feeds against a plain-Python model of the reconciliation rules.

The feeds are made up for the test: a few GSTINs, dates and amounts so that
keys collide, and invoice numbers built from zeros, digits, slashes, LIKE
metacharacters and spaces so that every number rule is exercised.
"""

from __future__ import annotations

import datetime
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlink.operators import reconcile, staging

GSTINS = ["G1", "G2", " G1", "g1"]
DAYS = [1, 2]
AMOUNTS = ["100", "100.5", "101.5", "99.5", "100.49", "0", "1e2"]
NUMBER_CHARS = ["0", "1", "2", "/", "A", "_", "%", "\\", " ", "-"]

numbers = st.lists(st.sampled_from(NUMBER_CHARS), max_size=5).map("".join)
ledger_row = st.tuples(
    st.sampled_from(GSTINS),
    st.sampled_from(DAYS),
    st.sampled_from(AMOUNTS),
    st.sampled_from(AMOUNTS),
    st.one_of(numbers, numbers.map(lambda n: n + " / X"), st.none()),
    st.sampled_from(["Alpha", "Beta", "alpha", None]),
)
portal_row = st.tuples(
    st.sampled_from(GSTINS),
    st.sampled_from(DAYS),
    st.sampled_from(AMOUNTS),
    st.one_of(numbers, st.none()),
    st.sampled_from(["-", "/"]),
)


def z(x):
    return x.lstrip("0")


def like_contains(l, p):
    out = []
    i = 0
    while i < len(p):
        c = p[i]
        if c == "\\":
            if i + 1 < len(p) and p[i + 1] in "\\%_":
                out.append(re.escape(p[i + 1]))
                i += 2
                continue
            i += 1
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.fullmatch(".*" + "".join(out) + ".*", l, re.DOTALL) is not None


def any_rule(l, p):
    d = re.search("[0-9]+", p)
    return (
        z(l) == z(p)
        or z(l.split("/")[0]) == z(p.split("/")[0])
        or z(l.split("/")[-1]) == z(p.split("/")[-1])
        or like_contains(l, p)
        or (d is not None and l.startswith(d.group(0)))
    )


def audit_mismatch(l, p):
    if not l or not p:
        return True
    d = re.search("[0-9]+", p)
    ok = (
        l == p
        or z(l) == z(p)
        or z(l.split("/", 1)[0]) == z(p.split("/", 1)[0])
        or z(l.split("/", 1)[-1]) == z(p.split("/", 1)[-1])
        or p in l
        or (d is not None and l.startswith(d.group(0)))
    )
    return not ok


def model(ledger, portal):
    led = [tuple((c if c is not None else "None").strip() for c in r) for r in ledger]
    por = [tuple((c if c is not None else "").strip() for c in r) for r in portal]
    names = {}
    for date, _, supplier, number, gstin, value, gross in led:
        names[gstin] = min(names.get(gstin, supplier), supplier)
    best_l = {}
    for date, part, supplier, number, gstin, value, gross in led:
        key = (gstin, date, gross, value, supplier, part)
        if number not in best_l or key < best_l[number]:
            best_l[number] = key
    best_p = {}
    for gstin, number, date, value in por:
        key = (gstin, date, value)
        if number not in best_p or key < best_p[number]:
            best_p[number] = key
    L = []
    for number, (gstin, date, gross, value, supplier, _) in best_l.items():
        d = datetime.date.fromisoformat(date[:10])
        L.append((supplier, gstin, d, number.split(" / ")[0], float(round(float(value))), float(round(float(gross)))))
    P = []
    for number, (gstin, date, value) in best_p.items():
        dd, mm, yy = re.split("[-/.]", date)
        P.append((gstin, datetime.date(int(yy), int(mm), int(dd)), number, float(round(float(value)))))
    rows = []
    matched_l, matched_p = set(), set()
    for i, (sup, lg, ld, l, lv, lt) in enumerate(L):
        for j, (pg, pd, p, pv) in enumerate(P):
            if lg == pg and ld == pd and lt == pv and any_rule(l, p):
                rows.append((sup, lg, pd, ld, p, l, lv, lt, pv, audit_mismatch(l, p)))
                matched_l.add(i)
                matched_p.add(j)
    for i, (sup, lg, ld, l, lv, lt) in enumerate(L):
        if i not in matched_l:
            rows.append((sup, lg, None, ld, None, l, lv, lt, None, True))
    for j, (pg, pd, p, pv) in enumerate(P):
        if j not in matched_p:
            rows.append((names.get(pg), pg, pd, None, p, None, None, None, pv, True))
    return Counter(rows)


def frames(spark, ledger, portal):
    lrows = [
        ("w.xlsx", 8 + i, f"2023-04-0{d} 00:00:00", "P", sup, num, g, v, gt, 8 + len(ledger))
        for i, (g, d, v, gt, num, sup) in enumerate(ledger)
    ]
    prows = [(g, num, f"0{d}{sep}04{sep}2023", v) for g, d, v, num, sep in portal]
    lschema = (
        "workbook string, sheet_row int, date string, particulars string, supplier string, invoice_number string, "
        "gstin string, value string, gross_total string, last_row int"
    )
    led = staging.stage_ledger_sheets(spark.createDataFrame(lrows, lschema))
    por = staging.stage_portal(spark.createDataFrame(prows, "gstin string, number string, date string, value string"))
    raw_ledger = [(r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in lrows]
    raw_portal = [(r[0], r[1], r[2], r[3]) for r in prows]
    return led, por, raw_ledger, raw_portal


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ledger_row, min_size=1, max_size=8), st.lists(portal_row, min_size=1, max_size=8))
def test_reconciliation_matches_model(spark, ledger, portal):
    led, por, raw_ledger, raw_portal = frames(spark, ledger, portal)
    want = model(raw_ledger, raw_portal)
    assert Counter(tuple(r) for r in reconcile.all_invoices(por, led).collect()) == want


def test_plan_has_no_cartesian_or_python(spark, data_root):
    from ledgerlink.plans import reconciliation

    # The plan for feeds too large to broadcast.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reconciliation.reconciled(spark, str(data_root / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "SortMergeJoin" in plan
