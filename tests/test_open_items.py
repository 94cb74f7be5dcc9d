"""Second-pass settlement, bulk vouchers, credit claims and other open-item queries against plain models."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlink.operators.assignment import best_assignment
from ledgerlink.operators.bulk import covered_places
from ledgerlink.operators.components import connected_components
from ledgerlink.operators.credit import first_arrivals
from ledgerlink.operators.linkage import match_probabilities, match_weights
from ledgerlink.plans import open_items, reviews
from ledgerlink.plans.reference_sql import with_staged, z
from tests.compare import bag, diff_report, duckdb_rows


def _rounded(rows):
    return bag([tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows])


@pytest.mark.parametrize("name", ["overtaken_vouchers", "duplicate_suppliers"])
def test_equals_reference_sql(spark, data_root, name):
    folder = data_root / "sf0.01"
    found = getattr(open_items, name)(spark, str(folder))
    columns, want = duckdb_rows(folder, getattr(open_items, f"{name.upper()}_SQL"))
    assert found.columns == columns
    got = _rounded(found.collect())
    assert got == _rounded(want) and want, diff_report(got, _rounded(want))


def test_covered_sets_equal_all_subsets():
    rng = random.Random(6)
    for _ in range(300):
        values = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 9))]
        scale = rng.choice([1, 1 << 40])
        totals = [rng.randrange(0, 90) for _ in range(3)]
        sets = defaultdict(list)
        for n in range(1, len(values) + 1):
            for places in combinations(range(len(values)), n):
                sets[sum(values[i] for i in places)].append(set(places))
        found = covered_places([v * scale for v in values], [t * scale for t in totals])
        assert [None if f is None else set(f) for f in found] == [sets[t][0] if len(sets[t]) == 1 else None for t in totals]


def test_bulk_vouchers_add_up(spark, data_root):
    folder = data_root / "sf0.01"
    _, offers = duckdb_rows(
        folder,
        with_staged(
            "SELECT ledger_invoice_number, tally_gross_total, list(struct_pack(p := p, v := CAST(gst_invoice_value AS BIGINT)))"
            " FROM unmatched_ledger JOIN unmatched_portal ON l_gstin = p_gstin AND gst_invoice_value > 0"
            " AND gst_date BETWEEN tally_date - 31 AND tally_date GROUP BY ALL"
        ),
    )
    want = defaultdict(set)
    for number, total, choices in offers:
        # Ways to reach each sum, with the members of one of them.
        ways = {0: (1, ())}
        for c in choices:
            longer = dict(ways)
            for s, (n, members) in ways.items():
                if s + c["v"] <= total:
                    longer[s + c["v"]] = (longer.get(s + c["v"], (0,))[0] + n, (*members, c["p"]))
            ways = longer
        if total > 0 and ways.get(total, (0,))[0] == 1 and len(ways[total][1]) > 1:
            want[number] = set(ways[total][1])
    found = defaultdict(set)
    for r in open_items.bulk_vouchers(spark, str(folder)).collect():
        found[r.ledger_invoice_number].add(r.gst_invoice_number)
    assert found == want and want


def test_best_assignment_equals_all_assignments():
    rng = random.Random(9)
    for _ in range(300):
        size = rng.randrange(1, 5)
        pairs = [(f"a{i}", f"b{j}", rng.randrange(1, 4)) for i in range(size) for j in range(size) if rng.random() < 0.6]
        rng.shuffle(pairs)
        evidence = {p[:2]: p[2] for p in pairs}
        sets = {frozenset((f"a{i}", f"b{j}") for i, j in enumerate(order) if (f"a{i}", f"b{j}") in evidence) for order in permutations(range(size))}
        sets |= {frozenset(some) for s in sets for n in range(len(s)) for some in combinations(s, n)}
        ranked = sorted(evidence)
        best = max(sets, key=lambda s: (sum(evidence[p] for p in s), [p in s for p in ranked]))
        assert {p[:2] for p, chosen in zip(pairs, best_assignment(pairs), strict=True) if chosen} == best


def test_second_pass_on_the_feeds(spark, data_root):
    folder = data_root / "sf0.01"
    l, p = z("upper(l)"), z("upper(p)")
    edits = f"CASE WHEN {p} <> '' AND contains({l}, {p}) THEN 0 ELSE levenshtein({l}, {p}) END"
    _, rows = duckdb_rows(
        folder,
        with_staged(
            f"SELECT ledger_invoice_number, p, gst_date - tally_date, gst_invoice_value - tally_gross_total, {edits} AS edits"
            " FROM unmatched_ledger JOIN unmatched_portal ON upper(l_gstin) = upper(p_gstin)"
            f" AND abs(gst_date - tally_date) + abs(gst_invoice_value - tally_gross_total) < 10 AND {edits} <= 2"
        ),
    )
    pairs = {r[:2]: (*r[2:], int(10 - abs(r[2]) - abs(r[3]) - r[4])) for r in rows}
    pairs = {k: v for k, v in pairs.items() if v[3] > 0}
    chosen = best_assignment([("l" + a, "p" + b, v[3]) for (a, b), v in pairs.items()])
    want = {(*k, *v[:3]) for (k, v), c in zip(pairs.items(), chosen, strict=True) if c}
    found = open_items.settled_open_items(spark, str(folder)).collect()
    assert {(r.ledger_invoice_number, r.gst_invoice_number, r.days, r.rupees, r.edits) for r in found if r.days is not None} == want
    _, (sizes,) = duckdb_rows(folder, with_staged("SELECT (SELECT count(*) FROM unmatched_ledger), (SELECT count(*) FROM unmatched_portal)"))
    assert (sum(r.ledger_invoice_number is not None for r in found), sum(r.gst_invoice_number is not None for r in found)) == sizes


def test_credit_is_claimed_once_booked_and_reported(spark, data_root):
    folder = data_root / "sf0.01"
    survivors = "date, particulars, supplier, invoice_number, gstin, value, gross_total"
    _, booked = duckdb_rows(folder, with_staged(f"SELECT d.invoice_number, min(exported_at) FROM dedup_ledger d JOIN (SELECT s.*, exported_at FROM staged_ledger s JOIN ledger_rows USING (workbook, sheet_row)) s USING ({survivors}) GROUP BY ALL"))
    _, reported = duckdb_rows(folder, with_staged("SELECT number, min(received_at) FROM dedup_portal JOIN staged_portal USING (gstin, number, date, value) GROUP BY ALL"))
    booked, reported = ({n: (t.year, t.month) for n, t in rows} for rows in (booked, reported))
    heads = ("igst", "cgst", "sgst", "cess")
    _, taxes = duckdb_rows(folder, reviews.RECONCILE_TAXES_SQL)
    ledger_tax, portal_tax = {r[0]: sum(r[3:7]) for r in taxes if r[0] is not None}, {r[1]: r[7:11] for r in taxes if r[1] is not None}
    claims, open_tax = defaultdict(Counter), Counter()
    for n, month in booked.items():
        open_tax[month] += ledger_tax[n]
    settled = [r for r in reviews.settled_invoices(spark, str(folder)).collect() if r.status == "settled"]
    for r in settled:
        month = max(booked[r.ledger_invoice_number], reported[r.gst_invoice_number])
        claims[month].update(dict(zip(heads, portal_tax[r.gst_invoice_number]), invoices=1))
        open_tax[month] -= ledger_tax[r.ledger_invoice_number]
    found = sorted(open_items.monthly_credit_claim(spark, str(folder)).collect())
    assert [r.month.day for r in found] == [1] * len(found) and sum(r.invoices for r in found) == len(settled)
    months = [(r.month.year, r.month.month) for r in found]
    assert (months[0], months[-1]) == (min([*booked.values(), *reported.values()]), max([*booked.values(), *reported.values()]))
    assert len(months) == 12 * (months[-1][0] - months[0][0]) + months[-1][1] - months[0][1] + 1
    carried = 0
    for r, month in zip(found, months, strict=True):
        carried += open_tax[month]
        assert [r.invoices, *(r[h] for h in heads), r.carried_forward] == [claims[month][k] for k in ("invoices", *heads)] + [carried]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(200)] + [("x", "y")], "a string, b string")
    heads = {r.node: r.head for r in connected_components(links).collect()}
    assert heads == {f"n{i:03}": "n000" for i in range(1, 201)} | {"y": "x"}


def test_match_weights_recover_the_true_mix():
    rng = np.random.default_rng(7)
    same = [np.array(m) for m in ([0.6, 0.3, 0.08, 0.02], [0.8, 0.1, 0.05, 0.05], [0.5, 0.3, 0.15, 0.05])]
    other = [np.array(u) for u in ([0.02, 0.08, 0.2, 0.7], [0.01, 0.01, 0.03, 0.95], [0.01, 0.04, 0.15, 0.8])]
    drawn = np.concatenate([np.stack([rng.choice(4, n, p=x) for x in kind], axis=1) for kind, n in ((same, 3000), (other, 9000))])
    levels, counts = np.unique(drawn, axis=0, return_counts=True)
    m, u = (np.prod([x[levels[:, i]] for i, x in enumerate(kind)], axis=0) for kind in (same, other))
    want = m * 0.25 / (m * 0.25 + u * 0.75)
    found = match_weights(levels, counts.astype(float), 9000 * u)
    assert np.average(np.abs(found - want), weights=counts) < 0.01


def test_doubtful_pairs(spark):
    # Made-up feeds: every invoice is booked with one small mistake, and beside them are unrelated ones.
    rng = random.Random(3)
    portal, ledger = [], []
    for i in range(300):
        number, day, total = rng.randrange(10**5, 10**6), rng.randrange(1, 28), rng.randrange(1000, 90_000)
        portal.append((f"G{i % 7}", str(number), f"{day:02}-04-2023", str(total)))
        if i < 200:
            late, off, typed = ((1, 0, number), (0, 1, number), (0, 0, f"{str(number)[:-1]}x"))[i % 3]
            ledger.append(("w.xlsx", 8 + i, f"2023-04-{day + late:02}", "None", "S", str(typed), f"G{i % 7}", "1", str(total + off)))
        else:
            ledger.append(("w.xlsx", 8 + i, f"2023-04-{rng.randrange(1, 28):02}", "None", "S", str(rng.randrange(10**5, 10**6)), f"G{i % 7}", "1", str(rng.randrange(1000, 90_000))))
    feeds = spark.createDataFrame(portal, "gstin string, number string, date string, value string"), spark.createDataFrame(ledger, "workbook string, sheet_row int, date string, particulars string, supplier string, invoice_number string, gstin string, value string, gross_total string")
    found = {(r.ledger_invoice_number, r.gst_invoice_number): r.probability for r in match_probabilities(*feeds).collect()}
    true = {(ledger[i][5], portal[i][1]) for i in range(200)}
    assert min(found[p] for p in true) > 0.9 and all(0 <= p <= 1 for p in found.values())
    assert match_probabilities(feeds[0].limit(0), feeds[1]).count() == 0


def test_first_arrivals_take_one_shuffle(spark):
    rows = [("1", "B", "2023-01-05"), ("1", "A", "2023-04-05"), ("1", "A", "2023-03-05"), ("1", "A", None), ("2", "A", None)]
    staged = spark.createDataFrame(rows, "number string, gstin string, at string").withColumn("at", F.to_timestamp("at"))
    found = first_arrivals(staged, "number", ["gstin"], "at")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(found.collect()) == [("1", 2023 * 12 + 2), ("2", None)]
