"""Match groups against a union-find, and the sketches against exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlink.operators import components, diagnostics
from ledgerlink.plans import diagnostics as jobs
from ledgerlink.plans import reconciliation


def _union_find_groups(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for l, p in edges:
        a, b = find(("ledger", l)), find(("portal", p))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    n_edges = Counter(find(("portal", p)) for _, p in edges)
    out = {}
    for root, nodes in members.items():
        key = min(n for s, n in nodes if s == "portal")
        for node in nodes:
            out[node] = (key, len(nodes), n_edges[root])
    return out


def test_groups_on_a_chain(spark):
    # l1-p1, l1-p2, l2-p2, l2-p3 form one group; l9-p9 another.
    edges = [("l1", "p1"), ("l1", "p2"), ("l2", "p2"), ("l2", "p3"), ("l9", "p9")]
    df = spark.createDataFrame(edges, "ledger_invoice_number string, gst_invoice_number string")
    got = {(r.side, r.invoice_number): (r.group_key, r.group_nodes, r.group_edges) for r in components.connected_groups(df).collect()}
    assert got == _union_find_groups(edges)
    assert got[("ledger", "l2")] == ("p1", 5, 4)


def test_groups_on_stored_feeds(spark, data_root):
    folder = str(data_root / "sf0.01")
    from ledgerlink.operators import reconcile

    matched = reconcile.matched_pairs(reconciliation.staged_portal(spark, folder), reconciliation.staged_ledger(spark, folder))
    edges = [(r.ledger_invoice_number, r.gst_invoice_number) for r in matched.collect()]
    got = {(r.side, r.invoice_number): (r.group_key, r.group_nodes, r.group_edges) for r in jobs.groups(spark, folder).collect()}
    assert got == _union_find_groups(edges)


def test_sketches_within_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    staged = reconciliation.staged_portal(spark, folder)
    exact = {
        r.gstin: (r.n, r.rows)
        for r in staged.groupBy("gstin").agg(F.count_distinct("number").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    }
    for r in diagnostics.approx_distinct_numbers(staged).collect():
        n, rows = exact[r.gstin]
        assert r.rows == rows
        assert abs(r.approx_numbers - n) <= 0.05 * n
    values = defaultdict(list)
    for r in reconciliation.normalized_portal(spark, folder).collect():
        values[r.gstin].append(r.gst_invoice_value)
    for r in diagnostics.approx_amount_quantiles(staged).collect():
        vs = sorted(values[r.gstin])
        for q, got in ((0.5, r.median_value), (0.9, r.p90_value)):
            want = vs[math.ceil(q * len(vs)) - 1]
            assert abs(got - want) <= 0.05 * abs(want)
