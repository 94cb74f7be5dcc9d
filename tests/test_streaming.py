"""Streams over arriving files: exactly-once staging, restart, late invoices."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import reconcile
from tests import golden

RECORD_SCHEMA = "gstin string, number string, date string, value string, export_file string, received_at timestamp"


def _land(spark, rows, folder, order: int):
    """Write one arrival file of portal records with a modification time ``order``."""
    df = spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)
    tmp = f"{folder}-tmp{order}"
    df.write.parquet(tmp)
    part = next(p for p in os.listdir(tmp) if p.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"arrival-{order:03d}.parquet")
    os.link(os.path.join(tmp, part), target)
    os.utime(target, (1_600_000_000 + order, 1_600_000_000 + order))


def _records(split: int):
    import datetime

    rows = [tuple(r.values()) + ("f.csv", datetime.datetime(2023, 5, 1)) for r in golden.rows(golden.PORTAL_CSV)]
    # Padding as exports carry it.
    rows = [(f" {g}\t", n, d, v, f, t) for g, n, d, v, f, t in rows]
    return rows[:split], rows[split:]


@pytest.mark.parametrize("merged", [64, 1])
def test_key_group_maintenance_follows_batch_reconciliation(spark, scratch, monkeypatch, merged):
    from ledgerlink.operators.dedupe import lookup_supplier
    from ledgerlink.streaming import incremental

    monkeypatch.setattr(incremental, "MERGED_BATCHES", merged)
    ledger_staged = golden.staged_ledger(spark)
    ledger = reconcile.ledger_side(ledger_staged)
    names = lookup_supplier(ledger_staged)
    out = str(scratch / "kg")
    portal = [tuple(r.values()) for r in golden.rows(golden.PORTAL_CSV)]
    # A later re-report of number 70 under a GSTIN that sorts first, made up for
    # the test: it replaces the survivor and breaks the earlier match.
    rereport = [("G0", "70", "08-04-2023", "100.00")]
    schema = "gstin string, number string, date string, value string"
    batches = [portal[:5], portal[5:], rereport]
    seen = []
    for batch_id, rows in enumerate(batches):
        seen += rows
        folder = incremental.apply_batch(spark, spark.createDataFrame(rows, schema), ledger, names, out, batch_id)
        assert folder is not None
        got = Counter(tuple(r) for r in incremental.committed_result(spark, out).collect())
        want = Counter(tuple(r) for r in reconcile.all_invoices(spark.createDataFrame(seen, schema), ledger_staged).collect())
        assert got == want
    # A batch already committed is not applied again.
    assert incremental.apply_batch(spark, spark.createDataFrame(rereport, schema), ledger, names, out, 2) is None
    final = incremental.committed_result(spark, out)
    assert final.where((F.col("gst_invoice_number") == "70") & F.col("tally_invoice_number").isNull()).count() == 1


def test_a_batch_stores_only_the_invoices_it_changes(spark, scratch):
    from ledgerlink.operators.dedupe import lookup_supplier
    from ledgerlink.streaming import incremental

    staged = golden.staged_ledger(spark)
    ledger, names, out = reconcile.ledger_side(staged), lookup_supplier(staged), str(scratch / "out")
    incremental.apply_batch(spark, golden.staged_portal(spark), ledger, names, out, 0)
    # A repeated record and a new invoice in a month with many others, made up for the test.
    repeated = golden.staged_portal(spark).select("gstin", "number", "date", "value").limit(1)
    new = spark.createDataFrame([("G9", "new-1", "08-04-2023", "100.00")], repeated.schema)
    folder = incremental.apply_batch(spark, repeated.unionByName(new), ledger, names, out, 1)
    tables = [e.path for e in os.scandir(folder) if e.is_dir()]
    assert tables and all(spark.read.parquet(t).count() == 1 for t in tables)
