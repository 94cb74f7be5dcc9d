"""Late files, stops at bad moments, redone runs, and results as other programs read them."""

from __future__ import annotations

import csv
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlink.operators import reconcile
from ledgerlink.session import checkpoint_root
from ledgerlink.streaming import incremental
from tests import golden

YEAR = 365 * 86_400
NEWEST = 1_700_000_000


def test_a_stop_between_publishing_and_committing_is_repaired(spark, scratch):
    out = f"{scratch}/out"
    ledger = reconcile.ledger_side(golden.staged_ledger(spark))
    names = reconcile.lookup_supplier(golden.staged_ledger(spark))
    published = []

    def stop(result) -> None:
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        incremental.apply_batch(spark, golden.staged_portal(spark), ledger, names, out, 0, publish=stop)
    with pytest.raises(FileNotFoundError):
        incremental.committed_result(spark, out)
    incremental.apply_batch(spark, golden.staged_portal(spark), ledger, names, out, 0, publish=published.append)
    assert len(published) == 1
    assert incremental.committed_result(spark, out).count() == published[0].count()
    assert incremental.apply_batch(spark, golden.staged_portal(spark), ledger, names, out, 0, publish=published.append) is None


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_a_very_large_key_group_is_spread_over_tasks(spark):
    """3,000 x 3,000 rows of one supplier, day and amount, none of which match."""
    keys = {"gstin": F.lit("G"), "date": F.lit("2023-04-01"), "gross_total": F.lit("10"), "value": F.lit("10"), "supplier": F.lit("S"), "particulars": F.lit("")}
    ledger = spark.range(0, 3000, 1, 8).select(F.format_string("x%05d", "id").alias("invoice_number"), *(c.alias(n) for n, c in keys.items()))
    ledger = ledger.withColumns({"workbook": F.lit("w.xlsx"), "sheet_row": F.lit(8)})
    portal = spark.range(0, 3000, 1, 8).select(F.format_string("y%05d", "id").alias("number"), F.lit("G").alias("gstin"), F.lit("01-04-2023").alias("date"), F.lit("10").alias("value"))
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        found = reconcile.all_invoices(portal, ledger)
        assert len(found.collect()) == 6000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
