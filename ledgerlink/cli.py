"""Command line: reconcile a folder of portal exports against a folder of ledger workbooks.

    python -m ledgerlink --portal exports/portal --ledger exports/ledger --out results

Reads every portal CSV export and ledger workbook the name rules select,
stages both feeds, reconciles them and publishes the five results in a new
run folder under ``--out``. Prints the run folder and the rows written per
result as JSON. Under ``spark-submit`` the cluster's master and settings are
kept.
"""

from __future__ import annotations

import argparse
import json

from ledgerlink.operators import staging
from ledgerlink.plans import pipeline
from ledgerlink.session import build_session
from ledgerlink.sources import exports, workbooks


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlink", description=__doc__.splitlines()[0])
    parser.add_argument("--portal", required=True, help="folder of portal CSV export files")
    parser.add_argument("--ledger", required=True, help="folder of ledger .xlsx workbooks")
    parser.add_argument("--out", required=True, help="folder that receives one sub-folder per run")
    parser.add_argument("--stamp", help="stamp of an interrupted run to redo in place")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master, shuffle_partitions=None)
    portal = exports.parse_exports(exports.read_export_folder(spark, args.portal))
    ledger = staging.stage_ledger_sheets(workbooks.read_workbook_folder(spark, args.ledger))
    run = pipeline.run_reconciliation(spark, portal, ledger, args.out, args.stamp)
    print(json.dumps({"folder": run.folder, "row_counts": run.row_counts}))
    return 0
