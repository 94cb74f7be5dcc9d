"""Reconciliation kept current while portal records arrive.

Whether a ledger row and a portal row match depends on these two rows alone. A
micro-batch of portal rows can only change the deduplication survivors of its
own invoice numbers. So each micro-batch:

1. finds the numbers whose survivor is new or has changed, by comparing its rows
   with the earlier survivors, as deduplication does;
2. matches these survivors against the ledger side, which is deduplicated and
   typed once when the stream starts;
3. stores them with their ledger rows, and which numbers it replaces.

Nothing stored earlier is written again. The result is put together when it is
read: the rows of each number from the last batch that changed it, and the
ledger rows that none of them matches.

Each batch writes to a new folder, ``state/batch_<id>``. A small pointer file
then commits it: it names the folders that make up the result. Readers and the
next batch follow the pointer. A batch that runs again after a failure starts
from the last committed state; a batch already committed is skipped.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.functions.rules import cut_ledger_number, match_any_rule
from ledgerlink.operators import reconcile, summaries
from ledgerlink.operators.dedupe import PORTAL_SURVIVOR_ORDER, dedupe_portal, lookup_supplier
from ledgerlink.operators.staging import normalize_portal
from ledgerlink.plans import pipeline
from ledgerlink.sources.files import exists, read_text, replace_text

POINTER = "_COMMITTED"
SURVIVOR_COLUMNS = ("number", *PORTAL_SURVIVOR_ORDER)
SURVIVORS = ", ".join(f"{c} string" for c in SURVIVOR_COLUMNS) + ", replaces boolean, batch bigint"
# A matched row's ledger date and amount are those of its portal side.
PORTAL_ROWS = (
    "p_gstin string, gst_date date, gst_invoice_number string, gst_invoice_value double, l_supplier string, "
    "ledger_invoice_number string, tally_invoice_value double, batch bigint"
)
# Each batch shuffles the ledger side, so it has only what can't be derived from the raw number after the join.
LEDGER_ROW = ("l_gstin", "l_supplier", "ledger_invoice_number", "tally_date", "tally_invoice_value", "tally_gross_total")
# The folders of this many batches are merged into one, so that their number stays small.
MERGED_BATCHES = 64


def _read_pointer(spark: SparkSession, out: str) -> dict | None:
    text = read_text(spark, f"{out}/{POINTER}")
    return json.loads(text) if text else None


def _stored(spark: SparkSession, schema: str, folders: list[str], name: str) -> DataFrame:
    """The rows of table ``name`` in all ``folders``; none if there are no folders."""
    return spark.read.schema(schema).parquet(*[f"{f}/{name}" for f in folders]) if folders else spark.createDataFrame([], schema)


def _store_ledger(ledger: DataFrame, names: DataFrame, out: str) -> None:
    names.write.mode("overwrite").parquet(f"{out}/names")
    ledger.select(*LEDGER_ROW).write.mode("overwrite").parquet(f"{out}/ledger_side")


def _current_rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The stored portal rows, without those that a later batch replaces."""
    rows = _stored(spark, PORTAL_ROWS, folders, "portal_rows")
    replaced = _stored(spark, SURVIVORS, folders, "survivors").where("replaces").groupBy("number").agg(F.max("batch").alias("replaced_by"))
    return rows.join(replaced, (F.col("gst_invoice_number") == F.col("number")) & (F.col("batch") < F.col("replaced_by")), "left_anti")


def _result(spark: SparkSession, out: str, folders: list[str]) -> DataFrame:
    """The ``all_invoices`` rows that the batches in ``folders`` make up."""
    rows = _current_rows(spark, folders)
    has_ledger_side = F.col("ledger_invoice_number").isNotNull()
    matched = rows.where(has_ledger_side).withColumns({"tally_date": F.col("gst_date"), "tally_gross_total": F.col("gst_invoice_value")})
    portal_only = reconcile.with_names(rows.where(~has_ledger_side).drop("l_supplier"), spark.read.parquet(f"{out}/names"))
    ledger_only = spark.read.parquet(f"{out}/ledger_side").join(matched.select("ledger_invoice_number"), "ledger_invoice_number", "left_anti")
    sides = matched.unionByName(portal_only, allowMissingColumns=True).unionByName(ledger_only, allowMissingColumns=True)
    return reconcile.detail_rows(sides.withColumn("tally_invoice_number", cut_ledger_number(F.col("ledger_invoice_number"))))


def committed_result(spark: SparkSession, out: str, table: str = "all_invoices") -> DataFrame:
    """A table (``all_invoices`` by default) as of the last committed batch."""
    out = out.rstrip("/")
    pointer = _read_pointer(spark, out)
    if pointer is None:
        raise FileNotFoundError(f"no batch is committed under {out}")
    if table == "all_invoices" and not pointer["published"]:
        return _result(spark, out, pointer["folders"])
    return spark.read.parquet(f"{pointer['folder']}/{table}")


def _changed_survivors(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """The survivors that ``rows`` bring: those of new numbers, and those that replace an earlier one."""
    both = earlier.select(*SURVIVOR_COLUMNS, F.lit(False).alias("new")).unionByName(rows.select(*SURVIVOR_COLUMNS, F.lit(True).alias("new")))
    # Of equal rows the earlier one is least, so that a repeated row changes nothing.
    first = both.groupBy("number").agg(F.min(F.struct(*PORTAL_SURVIVOR_ORDER, "new")).alias("first"), F.min("new").alias("all_new"))
    return first.where("first.new").select("number", *[f"first.{c}" for c in PORTAL_SURVIVOR_ORDER], (~F.col("all_new")).alias("replaces"))


def apply_batch(
    spark: SparkSession,
    staged_batch: DataFrame,
    ledger: DataFrame,
    names: DataFrame,
    out: str,
    batch_id: int,
    exception_totals: bool = False,
    publish: Callable[[DataFrame], None] | None = None,
) -> str | None:
    """Merge one batch of staged portal rows; returns the folder of its changes.

    ``ledger`` is the prepared ledger side (``reconcile.ledger_side``) and
    ``names`` the supplier names (``lookup_supplier``). With
    ``exception_totals`` the folder also holds the per-supplier exception
    totals of the new result. ``publish`` is called with the new result
    before the batch is committed, so a stop in between repeats both. Returns
    None when the batch was already committed.
    """
    pointer = _read_pointer(spark, out)
    if pointer is not None and pointer["batch"] >= batch_id:
        return None
    folders = [] if pointer is None else pointer["folders"]
    folder = f"{out}/state/batch_{batch_id:010d}"
    if not exists(spark, f"{out}/ledger_side/_SUCCESS"):
        _store_ledger(ledger, names, out)

    def stored(rows: DataFrame, name: str, at: str = folder) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{at}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{at}/{name}")

    batch = F.lit(batch_id).cast("bigint").alias("batch")
    changed = _changed_survivors(_stored(spark, SURVIVORS, folders, "survivors"), staged_batch)
    por = normalize_portal(stored(changed.select("*", batch), "survivors")).select(F.col("gstin").alias("p_gstin"), "gst_date", "gst_invoice_number", "gst_invoice_value")
    led = ledger.select(*LEDGER_ROW)
    rule = match_any_rule(cut_ledger_number(led["ledger_invoice_number"]), por["gst_invoice_number"])
    found = por.join(led, reconcile.equal_keys(led, por) & rule, "left")
    stored(found.select(*[c.split()[0] for c in PORTAL_ROWS.split(", ")[:-1]], batch), "portal_rows")
    folders = [*folders, folder]
    if len(folders) > MERGED_BATCHES:
        merged = f"{folder}/merged"
        stored(_current_rows(spark, folders), "portal_rows", merged)
        survivors = dedupe_portal(_stored(spark, SURVIVORS, folders, "survivors")).select(*SURVIVOR_COLUMNS)
        stored(survivors.select("*", F.lit(False).alias("replaces"), batch), "survivors", merged)
        folders = [merged]

    if exception_totals:
        stored(summaries.not_matched_invoices_stats(reconcile.invoices_not_matched(_result(spark, out, folders))), "not_matched_invoices_stats")
    if publish is not None:
        publish(stored(_result(spark, out, folders), "all_invoices"))
    state = {"batch": batch_id, "folder": folder, "folders": folders, "published": publish is not None}
    replace_text(spark, f"{out}/{POINTER}", json.dumps(state))
    return folder


def maintain_by_key_group(
    arrivals: DataFrame,
    to_staged,
    staged_ledger: DataFrame,
    out: str,
    checkpoint: str,
    exception_totals: bool = False,
    publish: bool = False,
) -> StreamingQuery:
    """Keep ``all_invoices`` current while portal rows arrive, matching only
    the invoice numbers that each micro-batch changes.

    With ``publish`` each new result is also published as the five sorted result
    datasets under ``published/batch_<id>``. The staged rows of all batches
    are the table ``staged/portal``.
    """
    out = out.rstrip("/")
    spark = arrivals.sparkSession
    _store_ledger(reconcile.ledger_side(staged_ledger), lookup_supplier(staged_ledger), out)
    ledger = spark.read.parquet(f"{out}/ledger_side")
    names = spark.read.parquet(f"{out}/names")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stamp = f"batch_{batch_id:010d}"

        def publish_result(all_inv: DataFrame) -> None:
            pipeline.publish_results(session, all_inv, pipeline.Run(folder=f"{out}/published/{stamp}", stamp=stamp))

        # Every staged row is kept, also those that deduplication drops.
        staged = f"{out}/staged/portal/batch={batch_id:010d}"
        to_staged(batch).write.mode("overwrite").parquet(staged)
        apply_batch(session, session.read.parquet(staged), ledger, names, out, batch_id, exception_totals, publish_result if publish else None)

    return (
        arrivals.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
