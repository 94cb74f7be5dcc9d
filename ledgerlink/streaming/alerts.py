"""Alerts for invoices that stay without their counterpart, kept current while both feeds arrive.

An item is an invoice of one side: its GSTIN, number, date and rounded amount.
It opens when its first row arrives. If no counterpart has arrived 30 days
later, it is in alert, and the alert is cleared when one comes.

Rows may arrive in any order, so an alert can also turn out to be wrong: a late
row may show that the counterpart was there in time. Items are therefore never
closed. Each one keeps two times, that of its own first row and that of its
first counterpart. Both only ever go down as rows arrive, which makes the
result independent of batches, order and repeats. Whether an item is in alert
follows from these times and from how far both feeds have come.

Items are stored by month of the invoice date. A batch reads the months of its
own invoices and those in which an alert falls due, and writes only the former.
Only new items, and those that opened earlier than known before, look for
counterparts. A pointer file commits the batch; a batch that runs again after a
stop starts from the last committed state and overwrites what it left.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.functions.rules import ledger_rule_keys, portal_rule_keys
from ledgerlink.operators.reconcile import match_condition
from ledgerlink.operators.staging import normalize_ledger, normalize_portal, stage_ledger_sheets, stage_portal
from ledgerlink.sources.files import read_text, replace_text

ALERT_DAYS = 30
POINTER = "_COMMITTED"
ITEM = ("side", "gstin", "invoice_number", "invoice_date", "amount")
ITEMS = (
    "side string, gstin string, invoice_number string, invoice_date date, amount double, "
    "opened_at timestamp, counterpart_at timestamp"
)
CHANGES = (
    "side string, gstin string, invoice_number string, invoice_date date, amount double, "
    "opened_at timestamp, alert_at timestamp, cleared_at timestamp, change string, batch bigint"
)
_DAY_MICROS = 86_400_000_000


def both_feeds(portal_records: DataFrame, ledger_sheet_rows: DataFrame) -> DataFrame:
    """One stream of both feeds: each row holds a ``portal`` record or a ``ledger`` sheet row."""
    portal = portal_records.select(F.struct("gstin", "number", "date", "value", "received_at").alias("portal"))
    ledger = ledger_sheet_rows.select(F.struct(*ledger_sheet_rows.columns).alias("ledger"))
    return portal.unionByName(ledger, allowMissingColumns=True)


def arrived_items(rows: DataFrame) -> DataFrame:
    """The items in rows of ``both_feeds``, each with the time of its first row."""
    portal = normalize_portal(stage_portal(rows.where("portal IS NOT NULL").select("portal.*"))).select(
        F.lit("portal").alias("side"),
        "gstin",
        F.col("gst_invoice_number").alias("invoice_number"),
        F.col("gst_date").alias("invoice_date"),
        F.col("gst_invoice_value").alias("amount"),
        F.col("received_at").alias("opened_at"),
    )
    sheets = stage_ledger_sheets(rows.where("ledger IS NOT NULL").select("ledger.*"), keep=["exported_at"])
    ledger = normalize_ledger(sheets).select(
        F.lit("ledger").alias("side"),
        "gstin",
        F.col("tally_invoice_number").alias("invoice_number"),
        F.col("tally_date").alias("invoice_date"),
        F.col("tally_gross_total").alias("amount"),
        F.col("exported_at").alias("opened_at"),
    )
    return portal.unionByName(ledger).groupBy(*ITEM).agg(F.min("opened_at").alias("opened_at"))


def _first_counterparts(items: DataFrame) -> DataFrame:
    """When the first counterpart of an item opened, over all pairs with an item that is new or opened earlier."""
    fresh = F.col("was_opened_at").isNull() | (F.col("opened_at") < F.col("was_opened_at"))

    def ledger(rows: DataFrame) -> DataFrame:
        return rows.where("side = 'ledger'").select(
            F.col("gstin").alias("l_gstin"),
            F.col("invoice_number").alias("tally_invoice_number"),
            F.col("invoice_date").alias("tally_date"),
            F.col("amount").alias("tally_gross_total"),
            F.col("opened_at").alias("l_opened_at"),
            *[c.alias(n) for n, c in ledger_rule_keys(F.col("invoice_number")).items()],
        )

    def portal(rows: DataFrame) -> DataFrame:
        return rows.where("side = 'portal'").select(
            F.col("gstin").alias("p_gstin"),
            F.col("invoice_number").alias("gst_invoice_number"),
            F.col("invoice_date").alias("gst_date"),
            F.col("amount").alias("gst_invoice_value"),
            F.col("opened_at").alias("p_opened_at"),
            *[c.alias(n) for n, c in portal_rule_keys(F.col("invoice_number")).items()],
        )

    def pairs(led: DataFrame, por: DataFrame) -> DataFrame:
        return led.join(por, match_condition(led, por)).select(
            "l_gstin", "tally_invoice_number", "gst_invoice_number", "tally_date", "tally_gross_total", "l_opened_at", "p_opened_at"
        )

    new, known = items.where(fresh), items.where(~fresh)
    found = pairs(ledger(new), portal(items)).unionByName(pairs(ledger(known), portal(new)))
    shared = [F.col("l_gstin").alias("gstin"), F.col("tally_date").alias("invoice_date"), F.col("tally_gross_total").alias("amount")]
    ends = F.explode(
        F.array(
            F.struct(F.lit("ledger").alias("side"), F.col("tally_invoice_number").alias("invoice_number"), F.col("p_opened_at").alias("at")),
            F.struct(F.lit("portal").alias("side"), F.col("gst_invoice_number").alias("invoice_number"), F.col("l_opened_at").alias("at")),
        )
    )
    return found.select(*shared, ends.alias("end")).groupBy("end.side", "gstin", "end.invoice_number", "invoice_date", "amount").agg(
        F.min("end.at").alias("found_at")
    )


def alert_time(opened_at: Column, days: int = ALERT_DAYS) -> Column:
    """``days`` times 24 hours after ``opened_at``, also where clocks change in between."""
    return F.timestamp_micros(F.unix_micros(opened_at) + days * _DAY_MICROS)


def _unmet(opened_at: Column, counterpart_at: Column, days: int) -> Column:
    """Whether no counterpart came in time."""
    return F.coalesce(counterpart_at > alert_time(opened_at, days), F.lit(True))


def _due(opened_at: Column, clock: int | None, days: int) -> Column:
    """Whether both feeds have come as far as the item's alert time."""
    return F.lit(False) if clock is None else F.unix_micros(alert_time(opened_at, days)) <= clock


def _clock(latest: dict[str, int | None]) -> int | None:
    """How far both feeds have come, in microseconds; None before each has begun."""
    return None if None in latest.values() else min(latest.values())


def _changes(rows: DataFrame, before: int | None, now: int | None, days: int) -> DataFrame:
    """The alerts that are raised, cleared, corrected or withdrawn, given each item's earlier times."""
    old = (F.col("was_opened_at"), F.col("was_counterpart_at"))
    new = (F.col("opened_at"), F.col("counterpart_at"))
    was = F.col("was_opened_at").isNotNull() & _due(old[0], before, days) & _unmet(*old, days)
    is_now = _due(new[0], now, days) & _unmet(*new, days)
    same_clearing = old[1].eqNullSafe(new[1])
    change = (
        F.when(~was & is_now, "raised")
        .when(was & ~is_now, "withdrawn")
        .when(was & old[1].isNull() & ~same_clearing, "cleared")
        .when(was & ~(same_clearing & (old[0] == new[0])), "corrected")
    )
    found = rows.withColumn("change", change).where("change IS NOT NULL")
    return found.select(*ITEM, "opened_at", alert_time(F.col("opened_at"), days).alias("alert_at"), F.col("counterpart_at").alias("cleared_at"), "change")


def _read_pointer(spark: SparkSession, out: str) -> dict:
    text = read_text(spark, f"{out}/{POINTER}")
    return json.loads(text) if text else {"batch": -1, "latest": {"portal": None, "ledger": None}, "months": {}}


def _months(spark: SparkSession, months: dict[str, dict]) -> DataFrame:
    """The stored items of these months."""
    folders = [f"{m['folder']}/month={month}" for month, m in months.items()]
    return spark.read.schema(ITEMS).parquet(*folders) if folders else spark.createDataFrame([], ITEMS)


def _with_earlier_times(items: DataFrame) -> DataFrame:
    return items.withColumns({"was_opened_at": F.col("opened_at"), "was_counterpart_at": F.col("counterpart_at")})


def _month() -> Column:
    return (F.year("invoice_date") * 100 + F.month("invoice_date")).alias("month")


def apply_batch(spark: SparkSession, rows: DataFrame, out: str, batch_id: int, days: int = ALERT_DAYS) -> bool:
    """Merge one batch of ``both_feeds`` rows; False if it was committed before."""
    pointer = _read_pointer(spark, out)
    if pointer["batch"] >= batch_id:
        return False
    months, latest = pointer["months"], pointer["latest"]
    folder = f"{out}/state/batch_{batch_id:010d}"

    arrived = arrived_items(rows)
    arrived.write.mode("overwrite").parquet(f"{folder}/arrived")
    arrived = spark.read.schema(arrived.schema).parquet(f"{folder}/arrived")
    # Rows that are no invoices, such as titles, still show how far a feed has come.
    seen = rows.agg(F.max(F.unix_micros("portal.received_at")).alias("portal"), F.max(F.unix_micros("ledger.exported_at")).alias("ledger")).first()
    before, latest = _clock(latest), {s: max((t for t in (latest[s], seen[s]) if t is not None), default=None) for s in latest}
    now = _clock(latest)

    touched = [str(r.month) for r in arrived.select(_month()).distinct().collect()]
    stored = _with_earlier_times(_months(spark, {m: months[m] for m in touched if m in months}))
    items = stored.unionByName(arrived, allowMissingColumns=True).groupBy(*ITEM).agg(
        *[F.min(c).alias(c) for c in ("opened_at", "counterpart_at", "was_opened_at", "was_counterpart_at")]
    )
    items.write.mode("overwrite").parquet(f"{folder}/merged")
    items = spark.read.schema(items.schema).parquet(f"{folder}/merged")
    items = items.join(_first_counterparts(items), list(ITEM), "left")
    items = items.withColumn("counterpart_at", F.least("counterpart_at", "found_at")).drop("found_at")
    # Rebalancing gives each month few files, and a large month several tasks.
    items.withColumn("month", _month()).hint("rebalance", F.col("month")).write.mode("overwrite").partitionBy("month").parquet(f"{folder}/items")
    months = months | {m: {"folder": f"{folder}/items", "next": None} for m in touched}

    falling_due = {m: s for m, s in months.items() if m not in touched and None not in (s["next"], now) and s["next"] <= now}
    written = spark.read.schema(f"{ITEMS}, was_opened_at timestamp, was_counterpart_at timestamp, month int").parquet(f"{folder}/items")
    looked_at = written.drop("month").unionByName(_with_earlier_times(_months(spark, falling_due)))
    changes = _changes(looked_at, before, now, days)
    changes.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    waiting = looked_at.where(~_due(F.col("opened_at"), now, days) & _unmet(F.col("opened_at"), F.col("counterpart_at"), days))
    next_alerts = waiting.groupBy(_month()).agg(F.min(F.unix_micros(alert_time(F.col("opened_at"), days))).alias("next"))
    upcoming = {str(r.month): r.next for r in next_alerts.collect()}
    for month in (*touched, *falling_due):
        months[month] = months[month] | {"next": upcoming.get(month)}
    replace_text(spark, f"{out}/{POINTER}", json.dumps({"batch": batch_id, "latest": latest, "months": months}))
    return True


def open_item_alerts(spark: SparkSession, out: str, days: int = ALERT_DAYS) -> DataFrame:
    """All alerts as of the last committed batch, those cleared since included.

    One row per item that had no counterpart by its ``alert_at``; ``cleared_at``
    is when the first one came, or null.
    """
    pointer = _read_pointer(spark, out.rstrip("/"))
    opened, counterpart = F.col("opened_at"), F.col("counterpart_at")
    alerts = _months(spark, pointer["months"]).where(_due(opened, _clock(pointer["latest"]), days) & _unmet(opened, counterpart, days))
    return alerts.select(*ITEM, "opened_at", alert_time(opened, days).alias("alert_at"), counterpart.alias("cleared_at"))


def alert_changes(spark: SparkSession, out: str) -> DataFrame:
    """What each committed batch changed: alerts ``raised``, ``cleared``, ``corrected`` or ``withdrawn``.

    The last change of an item tells its present state. Every change is listed
    once, also where a batch had to run again.
    """
    out = out.rstrip("/")
    pointer = _read_pointer(spark, out)
    if pointer["batch"] < 0:
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(f"{out}/changes").where(F.col("batch") <= pointer["batch"])


def follow_open_items(
    portal_records: DataFrame, ledger_sheet_rows: DataFrame, out: str, checkpoint: str, days: int = ALERT_DAYS
) -> StreamingQuery:
    """Keep the alerts under ``out`` current while both feeds arrive.

    ``portal_records`` streams portal records with ``received_at`` and
    ``ledger_sheet_rows`` decoded sheet rows with ``exported_at``. ``days``
    must stay the same for all runs on one ``out``.
    """
    out = out.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, out, batch_id, days)

    return (
        both_feeds(portal_records, ledger_sheet_rows)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
