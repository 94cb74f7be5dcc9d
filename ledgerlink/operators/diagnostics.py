"""Diagnostics that explain or check a reconciliation.

Each function takes staged feeds (or reconciliation rows) and returns a lazy
DataFrame. Groupings are hash aggregates with map-side combining; pairings of
unmatched rows use equality keys (``rule_join``) rather than comparing every
pair of a supplier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.parse import (
    AMOUNT,
    LEDGER_DATE_PREFIX,
    amount_or_null,
    ledger_date_or_null,
    parse_amount,
    parse_portal_date,
    percent_gap,
    portal_date_or_null,
    round_amount,
)
from ledgerlink.functions.text import strip_whitespace
from ledgerlink.operators import rule_join
from ledgerlink.operators.dedupe import LEDGER_SURVIVOR_ORDER, PORTAL_SURVIVOR_ORDER, dedupe_portal
from ledgerlink.operators.reconcile import has_ledger_side, has_portal_side, number_rule, unmatched_sides
from ledgerlink.operators.staging import normalize_ledger
from ledgerlink.session import checkpointed

ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A GSTIN as the portal writes it: 15 ASCII upper-case letters and digits.
GSTIN_SHAPE = r"^[A-Z0-9]{15}$"
# A return period: two-digit month, four-digit year.
FILING_PERIOD = r"^(0[1-9]|1[0-2])([0-9]{4})$"


def portal_value_conflicts(staged_portal: DataFrame) -> DataFrame:
    """(gstin, number) reported with two or more distinct rounded values."""
    r = round_amount(parse_amount(F.col("value")))
    groups = (
        staged_portal.withColumn("_r", r)
        .groupBy("gstin", "number")
        .agg(
            F.count_distinct("_r").alias("values"),
            F.min("_r").alias("low"),
            F.max("_r").alias("high"),
            F.count(F.lit(1)).alias("reports"),
        )
        .where(F.col("values") >= 2)
    )
    kept = dedupe_portal(staged_portal).select(
        F.col("number").alias("_kn"), F.col("gstin").alias("_kg"), round_amount(parse_amount(F.col("value"))).alias("kept_value")
    )
    out = groups.join(kept, (F.col("number") == F.col("_kn")) & (F.col("gstin") == F.col("_kg")), "left")
    return out.select(
        "gstin", "number", F.col("values").cast("bigint"), "low", "high", F.col("reports").cast("bigint"), "kept_value"
    )


def ledger_duplicate_vouchers(staged_ledger: DataFrame) -> DataFrame:
    """Same supplier invoice entered more than once (number cut at ' / ')."""
    typed = normalize_ledger(staged_ledger)
    keys = ["gstin", "tally_invoice_number", "tally_date", "tally_gross_total"]
    return (
        typed.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("invoice_number").alias("raw_numbers"),
            F.count_distinct("workbook").alias("workbooks"),
        )
        .where(F.col("entries") >= 2)
        .select(*keys, *[F.col(c).cast("bigint") for c in ("entries", "raw_numbers", "workbooks")])
    )


def exceptions_by_reason(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Why each unmatched row did not match: amount, date, both, unknown supplier or none.

    A row's counterparts are the unmatched rows of the other side with its
    GSTIN and a number that satisfies a rule. Only whether one exists matters,
    so each test is a semi join: first among rows of the same date, then of
    the same amount, then of the whole supplier.
    """
    led, por = (checkpointed(side) for side in unmatched_sides(staged_portal, staged_ledger))
    tests = {
        "amount": (["l_gstin", "tally_date"], ["p_gstin", "gst_date"]),
        "date": (["l_gstin", "tally_gross_total"], ["p_gstin", "gst_invoice_value"]),
        "date_and_amount": (["l_gstin"], ["p_gstin"]),
    }
    l_out = led.select(F.col("ledger_invoice_number").alias("invoice_number"), F.col("l_gstin").alias("gstin"))
    p_out = por.select(F.col("gst_invoice_number").alias("invoice_number"), F.col("p_gstin").alias("gstin"))
    for reason, (led_keys, por_keys) in tests.items():
        l_ids, p_ids = rule_join.paired_ids(led, por, led_keys, por_keys)
        l_out = l_out.join(l_ids.toDF("invoice_number").withColumn(reason, F.lit(reason)), "invoice_number", "left")
        p_out = p_out.join(p_ids.toDF("invoice_number").withColumn(reason, F.lit(reason)), "invoice_number", "left")
    known = staged_ledger.select("gstin").distinct().withColumn("_known", F.lit("no_counterpart"))
    p_out = p_out.join(known, "gstin", "left")

    def result(rows: DataFrame, side: str, otherwise: list[Column]) -> DataFrame:
        reason = F.coalesce(*tests, *otherwise).alias("reason")
        return rows.select(F.lit(side).alias("side"), "invoice_number", "gstin", reason)

    return result(l_out, "ledger", [F.lit("no_counterpart")]).unionByName(
        result(p_out, "portal", [F.col("_known"), F.lit("unknown_supplier")])
    )


def near_miss_pairs(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Unmatched pairs of one supplier whose numbers agree but date or amount does not."""
    led, por = (checkpointed(side) for side in unmatched_sides(staged_portal, staged_ledger))
    pairs = rule_join.rule_pairs(led, por, ["l_gstin"], ["p_gstin"])
    return pairs.select(
        "ledger_invoice_number",
        "gst_invoice_number",
        F.col("l_gstin").alias("gstin"),
        "tally_invoice_number",
        "tally_date",
        "gst_date",
        "tally_gross_total",
        "gst_invoice_value",
        F.datediff("gst_date", "tally_date").alias("day_gap"),
        (F.col("tally_gross_total") - F.col("gst_invoice_value")).alias("amount_gap"),
    )


def gstin_case_near_misses(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Unmatched pairs that would match if the GSTIN case were ignored (ASCII only)."""
    led, por = unmatched_sides(staged_portal, staged_ledger)
    led = led.withColumn("_ug", F.translate("l_gstin", ASCII_LOWER, ASCII_UPPER))
    por = por.withColumn("_ug", F.translate("p_gstin", ASCII_LOWER, ASCII_UPPER))
    cond = (
        (led["_ug"] == por["_ug"])
        & (led["tally_date"] == por["gst_date"])
        & (led["tally_gross_total"] == por["gst_invoice_value"])
        & (led["l_gstin"] != por["p_gstin"])
        & number_rule(led, por)
    )
    return led.join(por, cond).select(
        "ledger_invoice_number",
        "gst_invoice_number",
        F.col("l_gstin").alias("ledger_gstin"),
        F.col("p_gstin").alias("portal_gstin"),
        F.col("tally_date").alias("invoice_date"),
        F.col("tally_gross_total").alias("amount"),
    )


def rounding_sensitive_pairs(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Unmatched pairs less than one rupee apart whose rounded amounts differ.

    Two amounts less than 1 apart round (halves to even) to whole numbers at
    most 1 apart, so the ledger side proposes the portal's rounded amount as
    its own plus or minus one: an equality key, not a range scan.
    """
    led, por = unmatched_sides(staged_portal, staged_ledger, raw_amount=True)
    led = led.withColumn("_near", F.explode(F.array(F.col("tally_gross_total") - 1, F.col("tally_gross_total") + 1)))
    cond = (
        (led["l_gstin"] == por["p_gstin"])
        & (led["tally_date"] == por["gst_date"])
        & (led["_near"] == por["gst_invoice_value"])
        & (F.abs(led["ledger_amount"] - por["portal_amount"]) < 1.0)
        & number_rule(led, por)
    )
    return led.join(por, cond).select(
        "ledger_invoice_number",
        "gst_invoice_number",
        F.col("l_gstin").alias("gstin"),
        F.col("tally_date").alias("invoice_date"),
        "ledger_amount",
        "portal_amount",
        "tally_gross_total",
        "gst_invoice_value",
    )


def late_portal_records(staged_portal: DataFrame) -> DataFrame:
    """Records filed in a return period after the month of the invoice."""
    d = parse_portal_date(F.col("date"))
    fp = F.col("filing_period")
    ok = F.regexp_like(fp, F.lit(FILING_PERIOD))
    fmonth = F.regexp_extract(fp, FILING_PERIOD, 1).cast("int")
    fyear = F.regexp_extract(fp, FILING_PERIOD, 2).cast("int")
    late = (fyear * 12 + fmonth) - (F.year(d) * 12 + F.month(d))
    out = staged_portal.select(
        "gstin",
        "number",
        d.alias("gst_date"),
        "filing_period",
        F.when(fp.isNotNull() & ok, late).alias("months_late"),
        "export_file",
    )
    return out.where(F.col("months_late") >= 1).withColumn("months_late", F.col("months_late").cast("int"))


def gstin_format_issues(staged_ledger: DataFrame) -> DataFrame:
    """Ledger GSTIN texts that can never equal a portal GSTIN."""
    bad = staged_ledger.where(~F.regexp_like("gstin", F.lit(GSTIN_SHAPE)))
    total = round_amount(parse_amount(F.col("gross_total")))
    return bad.groupBy("gstin").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("supplier").cast("bigint").alias("suppliers"),
        F.sum(total).alias("total"),
    )


def approx_distinct_numbers(staged_portal: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct numbers per GSTIN (HyperLogLog++, mergeable map-side)."""
    return staged_portal.groupBy("gstin").agg(
        F.approx_count_distinct("number", rsd).cast("double").alias("approx_numbers"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def approx_amount_quantiles(staged_portal: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of rounded values per GSTIN (mergeable sketches)."""
    v = round_amount(parse_amount(F.col("value")))
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    agg = staged_portal.groupBy("gstin").agg(q.alias("_q"), F.count(F.lit(1)).cast("bigint").alias("rows"))
    return agg.select("gstin", F.col("_q")[0].alias("median_value"), F.col("_q")[1].alias("p90_value"), "rows")


def fan_out_matches(matched_pairs: DataFrame) -> DataFrame:
    """Numbers paired more than once, and the amount counted repeatedly."""

    def side(name: str, key: str) -> DataFrame:
        g = matched_pairs.groupBy(key).agg(
            F.first("gstin").alias("gstin"), F.first("amount").alias("amount"), F.count(F.lit(1)).alias("matches")
        )
        g = g.where(F.col("matches") >= 2)
        return g.select(
            F.lit(name).alias("side"),
            F.col(key).alias("invoice_number"),
            "gstin",
            "amount",
            F.col("matches").cast("bigint"),
            (F.col("amount") * (F.col("matches") - 1)).alias("excess_amount"),
        )

    return side("portal", "gst_invoice_number").unionByName(side("ledger", "ledger_invoice_number"))


def dedupe_losses(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Numbers used by several GSTINs, where deduplication keeps only one."""

    def side(name: str, df: DataFrame, key: str, order) -> DataFrame:
        g = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("gstin").alias("gstins"),
            F.min(F.struct(*[F.col(c) for c in order])).alias("_best"),
        )
        return g.where(F.col("gstins") >= 2).select(
            F.lit(name).alias("side"),
            F.col(key).alias("invoice_number"),
            F.col("rows").cast("bigint"),
            F.col("gstins").cast("bigint"),
            F.col("_best.gstin").alias("kept_gstin"),
        )

    return side("ledger", staged_ledger, "invoice_number", LEDGER_SURVIVOR_ORDER).unionByName(
        side("portal", staged_portal, "number", PORTAL_SURVIVOR_ORDER)
    )


def duplicate_portal_records(staged_portal: DataFrame) -> DataFrame:
    """Identical trimmed records reported more than once."""
    keys = ["gstin", "number", "date", "value"]
    return (
        staged_portal.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("export_file").alias("files"))
        .where(F.col("copies") >= 2)
        .select(*keys, F.col("copies").cast("bigint"), F.col("files").cast("bigint"))
    )


def unknown_supplier_invoices(all_inv: DataFrame) -> DataFrame:
    """Portal GSTINs that no ledger row carries, with their invoices."""
    return (
        all_inv.where(F.col("supplier").isNull())
        .groupBy("gstin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("invoices"),
            F.sum("gst_invoice_value").alias("total_value"),
            F.min("gst_date").alias("first_date"),
            F.max("gst_date").alias("last_date"),
        )
    )


def supplier_name_variants(staged_ledger: DataFrame) -> DataFrame:
    """GSTINs typed with several supplier names; ``chosen`` is the name reported."""
    return (
        staged_ledger.groupBy("gstin")
        .agg(
            F.count_distinct("supplier").cast("bigint").alias("names"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.min("supplier").alias("chosen"),
        )
        .where(F.col("names") >= 2)
    )


def match_rate_by_supplier(all_inv: DataFrame) -> DataFrame:
    """Per supplier: matched, one-sided and flagged rows, and the matched share."""
    both = has_ledger_side() & has_portal_side()
    agg = all_inv.groupBy("supplier", "gstin").agg(
        F.count_if(both).alias("matched"),
        F.count_if(~has_portal_side()).alias("ledger_only"),
        F.count_if(~has_ledger_side()).alias("portal_only"),
        F.count_if(both & F.col("number_mismatch")).alias("flagged"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "supplier",
        "gstin",
        *[F.col(c).cast("bigint") for c in ("matched", "ledger_only", "portal_only", "flagged")],
        (F.col("matched") / F.col("_rows")).cast("double").alias("matched_share"),
    )


def period_supplier_stats(all_inv: DataFrame) -> DataFrame:
    """Monthly totals per supplier; a supplier's months sum to its overall totals."""
    month = F.trunc(F.coalesce("gst_date", "tally_date"), "month")
    agg = all_inv.groupBy(month.alias("month"), "supplier", "gstin").agg(
        F.sum(F.coalesce("tally_gross_total", F.lit(0.0))).alias("ledger_total"),
        F.sum(F.coalesce("gst_invoice_value", F.lit(0.0))).alias("portal_total"),
        F.sum("tally_gross_total").alias("_ledger_sum"),
    )
    diff = F.col("ledger_total") - F.col("portal_total")
    return agg.select(
        "month",
        "supplier",
        "gstin",
        "ledger_total",
        "portal_total",
        diff.alias("difference"),
        percent_gap(diff, F.col("_ledger_sum")).alias("ptg_diff"),
    )


def validate_staged_feeds(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Every staged date or amount that the typing rules cannot read."""

    def unreadable(df: DataFrame, side: str, source: str, sheet_row: Column, checks: dict[str, Column]) -> DataFrame:
        items = F.array(
            *[
                F.struct(F.lit(field).alias("field"), F.col(field).alias("text"), ok.alias("ok"))
                for field, ok in checks.items()
            ]
        )
        exploded = df.select(
            F.lit(side).alias("side"),
            F.col(source).alias("source"),
            sheet_row.alias("sheet_row"),
            F.explode(items).alias("_c"),
        )
        return exploded.where(~F.col("_c.ok")).select(
            "side", "source", "sheet_row", F.col("_c.field").alias("field"), F.col("_c.text").alias("text")
        )

    def readable_amount(c: str) -> Column:
        return F.regexp_like(F.col(c), F.lit(AMOUNT)) & amount_or_null(F.col(c)).isNotNull()

    ledger = unreadable(
        staged_ledger,
        "ledger",
        "workbook",
        F.col("sheet_row").cast("int"),
        {
            "date": F.regexp_like(F.col("date"), F.lit(LEDGER_DATE_PREFIX)) & ledger_date_or_null(F.col("date")).isNotNull(),
            "value": readable_amount("value"),
            "gross_total": readable_amount("gross_total"),
        },
    )
    portal = unreadable(
        staged_portal,
        "portal",
        "export_file",
        F.lit(None).cast("int"),
        {"date": portal_date_or_null(F.col("date")).isNotNull(), "value": readable_amount("value")},
    )
    return ledger.unionByName(portal)



def credit_at_risk_by_period(all_inv: DataFrame) -> DataFrame:
    """Tax in the books on invoices the portal does not show, per supplier and month.

    A ledger-only row is an invoice whose input tax credit the buyer claims
    without the supplier having reported it; its tax is the gross total less
    the taxable value. Months follow the ledger date.
    """
    ledger_only = all_inv.where(has_ledger_side() & ~has_portal_side())
    return ledger_only.groupBy(F.trunc("tally_date", "month").alias("month"), "supplier", "gstin").agg(
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        F.sum("tally_invoice_value").alias("taxable_value"),
        F.sum("tally_gross_total").alias("gross_total"),
        F.sum(F.col("tally_gross_total") - F.col("tally_invoice_value")).alias("tax_at_risk"),
    )


def supplier_filing_delays(staged_portal: DataFrame) -> DataFrame:
    """Per supplier GSTIN: how many records were filed in a later period, and how late.

    ``dated_records`` counts records with a readable invoice date and return
    period; a record is late when its period is after the invoice month.
    """
    d = portal_date_or_null(F.col("date"))
    fp = F.col("filing_period")
    fmonth = F.regexp_extract(fp, FILING_PERIOD, 1).cast("int")
    fyear = F.regexp_extract(fp, FILING_PERIOD, 2).cast("int")
    months = F.when(F.regexp_like(fp, F.lit(FILING_PERIOD)), (fyear * 12 + fmonth) - (F.year(d) * 12 + F.month(d)))
    per = staged_portal.select("gstin", months.alias("_m"))
    agg = per.groupBy("gstin").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count("_m").cast("bigint").alias("dated_records"),
        F.count_if(F.col("_m") >= 1).cast("bigint").alias("late_records"),
        F.max(F.when(F.col("_m") >= 1, F.col("_m"))).cast("int").alias("max_months_late"),
        F.avg(F.when(F.col("_m") >= 1, F.col("_m"))).alias("mean_months_late"),
    )
    share = F.when(F.col("dated_records") > 0, F.col("late_records") / F.col("dated_records"))
    return agg.withColumn("late_share", share.cast("double"))


# Invoice type of a record the supplier amended in a later return.
AMENDED_TYPE = "Regular, Amended"


def amended_invoice_changes(staged_portal: DataFrame) -> DataFrame:
    """Amended portal reports next to the original report of the same invoice.

    One row per (gstin, number) with both an amended record and an original
    (any other type) record. The original is the earliest received original
    record, the amendment the latest received amended one (ties broken by date
    and value text). ``kept`` tells which of them deduplication keeps:
    'amended', 'original', 'other' (another record of this GSTIN), or NULL when
    the surviving record of the number belongs to another GSTIN.
    """
    rec = F.struct(F.col("received_at"), F.col("date"), F.col("value"))
    is_amended = strip_type(F.col("invoice_type")) == AMENDED_TYPE
    pairs = (
        staged_portal.groupBy("gstin", "number")
        .agg(
            F.min(F.when(~is_amended, rec)).alias("_orig"),
            F.max(F.when(is_amended, rec)).alias("_amend"),
        )
        .where(F.col("_orig").isNotNull() & F.col("_amend").isNotNull())
    )
    kept = dedupe_portal(staged_portal).select(
        F.col("number").alias("_kn"), F.col("gstin").alias("_kg"), F.col("date").alias("_kd"), F.col("value").alias("_kv")
    )
    out = pairs.join(kept, (F.col("number") == F.col("_kn")) & (F.col("gstin") == F.col("_kg")), "left")

    def same(which: str) -> Column:
        return (F.col("_kd") == F.col(f"{which}.date")) & (F.col("_kv") == F.col(f"{which}.value"))

    kept_label = (
        F.when(F.col("_kn").isNull(), F.lit(None).cast("string"))
        .when(same("_amend"), "amended")
        .when(same("_orig"), "original")
        .otherwise("other")
    )
    o_value = round_amount(amount_or_null(F.col("_orig.value")))
    a_value = round_amount(amount_or_null(F.col("_amend.value")))
    o_date = portal_date_or_null(F.col("_orig.date"))
    a_date = portal_date_or_null(F.col("_amend.date"))
    return out.select(
        "gstin",
        "number",
        F.col("_orig.date").alias("original_date"),
        F.col("_orig.value").alias("original_value"),
        F.col("_amend.date").alias("amended_date"),
        F.col("_amend.value").alias("amended_value"),
        (~o_value.eqNullSafe(a_value)).alias("value_changed"),
        (~o_date.eqNullSafe(a_date)).alias("date_changed"),
        kept_label.alias("kept"),
    )


def strip_type(col: Column) -> Column:
    """The invoice type text without surrounding white space."""
    return strip_whitespace(F.coalesce(col, F.lit("")))
