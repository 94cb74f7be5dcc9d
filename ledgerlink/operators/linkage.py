"""How likely doubtful pairs of open invoices are the same invoice.

Each pair is described by how well its date, amount and number agree. How much
each kind of agreement tells is learned from the feeds themselves by
expectation-maximisation: pairs are a mix of invoices that are the same and of
others, and the two kinds agree with different frequencies (Fellegi and
Sunter's model of record linkage). How often different invoices agree is
counted on random pairs. There are only a few dozen patterns of agreement, so
the learning needs just their counts, whatever the number of pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.rules import match_any_rule
from ledgerlink.functions.text import strip_leading_zeros
from ledgerlink.operators.assignment import edits, near_rows, upper_case
from ledgerlink.operators.reconcile import unmatched_sides
from ledgerlink.session import checkpointed

# Levels of agreement, 0 for the best.
LEVELS = {"date_level": 4, "amount_level": 4, "number_level": 4}
STEPS = 500
# Pairs of either kind that every level is taken to have been seen with beforehand.
PRIOR_PAIRS = 0.5


def agreement(pairs: DataFrame) -> DataFrame:
    """``pairs`` with the levels at which their dates, amounts and numbers agree."""
    days, rupees = F.abs(F.datediff("gst_date", "tally_date")), F.abs(F.col("gst_invoice_value") - F.col("tally_gross_total"))
    l, p = F.col("tally_invoice_number"), F.col("gst_invoice_number")
    same_number = strip_leading_zeros(upper_case(l)) == strip_leading_zeros(upper_case(p))

    def level(*tests: Column) -> Column:
        found = F.when(tests[0], 0)
        for i, test in enumerate(tests[1:], 1):
            found = found.when(test, i)
        return found.otherwise(len(tests))

    return pairs.withColumns(
        {
            "date_level": level(days == 0, days <= 3, days <= 31),
            "amount_level": level(rupees == 0, rupees <= 2, rupees <= 0.02 * F.abs("tally_gross_total")),
            "number_level": level(same_number, match_any_rule(l, p), edits(l, p) >= 0),
        }
    )


def match_weights(levels: np.ndarray, counts: np.ndarray, by_chance: np.ndarray) -> np.ndarray:
    """For each pattern (a row of ``levels``) seen ``counts`` times, the probability that such a pair is one invoice.

    ``by_chance`` is how many pairs of different invoices are expected to show each pattern.
    """
    # The start says only that invoices that are the same agree better.
    same = [np.exp2(-2.0 * np.arange(n)) / np.exp2(-2.0 * np.arange(n)).sum() for n in LEVELS.values()]
    matches, chance = counts.sum() / 2, np.zeros(len(levels))
    for _ in range(STEPS):
        expected = matches * np.prod([m[levels[:, i]] for i, m in enumerate(same)], axis=0)
        before, chance = chance, expected / (expected + by_chance)
        matches = counts @ chance + PRIOR_PAIRS
        for i, n in enumerate(LEVELS.values()):
            seen = np.bincount(levels[:, i], weights=counts * chance, minlength=n) + PRIOR_PAIRS / n
            same[i] = seen / seen.sum()
        if np.abs(chance - before).max() < 1e-9:
            break
    return chance


def chance_pairs(led: DataFrame, por: DataFrame) -> DataFrame:
    """About one random pair of different invoices for each open ledger row, within its supplier.

    Both sides of a supplier are dealt into as many lots as it has portal rows,
    and rows of one lot make up the pairs.
    """
    sizes = por.groupBy(upper_case(F.col("p_gstin")).alias("_of")).agg(F.count(F.lit(1)).alias("_lots"))

    def dealt(side: DataFrame, gstin: str, number: str) -> DataFrame:
        lot = F.pmod(F.xxhash64(number, F.lit(gstin)), F.col("_lots"))
        return side.join(sizes, upper_case(F.col(gstin)) == F.col("_of")).withColumn("_lot", lot).drop("_lots")

    return dealt(led, "l_gstin", "ledger_invoice_number").join(dealt(por, "p_gstin", "gst_invoice_number"), ["_of", "_lot"])


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different patterns of agreement, and how many pairs have each."""
    found = np.array(sorted(map(tuple, pairs.groupBy(*LEVELS).count().collect())), dtype=int).reshape(-1, len(LEVELS) + 1)
    return found[:, :-1], found[:, -1].astype(float)


def match_probabilities(staged_portal: DataFrame, staged_ledger: DataFrame) -> DataFrame:
    """Pairs of a supplier's open invoices that are close in date and amount or have one number, with their levels and probability."""
    led, por = (checkpointed(side) for side in unmatched_sides(staged_portal, staged_ledger))
    columns = ["ledger_invoice_number", "tally_invoice_number", "gst_invoice_number", "l_gstin", "tally_date", "gst_date", "tally_gross_total", "gst_invoice_value"]
    number = [strip_leading_zeros(upper_case(F.col(c))) for c in ("tally_invoice_number", "gst_invoice_number")]
    numbered = led.withColumn("_l", number[0]).join(por.withColumn("_p", number[1]), (upper_case(F.col("l_gstin")) == upper_case(F.col("p_gstin"))) & (F.col("_l") == F.col("_p")))
    pairs = checkpointed(agreement(near_rows(led, por).select(columns).union(numbered.select(columns)).distinct()))
    levels, counts = _patterns(pairs)
    seen, times = _patterns(agreement(chance_pairs(led, por)))
    sizes = [side.groupBy(upper_case(F.col(gstin)).alias("_of")).agg(F.count(F.lit(1)).cast("double").alias(n)) for side, gstin, n in ((led, "l_gstin", "a"), (por, "p_gstin", "b"))]
    possible = sizes[0].join(sizes[1], "_of").agg(F.sum(F.col("a") * F.col("b"))).head()[0] or 0.0
    by_chance = np.full(len(levels), possible)
    for i, n in enumerate(LEVELS.values()):
        by_chance *= (np.bincount(seen[:, i], weights=times, minlength=n) + PRIOR_PAIRS)[levels[:, i]] / (times.sum() + n * PRIOR_PAIRS)
    learned = match_weights(levels, counts, by_chance) if len(levels) else []
    known = pairs.sparkSession.createDataFrame([(*map(int, row), float(p)) for row, p in zip(levels, learned, strict=True)], ", ".join([*(f"{c} int" for c in LEVELS), "probability double"]))
    return pairs.join(F.broadcast(known), list(LEVELS)).select("ledger_invoice_number", "gst_invoice_number", F.col("l_gstin").alias("gstin"), *LEVELS, "probability")
