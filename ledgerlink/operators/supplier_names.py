"""Suppliers that the books may hold twice: GSTINs whose typed names are nearly the same.

Names are compared by the cosine of their trigram weights. Only names that
share one of their telling trigrams are compared at all: the trigrams of a
name are taken from the rarest on, and once those left are too light to make
up the wanted similarity by themselves, they needn't be looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import checkpointed

SIMILAR = 0.7


def cleaned_name(supplier: Column) -> Column:
    """Lower case, with single spaces for everything but letters, marks and numbers."""
    return F.trim(F.regexp_replace(F.lower(supplier), r"[^\p{L}\p{M}\p{N}]+", " "))


def _trigrams(name: Column) -> Column:
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.substring(padded, i, 3))


def weighted_names(names: DataFrame) -> DataFrame:
    """Per name its trigrams, with their share of the name's length and the length of the rest after it, rarest first (``after``).

    ``names`` is how many names hold the trigram.
    """
    grams = names.select("name", F.explode(_trigrams(F.col("name"))).alias("gram")).groupBy("name", "gram").count()
    holders = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("names"))
    total = float(names.count())
    weighted = grams.join(holders, "gram").select("name", "gram", "names", (F.col("count") * F.log(total / F.col("names"))).alias("weight")).where("weight > 0")
    later = Window.partitionBy("name").orderBy("names", "gram").rowsBetween(1, Window.unboundedFollowing)
    whole = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("name")))
    after = F.sqrt(F.coalesce(F.sum(F.col("weight") * F.col("weight")).over(later), F.lit(0.0)))
    return weighted.select("name", "gram", "names", (F.col("weight") / whole).alias("share"), (after / whole).alias("after"))


def similar_names(names: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Pairs of different names (``a`` first in binary order) whose similarity is at least ``least``.

    Each telling trigram carries the shares of its whole name, so a pair is
    compared where it is found, and only similar pairs are ever shuffled.
    """
    weighted = checkpointed(weighted_names(names))
    # A margin, so that rounding never hides a pair at the limit.
    margin = least - 1e-6
    shares = weighted.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("gram", "share"))).alias("shares"))
    telling = weighted.where((F.col("names") > 1) & (F.col("share") * F.col("share") + F.col("after") * F.col("after") >= margin * margin))
    telling = telling.hint("merge").join(shares, "name")
    a, b = (telling.select("gram", *[F.col(c).alias(f"{side}_{c}") for c in ("name", "share", "after", "shares")]) for side in "ab")
    # What two names can have in common from their first shared trigram on.
    possible = F.col("a_share") * F.col("b_share") + F.col("a_after") * F.col("b_after")
    common = F.array_intersect(F.map_keys("a_shares"), F.map_keys("b_shares"))
    similarity = F.aggregate(common, F.lit(0.0), lambda total, gram: total + F.col("a_shares")[gram] * F.col("b_shares")[gram])
    found = a.hint("merge").join(b, "gram").where((F.col("a_name") < F.col("b_name")) & (possible >= margin))
    found = found.select(F.col("a_name").alias("a"), F.col("b_name").alias("b"), similarity.alias("similarity")).where(F.col("similarity") >= least)
    return found.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))


def duplicate_suppliers(staged_ledger: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Pairs of GSTINs with their most similar names, and whether both are registrations of one firm (PAN)."""
    known = staged_ledger.where("supplier NOT IN ('None', '') AND gstin NOT IN ('None', '')")
    upper = F.translate("gstin", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    named = checkpointed(known.select(upper.alias("gstin"), cleaned_name(F.col("supplier")).alias("name")).where("name != ''").distinct())
    names = named.select("name").distinct()
    same = names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(1.0).alias("similarity"))
    pairs = similar_names(names, least).unionByName(same)
    first, second = named.select(F.col("gstin").alias("x"), F.col("name").alias("a")), named.select(F.col("gstin").alias("y"), F.col("name").alias("b"))
    found = pairs.join(first, "a").join(second, "b").where("x != y")
    return (
        found.groupBy(F.least("x", "y").alias("gstin_a"), F.greatest("x", "y").alias("gstin_b"))
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("same_pan", F.substring("gstin_a", 3, 10) == F.substring("gstin_b", 3, 10))
    )
