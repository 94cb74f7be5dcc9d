"""Mixing the sources of a corpus to target weights.

A source's weight is its share of all tokens, raised to an exponent between 0
(all sources alike) and 1 (as they are), and normalised. The exponent is found
by bisection: the largest that reaches a wanted entropy, or the smallest that
repeats no source more often than allowed.

Weights become whole documents by passes over a source. Its documents lie in
blocks, which each pass takes in another random order. The last pass ends
where the source's token budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table
from ledgerlink.session import checkpointed

MAX_REPEATS = 4.0
BLOCKS = 256
# Thai and Lao, Burmese, Khmer, Japanese syllables, and Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
BISECTIONS = 20
ADDED = ("n_tokens", "source_weight", "passes", "positions")


def _unit(*parts: Column | str) -> Column:
    """A number in [0, 1) that looks random but is fixed by ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def estimated_tokens(text: str) -> Column:
    """Words, and single characters in scripts that put no spaces between words; null has none."""
    # Characters of such scripts take three bytes. Texts that are mostly of one or two bytes a character are counted by words alone, which is faster.
    counted = F.when(F.octet_length(text) > 1.5 * F.length(text), F.regexp_count(text, F.lit(rf"[^\s{UNSPACED}]+|[{UNSPACED}]"))).otherwise(F.regexp_count(text, F.lit(r"\S+")))
    return F.coalesce(counted, F.lit(0)).cast("bigint")


def tempering_exponent(shares: DataFrame, max_repeats: float | None, target_entropy: float | None, mean_uses: float | None = None) -> float:
    """The exponent for a table of positive source shares (column ``share``).

    ``max_repeats`` limits how often the rarest source is used: for each use of
    the most common one, or in all if a token is used ``mean_uses`` times on
    average. ``target_entropy`` is a fraction (0 to 1) of the
    entropy of equal weights. With both, the repetition limit comes first.
    """
    sources, least, most = shares.agg(F.count(F.lit(1)), F.min("share"), F.max("share")).head()
    if sources < 2 or least == most:
        return 1.0

    def bisect(flat_enough) -> tuple[float, float]:
        """Two neighbouring exponents, of which the first is flat enough and the second isn't."""
        low, high = 0.0, 1.0
        if flat_enough(high):
            return high, high
        for _ in range(BISECTIONS):
            middle = (low + high) / 2
            low, high = (middle, high) if flat_enough(middle) else (low, middle)
        return low, high

    def entropy_reached(exponent: float) -> bool:
        power = F.pow("share", F.lit(exponent))
        total, logs = shares.agg(F.sum(power), F.sum(power * F.log("share"))).head()
        return math.log(total) - exponent * logs / total >= target_entropy * math.log(sources)

    exponent = 0.0 if target_entropy is None else bisect(entropy_reached)[0]
    if max_repeats is not None:
        # (most / least) ** (1 - exponent) is the ratio of uses; it falls as the exponent grows.
        def too_often(x: float) -> bool:
            if mean_uses is None:
                return (1 - x) * math.log(most / least) > math.log(max_repeats)
            total = shares.agg(F.sum(F.pow("share", F.lit(x)))).head()[0]
            return mean_uses * least ** (x - 1) / total > max_repeats

        exponent = max(exponent, bisect(too_often)[1] if too_often(0.0) else 0.0)
    return exponent


def mixture(
    documents: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    target_entropy: float | None = None,
    token_budget: int | None = None,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """``documents`` (doc_id, source, text, ...) with their place in the mixture.

    Added are n_tokens (``tokens``, or an estimate from the text), source_weight, passes (how often the document
    is used) and positions (one per use, from 0 to 1; the mixture in training
    order is the table exploded and sorted by it). Columns that already have
    these names are replaced.

    Without ``token_budget`` the mixture is the smallest that uses every
    document. With one, documents that it doesn't reach are left out, and no
    source is used more than ``max_repeats`` times; a budget that asks for more
    of all sources together is an error. The
    tokens of a source are met to within the spread of one block. A null source is
    a source of its own; a source without any tokens is used once.
    """
    columns = [c for c in documents.columns if c not in ADDED]
    documents = documents.select(*(F.col(f"`{c}`") for c in columns), (estimated_tokens("text") if tokens is None else F.coalesce(tokens, F.lit(0)).cast("bigint")).alias("n_tokens"))

    def block(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS)).cast("int")

    sizes = documents.select(F.col("source").alias("mix_source"), block("doc_id").alias("mix_block"), F.col("n_tokens").alias("tokens"))
    blocks = checkpointed(sizes.groupBy("mix_source", "mix_block").agg(F.sum("tokens").alias("tokens")))

    sources = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("size")).where("size > 0")
    total = sources.agg(F.sum("size")).head()[0] or 0
    sources = checkpointed(sources.withColumn("share", F.col("size") / F.lit(float(total or 1))))
    mean_uses = token_budget / total if token_budget is not None and total else None
    if mean_uses and max_repeats and mean_uses > max_repeats:
        raise ValueError(f"{token_budget} tokens are more than {max_repeats} times the {total} there are")
    exponent = tempering_exponent(sources, max_repeats, target_entropy, mean_uses)
    power = F.pow("share", F.lit(exponent))
    norm, rarest_use = sources.agg(F.sum(power), F.min(power / F.col("share"))).head()
    weight = power / F.lit(norm or 1.0)
    budget = token_budget if token_budget is not None else total * (norm or 1.0) / (rarest_use or 1.0)
    planned = sources.select(
        F.col("mix_source").alias("of"), "size", weight.alias("source_weight"), F.round(weight * F.lit(float(budget)) / F.col("size"), 9).alias("uses")
    )

    whole = F.floor("uses")
    plan = blocks.join(planned, F.col("mix_source").eqNullSafe(F.col("of")), "left").withColumns({"uses": F.coalesce("uses", F.lit(1.0)), "size": F.coalesce("size", F.lit(0))})
    plan = plan.withColumn("turn", _unit("mix_source", "mix_block", whole, F.lit(seed)))
    in_turn = F.expr("sum(tokens) OVER (PARTITION BY mix_source ORDER BY turn, mix_block) - tokens")
    taken = F.when(F.col("tokens") > 0, ((F.col("uses") - whole) * F.col("size") - in_turn) / F.col("tokens")).otherwise(0.0)
    plan = checkpointed(plan.select("mix_source", "mix_block", "source_weight", "uses", F.greatest(F.lit(0.0), taken).alias("last_pass")))

    placed = documents.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.mix_source")) & (block("d.doc_id") == F.col("p.mix_block"))
    )
    own = _unit("d.doc_id", F.lit("order"), F.lit(seed))
    passes = (F.floor("p.uses") + (own < F.col("p.last_pass")).cast("int")).cast("int")

    def position(i: Column) -> Column:
        """Within a pass: blocks in their order for that pass, documents in theirs."""
        turn = _unit("p.mix_source", "p.mix_block", i.cast("bigint"), F.lit(seed))
        return (i + turn + own / F.lit(float(BLOCKS * BLOCKS))) / (F.greatest("p.uses", i + 1.0) + 1e-4)

    return placed.select(
        *(F.col(f"d.`{c}`") for c in columns),
        "d.n_tokens",
        F.coalesce("p.source_weight", F.lit(0.0)).alias("source_weight"),
        passes.alias("passes"),
        F.when(passes > 0, F.transform(F.sequence(F.lit(0), passes - 1), position)).alias("positions"),
    ).where("passes > 0")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's uses in a mixture that repeats no source more than four times."""
    return mixture(corpus_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")
