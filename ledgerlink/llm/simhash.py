"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are compared exactly, tile against tile, with exclusive
or and bit counts. Two fingerprints that differ in at most ``radius`` bits
agree in at least one of ``radius + 1`` parts of their bits, so only
fingerprints that share a part are put into the same tiles. Within a tile they
are ordered by their number of set bits, and blocks whose numbers differ by
more than the radius are skipped.

A part that very many fingerprints share is spread over several tiles, and
each pair of these is a task of its own. A tile passes on at most one link per
fingerprint, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table
from ledgerlink.operators.components import connected_components
from ledgerlink.session import checkpointed

HASH_SEED = 42
TILE_ROWS = 2048
BLOCK_ROWS = 256
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles, ASCII letters lowered.

    A bit is set if more than half of the shingle hashes have it. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = zip(*(islice(words, i, None) for i in range(size)), strict=False)
    n, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    while part := [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        ones += np.unpackbits(np.array(part, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def linked_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint (uint64), the index of one member of its group.

    A group holds all fingerprints joined by chains of links within the array.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, ones = prints[order], np.bitwise_count(prints[order]).astype(int)
    group = np.arange(len(prints))
    for i in range(0, len(prints), BLOCK_ROWS):
        rows = slice(i, i + BLOCK_ROWS)
        for j in range(i, len(prints), BLOCK_ROWS):
            if ones[j] - ones[rows][-1] > radius:
                break
            cols = slice(j, j + BLOCK_ROWS)
            near = np.nonzero(np.bitwise_count(prints[rows, None] ^ prints[None, cols]) <= radius)
            while (apart := group[rows][near[0]] != group[cols][near[1]]).any():
                near = near[0][apart], near[1][apart]
                a, b = group[rows][near[0]], group[cols][near[1]]
                low, high = np.minimum(a, b), np.maximum(a, b)
                joined = np.arange(len(group))
                np.minimum.at(joined, high, low)
                while not np.array_equal(joined, further := joined[joined]):
                    joined = further
                group = joined[group]
    found = np.empty(len(order), dtype=np.int64)
    found[order] = order[group]
    return found


def fingerprint_links(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that join the fingerprints (column ``fingerprint``) into groups."""
    parts = radius + 1
    width = -(-64 // parts)
    # Few fingerprints need few tiles: a part's leading bits are enough to spread them.
    bits = min(width - 1, max(0, (distinct.count() // (tile_rows // 2)).bit_length()))
    keys = [
        F.struct(
            F.lit(i).alias("part"),
            F.shiftright(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << min(width, 64 - i * width)) - 1), max(0, min(width, 64 - i * width) - bits)).alias("value"),
        )
        for i in range(parts)
    ]
    placed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.*")
    tiles = placed.groupBy("part", "value").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    other = F.explode(F.expr("sequence(0, tiles - 1)"))
    paired = placed.join(tiles, ["part", "value"]).select("fingerprint", "part", "value", own.alias("own"), other.alias("other"))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        prints = group["fingerprint"].to_numpy()
        heads = prints[linked_groups(prints.view(np.uint64), radius)]
        linked = heads != prints
        return pd.DataFrame({"a": prints[linked], "b": heads[linked]})

    return paired.select("fingerprint", "part", "value", low, high).groupBy("part", "value", "low", "high").applyInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, fingerprint and component_id (its smallest doc_id) per row of ``documents`` (doc_id, text).

    Documents without words share fingerprint 0. Repeated rows stay and share
    a component; a null doc_id is never a component's id unless it has no other.
    """
    prints = checkpointed(documents.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    heads = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(heads.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("head", F.coalesce("head", "fingerprint"))
    smallest = grouped.groupBy("head").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "head").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 2 bits."""
    found = near_duplicate_groups(corpus_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
