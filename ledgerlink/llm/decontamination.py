"""Finding benchmark items inside long documents.

Benchmark items are short and documents are long, so their word shingles have
little in common as sets even where a document quotes a whole item. Items are
therefore partitioned by size, and documents are cut into blocks of a quarter
to a half of an item's length. A block and an item that share a MinHash value
are candidates. Whether the document really contains the item's shingles is
then checked exactly, over the whole document.

Items shorter than a shingle count where a document has all their words in a
row. Such an item can still be a long sentence, in a script without spaces.

Where a document has four fifths of an item, each hash function shows it with
a chance of more than one half, as few foreign shingles share its blocks. With
16 functions less than one such item in 100,000 is missed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 16
# Items sent to the workers at a time; more are searched for in further rounds.
ITEMS_AT_ONCE = 20_000
SHINGLES_AT_ONCE = 1 << 12
REMEMBERED_WORDS = 500_000

LEAKS = "array<struct<item_id: bigint, containment: double>>"

_WORD = re.compile(r"\w+")
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * 2 + 1
_OFFSETS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def words_of(text: str | None) -> list[str]:
    """Lower-case words; punctuation and white space do not count."""
    return _WORD.findall((text or "").lower())


class _WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


def shingle_hashes(words: list[str], known: _WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash per run of ``size`` words, in text order."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ each[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _hash_values(shingles: np.ndarray) -> np.ndarray:
    """The 32-bit value of every shingle under every hash function (by function)."""
    values = shingles[None, :] * _FACTORS[:, None]
    values += _OFFSETS[:, None]
    return (values >> np.uint64(32)).astype(np.uint32)


def _halved(least: np.ndarray) -> np.ndarray:
    """The least values of blocks twice as long."""
    if least.shape[1] % 2:
        least = np.concatenate([least, least[:, -1:]], axis=1)
    return np.minimum(least[:, ::2], least[:, 1::2])


def _tagged(values: np.ndarray) -> np.ndarray:
    """Values of different hash functions told apart."""
    return values | (np.arange(HASHES, dtype=np.uint64) << np.uint64(32))[:, None]


class _Partition:
    """Items of similar size: their MinHash values, and which item has each."""

    def __init__(self, words: int, found: list[tuple[int, int]]):
        # Both are powers of two.
        self.block = max(1, words // 4)
        values, owners = zip(*sorted(found), strict=True)
        self.values, self.owners = np.array(values, dtype=np.uint64), np.array(owners)
        # Most blocks share no value with any item; their low bits tell that at once.
        self.mask = np.uint32((1 << min(28, len(found).bit_length() + 7)) - 1)
        self.seen = np.zeros(int(self.mask) + 1, dtype=bool)
        self.seen[self.values.astype(np.uint32) & self.mask] = True

    def candidates(self, least: np.ndarray) -> set[int]:
        """Items that share a MinHash value with a block of the text, given the values of its blocks."""
        function, place = np.nonzero(self.seen[least & self.mask])
        if not len(place):
            return set()
        tagged = np.unique(least[function, place] | function.astype(np.uint64) << np.uint64(32))
        first, end = np.searchsorted(self.values, tagged), np.searchsorted(self.values, tagged, "right")
        return {owner for a, b in zip(first, end, strict=True) for owner in self.owners[a:b].tolist()}


class BenchmarkIndex:
    """MinHash values of benchmark items, by partitions of similar size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.known = _WordHashes()
        self.shingles: dict[int, tuple[np.ndarray, set[tuple[str, ...]]]] = {}
        # Items of few words: by their number of words, which items have which words.
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        partitions = defaultdict(list)
        for number, (_, text) in enumerate(items):
            words = words_of(text)
            hashed = np.unique(shingle_hashes(words, self.known))
            if len(hashed):
                exact = set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))
                self.shingles[number] = hashed, exact
                partitions[(len(words) - 1).bit_length()].append(number)
            elif words:
                self.short[len(words)][tuple(words)].append(number)
        self.short = {size: dict(some) for size, some in self.short.items()}
        self.short_hashes = {size: np.concatenate([shingle_hashes(list(w), self.known, size) for w in some]) for size, some in self.short.items()}
        self.ids = [item_id for item_id, _ in items]
        self.partitions = []
        for size, members in sorted(partitions.items()):
            found = [(v, m) for m in members for v in _tagged(_hash_values(self.shingles[m][0]).min(axis=1, keepdims=True)).ravel().tolist()]
            self.partitions.append(_Partition(1 << size, found))

    def _candidates(self, shingles: np.ndarray) -> set[int]:
        found: set[int] = set()
        for at in range(0, len(shingles), SHINGLES_AT_ONCE):
            least, block = _hash_values(shingles[at : at + SHINGLES_AT_ONCE]), 1
            for partition in self.partitions:
                while block < partition.block:
                    least, block = _halved(least), block * 2
                found |= partition.candidates(least)
        return found

    def _short_items(self, words: list[str]) -> list[int]:
        """Items of fewer words than a shingle that the words contain whole."""
        found: set[int] = set()
        for size, items in self.short.items():
            for at in np.flatnonzero(np.isin(shingle_hashes(words, self.known, size), self.short_hashes[size])).tolist():
                found.update(items.get(tuple(words[at : at + size]), ()))
        return sorted(found)

    def leaks(self, text: str | None) -> list[tuple[int, float]]:
        """The items the text contains, with the share of their shingles found in it."""
        words = words_of(text)
        shingles = shingle_hashes(words, self.known)
        found = [(self.ids[number], 1.0) for number in self._short_items(words)]
        exact = None
        for number in sorted(self._candidates(shingles)) if len(shingles) else ():
            hashed, wanted = self.shingles[number]
            if np.isin(hashed, shingles).mean() < CONTAINMENT:
                continue
            exact = exact or set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))
            share = len(wanted & exact) / len(wanted)
            if share >= CONTAINMENT:
                found.append((self.ids[number], share))
        return found


def leaked_items(spark: SparkSession, text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items (item_id, text) that each text contains, with their containment.

    Items are sent out in rounds of bounded size. An item of fewer than five
    words is found where the text has these words in a row, so single common
    words should not be benchmark items. Items without words match nothing.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    rounds = -(-items.count() // ITEMS_AT_ONCE)
    found = []
    for i in range(rounds):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i)
        index = spark.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in some.collect()]))
        found.append(_leaks_under(index)(text))
    return F.concat(*found) if found else F.array().cast(LEAKS)


def _leaks_under(index):
    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in index.value.leaks(t)] for t in texts], dtype=object)

    return search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that contains benchmark items, with the items and how much of them it has."""
    documents = corpus_table(spark, folder, "documents")
    leaks = leaked_items(spark, F.col("text"), corpus_table(spark, folder, "benchmark"))
    return documents.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.item_id", "leak.containment")
