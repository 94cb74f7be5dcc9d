"""Scoring texts with a bigram language model that a Bloom filter holds.

The model counts words and pairs of words over all training texts. Pairs go
into a log-frequency Bloom filter: a pair seen c times is put in once for each
power of two up to c, as a key of its own, so that asking for one key after
another until one is missing gives back the count to within a factor of two.
The filter is built in segments by the tasks that have counted them, and sent
to the workers.

A word's probability mixes the count of the pair with the word's own
frequency (Dirichlet smoothing). Frequencies of common words are sent along;
all others are joined, so that what a worker holds is bounded at any corpus
size. A filter above its bound is split, and each part costs a pass over the
texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlink.llm.tables import corpus_table, in_parts, with_row_key
from ledgerlink.session import checkpointed

# Weight of a word's own frequency against the counts of its pairs.
PRIOR = 200.0
COMMON_WORDS = 1 << 20
# Bits and probes for each key of the filter: about one in a hundred missing keys seems present.
BITS = 10
PROBES = 6
PAIRS_IN_SEGMENT = 1 << 20
FILTER_BYTES = 1 << 27
# Bytes whose words are made numbers together, and of the texts that are counted or scored together.
BYTES_AT_ONCE = 1 << 16
COUNTED_AT_ONCE = 1 << 23
SCORED_AT_ONCE = 1 << 20
KEYS_AT_ONCE = 1 << 22

# Stand for the start and the end of a text.
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = 0xD6E8FEB86659FD93


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, one for each of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte whether it is white space, and a number for it; A-Z have those of a-z."""
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    numbers = _mixed(np.arange(1, 257, dtype=np.uint64))
    numbers[ord("A") : ord("Z") + 1] = numbers[ord("a") : ord("z") + 1]
    return space, numbers


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b % (1 << 64), dtype=np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def hashed_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words as 64-bit numbers, closed by ``END``; and how many there are up to and including each text.

    The numbers are differences of a running sum over all bytes, so no word is ever an object.
    """
    space, numbers = _byte_tables()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    stops = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
    words = np.empty(len(starts), dtype=np.uint64)
    cuts = np.flatnonzero(np.diff(starts // BYTES_AT_ONCE, prepend=-1)) if len(starts) else []
    for i, j in zip(cuts, [*cuts[1:], len(starts)], strict=False):
        some = data[starts[i] : stops[j - 1]]
        # Long words need longer tables, rounded up so that few are made.
        power, inverse = _powers(1 << max(BYTES_AT_ONCE.bit_length(), len(some).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum(numbers[some] * power[: len(some)])]
        first, last = starts[i:j] - starts[i], stops[i:j] - starts[i]
        words[i:j] = _mixed((sums[last] - sums[first]) * inverse[first])
    ends = np.searchsorted(starts, offsets[1:]) + np.arange(1, len(texts) + 1)
    found = np.full(len(words) + len(texts), END, dtype=np.uint64)
    found[np.delete(np.arange(len(found)), ends - 1)] = words
    return found, ends


def _contexts(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The word before each word."""
    before = np.r_[START, words[:-1]] if len(words) else words
    before[ends[:-1]] = START
    return before


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _mixed(before * np.uint64(3) + words)


def _segment(pairs: np.ndarray, segments: int) -> np.ndarray:
    return ((pairs >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _place(key: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """The bit, out of ``size``, for each key."""
    return ((key & np.uint64(0xFFFFFFFF)) * size) >> np.uint64(32)


def filter_segment(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """A log-frequency Bloom filter of these pairs."""
    levels = np.frexp(counts)[1]
    size = max(64, (int(levels.sum()) * BITS + 63) // 64 * 64)
    bits = np.zeros(size, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        key = pairs[levels >= level] + np.uint64(level)
        for _ in range(PROBES):
            key = _mixed(key)
            bits[_place(key, np.uint64(size))] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class PairFilter:
    """Neighbouring segments of a filter, out of ``segments`` in all."""

    segments: int
    first: int
    starts: np.ndarray
    bits: np.ndarray

    def holds(self, pairs: np.ndarray) -> np.ndarray:
        """Whether these segments are the ones that know about each pair."""
        own = _segment(pairs, self.segments)
        return (own >= self.first) & (own < self.first + len(self.starts) - 1)

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The largest power of two that isn't above each pair's count, or 0; too large for about one in a hundred."""
        own = (_segment(pairs, self.segments) - np.uint64(self.first)).astype(np.int64)
        start, size = self.starts[own], (np.diff(self.starts).astype(np.uint64) * np.uint64(8))[own]
        found, left, level = np.zeros(len(pairs)), np.arange(len(pairs)), 1
        while len(left):
            key = pairs[left] + np.uint64(level)
            for _ in range(PROBES):
                key = _mixed(key)
                place = _place(key, size[left])
                byte = self.bits[start[left] + (place >> np.uint64(3)).astype(np.int64)]
                hit = (byte >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                left, key = left[hit], key[hit]
            found[left] = 2.0 ** (level - 1)
            level += 1
        return found


def _tallied(batches: Iterator[pa.RecordBatch], keys_of: Callable) -> Iterator[pa.RecordBatch]:
    """How often the texts have each of the keys that ``keys_of`` makes of their words; a key can come up again."""

    def summed(tallies: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, at = np.unique(np.concatenate([k for k, _ in tallies]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([n for _, n in tallies])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    tallies, held = [], 0
    for part in in_parts(batches, COUNTED_AT_ONCE):
        tallies.append(np.unique(keys_of(*hashed_words(part.column("text"))), return_counts=True))
        held += len(tallies[-1][0])
        if held > KEYS_AT_ONCE:
            yield summed(tallies)
            tallies, held = [], 0
    if tallies:
        yield summed(tallies)


def _common(words: DataFrame, most: int) -> DataFrame:
    """The most frequent of ``words`` (key, n): all with a frequency that no more than ``most`` words reach."""
    reached = F.expr("sum(words) OVER (ORDER BY n DESC)")
    frequencies = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).select("n", reached.alias("reached"))
    least = frequencies.where(F.col("reached") <= most).agg(F.min("n")).head()[0]
    return words.where(F.col("n") >= least) if least is not None else words.limit(0)


@dataclass
class Model:
    """A language model: ``words`` (key, n) in full, the common ones in memory, and the filter of pairs.

    The filter's segments are sent to workers ``per_part`` at a time.
    """

    words: DataFrame
    common: tuple[np.ndarray, np.ndarray]
    texts: int
    tokens: int
    distinct: int
    filter: DataFrame
    segments: int
    per_part: int


def fit(texts: DataFrame, common_words: int = COMMON_WORDS, filter_bytes: int = FILTER_BYTES) -> Model:
    """A model of all ``texts`` (text, ...). ``common_words`` and ``filter_bytes`` bound what each worker holds."""
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(lambda batches: _tallied(batches, lambda words, ends: words), "key bigint, n bigint")
    words = checkpointed(counted.groupBy("key").agg(F.sum("n").alias("n")))
    end = int(END.view(np.int64))
    tokens, distinct, n_texts = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.max(F.when(F.col("key") == end, F.col("n"))), F.lit(0))).head()
    common = _common(words, common_words).toArrow().sort_by("key")

    segments = tokens // PAIRS_IN_SEGMENT + 1
    paired = texts.mapInArrow(lambda batches: _tallied(batches, lambda words, ends: _pairs(_contexts(words, ends), words)), "key bigint, n bigint")
    high = F.shiftrightunsigned("key", 32)
    segment = F.shiftright(high * F.lit(segments), 32)

    def build(key: tuple, found: pa.Table) -> pa.Table:
        pairs, at = np.unique(found["key"].to_numpy().view(np.uint64), return_inverse=True)
        bits = filter_segment(pairs, np.bincount(at, weights=found["n"].to_numpy()))
        return pa.table({"segment": [key[0].as_py()], "bits": pa.array([bits], pa.binary())})

    built = checkpointed(paired.groupBy(segment.alias("segment")).applyInArrow(build, "segment bigint, bits binary"))
    size = built.agg(F.coalesce(F.sum(F.octet_length("bits")), F.lit(0))).head()[0]
    per_part = -(-segments // max(1, -(-size // filter_bytes)))
    return Model(words, tuple(common[c].to_numpy() for c in ("key", "n")), n_texts, tokens, distinct, built, segments, per_part)


def _filter_part(model: Model, first: int) -> PairFilter:
    """The segments of one part of the filter, from ``first``; one that no pair fell into is empty."""
    stop = min(first + model.per_part, model.segments)
    part = model.filter.where(F.col("segment").between(first, stop - 1))
    sizes = np.full(stop - first, 8)
    for segment, size in part.select("segment", F.octet_length("bits")).collect():
        sizes[segment - first] = size
    starts = np.r_[0, np.cumsum(sizes)]
    bits = np.zeros(starts[-1], dtype=np.uint8)
    for segment, own in part.select("segment", "bits").toLocalIterator():
        bits[starts[segment - first] :][: len(own)] = np.frombuffer(own, dtype=np.uint8)
    return PairFilter(model.segments, first, starts, bits)


def _scored(batches: Iterator[pa.RecordBatch], model: tuple, pairs_known: PairFilter) -> Iterator[pa.RecordBatch]:
    """Per text what its common words add up to, and its other words with the counts of their pairs.

    Whatever needs no pair is left to the pass with the filter's first part.
    """
    keys, frequencies, n_texts, tokens, distinct = model
    total, once = tokens + distinct + 1, pairs_known.first == 0
    for part in in_parts(batches, SCORED_AT_ONCE):
        words, ends = hashed_words(part.column("text"))
        before = _contexts(words, ends)
        pairs = _pairs(before, words)
        own = pairs_known.holds(pairs)
        held = np.full(len(words), np.nan)
        held[own] = pairs_known.counts(pairs[own])
        at = np.searchsorted(keys, words.view(np.int64)).clip(max=max(0, len(keys) - 1))
        common = keys[at] == words.view(np.int64) if len(keys) else np.zeros(len(words), dtype=bool)
        count = np.where(common, frequencies[at], 0) if len(keys) else np.zeros(len(words))
        common |= len(keys) == distinct
        count[ends - 1], common[ends - 1] = n_texts, True

        text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        score = np.where(own & common, np.log10(np.nan_to_num(held) + PRIOR * (count + 1) / total), 0.0)
        base = np.log10((count + 1) / total) * common
        if once:
            # A word's frequency divides the pair that it begins. A text's end stands in for its start, which is as frequent.
            score -= np.log10(count + PRIOR) * common
        rare = ~common & (own | once)
        sums = [np.bincount(text, weights=w, minlength=len(ends)) * once for w in (np.ones(len(text)), common & (count > 0), base)]
        others = pa.StructArray.from_arrays([pa.array(words[rare].view(np.int64)), pa.array(held[rare], mask=~own[rare])], ["key", "held"])
        upto = pa.array(np.r_[0, np.cumsum(np.bincount(text[rare], minlength=len(ends)))], pa.int32())
        columns = [*map(pa.array, (*sums, np.bincount(text, weights=score, minlength=len(ends)))), pa.ListArray.from_arrays(upto, others)]
        yield pa.RecordBatch.from_arrays([part.column("row"), *columns], ["row", "n_tokens", "n_known", "base_score", "score", "others"])


def scored_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` (text, ...) with n_tokens, n_known, base_score and score in place of the text.

    score is the text's log10 probability under the model, base_score that
    under the frequencies of words alone. Each text is its words and an end, so
    a null or empty one has one token. Columns that already have one of these
    names are replaced.
    """
    measures = ("n_tokens", "n_known", "base_score", "score")
    keyed, key = with_row_key(documents)
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", *measures)]
    rows = keyed.select(F.struct(F.col(key).alias("key"), F.struct(*kept, F.lit(None).cast("boolean").alias(key)).alias("kept")).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL("n_tokens double, n_known double, base_score double, score double, others array<struct<key: bigint, held: double>>")])
    shared = documents.sparkSession.sparkContext.broadcast((*model.common, model.texts, model.tokens, model.distinct))
    passes = []
    for first in range(0, model.segments, model.per_part):
        part = documents.sparkSession.sparkContext.broadcast(_filter_part(model, first))
        found = rows.mapInArrow(lambda batches, part=part: _scored(batches, shared.value, part.value), schema)
        passes.append(checkpointed(found.withColumn("once", F.lit(first == 0))))
        # The pass is stored, so workers can let go of this part before they get the next one.
        part.destroy()
    shared.destroy()
    every = reduce(DataFrame.union, passes)

    total = float(model.tokens + model.distinct + 1)
    others = every.select("row.key", "once", F.explode("others").alias("word")).select("key", "once", F.col("word.key").alias("of"), "word.held")
    words = model.words.select(F.col("key").alias("of"), "n")
    n, once = F.coalesce("n", F.lit(0)), F.col("once").cast("int")
    rest = others.join(words, "of", "left").select(
        "key",
        F.lit(0.0).alias("n_tokens"),
        (once * (n > 0).cast("int")).cast("double").alias("n_known"),
        (once * F.log10((n + 1) / total)).alias("base_score"),
        (F.coalesce(F.log10(F.col("held") + PRIOR * (n + 1) / total), F.lit(0.0)) - once * F.log10(n + PRIOR)).alias("score"),
    )
    sums = every.select("row.key", *measures).union(rest).groupBy("key").agg(*(F.sum(c).alias(c) for c in measures))
    out = passes[0].select("row").join(sums, F.col("row.key") == F.col("key"))
    whole = [F.col(c).cast("bigint").alias(c) for c in measures[:2]]
    return out.select("row.kept.*", *whole, "base_score", "score").drop(key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of them.

    The rest, by a checksum of their id, are held out, so the model can be judged on them.
    """
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = fit(documents.where(~held_out))
    found = scored_texts(corpus_table(spark, folder, "documents"), model)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
