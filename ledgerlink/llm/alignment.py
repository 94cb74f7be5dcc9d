"""Aligning the tokens that two tokenizers make of one text.

Both token lists cover the same bytes, so each is a list of byte offsets where
tokens end. The shorter list drives a galloping search through the longer one:
every search starts where an earlier one ended, doubles its steps until it is
past its goal, and then halves what is left. Ends that both lists have cut the
text into groups, and the differences between their ranks tell which tokens of
either side a group holds.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ledgerlink.llm.tables import corpus_table, in_parts
from ledgerlink.session import checkpointed

# The split that byte-level tokenizers apply unless they name another.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_MARK = "▁"
# Every so many searches share the start that an earlier one found.
STRIDE = 16
# Texts are aligned together until they have so many bytes.
BYTES_AT_ONCE = 1 << 19

TOKENS = ("a_ids", "b_ids", "a_stops", "b_stops")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte: itself, or the next one from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The bytes of every token."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array(list(map(len, tokens)), dtype=np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the tokens, joined, are ``text``."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths, dtype=np.int64)
        if ends[-1] != len(text):
            return False
        places = np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(len(text))
        return np.array_equal(self.bytes[places], np.frombuffer(text, dtype=np.uint8))


class ByteTokenizer:
    """A byte-level BPE, from its JSON. Special tokens in texts are plain text."""

    def __init__(self, spec: str):
        described = json.loads(spec)
        letters, special = _byte_letters(), {t["content"] for t in described["added_tokens"]}
        ids = {w: i for w, i in described["model"]["vocab"].items() if w not in special}
        merged = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in described["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary don't follow its merges")
        ranks = {bytes(letters[x] for x in w): i for w, i in ids.items()}
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        named = {i: token for token, i in ranks.items()}
        self.vocabulary = Vocabulary([named.get(i, b"") for i in range(max(named) + 1)])

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), dtype=np.int32)


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.vocabulary = Vocabulary([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)])

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), dtype=np.int32)


@lru_cache(maxsize=2)
def _tokenizers(spec: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(spec), PieceTokenizer(model)


def last_not_above(goals: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the ascending ``goals``, the index of the last of the ascending ``ends`` that isn't above it, or -1.

    ``ends`` closes with a value above all goals.
    """
    if len(goals) > STRIDE:
        low = np.repeat(last_not_above(goals[::STRIDE], ends), STRIDE)[: len(goals)]
    else:
        low = np.full(len(goals), -1, dtype=np.int32)
    high, step = low + 1, 1
    while (further := ends.take(high) <= goals).any():
        low = np.where(further, high, low)
        high = np.minimum(high + np.int32(step) * further, len(ends) - 1)
        step *= 2
    while (apart := high - low > 1).any():
        middle = (low + high) >> 1
        below = ends.take(middle) <= goals
        low = np.where(below & apart, middle, low)
        high = np.maximum(np.where(below, high, middle), low + 1)
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices, in each of two ascending lists of int32, of the values that both have."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found = last_not_above(a, np.append(b, np.int32(np.iinfo(np.int32).max)))
    same = np.flatnonzero((found >= 0) & (b.take(found, mode="clip") == a)) if len(b) else np.zeros(0, dtype=int)
    return same, found[same]


@dataclass
class Aligned:
    """Tokens of several texts in a row. Group g ends before place ``a_stops[g]`` of ``a`` and ``b_stops[g]`` of ``b``.

    ``a_ends``, ``b_ends`` and ``groups`` are the numbers of tokens and groups up to and including each text.
    """

    a: np.ndarray
    b: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    groups: np.ndarray


def align(texts: list[str], byte: ByteTokenizer, piece: PieceTokenizer) -> Aligned:
    """The tokens of a space and each text, in groups that cover the same bytes.

    A text has none if it is empty, or if the tokens of either side don't spell it.
    """
    none = np.zeros(0, dtype=np.int32)
    found = []
    for text in texts:
        pair = (byte.ids(" " + text), piece.ids(text)) if text else (none, none)
        spelt = text and all(t.vocabulary.spells(ids, f" {text}".encode()) for t, ids in zip((byte, piece), pair, strict=True))
        found.append(pair if spelt else (none, none))
    a, b = (np.concatenate([none, *side]) for side in zip(*found, strict=True))
    # Each text ends where both sides have a token's end, so the texts can be searched as one.
    ranks = common_ends(*(np.cumsum(t.vocabulary.lengths[ids], dtype=np.int32) for t, ids in ((byte, a), (piece, b))))
    a_stops, b_stops = (r.astype(np.int32) + 1 for r in ranks)
    a_ends, b_ends = (np.cumsum([len(pair[i]) for pair in found], dtype=np.int32) for i in (0, 1))
    return Aligned(a, b, a_stops, b_stops, a_ends, b_ends, np.searchsorted(a_stops, a_ends, side="right").astype(np.int32))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends), pa.int32()), pa.array(values))


def _from_own_start(stops: np.ndarray, groups: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in a row of texts as places in the text itself."""
    return stops - np.repeat(ends - np.diff(ends, prepend=np.int32(0)), np.diff(groups, prepend=0))


def _shared(spark: SparkSession, byte_file: str, piece_file: str):
    with open(byte_file, encoding="utf-8") as spec, open(piece_file, "rb") as model:
        return spark.sparkContext.broadcast((spec.read(), model.read()))


def aligned_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``documents`` (text, ...) with the tokens of both tokenizers in place of the text.

    Added are a_ids and b_ids, and a_stops and b_stops: group g holds the
    tokens from stop g - 1 (or 0) up to stop g of either side. A text without
    tokens has empty lists. Columns that already have these names are replaced.
    """
    kept = documents.drop(*TOKENS).withColumn("text", F.coalesce("text", F.lit("")))
    shared = _shared(documents.sparkSession, byte_file, piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, BYTES_AT_ONCE):
            x, rest = align(part.column("text").to_pylist(), *_tokenizers(*shared.value)), part.drop_columns(["text"])
            stops = [_lists(_from_own_start(s, x.groups, ends), x.groups) for s, ends in ((x.a_stops, x.a_ends), (x.b_stops, x.b_ends))]
            yield pa.RecordBatch.from_arrays([*rest.columns, _lists(x.a, x.a_ends), _lists(x.b, x.b_ends), *stops], [*rest.schema.names, *TOKENS])

    return kept.mapInArrow(run, StructType([*kept.drop("text").schema, *(StructField(name, ArrayType(IntegerType())) for name in TOKENS)]))


def _written(x: Aligned) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;``, and the place where each token's text ends, in the order written."""
    a_sizes, b_sizes = (np.diff(stops, prepend=np.int32(0)) for stops in (x.a_stops, x.b_stops))
    # A token stands after those of its own side and the other side's tokens in groups up to its own.
    places = np.arange(len(x.a)) + np.repeat(x.b_stops - b_sizes, a_sizes), np.arange(len(x.b)) + np.repeat(x.a_stops, b_sizes)
    ids = np.empty(len(x.a) + len(x.b), dtype=np.int32)
    after = np.full(len(ids), ord(","), dtype=np.uint8)
    for side, stops, place, mark in ((x.a, x.a_stops, places[0], "|"), (x.b, x.b_stops, places[1], ";")):
        ids[place] = side
        after[place[stops - 1]] = ord(mark)
    width = len(str(ids.max(initial=0)))
    text = np.empty((len(ids), width + 1), dtype=np.uint8)
    shown = np.ones(text.shape, dtype=bool)
    text[:, width] = after
    for i in range(width):
        rest = ids // 10**i
        text[:, width - 1 - i] = rest % 10 + ord("0")
        if i:
            shown[:, width - 1 - i] = rest > 0
    return text[shown].tobytes(), np.cumsum(shown.sum(axis=1))


def _group_digests(x: Aligned) -> list[str]:
    """Per text the SHA-256 of its groups, or an empty text if it has none."""
    written, ends = _written(x)
    stops = np.append(0, ends)[x.a_ends + x.b_ends].tolist()
    return [hashlib.sha256(written[i : j - 1]).hexdigest() if j > i else "" for i, j in zip([0, *stops], stops, strict=False)]


def document_alignments(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """doc_id, the sizes of its alignment and how its links fare in the corpus, per row of ``documents`` (doc_id, text).

    A link is a token of each side that end together, n_links their number.
    n_best counts links whose pair of ids is the most frequent of its b id, and
    count_sum adds up the frequencies of their pairs. groups_sha256 is a digest
    of the ids in every group.

    Of two tokens that end together one is the end of the other, so there are
    no more different pairs than the vocabularies have bytes. That bounds the
    table of frequencies that is sent to the workers, at any corpus size.
    """
    spark = documents.sparkSession
    shared = _shared(spark, byte_file, piece_file)
    n_pieces = len(_tokenizers(*shared.value)[1].vocabulary.lengths)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, BYTES_AT_ONCE):
            x = align(part.column("text").to_pylist(), *_tokenizers(*shared.value))
            links = x.a[x.a_stops - 1].astype(np.int64) * n_pieces + x.b[x.b_stops - 1]
            sizes = [pa.array(np.diff(ends, prepend=np.int32(0)).astype(np.int64)) for ends in (x.a_ends, x.b_ends, x.groups)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *sizes, pa.array(_group_digests(x), pa.string()), _lists(links, x.groups)], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    schema = [*documents.select("doc_id").schema, *StructType.fromDDL("n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<bigint>")]
    measured = checkpointed(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(measure, StructType(schema)))

    counted = measured.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    best = counted.groupby(counted["link"] % n_pieces)["count"].transform("max")
    frequencies = spark.sparkContext.broadcast((counted["link"].to_numpy(), counted["count"].to_numpy(), (counted["count"] == best).to_numpy()))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, leads = frequencies.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum(batch.column("n_groups").to_numpy())
            sums = [np.append(0, np.cumsum(values[at]))[np.append(0, ends)] for values in (leads.astype(np.int64), counts)]
            added = [pa.array(np.diff(s)) for s in sums]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["links"]).columns, *added], [*batch.schema.names[:-1], "n_best", "count_sum"])

    rated = measured.mapInArrow(rate, StructType([*schema[:-1], *StructType.fromDDL("n_best bigint, count_sum bigint")]))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentencepiece model line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return document_alignments(corpus_table(spark, folder, "documents"), *files)
