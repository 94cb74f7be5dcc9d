"""Secrets in texts: known formats, and strings that look random.

Known formats are found by pattern. Everything else is judged by how well a
public vocabulary compresses it: words and names take few tokens for their
length, while random strings take nearly one token per one or two characters.
A path or key name before a secret would hide it in the average, so the pieces
between separators are judged as well as the whole string. Digests and identifiers look random too but are no secrets, so strings in
their known shapes are passed over.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table

# Kind, pattern, the group that is the secret, and its least length. Spans are whole matches.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # A run of 32 is looked for at once; a shorter run would be dropped anyway.
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

CHARACTERS_PER_TOKEN = 2.0
# Long words of languages that the vocabulary knows less well come close to that.
CHARACTERS_PER_TOKEN_OF_WORDS = 1.75
_WORD = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_PIECE = re.compile(r"[A-Za-z0-9+]+")
# Many short pieces in a row (numbered paths, dates) are judged only if they are long in all and hold digits.
_LONG_PIECE = re.compile(r"[A-Za-z0-9+]{8}")
_LONG_MIXED = re.compile(r"(?=.*[0-9]).{20}")
_KNOWN_SHAPES = re.compile(
    r"(?<![A-Za-z0-9])(?i:[0-9]{8}T[0-9]{6}Z?|[0-9a-f]{16}"  # times, 64-bit fingerprints
    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"  # digests
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"  # UUIDs
    r"|(sha(1|256|384|512)-)[A-Za-z0-9+/]+=*)(?![A-Za-z0-9])"  # subresource integrity
)

# How the vocabulary's own tokenizer cuts text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def _dense(string: str, vocabulary: tiktoken.Encoding) -> bool:
    most = CHARACTERS_PER_TOKEN_OF_WORDS if _WORD.fullmatch(string) else CHARACTERS_PER_TOKEN
    return len(string) < most * len(vocabulary.encode_ordinary(string))


def _looks_random(string: str, vocabulary: tiktoken.Encoding) -> bool:
    if not _CANDIDATE.fullmatch(string) or not re.search("[A-Za-z]", string):
        return False
    return bool(_LONG_PIECE.search(string) or _LONG_MIXED.match(string)) and _dense(string, vocabulary)


def _random_parts(string: str, vocabulary: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Start and end of what looks random: the whole string, or else neighbouring pieces of it."""
    if _looks_random(string, vocabulary):
        return [(0, len(string))]
    found = []
    for dense, pieces in groupby(_PIECE.finditer(string), lambda p: _dense(p[0], vocabulary)):
        pieces = list(pieces)
        start, end = pieces[0].start(), pieces[-1].end()
        if dense and _looks_random(string[start:end], vocabulary):
            found.append((start, end))
    return found


def secret_spans(text: str | None, vocabulary: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of each secret, by start, then kind."""
    if not text:
        return []
    found = [
        (kind, m.start(), m.end()) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least
    ]
    known = sorted((a, b) for _, a, b in found)
    for m in _CANDIDATE.finditer(text):
        # What is known already, as a secret or as none, is left out, and the stretches around it are judged.
        passed = [k for k in known if k[0] < m.end() and m.start() < k[1]]
        passed += [(m.start() + k.start(), m.start() + k.end()) for k in _KNOWN_SHAPES.finditer(m[0])]
        at = m.start()
        for a, b in [*sorted(passed), (m.end(), m.end())]:
            if a - at >= 16:
                found += [(RANDOM, at + i, at + j) for i, j in _random_parts(text[at:a], vocabulary)]
            at = max(at, b)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets_in(spark: SparkSession, text: Column, ranks_file: str) -> Column:
    """The secrets of each text as an array of kind, start and end; none for a null text."""
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(ranks.value)
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t, vocabulary)] for t in texts], dtype=object)

    return scan(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known format, a digest of those, and all spans."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = corpus_table(spark, folder, "documents").select("doc_id", secrets_in(spark, F.col("text"), ranks).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != RANDOM)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in PATTERNS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
