"""Exact token counts under a word-ending BPE vocabulary.

Most words of a text are in the vocabulary whole. Before any text is read,
every vocabulary string that ends a word is encoded on its own, and those that
come back as a single token are kept as a table. Counting a text then means
looking its words up in that table; only words outside it go through the BPE
merges, and a worker remembers what they cost.

A word is cut by the tokenizer's own split pattern. Lower-casing and splitting
in Python are proven equal to the tokenizer's for a range of common
characters, one by one; a text with any other character is normalized and
split by the tokenizer library instead.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlink.llm.tables import corpus_table

TOKEN_LIMIT = 2048
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
# Latin letters with their accents, and general punctuation.
COMMON_CHARACTERS = [*range(0x00, 0x250), *range(0x2010, 0x2028), *range(0x2030, 0x205F)]

_TO_BYTE_LETTERS = ByteLevel(add_prefix_space=False, use_regex=False)


def _byte_letters(word: str) -> str:
    """The word as the BPE model sees it: one printable letter per byte."""
    return "".join(piece for piece, _ in _TO_BYTE_LETTERS.pre_tokenize_str(word))


def whole_tokens(spec: str) -> list[str]:
    """The words that the tokenizer ``spec`` (its JSON) encodes as one token each."""
    tokenizer = Tokenizer.from_str(spec)
    ending = json.loads(spec)["model"]["end_of_word_suffix"]
    letter_bytes = {_byte_letters(c): c.encode() for c in map(chr, range(0x80))}
    for c in map(chr, range(0x80, 0x800)):
        letter_bytes.update(zip(_byte_letters(c), (bytes([b]) for b in c.encode()), strict=True))
    found = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        letters = entry.removesuffix(ending)
        if letters == entry or not all(x in letter_bytes for x in letters):
            continue
        try:
            word = b"".join(letter_bytes[x] for x in letters).decode()
        except UnicodeDecodeError:
            continue
        if len(tokenizer.model.tokenize(letters)) == 1:
            found.append(word)
    return found


def _for_common_characters(pattern: str) -> re.Pattern[str]:
    """The split pattern with its Unicode classes spelled out, which Python's own matcher runs fastest.

    Runs of letters come first, as nearly all words are such runs and no other
    branch of the pattern starts with a letter.
    """
    members = {}
    for named in (r"\p{L}", r"\p{N}"):
        members[named] = "".join(re.escape(c) for c in map(chr, COMMON_CHARACTERS) if regex.match(named, c))
        pattern = pattern.replace(named, members[named])
    return re.compile(f"[{members[r'\p{L}']}]+|{pattern}")


class TokenCounter:
    """Counts tokens of one text at a time; keeps the cost of recent words."""

    def __init__(self, spec: str, whole: list[str]):
        described = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.whole = dict.fromkeys(whole, 1)
        self.costs = dict(self.whole)
        self.special = [t["content"] for t in described["added_tokens"]]
        self.at_special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        split = next(p for p in described["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = _for_common_characters(split["pattern"]["Regex"])
        proven = "".join(re.escape(c) for c in map(chr, COMMON_CHARACTERS) if self._same(c))
        self.other = re.compile(f"[^{proven}]")

    def _library_words(self, text: str) -> list[str]:
        """Words by the library: the split pattern only, so that they stay text."""
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _same(self, c: str) -> bool:
        """Whether a character is lowered and split alike here and in the library, between letters and signs."""
        return all(self.words.findall(x.lower()) == self._library_words(x) for x in (f"a{c}b", f"-{c}+", f"1{c}2"))

    def _merged(self, word: str) -> int:
        cost = len(self.tokenizer.model.tokenize(_byte_letters(word)))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.costs) >= REMEMBERED_WORDS:
                self.costs = dict(self.whole)
            self.costs[word] = cost
        return cost

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total, pieces = 0, [text]
        if any(s in text for s in self.special):
            pieces = self.at_special.split(text)
            total = len(pieces) - 1
        for piece in pieces:
            words = self._library_words(piece) if self.other.search(piece) else self.words.findall(piece.lower())
            costs = list(map(self.costs.get, words))
            if None in costs:
                costs = [self.costs.get(w) or self._merged(w) if c is None else c for w, c in zip(words, costs, strict=True)]
            total += sum(costs)
        return total


@lru_cache(maxsize=2)
def _counter(spec: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(spec, list(whole))


def token_counts(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of ``text`` (bigint); null and empty texts have none.

    The tokenizer's file is read here and its vocabulary, whose size is fixed,
    is sent to the workers, so they need no copy of the file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = spark.sparkContext.broadcast((spec, tuple(whole_tokens(spec))))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    documents = corpus_table(spark, folder, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_counts(spark, text, tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
