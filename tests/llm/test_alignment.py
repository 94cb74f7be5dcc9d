"""Token alignment against the tokenizer libraries and a plain loop over byte offsets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlink.llm.alignment import aligned_tokens, common_ends, document_alignments


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@lru_cache
def _libraries(files):
    byte = Tokenizer.from_file(files[0])
    byte.encode_special_tokens = True
    return byte, sentencepiece.SentencePieceProcessor(model_file=files[1])


def _tokens(files, text):
    """Ids and bytes of each token on both sides, by the libraries."""
    byte, piece = _libraries(files)
    found = byte.encode(" " + text, add_special_tokens=False)
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    names = [(i, piece.id_to_piece(i)) for i in piece.encode(text)]
    return a, [(i, bytes([int(n[3:5], 16)]) if piece.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]


def _groups(files, text):
    if not text:
        return []
    a, b = _tokens(files, text)
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
        return []
    groups, x, y, i, j = [], [], [], 0, 0
    ends = [0, 0]
    while i < len(a) or j < len(b):
        if ends[0] <= ends[1] and i < len(a):
            x.append(a[i][0])
            ends[0] += len(a[i][1])
            i += 1
        else:
            y.append(b[j][0])
            ends[1] += len(b[j][1])
            j += 1
        if ends[0] == ends[1]:
            groups.append((x, y))
            x, y = [], []
    return groups


def _texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["the ", "tokenization", "  ", "\n", "\n \n", "\t", "é", "日本語", "😀", "don't", "123", "<|endoftext|>", "<s>", "</s>", "ﬁ", "▁", "\x00", " ", "\x1c", "qzxv", "<0x41>", ".", " ", "ß"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(300)]
    return [*made, None, "", " ", "x" * 20_000, "word " * 30_000, made[0], made[0]]


def test_alignment_equals_a_plain_loop(spark, files):
    texts = _texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a_ids string").repartition(3)
    groups = [_groups(files, t) for t in texts]
    links = Counter((g[0][-1], g[1][-1]) for found in groups for g in found)
    best = defaultdict(int)
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    want = set()
    for i, found in enumerate(groups):
        pairs = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        digest = hashlib.sha256(written.encode()).hexdigest() if found else ""
        want.add((i, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found), sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs), digest))
    assert {tuple(r) for r in document_alignments(table, *files).collect()} == want
    for r in aligned_tokens(table, *files).collect():
        cuts = list(zip([0, *r.a_stops], r.a_stops, [0, *r.b_stops], r.b_stops))
        assert [(r.a_ids[i:j], r.b_ids[k:m]) for i, j, k, m in cuts] == groups[r.doc_id]


def test_common_ends():
    rng = np.random.default_rng(1)
    for sizes in ((0, 0), (0, 5), (1, 1), (3, 2000), (900, 1000), (40_000, 700)):
        a, b = (np.unique(rng.integers(0, 50_000, n, dtype=np.int32)) for n in sizes)
        _, i, j = np.intersect1d(a, b, return_indices=True)
        found = common_ends(a, b)
        assert found[0].tolist() == i.tolist() and found[1].tolist() == j.tolist()


def test_no_documents(spark, files):
    assert document_alignments(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
    assert document_alignments(spark.createDataFrame([(1, None)], "doc_id long, text string"), *files).head().n_a == 0
