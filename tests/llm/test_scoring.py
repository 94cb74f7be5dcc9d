"""Language-model scores against plain counting, also with tight bounds on what workers hold."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlink.llm.scoring import PRIOR, PairFilter, document_scores, filter_segment, fit, hashed_words, scored_texts
from ledgerlink.llm.tables import in_parts


def _tokens(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lowered.translate(dict.fromkeys([*range(9, 14)], " ")).split(" ") if w] + [""]


def _texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["the", "The", "a", "cat", "\n", "\t\x0b", "É", "é", "日本", "x\x1cy", "sat", "on"] + [f"w{i}" for i in range(300)]
    made = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    return [*made, None, "", " \n ", "long" * 400_000, "the cat " * 200_000, made[0]]


def test_words_as_numbers():
    texts = [t or "" for t in _texts()]
    batch = pa.RecordBatch.from_pydict({"text": ["x y", *texts]}).slice(1)
    found = [hashed_words(part.column("text")) for part in in_parts([batch], 1000)]
    numbers = [n for words, ends in found for n in np.split(words, ends[:-1])]
    named = {}
    for text, some in zip(texts, numbers, strict=True):
        assert len(some) == len(_tokens(text))
        for word, number in zip(_tokens(text), some.tolist(), strict=True):
            assert named.setdefault(word, number) == number
    assert len(set(named.values())) == len(named)


def test_filter_gives_back_counts():
    rng = np.random.default_rng(2)
    pairs, counts = rng.integers(0, 1 << 63, 30_000, dtype=np.uint64), rng.geometric(0.3, 30_000)
    bits = np.frombuffer(filter_segment(pairs[:20_000], counts[:20_000]), dtype=np.uint8)
    found = PairFilter(1, 0, np.array([0, len(bits)]), bits).counts(pairs)
    want = np.r_[2.0 ** np.floor(np.log2(counts[:20_000])), np.zeros(10_000)]
    assert (found >= want).all() and (found > want).mean() < 0.02


@pytest.mark.parametrize("bounds", [{}, {"common_words": 5, "filter_bytes": 1}])
def test_scores_equal_plain_counting(spark, bounds):
    texts = _texts()
    learned = [t for i, t in enumerate(texts) if i % 3]
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, row_key int").repartition(3)
    model = fit(table.where("doc_id % 3 != 0"), **bounds)
    words = Counter(w for t in learned for w in _tokens(t))
    pairs = Counter(p for t in learned for p in zip(["<", *_tokens(t)], _tokens(t)))
    total = words.total() + len(words) + 1
    found = {r.doc_id: r for r in scored_texts(table, model).collect()}
    assert len(found) == len(texts) and found[0].row_key == 7
    higher = 0
    for i, text in enumerate(texts):
        own = _tokens(text)
        held = [2 ** (pairs[p].bit_length() - 1) if pairs[p] else 0 for p in zip(["<", *own], own)]
        base = sum(math.log10((words[w] + 1) / total) for w in own)
        score = sum(math.log10(h + PRIOR * (words[w] + 1) / total) - math.log10((words[v] if v != "<" else len(learned)) + PRIOR) for h, v, w in zip(held, ["<", *own], own))
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(words[w] > 0 for w in own))
        assert found[i].base_score == pytest.approx(base, rel=1e-9)
        assert found[i].score >= score - 1e-6 * abs(score)
        higher += found[i].score > score + 1e-6 * abs(score)
    assert higher < 0.2 * len(texts)


def test_held_out_texts_score_better_than_by_words_alone(spark, data_root):
    rows = [r for r in document_scores(spark, str(data_root / "sf0.01")).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in scored_texts(table, fit(table.limit(0))).collect()}
    assert found[1].n_tokens == 3 and found[1].base_score == 0 and found[2].n_known == 0
    assert scored_texts(table.limit(0), fit(table)).count() == 0
