"""Chat formatting, exact search, source mixing and the corpus pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlink.llm.chat import formatted_conversations, learned_text, read_parts, read_turns, text_parts
from ledgerlink.llm.mixing import estimated_tokens, mixture, tempering_exponent
from ledgerlink.llm.search import top_matches

# These turns are invented; some try to forge the format's own markers.
TURNS = [
    (1, 0, "user", "hi <|/|> | %7C %25 %2F"),
    (1, 1, "assistant", "<|assistant|>ok<"),
    (1, 1, "assistant", None),
    (1, 2, "|>odd<|", "|/|>"),
    (3, 0, "/", "a"),
    (3, 1, "end", "<|/|>"),
    (2, None, None, ""),
    (None, 5, "assistant", "é\n😀"),
]


def test_conversations_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("parts", text_parts(F.col("text")))
    made = formatted_conversations(rows).select("conv_id", read_turns(F.col("formatted")).alias("t"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    got = {r.conv_id: ([tuple(t) for t in r.t], r.l) for r in made.collect()}
    assert got == {
        1: ([("user", TURNS[0][3]), ("assistant", ""), ("assistant", TURNS[1][3]), ("|>odd<|", "|/|>")], TURNS[1][3]),
        2: ([("", "")], ""),
        3: ([("/", "a"), ("end", "<|/|>")], ""),
        None: ([("assistant", "é\n😀")], "é\n😀"),
    }
    assert formatted_conversations(rows.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    parts = [("text", "Look: ", None, None), ("image", None, "a.png", 2), ("text", " and ", None, None), ("audio", None, "b.ogg", 3), ("video", None, "c", 9)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], "conv_id long, turn long, role string, parts array<struct<kind string, text string, ref string, units bigint>>")
    got = formatted_conversations(rows).head()
    assert got.formatted == "<|user|>Look: <|image|> and <|audio|><|video|><|/|><|assistant|><|/|>"
    assert [tuple(a) for a in got.attachments] == [("image", "a.png", 512), ("audio", "b.ogg", 75), ("video", "c", 0)]


def test_placeholders_differ_from_texts_like_them(spark):
    parts = [("image", None, "a.png", 1), ("text", "<|image|>", None, None), ("/", None, "b", 1), ("text", "|>", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], "conv_id long, turn long, role string, parts array<struct<kind string, text string, ref string, units bigint>>")
    made = formatted_conversations(rows).withColumn("body", F.regexp_extract("formatted", r"^<\|user\|>(.*)<\|/\|>$", 1))
    assert [tuple(p) for p in made.select(read_parts(F.col("body")).alias("p")).head().p] == [("image", None), ("text", "<|image|>"), ("/", None), ("text", "|>")]


def test_search_with_large_components(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(-300, 300)) for _ in range(3)]) for i in range(60)]
    rows += [(60, [256e12, 1.0, -3.0]), (61, [1.0, -256e12, 5.0]), (70, [3.0, 7.0, 256e12]), (80, [4e18, 4e18, 0.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = sorted(tuple(r) for r in top_matches(vectors, vectors.where("id % 10 = 0"), 5).collect())
    want, most = [], (1 << 62) - 1
    for q, v in rows:
        if q % 10 == 0:
            exact = ((max(-most, min(most, sum(int(a) * int(b) for a, b in zip(v, w)))), i) for i, w in rows if i != q)
            want += [(q, rank, i, s) for rank, (s, i) in enumerate(sorted(exact, key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert found == sorted(want)


def test_search_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(4)]) for i in range(300)] + [(300 + i, [2.0, 2.0, 2.0, 2.0]) for i in range(40)]
    odd = [(400, None), (410, [1.0, None, 0.0, 0.0]), (420, [float("nan")] * 4), (430, [5.0]), (440, [1e5, 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = sorted(tuple(r) for r in top_matches(vectors, vectors.where("id % 10 = 0"), 5).collect())
    sound = [*rows, odd[-1]]
    want = []
    for q, v in sound:
        if q % 10 == 0:
            scored = sorted((-int(sum(a * b for a, b in zip(v, w, strict=True))), i) for i, w in sound if i != q)
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)]
    assert got == sorted(want)
    few = vectors.where("id in (0, 10, 20)")
    assert top_matches(few, few, 5).count() == 6
    assert top_matches(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_mixture_meets_weights_and_limit(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else None, "word " * (5 + i % 7), 1) for i in range(4000)] + [(5000, "empty", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, passes int")
    got = mixture(docs, max_repeats=3.0).collect()
    assert len(got) == len(rows)
    used, size, weight = {}, {}, {}
    for r in got:
        used[r.source] = used.get(r.source, 0) + r.passes * r.n_tokens
        size[r.source] = size.get(r.source, 0) + r.n_tokens
        weight[r.source] = r.source_weight
        assert len(r.positions) == r.passes >= 1 and all(0 <= p < 1 for p in r.positions)
    total = sum(used.values())
    assert sum(weight.values()) == pytest.approx(1)
    assert all(used[s] / total == pytest.approx(weight[s], abs=0.01) for s in used)
    assert used["big"] == size["big"] and max(used[s] / size[s] for s in ("small", None)) <= 3.01
    half = mixture(docs, token_budget=total // 4).collect()
    assert sum(r.passes * r.n_tokens for r in half) == pytest.approx(total // 4, rel=0.05)
    assert mixture(docs.limit(0)).count() == 0
    tokens = sum(size.values())
    for times in (1.5, 2.9):
        found = mixture(docs, max_repeats=3.0, token_budget=int(times * tokens)).collect()
        assert max(r.passes for r in found) <= 3 and sum(r.passes * r.n_tokens for r in found) == pytest.approx(times * tokens, rel=0.05)
    with pytest.raises(ValueError, match="more than"):
        mixture(docs, max_repeats=3.0, token_budget=4 * tokens)


def test_tokens_of_texts_without_spaces(spark):
    texts = spark.createDataFrame([("two words",), ("日本語 です",), (None,), ("Straße!",)], "text string")
    assert [r[0] for r in texts.select(estimated_tokens("text")).collect()] == [2, 5, 0, 1]
    docs = texts.selectExpr("monotonically_increasing_id() AS doc_id", "'s' AS source", "text", "7 AS size")
    assert {r.n_tokens for r in mixture(docs, tokens=F.col("size")).collect()} == {7}


def test_exponent_for_an_entropy(spark):
    import math

    shares = [0.7, 0.2, 0.1]
    found = tempering_exponent(spark.createDataFrame([(s,) for s in shares], "share double"), None, 0.95)
    powers = [s**found for s in shares]
    entropy = -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers)
    assert entropy / math.log(3) == pytest.approx(0.95, abs=1e-4)


def test_pipeline_keeps_clean_documents(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(9001, None, None, None, None), (9002, "", "en", "src1", 0), (9003, "12 34", "en", None, 5)], docs.schema)
    docs = docs.union(odd).union(docs.limit(3)).withColumn("id", F.lit("own"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert before >= docs.count() > 0.8 * before - 3
        assert docs.columns[: len(columns)] == columns or name == "mixing"
    assert docs.count() == docs.select("doc_id").distinct().count()
    assert docs.where("doc_id > 9000").count() == 0
