"""Stages of the corpus pipeline on documents with odd ids and labels."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import in_a_language, one_per_near_duplicate_group, without_copied_lines
from ledgerlink.llm.tables import corpus_table

DOCUMENTS = "doc_id long, text string, lang string"


def test_rows_with_null_or_repeated_ids_are_documents_of_their_own(spark):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(rng.choices([f"w{i}" for i in range(300)], k=60)) for _ in range(5))
    rows = [(1, a), (None, a.upper()), (None, b), (None, c), (None, c), (2, d), (2, e), (3, e)]
    docs = spark.createDataFrame([(*r, None) for r in rows], DOCUMENTS)
    got = one_per_near_duplicate_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in got.collect()) == sorted([("1", a), ("None", b), ("None", c), ("2", d), ("2", e)])
    rows = [(1, a), (2, f"{a}\nown"), (2, f"{b}\nother"), (None, f"{c}\nmore"), (None, f"{c}\nlast")]
    got = without_copied_lines(spark, spark.createDataFrame([(*r, None) for r in rows], DOCUMENTS), "").collect()
    texts = sorted(r.text for r in got)
    assert texts in (sorted([a, "own", f"{b}\nother", f"{c}\nmore", "last"]), sorted([a, "own", f"{b}\nother", "more", f"{c}\nlast"]))


def test_documents_without_any_label_keep_their_texts(spark):
    rows = [(1, "a text in some language"), (2, "日本語"), (3, "12 ?!"), (4, ""), (5, None)]
    got = in_a_language(spark, spark.createDataFrame([(*r, None) for r in rows], DOCUMENTS), "").collect()
    assert sorted(r.doc_id for r in got) == [1, 2]


def test_texts_in_a_language_without_labels_go(spark, data_root):
    """One language loses its labels for the test; documents in all others stay."""
    docs = corpus_table(spark, str(data_root / "sf0.01"), "documents").where(r"text RLIKE '\\p{L}'")
    for unknown in ("de", "es"):
        some = docs.withColumn("lang", F.expr(f"nullif(lang, '{unknown}')"))
        stays = {r.doc_id for r in in_a_language(spark, some, "").select("doc_id").collect()}
        known = {r.doc_id for r in docs.where(F.col("lang") != unknown).select("doc_id").collect()}
        foreign = {r.doc_id for r in docs.where(F.col("lang") == unknown).select("doc_id").collect()}
        assert known <= stays
        assert len(foreign & stays) < 0.1 * len(foreign)
    plan = in_a_language(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_columns_named_like_row_numbers(spark, scratch):
    line = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"{line}\none", 5, "x", "m"), (2, f"{line}\ntwo", 5, "x", "m"), (3, "three", 6, "y", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_index long, row_key string, _metadata string")
    docs.write.parquet(str(scratch / "parquet"))
    docs.write.json(str(scratch / "json"))
    for some in (docs, spark.read.parquet(str(scratch / "parquet")), spark.read.json(str(scratch / "json"))):
        for stage, texts in ((without_copied_lines, {f"{line}\none", "two", "three"}), (one_per_near_duplicate_group, {r[1] for r in rows})):
            got = stage(spark, some, "")
            assert got.columns == some.columns and {r.text for r in got.collect()} == texts
