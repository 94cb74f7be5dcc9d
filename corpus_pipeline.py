"""Preparing a text corpus for language-model training, stage by stage.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the corpus tables. Its result is written to the
session's shared folder before the next stage starts, so a lost executor costs
at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.decontamination import leaked_items
from ledgerlink.llm.language import UNDETERMINED, fit_languages, fit_limit, predicted_language
from ledgerlink.llm.lines import without_repeated_lines
from ledgerlink.llm.mixing import mixture
from ledgerlink.llm.simhash import near_duplicate_groups
from ledgerlink.llm.tables import corpus_table, with_row_key
from ledgerlink.session import checkpointed


def _sized(documents: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the text, if the documents have it."""
    return documents.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in documents.columns else documents


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without text or letters go, too.

    A fifth of the documents is kept from the model, to tell how well it fits texts it has not seen.
    Where no document has a label, no language can be learned, and all texts with letters stay.
    """
    unseen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(5)) == 0
    model = fit_languages(docs.where(~unseen))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    limit = fit_limit(spark, docs.where(unseen), model)
    found = predicted_language(spark, F.col("text"), model)
    fits = F.lit(True) if limit is None else limit.holds(found["log_likelihood"], found["trigrams"])
    return docs.where((found["lang_pred"] != UNDETERMINED) & fits)


def without_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without text go."""
    found = without_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _sized(found.select(docs.columns))


def one_per_near_duplicate_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; 3-word shingles, 2 bits.

    Each row is a document of its own. One without an id stays only if no other of its group has one.
    """
    keyed, key = with_row_key(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    groups = near_duplicate_groups(keyed.select(row.alias("doc_id"), "text"), shingle_words=3, radius=2)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id.key").alias(key))
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = leaked_items(spark, F.col("text"), corpus_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their uses in the training mixture."""
    return mixture(docs)


STAGES = [
    ("language", in_a_language),
    ("line dedup", without_copied_lines),
    ("near-duplicates", one_per_near_duplicate_group),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
