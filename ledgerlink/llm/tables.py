"""Reading the corpus tables: documents, pages, conversations, embeddings, benchmark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.session import checkpointed



def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _has_row_numbers(rows: DataFrame) -> bool:
    """Whether ``rows`` is a table of Parquet files as it is read, which can tell each row's place in its file."""
    plan = rows._jdf.queryExecution().analyzed()
    if plan.getClass().getSimpleName() != "LogicalRelation" or not rows.inputFiles():
        return False
    return plan.relation().fileFormat().toString() == "Parquet" and "_metadata" not in (c.lower() for c in rows.columns)


def with_row_key(rows: DataFrame) -> tuple[DataFrame, str]:
    """``rows`` with one more column that tells every row from all others, and its name, which was free.

    The key is the row's place in its stored file, so it is the same each time
    the table is read, also after a lost task. Rows that don't come straight
    from Parquet files are stored first.
    """
    name = "row_key"
    while name in (c.lower() for c in rows.columns):
        name += "_"
    if not _has_row_numbers(rows):
        # A column called _metadata would hide the places, so columns are stored under a struct.
        stored = checkpointed(rows.select(F.struct("*").alias("row")) if rows.columns else rows)
        return stored.select("row.*", _place().alias(name)), name
    return rows.select("*", _place().alias(name)), name


def _place() -> Column:
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))


def in_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that their texts (column ``text``, no nulls) have about ``size`` bytes; a longer text comes alone."""
    for batch in batches:
        text = batch.column("text")
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int32)[text.offset : text.offset + len(text) + 1]
        cuts = np.flatnonzero(np.diff((offsets[1:] - offsets[0]) // size, append=-1)) + 1
        for start, stop in zip([0, *cuts[:-1]], cuts, strict=True):
            yield batch.slice(start, stop - start)
