"""Exact top-k inner-product search by refining score histograms.

Every candidate is scored against every query, but scores are never stored or
moved. Each round, every task counts its scores per query in equal bins, from
the top down and only as far as k scores reach. The sum of the counts shows
which bin holds a query's kth best score, and the next round divides that bin.
Once the kth score is known exactly, one last pass returns the rows above it
and the ties at it with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.tables import corpus_table
from ledgerlink.session import checkpointed

BINS = 512
# Queries of one round; the vectors of more queries are never held at once.
QUERIES_AT_ONCE = 4096
ROWS_AT_ONCE = 1024
# Sums of doubles up to here are exact.
EXACT = float(1 << 53)
# Scores beyond this, either way, all count as this.
LARGEST_SCORE = (1 << 62) - 1


def _matrix(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of those rows that have ``width`` components."""
    ids, lists = batch.column("id").to_numpy(zero_copy_only=False), batch.column("vector")
    fits = np.diff(lists.offsets.to_numpy()) == width
    lists = lists.filter(pa.array(fits))
    return ids[fits], lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class _Block:
    """A block of queries of one width, and where their kth best scores can lie."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, largest: float):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.weight = np.abs(vectors).sum(axis=1).max(initial=0.0)
        reach = np.ceil(np.abs(vectors).sum(axis=1) * largest)
        self.high = np.array([min(int(r * (1 + 1e-9)) + 1, LARGEST_SCORE) for r in reach], dtype=np.int64)
        self.low = -self.high

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Inner products as whole numbers, by query."""
        found = self.vectors @ vectors.T
        large = np.flatnonzero(np.abs(vectors).max(axis=1, initial=0.0) * self.weight >= EXACT)
        scores = np.where(np.abs(found) < EXACT, found, 0.0).astype(np.int64)
        if len(large):
            # Whole-number arithmetic modulo 2^64 is exact for all sums that fit.
            exact = self.vectors.astype(np.int64) @ vectors[large].astype(np.int64).T
            beyond = np.abs(found[:, large]) >= LARGEST_SCORE
            scores[:, large] = np.where(beyond, np.where(found[:, large] > 0, LARGEST_SCORE, -LARGEST_SCORE), exact.clip(-LARGEST_SCORE, LARGEST_SCORE))
        return scores

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Candidate ids, their scores (by query), and which of them are not the query itself."""
        for batch in batches:
            ids, vectors = _matrix(batch, self.vectors.shape[1])
            for i in range(0, len(ids), ROWS_AT_ONCE):
                some = ids[i : i + ROWS_AT_ONCE]
                yield some, self.products(vectors[i : i + ROWS_AT_ONCE]), self.ids[:, None] != some[None, :]

    def step(self) -> np.ndarray:
        return -(-(self.high - self.low + 1) // BINS)

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores per query and bin, from the highest bin (0) down until there are k; scores above ``high`` count in bin 0."""
        step, counts = self.step(), np.zeros((len(self.ids), BINS + 1), dtype=np.int64)
        for _, scores, other in self.scores(batches):
            bins = np.clip((self.high[:, None] - scores) // step[:, None] + 1, 0, BINS)
            wanted = other & (scores >= self.low[:, None])
            flat = (np.arange(len(self.ids))[:, None] * (BINS + 1) + bins)[wanted]
            counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
        before = np.cumsum(counts, axis=1) - counts
        query, place = np.nonzero((counts > 0) & (before < self.k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(place), pa.array(counts[query, place])], ["query", "bin", "n"])

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that beat the kth score, and the k smallest ids that equal it."""
        above: list[tuple] = []
        ties = np.full((len(self.ids), self.k), np.iinfo(np.int64).max)
        for ids, scores, other in self.scores(batches):
            query, row = np.nonzero(other & (scores > self.high[:, None]))
            above.append((query, ids[row], scores[query, row]))
            query, row = np.nonzero(other & (scores == self.high[:, None]))
            if len(query):
                for q in np.unique(query):
                    ties[q] = np.sort(np.r_[ties[q], ids[row[query == q]]])[: self.k]
        query, place = np.nonzero(ties != np.iinfo(np.int64).max)
        above.append((query, ties[query, place], self.high[query]))
        query, ids, scores = (np.concatenate(x).astype(np.int64) for x in zip(*above, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])


def _narrow(block: _Block, candidates: DataFrame) -> None:
    """Find every query's kth best score: afterwards ``low`` and ``high`` are that score.

    A query with fewer than k candidates ends below any possible score.
    """
    reach = block.low - 1
    while (block.low < block.high).any():
        counted = candidates.mapInArrow(block.histogram, "query bigint, bin bigint, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        so_far = F.expr("sum(n) OVER (PARTITION BY query ORDER BY bin)")
        found = counted.withColumn("so_far", so_far).where(f"so_far >= {block.k}").groupBy("query").agg(F.min("bin").alias("bin")).toPandas()
        place = np.zeros(len(block.ids), dtype=np.int64)
        place[found["query"]] = found["bin"]
        step, top = block.step(), block.high.copy()
        block.high = np.where(place > 0, top - (place - 1) * step, reach)
        block.low = np.where(place > 0, np.maximum(block.low, block.high - step + 1), reach)


def top_matches(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest integer inner products of each query: query_id, rank (from 1), vec_id, score.

    Both tables have id (bigint) and vector (array<double> of whole numbers).
    A query is not its own match, and ties go to the smaller id. Vectors that
    are null or have null or non-finite components take no part, and only
    vectors of the same length are compared. Scores beyond 2^62 count as that. Of queries with the same id one is used.
    """
    spark = candidates.sparkSession
    sound = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    candidates = candidates.select("id", "vector").where(sound)
    queries = checkpointed(queries.select("id", "vector").where(sound).groupBy("id").agg(F.min("vector").alias("vector")))
    largest = candidates.agg(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).head()[0] or 0.0
    results = []
    for width, count in sorted(queries.groupBy(F.size("vector").alias("width")).count().collect()):
        blocks = -(-count // QUERIES_AT_ONCE)
        for i in range(blocks):
            some = queries.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i)).toPandas()
            block = _Block(some["id"].to_numpy(), np.array(some["vector"].tolist(), dtype=float).reshape(len(some), width), k, largest)
            _narrow(block, candidates)
            results.append(checkpointed(candidates.mapInArrow(block.best, "query_id bigint, vec_id bigint, score bigint")))
    found = results[0] if results else spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    for more in results[1:]:
        found = found.union(more)
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = corpus_table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_matches(vectors, vectors.where("id % 50 = 0"), k=5)
