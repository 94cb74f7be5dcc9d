"""A Merkle manifest of a dataset: one root for all its rows, and a witness for each.

The rows of a tree are appended in order, streaming, to its open subtrees. A
node that is appended starts its part of the witness with the siblings it
finds, and each later sibling extends it, until the run of siblings is full
and becomes a node one level up. ``holds`` checks a row against the root with
nothing but its witness.

Rows are appended in aligned blocks, so that each block is a task of its own
and ends in one root. These roots are appended in turn, in blocks again, until
one node is left. The witnesses of a block then continue with its root's.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerlink.operators.ordering import with_position
from ledgerlink.session import checkpointed

# Nodes that become one.
RUN = 8
# Levels of a block, which so has up to 4096 nodes.
BLOCK_LEVELS = 4

# For each level, the digests of the siblings before and after the node.
WITNESS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def siblings_digest(witness: Column) -> Column:
    """One digest for all siblings of a witness, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(witness, lambda w: F.concat(w["before"], w["after"])), ""), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, w: F.sha2(F.concat(w["before"], node, w["after"]), 256))


def holds(leaf: Column, witness: Column, root: Column) -> Column:
    """Whether the row with this digest is in the dataset with this root."""
    return folded(leaf, witness) == root


@dataclass
class _Node:
    digest: str
    leaves: range
    before: str
    after: list[str] = field(default_factory=list)


class OpenSubtrees:
    """What a block has been sent so far: at each level the nodes whose run isn't full yet."""

    def __init__(self, levels: int):
        self.levels: list[list[_Node]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        run = self.levels[level]
        for sibling in run:
            sibling.after.append(digest)
        run.append(_Node(digest, leaves, "".join(x.digest for x in run)))
        if len(run) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.levels[level] = self.levels[level], []
        for node in run:
            step = node.before, "".join(node.after)
            for leaf in node.leaves:
                self.witnesses[leaf].append(step)
        whole = hashlib.sha256("".join(x.digest for x in run).encode()).hexdigest()
        self._add(level + 1, whole, range(run[0].leaves.start, run[-1].leaves.stop))

    def root(self, whole_tree: bool) -> str:
        """Close all runs. A block that is the whole tree ends at its last node, any other at full height."""
        for level in range(len(self.levels) - 1):
            run = self.levels[level]
            if whole_tree and len(run) == 1 and not any(self.levels[level + 1 :]):
                return run[0].digest
            if run:
                self._close(level)
        return self.levels[-1][0].digest


def _appended(nodes: pa.Table, levels: int) -> tuple[OpenSubtrees, str]:
    """A block's subtrees after its nodes, which are in order, and its root."""
    subtrees = OpenSubtrees(levels)
    for digest in nodes["digest"].to_pylist():
        subtrees.append(digest)
    return subtrees, subtrees.root(nodes["nodes"][0].as_py() <= RUN**levels)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, digest, ...) with their number in the tree (``at``, from 0) and the tree's ``nodes``."""
    placed = with_position(rows, [F.col(c).asc_nulls_first() for c in ["tree", *order]], "place")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes"))
    return checkpointed(placed.join(trees, "tree").withColumn("at", F.col("place") - F.col("first")).drop("place", "first"))


def _block(levels: int) -> Column:
    return F.floor(F.col("at") / RUN**levels).alias("block")


def _heights(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (tree, at, nodes, digest) and the block roots above them, up to one node for each tree."""

    def root(key: tuple, block: pa.Table) -> pa.Table:
        tree, at = key
        total = -(-block["nodes"][0].as_py() // RUN**levels)
        return pa.table({"tree": [tree.as_py()], "at": [at.as_py()], "nodes": [total], "digest": [_appended(block.sort_by("at"), levels)[1]]})

    found = [nodes]
    while (found[-1].agg(F.max("nodes")).head()[0] or 0) > 1:
        below = found[-1].select("tree", "at", "nodes", "digest")
        found.append(checkpointed(below.groupBy("tree", _block(levels)).applyInArrow(root, "tree string, at bigint, nodes bigint, digest string")))
    return found


def _with_witnesses(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their whole witnesses, continued from those of the block roots ``above`` (tree, at, roots, witness)."""
    schema = StructType([*nodes.schema, StructField("roots", ArrayType(StringType())), StructField("witness", WITNESS)])

    def extend(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        higher = [(w["before"], w["after"]) for w in root["witness"][0].as_py()]
        found = [own + higher for own in _appended(block, levels)[0].witnesses]
        steps = [step for witness in found for step in witness]
        ends = pa.array([0, *accumulate(map(len, found))], pa.int32())
        pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
        roots = pa.array([root["roots"][0].as_py()] * len(block), pa.list_(pa.string()))
        return block.append_column("roots", roots).append_column("witness", pa.ListArray.from_arrays(ends, pairs))

    return nodes.groupBy("tree", _block(levels)).cogroup(above.groupBy("tree", F.col("at").alias("block"))).applyInArrow(extend, schema)


def _witnessed(heights: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest of ``heights`` with witnesses, given those of the highest."""
    for nodes in reversed(heights[1:-1]):
        above = checkpointed(_with_witnesses(nodes, above, levels).select("tree", "at", "roots", "witness"))
    if len(heights) > 1:
        return _with_witnesses(heights[0], above, levels)
    return heights[0].join(above.select("tree", "roots", "witness"), "tree")


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` (tree, key, leaf, ...) with subroot, root and witness added.

    ``tree`` is a text, ``key`` gives the order in a tree, and ``leaf`` is the
    row's digest. Every eight nodes in a row become one until a tree has a
    single node, its subroot; the subroots, in the order of the trees, become
    the root in the same way. Null trees and keys come first. Rows with one
    key are ordered by digest, so equal rows give the same root in any order.
    An empty table has no root and gives no rows. Columns that already have
    one of the added names are replaced.
    """
    leaves = leaves.drop("subroot", "root", "witness")
    # Null trees get a name of their own, before all others.
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))
    stored = checkpointed(leaves.select(tree.alias("tree"), F.col("leaf").alias("digest"), "key", F.struct("*").alias("row")))
    inner = _heights(_numbered(stored, ["key", "digest"]).drop("key"), block_levels)
    subroots = inner[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("of"))
    outer = _heights(_numbered(subroots, ["of"]), block_levels)
    top = outer[-1].select("tree", "at", F.array("digest").alias("roots"), F.array().cast(WITNESS).alias("witness"))
    trees = _witnessed(outer, top, block_levels)
    above = checkpointed(trees.select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("at"), F.array(F.col("digest"), F.col("roots")[0]).alias("roots"), "witness"))
    return _witnessed(inner, above, block_levels).select("row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "witness")


def checked_documents(documents: DataFrame) -> DataFrame:
    """The manifest of ``documents`` by language, and whether ``received_text`` is the text that it vouches for.

    ``documents`` has doc_id, source, lang, n_chars, text and received_text;
    other columns are ignored. proof_sha256 is a digest of the row's witness,
    and folded_root the root that the received text leads to.
    """

    def digest(text: str) -> Column:
        return leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)))

    leaves = documents.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), digest("text").alias("leaf"), digest("received_text").alias("received"))
    found = manifest(leaves).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", siblings_digest(F.col("witness")).alias("proof_sha256"), folded(F.col("received"), F.col("witness")).alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
