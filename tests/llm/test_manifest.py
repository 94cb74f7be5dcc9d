"""The manifest against a plain tree built level by level, and its witnesses against changed rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlink.llm import manifest as m


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and each node's siblings, level by level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(under):
            run = range(i - i % 8, min(i - i % 8 + 8, len(nodes)))
            for leaf in leaves:
                proofs[leaf] += [nodes[j] for j in run if j != i]
        under = [sum(under[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _expected(rows) -> dict:
    """By row: leaf, subroot, root and digest of the proof."""
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(row[0], []).append(row)
    built = {name: _tree([r[2] for r in found]) for name, found in trees.items()}
    root, upper = _tree([b[0] for b in built.values()])
    return {(*r, built[t][0], root, _hash(*built[t][1][i], *upper[k])) for k, t in enumerate(built) for i, r in enumerate(trees[t])}


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 9, "": 1, "b": 8, "a": 70, "ä": 65, "Z": 513, "long": 4097 + 449}
    rows = [(t, i if i % 5 else None, _hash(str((t, i)))) for t, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "tree string, key long, leaf string, root string, at int").repartition(5)
    found = m.manifest(table, levels).withColumn("proof", m.siblings_digest(F.col("witness"))).withColumn("ok", m.holds(F.col("leaf"), F.col("witness"), F.col("root"))).collect()
    assert {(r.tree, r.key, r.leaf, r.subroot, r.root, r.proof) for r in found} == _expected(rows)
    assert len(found) == len(rows) and all(r.ok and r.at == 1 for r in found)


def test_changed_and_odd_documents(spark):
    # Made-up rows; the received text of row 4 is altered on purpose.
    rows = [(i, None if i % 2 else "s", "en", 3, t, t if i != 4 else "cHanged") for i, t in enumerate([None, "", "é\n", "x" * 100_000, "Changed", "Changed"])]
    table = spark.createDataFrame([*rows, rows[3]], "doc_id long, source string, lang string, n_chars long, text string, received_text string")
    found = m.checked_documents(table).collect()
    assert sorted(r.doc_id for r in found if not r.verified) == [4] and len(found) == 7 and len({r.root for r in found}) == 1
    assert next(r.leaf for r in found if r.doc_id == 0) == _hash("1:0", "1:s", "2:en", "1:3", "-")
    assert next(r.leaf for r in found if r.doc_id == 2) == _hash("1:2", "1:s", "2:en", "1:3", "3:é\n")
    assert m.checked_documents(table.limit(0)).count() == 0
    alone = m.checked_documents(table.where("doc_id = 0")).head()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == _hash("")
