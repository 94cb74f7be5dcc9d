"""Similar supplier names: pairs are compared where they are found. The names are made up for the test."""

from __future__ import annotations

from ledgerlink.operators.supplier_names import similar_names


def test_only_similar_pairs_are_shuffled(spark):
    names = spark.createDataFrame([(n,) for n in ("zendra chemicals", "zendra chemical", *(5 * c for c in "abdfghjkloptuvwxyz"))], "name string")
    found = similar_names(names)
    assert [r[:2] for r in found.collect()] == [("zendra chemical", "zendra chemicals")]
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines() if "Join" in line]
    # The join that finds pairs is the outermost: no later one takes all pairs to the trigrams of their names.
    assert "<" in joins[0]
