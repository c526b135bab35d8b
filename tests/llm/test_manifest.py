import hashlib

import pytest
from pyspark.sql import functions as F

from lakewright.llm import manifest
from lakewright.llm.manifest import build_manifest, folded, proof_digest, row_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """Top digest, and for each leaf what stands beside its branch from level to level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 16] for i in range(0, len(digests), 16)]
        for leaf, place in enumerate(at):
            run = runs[place // 16]
            paths[leaf].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        at = [place // 16 for place in at]
        digests = [h(*run) for run in runs]
    return digests[0], paths


@pytest.mark.parametrize("block", [manifest.BLOCK, 16])
def test_equals_a_tree_built_in_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    sizes = {None: 3, "a": 1, "b": 17, "z": 16, "zz": 257, "é": 600}  # in the order of their bytes
    rows = [(i * 7 + len(s or ""), s, f"text {s} {i}" if i % 5 else None, "x") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, source string, text string, root string").repartition(7)
    digested = table.withColumn("leaf", row_digest(F.col("id"), F.col("source"), F.col("text")))
    found = {(r.source, r.id): r for r in build_manifest(digested, "source", "id")
             .withColumns({"proof": proof_digest(F.col("siblings")), "again": folded(F.col("leaf"), F.col("siblings"))}).collect()}
    assert len(found) == len(rows)

    def told(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    trees = {}
    for s in sizes:
        mine = sorted(r for r in rows if r[1] == s)
        leaves = [h(*map(told, r[:3])) for r in mine]
        trees[s] = mine, leaves, *tree(leaves)
    root, tops = tree([t[2] for t in trees.values()])
    for (s, (mine, leaves, subroot, paths)), top in zip(trees.items(), tops):
        for row, leaf, path in zip(mine, leaves, paths):
            r = found[s, row[0]]
            assert (r.leaf, r.subroot, r.root, r.again) == (leaf, subroot, root, root)
            assert r.proof == h(*[a + b for a, b in path + top])
            assert r.text == row[2]


def test_a_changed_row_does_not_lead_to_the_root(spark):
    table = spark.createDataFrame([(i, "s", f"row {i}") for i in range(40)], "id long, source string, text string")
    found = build_manifest(table.withColumn("leaf", row_digest(F.col("text"))), "source", "id")
    wrong = folded(row_digest(F.upper("text")), F.col("siblings"))
    assert found.where(wrong == F.col("root")).count() == 0


def test_one_row_no_rows_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, None, "x")], "id long, source string, leaf string")
    row = build_manifest(table, "source", "id").first()
    assert (row.subroot, row.root, row.siblings) == ("x", "x", [])
    assert build_manifest(table.limit(0), "source", "id").count() == 0
    twice = build_manifest(table.union(table), "source", "id").collect()
    assert [r.root for r in twice] == [h("x", "x")] * 2


def test_missing_values_differ_from_texts(spark):
    table = spark.createDataFrame([("-", None), (None, "-"), ("a", "b"), ("ab", ""), ("", "ab")], "a string, b string")
    assert table.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 5
