"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a
common tree. Each parent is the digest of up to ``FAN_OUT`` consecutive children. A level
is one window over its nodes: lag and lead at fixed offsets, masked by a node's slot in
its run and the length of that run, give its siblings, and the first child of each run
hashes the parent.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.keys import assign_keys
from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

FAN_OUT = 16
#: Nodes of one tree that a window holds at once; a multiple of ``FAN_OUT``.
BLOCK = 256 * FAN_OUT


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values, in lower-case hex. No two different rows are written alike."""
    texts = [value.cast("string") for value in values]
    return _digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests of the siblings on the left and on the right, each as one text."""
    block = Window.partitionBy("tree", F.expr(f"place div {BLOCK}")).orderBy("place")
    slot = F.col("place") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("n") - F.col("place") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(block)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(block)) for k in range(1, FAN_OUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _climb(nodes: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The siblings of each leaf from level to level, and the top digest of each tree.

    ``nodes`` has tree, place (from 0), n (leaves of the tree), digest and row, which is
    kept. ``largest`` is the largest n.
    """
    folder, levels = new_workspace(nodes.sparkSession, "manifest"), []
    while True:
        levels.append(write_layer(_with_siblings(nodes), f"{folder}/{len(levels)}"))
        if largest <= 1:
            break
        largest = math.ceil(largest / FAN_OUT)
        nodes = levels[-1].where(f"n > 1 and place % {FAN_OUT} = 0").select(
            "tree", F.expr(f"place div {FAN_OUT}").alias("place"), F.expr(f"(n + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"),
            _digest(F.col("digest"), F.col("right")).alias("digest"))
    tops = functools.reduce(DataFrame.union, [level.where("n = 1").select("tree", "digest") for level in levels])

    own, above = F.array(F.struct("left", "right")), None
    for level in reversed(levels):
        if above is None:  # only tops are left
            siblings = F.array().cast("array<struct<left string, right string>>")
        else:
            level = level.withColumn("parent", F.expr(f"place div {FAN_OUT}")).join(above, ["tree", "parent"], "left")
            siblings = F.when(F.col("n") > 1, F.concat(own, "above")).otherwise(F.array())
        found = level.withColumn("siblings", siblings)
        above = found.select("tree", F.col("place").alias("parent"), F.col("siblings").alias("above"))
    return found.select("tree", "row", "siblings"), tops


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and siblings to rows that have their digest in ``leaf``.

    Each value of ``group``, null included, has a tree of its own over its rows in the
    order of ``key``; nulls come first, and rows with the same key are ordered by digest.
    ``subroot`` is the digest of that tree and ``root`` that of all subroots in the order
    of ``group``. ``siblings`` holds, from the leaf upwards, what stands on the left and on
    the right of the row's branch: see ``folded``. A table without rows gives none.
    """
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "siblings")]
    leaves = write_layer(rows.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), F.col(key).alias("key"),
                                     F.col(leaf).alias("digest")), f"{new_workspace(rows.sparkSession, 'manifest')}/leaves")
    ranked = assign_keys(leaves, ["group", "key", "digest"], "rank", 0)
    groups = write_layer(ranked.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("n")),
                         f"{new_workspace(rows.sparkSession, 'manifest')}/groups")
    total, largest = groups.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    trees = assign_keys(groups, ["group"], "tree", 0)
    nodes = (ranked.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
             .select("tree", (F.col("rank") - F.col("first")).alias("place"), "n", "digest", "row"))
    found, subroots = _climb(nodes, largest)
    above, root = _climb(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(total).alias("n"),
                                         "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("row")), total)
    root = root.first()
    return (found.join(above.select("row.*", F.col("siblings").alias("above")), "tree")
            .select("row.*", "subroot", F.lit(root and root.digest).cast("string").alias("root"),
                    F.concat("siblings", "above").alias("siblings")))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to, recomputed from its siblings."""
    return F.aggregate(siblings, leaf, lambda digest, beside: _digest(beside["left"], digest, beside["right"]))


def proof_digest(siblings: Column) -> Column:
    """Digest of all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)
