"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected on a few Gaussian directions. Squared projected distance over
squared true distance then follows a chi-square law, whatever the data. A kd-tree over
the projections hands out candidates from the nearest cell on; each is verified on the
original vector. A query stops once the law makes it unlikely that any vector beyond
the next cell is nearer than those it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Directions of the projection; even, for the closed form of the chi-square law.
DIRECTIONS = 10
#: Chance that a nearer vector would have shown up by now, at which a search stops.
CONFIDENCE = 0.95
#: Vectors in a cell of the tree.
CELL = 32
#: Vectors in an index, and queries put to it at once.
INDEX_ROWS = 32_768
QUERY_ROWS = 4_096


def _chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square law with ``DIRECTIONS`` degrees of freedom."""
    half = np.minimum(x / 2, 700.0)
    terms = sum(half ** i / math.factorial(i) for i in range(DIRECTIONS // 2))
    return 1 - np.exp(-half) * terms


def _cells(points: np.ndarray) -> Iterator[np.ndarray]:
    """Leaves of a kd-tree: split at the median of the widest direction until small."""
    stack = [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        if len(rows) <= CELL:
            yield rows
            continue
        axis = np.ptp(points[rows], 0).argmax()
        half = len(rows) // 2
        order = np.argpartition(points[rows, axis], half)
        stack += rows[order[:half]], rows[order[half:]]


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int):
    """For each query the positions and distances of its k nearest vectors found."""
    size = vectors.shape[1]
    directions = np.random.default_rng(size).standard_normal((size, DIRECTIONS))
    with np.errstate(over="ignore", invalid="ignore"):
        points, targets = vectors @ directions, queries @ directions
    cells = list(_cells(points))
    low = np.array([points[c].min(0) for c in cells])
    high = np.array([points[c].max(0) for c in cells])
    for query, target, me in zip(queries, targets, own):
        gap = np.maximum(np.maximum(low - target, target - high), 0)
        gap = (gap * gap).sum(1)
        order = np.argsort(gap, kind="stable")
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(order):
            if len(distances) == k:
                kth = distances[-1] ** 2
                if kth == 0 and gap[order[at]] > 0 or kth > 0 and _chi_square(gap[order[at]] / kth) > CONFIDENCE:
                    break
            new = np.concatenate([cells[c] for c in order[at:at + step]])
            new = new[ids[new] != me]
            at += step
            rows = np.concatenate([rows, new])
            distances = np.concatenate([distances, np.sqrt(((vectors[new] - query) ** 2).sum(1))])
            best = np.lexsort((ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
        yield rows, distances


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest ``vectors`` found for each of ``queries``, by Euclidean distance.

    Both have vec_id and embedding (an array of numbers). Returns query_id, rank (from
    1), vec_id and score, the exact distance in double precision; ties go to the smaller
    id, and a query never finds its own id. Rows whose id or vector is null, all zero,
    empty, or holds a null or a number that is not finite take no part; of rows with the
    same id one is kept. Vectors only meet queries of their own length.

    Vectors are dealt into indexes of about ``INDEX_ROWS`` rows and queries into blocks,
    and each index answers each block in a task of its own.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    def blocks(df: DataFrame, rows: int) -> int:
        return max(1, math.ceil(df.count() / rows))

    indexes, askers = blocks(vectors, INDEX_ROWS), blocks(queries, QUERY_ROWS)
    every = {name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
             for name, count in (("index", indexes), ("asker", askers))}

    def own(count: int, name: str):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name)

    columns = [F.size("embedding").alias("size"), "vec_id", "embedding"]
    stored = usable(vectors).select(own(indexes, "index"), every["asker"], *columns)
    asked = usable(queries).select(every["index"], own(askers, "asker"), *columns)

    def answer(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(stored) and len(asked):
            ids = stored["vec_id"].to_numpy()
            results = _search(np.stack(stored["embedding"]), ids, np.stack(asked["embedding"]),
                              asked["vec_id"].to_numpy(), k)
            found += [pd.DataFrame({"query_id": query, "vec_id": ids[rows], "score": distances})
                      for query, (rows, distances) in zip(asked["vec_id"], results)]
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    key = ["index", "asker", "size"]
    found = (stored.groupBy(key).cogroup(asked.groupBy(key))
             .applyInPandas(answer, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
