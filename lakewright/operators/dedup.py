"""Keep one row per key.

Both operators are hash aggregates, so Spark combines rows map-side before
the shuffle: a key that holds a third of all rows is reduced inside each
input task instead of being sorted in one task as a window would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` then all columns.

    The choice depends only on the data, never on partitioning or file split.
    NULLs in an order column sort first.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = [c for c in order if c in rest]
    tie = [c for c in rest if c not in order]
    packed = F.struct(*[F.col(c) for c in order + tie]).alias("_row")
    first = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return first.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are known to be copies."""
    return df.dropDuplicates(list(keys))
