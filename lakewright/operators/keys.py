"""Dense surrogate keys, the Unknown member and natural-key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer

UNKNOWN_KEY = -1


# Rows of one task as monotonically_increasing_id() numbers them.
TASK_BITS = 33


def assign_keys(df: DataFrame, order: Sequence[str], key_col: str,
                start: int | Column = 1, buckets: int | None = None) -> DataFrame:
    """Add ``key_col`` = rank of each row by ``order``, dense from ``start``.

    A global ``row_number()`` runs in one task. Here the rows are range
    partitioned on the order columns, sorted and numbered within each task, and
    written to shared storage, so counting and numbering see the same split. A
    task's offset is the count of rows in the tasks before it, a table of one
    row per task. The result equals the global rank, so it does not depend on
    how the input is split. ``order`` must identify rows uniquely.

    ``buckets`` is the number of tasks, by default that of a shuffle. One suits
    lists that do not grow with the data; it sorts them in a single task.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    if buckets == 1:
        base = start if isinstance(start, Column) else F.lit(start)
        return df.withColumn(key_col, (base + F.row_number().over(Window.orderBy(*sort)) - 1).cast("bigint"))
    # Without a number of tasks Spark joins small neighbouring ranges, so a short table is not cut into many files.
    ranges = df.repartitionByRange(buckets, *sort) if buckets else df.repartitionByRange(*sort)
    return number_rows(ranges.sortWithinPartitions(*sort), key_col, start)


def number_rows(df: DataFrame, key_col: str, start: int | Column = 1) -> DataFrame:
    """Add ``key_col``, numbering the rows from ``start`` in the order they lie in.

    Nothing is shuffled or sorted: each task numbers its own rows and writes them to
    shared storage, and the counts of the tasks before it are added when they are read.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = write_layer(df.withColumn("_row", F.monotonically_increasing_id()),
                           f"{new_workspace(df.sparkSession, 'keys')}/rows") \
        .withColumn("_bucket", F.shiftright("_row", TASK_BITS))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_row").bitwiseAND((1 << TASK_BITS) - 1)
    return numbered.join(F.broadcast(offsets), "_bucket") \
        .withColumn(key_col, (base + F.col("_offset") + place).cast("bigint")) \
        .drop("_bucket", "_offset", "_row")


def with_unknown(df: DataFrame, row: dict) -> DataFrame:
    """Append the Unknown member given as column values (missing ones NULL)."""
    spark = df.sparkSession
    cols = [F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    unknown = spark.range(1).select(*cols)
    return df.unionByName(unknown)


def lookup_key(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]] | str,
               dim_key: str, out_col: str, default: int = UNKNOWN_KEY) -> DataFrame:
    """Replace a natural key by the dimension's surrogate key.

    ``on`` pairs fact columns with dimension natural-key columns. A NULL or
    unmatched natural key takes ``default``. The dimension side is reduced to
    its key columns; the planner broadcasts it when its runtime size is small.
    """
    if isinstance(on, str):
        on = [(on, on)]
    renamed = dim.select(*[F.col(d).alias(f"_nk{i}") for i, (_, d) in enumerate(on)],
                         F.col(dim_key).alias("_sk"))
    renamed = renamed.where(" AND ".join(f"_nk{i} IS NOT NULL" for i in range(len(on))))
    cond = [facts[f] == renamed[f"_nk{i}"] for i, (f, _) in enumerate(on)]
    joined = facts.join(renamed, cond, "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_sk"), F.lit(default)).cast("bigint")) \
        .drop("_sk", *[f"_nk{i}" for i in range(len(on))])
