"""Parquet tables: raw source tables and layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; a missing table is fatal."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"input table {name!r} not found at {path}") from exc


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a layer table and return it read back from storage.

    Reading back cuts the lineage, so later stages start from the written
    files instead of recomputing the plan that produced them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer table; one that was never written is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"layer table not found at {path}") from exc


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table, or None if its folder does not exist or holds no file of data yet."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None
