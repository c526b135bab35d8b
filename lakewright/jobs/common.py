"""Shared setup of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.lakehouse import Lakehouse
from lakewright.session import new_workspace
from lakewright.sources.tables import read_source


def lakehouse(spark: SparkSession, source_dir: str, label: str = "build") -> Lakehouse:
    return Lakehouse(spark, source_dir, new_workspace(spark, label))


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def rows_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table of per-table counts computed by the job."""
    return spark.createDataFrame(rows, schema)
