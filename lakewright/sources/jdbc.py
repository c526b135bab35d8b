"""Relational database extract and load through Spark's JDBC source.

Extraction lists a schema's base tables from ``information_schema`` and
reads each one in parallel: a numeric column with known bounds splits the
read into ``num_partitions`` range queries. A table that fails is reported
and skipped; the caller decides whether the run fails at the end.

Loading writes model tables in contract column order with contract column
types (``varchar(n)``, ``numeric(p,s)``, ``bigint``) and batched inserts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.plans.model import CONTRACT, NUMERIC_PRECISION, TEXT_LENGTHS


@dataclass
class ExtractResult:
    tables: dict = field(default_factory=dict)
    failed: dict = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failed


def base_tables(spark: SparkSession, url: str, schema: str, properties: dict) -> list[str]:
    """Names of the schema's base tables, in name order."""
    query = ("(SELECT table_name FROM information_schema.tables "
             f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE') t")
    names = spark.read.jdbc(url, query, properties=properties)
    return sorted(r[0] for r in names.collect())


def jdbc_extract(spark: SparkSession, url: str, schema: str, properties: dict,
                 tables: list[str] | None = None, partitioning: dict | None = None,
                 fetch_size: int = 10_000) -> ExtractResult:
    """Read every base table of ``schema`` (or the listed ones).

    ``partitioning`` maps a table to ``(column, lower, upper, num_partitions)``
    for a parallel range read; other tables are read by one query.
    """
    props = {"fetchsize": str(fetch_size), **properties}
    names = tables or base_tables(spark, url, schema, props)
    result = ExtractResult()
    for name in names:
        try:
            spec = (partitioning or {}).get(name)
            if spec:
                column, lower, upper, parts = spec
                df = spark.read.jdbc(url, f"{schema}.{name}", column=column, lowerBound=lower,
                                     upperBound=upper, numPartitions=parts, properties=props)
            else:
                df = spark.read.jdbc(url, f"{schema}.{name}", properties=props)
            df.schema  # resolves the table now, so a missing one is reported here
            result.tables[name] = df
        except Exception as exc:
            result.failed[name] = str(exc)
    return result


def contract_column_types(name: str) -> str:
    """``createTableColumnTypes`` for a model table."""
    c = CONTRACT[name]
    types = []
    for col in c.columns:
        if col in TEXT_LENGTHS:
            types.append(f"{col} VARCHAR({TEXT_LENGTHS[col]})")
        elif col in NUMERIC_PRECISION:
            p, s = NUMERIC_PRECISION[col]
            types.append(f"{col} NUMERIC({p},{s})")
        elif col.endswith("_key") or col.endswith("_count") or col in ("order_qty",
                                                                       "quantity_on_hand"):
            types.append(f"{col} BIGINT")
    return ", ".join(types)


def jdbc_sink(tables: dict[str, DataFrame], url: str, properties: dict,
              batch_size: int = 10_000, mode: str = "append") -> dict[str, int]:
    """Write model tables with contract column order and types.

    A row breaking a length or precision limit fails its table's load in the
    database. Returns the rows written per table.
    """
    written = {}
    for name, df in tables.items():
        cols = list(CONTRACT[name].columns)
        ordered = df.select(*cols)
        (ordered.write.mode(mode).option("batchsize", batch_size)
         .option("createTableColumnTypes", contract_column_types(name))
         .jdbc(url, name, properties=properties))
        written[name] = ordered.agg(F.count(F.lit(1))).first()[0]
    return written
