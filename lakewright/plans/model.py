"""The model contract and publishing of the gold tables.

The contract names every table's columns in order, its primary key, its
foreign keys, the length of its text columns and the precision of its money
columns. Publishing adds fact primary keys, orders and types columns,
validates null keys and all foreign keys, then writes dimensions before
facts. Nothing is written when validation fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.keys import number_rows
from lakewright.sources.tables import write_layer


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[str, ...]
    primary_key: str
    natural_key: tuple[str, ...]


CONTRACT: dict[str, TableContract] = {c.name: c for c in [
    TableContract("dim_date", ("date_key", "full_date", "day", "month", "month_name", "quarter",
                               "year"), "date_key", ("date_key",)),
    TableContract("dim_product", ("product_key", "product_id", "product_name", "product_number",
                                  "color", "size", "category", "subcategory", "standard_cost",
                                  "list_price"), "product_key", ("product_id",)),
    TableContract("dim_customer", ("customer_key", "customer_id", "customer_type",
                                   "territory_id"), "customer_key", ("customer_id",)),
    TableContract("dim_territory", ("territory_key", "territory_id", "territory_name",
                                    "country_region_code", "territory_group"), "territory_key",
                  ("territory_id",)),
    TableContract("dim_channel", ("channel_key", "channel_name"), "channel_key", ("channel_name",)),
    TableContract("dim_source", ("source_key", "source_type"), "source_key", ("source_type",)),
    TableContract("dim_aspect", ("aspect_key", "aspect_name"), "aspect_key", ("aspect_name",)),
    TableContract("dim_sentiment", ("sentiment_key", "sentiment_label", "sentiment_score"),
                  "sentiment_key", ("sentiment_label",)),
    TableContract("dim_author", ("author_key", "screen_name", "verified"), "author_key",
                  ("screen_name",)),
    TableContract("dim_tweet_context", ("context_key", "lang", "source_app"), "context_key",
                  ("lang", "source_app")),
    TableContract("dim_location", ("location_key", "location_id", "location_name", "cost_rate"),
                  "location_key", ("location_id",)),
    TableContract("fact_sales", ("sales_key", "date_key", "customer_key", "territory_key",
                                 "product_key", "channel_key", "source_key", "sales_line_id",
                                 "sales_order_id", "order_qty", "unit_price",
                                 "unit_price_discount", "line_total", "sales_count"),
                  "sales_key", ("sales_line_id",)),
    TableContract("fact_inventory", ("inventory_key", "date_key", "product_key", "location_key",
                                     "quantity_on_hand", "inv_bk"), "inventory_key", ("inv_bk",)),
    TableContract("fact_sentiment", ("sentiment_fact_key", "date_key", "product_key",
                                     "aspect_key", "sentiment_key", "author_key", "context_key",
                                     "tweet_id", "followers_count", "favorite_count",
                                     "retweet_count", "engagement_total", "sentiment_score",
                                     "tweet_count"), "sentiment_fact_key", ("tweet_id",)),
]}

DIMENSION_ORDER = ["dim_date", "dim_product", "dim_customer", "dim_territory", "dim_channel",
                   "dim_source", "dim_aspect", "dim_sentiment", "dim_author",
                   "dim_tweet_context", "dim_location"]
FACT_ORDER = ["fact_sales", "fact_sentiment", "fact_inventory"]

# Fact foreign keys: (fact, key column, dimension).
FOREIGN_KEYS = [
    ("fact_sales", "date_key", "dim_date"),
    ("fact_sales", "customer_key", "dim_customer"),
    ("fact_sales", "territory_key", "dim_territory"),
    ("fact_sales", "product_key", "dim_product"),
    ("fact_sales", "channel_key", "dim_channel"),
    ("fact_sales", "source_key", "dim_source"),
    ("fact_sentiment", "date_key", "dim_date"),
    ("fact_sentiment", "product_key", "dim_product"),
    ("fact_sentiment", "aspect_key", "dim_aspect"),
    ("fact_sentiment", "sentiment_key", "dim_sentiment"),
    ("fact_sentiment", "author_key", "dim_author"),
    ("fact_sentiment", "context_key", "dim_tweet_context"),
    ("fact_inventory", "date_key", "dim_date"),
    ("fact_inventory", "product_key", "dim_product"),
    ("fact_inventory", "location_key", "dim_location"),
]

# Text column lengths of the warehouse tables (varchar(n)).
TEXT_LENGTHS = {
    "product_name": 255,
    "product_number": 50, "color": 50, "size": 50, "territory_name": 50,
    "territory_group": 50, "location_name": 50, "aspect_name": 50, "source_app": 50,
    "category": 100, "subcategory": 100, "screen_name": 100,
    "country_region_code": 10, "lang": 10,
    "month_name": 20, "customer_type": 20, "channel_name": 20, "source_type": 20,
    "sentiment_label": 20,
    "sales_line_id": 40, "inv_bk": 40,
    "tweet_id": 32,
}
# Money columns are numeric(18,4); the cost rate is numeric(10,4).
NUMERIC_PRECISION = {
    "unit_price": (18, 4), "unit_price_discount": (18, 4), "line_total": (18, 4),
    "standard_cost": (18, 4), "list_price": (18, 4), "cost_rate": (10, 4),
}


class ContractError(RuntimeError):
    """Raised when the model breaks its contract; nothing is published."""


def key_columns(name: str) -> list[str]:
    """Primary key and foreign key columns of a table."""
    c = CONTRACT[name]
    return [c.primary_key] + [k for f, k, _ in FOREIGN_KEYS if f == name]


def finalize(name: str, df: DataFrame, number: bool = True) -> DataFrame:
    """Add a fact's primary key (1..n), order columns by the contract and type
    every ``*_key`` column as bigint.

    Without ``number`` a fact gets no primary key, for a load, which gives its own.
    """
    c = CONTRACT[name]
    if number and c.primary_key not in df.columns:
        df = number_rows(df, c.primary_key)
    keys = set(key_columns(name))
    return df.select(*[F.col(col).cast("bigint").alias(col) if col in keys else F.col(col)
                       for col in c.columns if col in df.columns or col != c.primary_key])


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key, fact rows whose key is NULL or absent from its dimension.

    Facts are first reduced to their distinct key values with row counts
    (combined map-side), so the anti-join sees one row per key value.
    """
    parts = []
    for fact, col, dim in FOREIGN_KEYS:
        pk = CONTRACT[dim].primary_key
        counted = tables[fact].groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        orphans = counted.join(tables[dim].select(F.col(pk).alias("_k")), "_k", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))
                     .select(F.lit(fact).alias("fact_name"), F.lit(col).alias("key_column"),
                             F.lit(dim).alias("dimension"), "orphan_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key, fact rows that fell to the Unknown member (-1 or NULL)."""
    parts = []
    for fact in FACT_ORDER:
        cols = [k for f, k, _ in FOREIGN_KEYS if f == fact]
        agg = tables[fact].agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.coalesce(F.col(k) == -1, F.lit(True))).alias(k) for k in cols])
        stacked = agg.select(
            F.lit(fact).alias("fact_name"), "rows",
            F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"),
                                         F.col(k).alias("unknown_rows")) for k in cols])).alias("_u"))
        parts.append(stacked.select("fact_name", "_u.key_column", "_u.unknown_rows", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and check: null keys, repeated primary keys, over-long text
    and out-of-precision numbers."""
    parts = []
    for name in DIMENSION_ORDER + FACT_ORDER:
        df = tables[name]
        c = CONTRACT[name]
        keys = [k for k in key_columns(name) if k in df.columns]
        null_key = F.count_if(F.greatest(*[F.col(k).isNull() for k in keys])
                              if len(keys) > 1 else F.col(keys[0]).isNull())
        long_cols = [col for col in c.columns if col in TEXT_LENGTHS and col in df.columns]
        too_long = F.count_if(F.greatest(*[F.coalesce(F.length(col) > TEXT_LENGTHS[col], F.lit(False))
                                           for col in long_cols], F.lit(False))) \
            if long_cols else F.lit(0)
        num_cols = [col for col in c.columns if col in NUMERIC_PRECISION and col in df.columns]
        out_prec = F.count_if(F.greatest(*[
            F.coalesce(F.abs(F.col(col)) >= F.lit(10 ** (NUMERIC_PRECISION[col][0]
                                                         - NUMERIC_PRECISION[col][1])),
                       F.lit(False)) for col in num_cols], F.lit(False))) if num_cols else F.lit(0)
        totals = df.agg(F.count(F.lit(1)).alias("_n"),
                        F.count_distinct(F.col(c.primary_key)).alias("_d"),
                        F.count_if(F.col(c.primary_key).isNotNull()).alias("_nn"),
                        null_key.alias("null_key"), too_long.cast("bigint").alias("too_long"),
                        out_prec.cast("bigint").alias("out_of_precision"))
        totals = totals.withColumn("duplicate_key", (F.col("_nn") - F.col("_d")).cast("bigint"))
        checks = ["null_key", "duplicate_key", "too_long", "out_of_precision"]
        parts.append(totals.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(k).alias("check"),
                                         F.col(k).cast("bigint").alias("violations"))
                                for k in checks])).alias("_v"))
            .select("table_name", "_v.check", "_v.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_oversized(violations: DataFrame, oversized: DataFrame) -> DataFrame:
    """Add counts of numbers lost in typing (table_name, violations) to ``out_of_precision``."""
    lost = oversized.select("table_name", F.lit("out_of_precision").alias("check"), "violations")
    return violations.unionByName(lost).groupBy("table_name", "check").agg(F.sum("violations").alias("violations"))


def validate(tables: dict[str, DataFrame], oversized: DataFrame | None = None) -> None:
    """Fail on any NULL key, repeated primary key, over-long text, number out of
    precision or orphan foreign key."""
    counts = violation_counts(tables)
    if oversized is not None:
        counts = with_oversized(counts, oversized)
    v = counts.where(F.col("violations") > 0).collect()
    if v:
        raise ContractError("contract violations: " + ", ".join(
            f"{r['table_name']}.{r['check']}={r['violations']}" for r in v))
    o = orphan_counts(tables).where(F.col("orphan_rows") > 0).collect()
    if o:
        raise ContractError("orphan foreign keys: " + ", ".join(
            f"{r['fact_name']}.{r['key_column']}={r['orphan_rows']}" for r in o))


def publish(gold: dict[str, DataFrame], target: str, check: bool = True,
            oversized: DataFrame | None = None) -> dict[str, DataFrame]:
    """Finalize, validate and write the model: dimensions first, then facts.

    ``oversized`` counts numbers per table that were too large for their type.
    """
    final = {name: finalize(name, gold[name]) for name in DIMENSION_ORDER + FACT_ORDER}
    if check:
        validate(final, oversized)
    from lakewright.operators.concurrent import run_all

    published = run_all({name: (lambda n=name: write_layer(final[n], f"{target}/{n}"))
                         for name in DIMENSION_ORDER})
    published.update(run_all({name: (lambda n=name: write_layer(final[n], f"{target}/{n}"))
                              for name in FACT_ORDER}))
    return {name: published[name] for name in DIMENSION_ORDER + FACT_ORDER}


def contract_description() -> list[dict]:
    """The contract as plain records (table, columns, keys)."""
    return [{"table": c.name, "columns": list(c.columns), "primary_key": c.primary_key,
             "natural_key": list(c.natural_key),
             "foreign_keys": [{"column": k, "references": d} for f, k, d in FOREIGN_KEYS
                              if f == c.name]} for c in CONTRACT.values()]
