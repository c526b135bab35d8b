"""Typing and deduplication of the nine exported tables.

Each table has a spec: its deduplication key and the kind of every column.
One ``select`` per table applies the typing expressions, so a table is read
once and typed in a single generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakewright.functions.coerce import (decimal_text, is_decimal, parse_flag, timestamp_text,
                                         whole_number)
from lakewright.operators.dedup import distinct_by_key


@dataclass(frozen=True)
class TableSpec:
    """Key and column kinds of one exported table.

    Kinds: ``id`` (whole number), ``money`` (decimal(18,4)), ``rate``
    (decimal(10,4)), ``ts`` (timestamp without zone), ``flag`` (order flag)
    and ``text`` (kept as exported).
    """

    source: str
    key: tuple[str, ...]
    kinds: dict = field(default_factory=dict)


TABLE_SPECS: dict[str, TableSpec] = {
    "order_headers": TableSpec("order_headers", ("salesorderid",), {
        "salesorderid": "id", "revisionnumber": "id", "orderdate": "ts", "duedate": "ts",
        "shipdate": "ts", "status": "id", "onlineorderflag": "flag",
        "purchaseordernumber": "text", "accountnumber": "text", "customerid": "id",
        "salespersonid": "id", "territoryid": "id", "billtoaddressid": "id",
        "shiptoaddressid": "id", "shipmethodid": "id", "subtotal": "money",
        "taxamt": "money", "freight": "money", "totaldue": "money", "modifieddate": "ts"}),
    "order_lines": TableSpec("order_lines", ("salesorderdetailid",), {
        "salesorderid": "id", "salesorderdetailid": "id", "carriertrackingnumber": "text",
        "orderqty": "id", "productid": "id", "specialofferid": "id", "unitprice": "money",
        "unitpricediscount": "money", "modifieddate": "ts"}),
    "shoppers": TableSpec("shoppers", ("customerid",), {
        "customerid": "id", "personid": "id", "storeid": "id", "territoryid": "id",
        "accountnumber": "text", "modifieddate": "ts"}),
    "products": TableSpec("products", ("productid",), {
        "productid": "id", "name": "text", "productnumber": "text", "makeflag": "text",
        "finishedgoodsflag": "text", "color": "text", "size": "text",
        "standardcost": "money", "listprice": "money", "sellstartdate": "ts",
        "productsubcategoryid": "id"}),
    "product_subcategories": TableSpec("product_subcategories", ("productsubcategoryid",), {
        "productsubcategoryid": "id", "productcategoryid": "id", "name": "text",
        "modifieddate": "ts"}),
    "product_categories": TableSpec("product_categories", ("productcategoryid",), {
        "productcategoryid": "id", "name": "text"}),
    "territories": TableSpec("territories", ("territoryid",), {
        "territoryid": "id", "name": "text", "countryregioncode": "text", "group": "text"}),
    "stock_levels": TableSpec("stock_levels", ("productid", "locationid"), {
        "productid": "id", "locationid": "id", "bin": "id", "shelf": "text",
        "quantity": "id", "modifieddate": "ts"}),
    "locations": TableSpec("locations", ("locationid",), {
        "locationid": "id", "name": "text", "costrate": "rate", "availability": "id",
        "modifieddate": "ts"}),
}

#: The exports behind the sales tables.
SALES_EXPORTS = ("order_headers", "order_lines", "shoppers", "products", "product_subcategories",
                 "product_categories", "territories")


def typed_column(df: DataFrame, name: str, kind: str) -> Column:
    """The typing expression for one column of ``df``."""
    c = F.col(f"`{name}`")
    is_integral = isinstance(df.schema[name].dataType, IntegralType)
    if kind == "id":
        return (c.cast("bigint") if is_integral else whole_number(c)).alias(name)
    if kind == "money":
        return decimal_text(c.cast("string"), 18, 4).alias(name)
    if kind == "rate":
        return decimal_text(c.cast("string"), 10, 4).alias(name)
    if kind == "ts":
        return timestamp_text(c.cast("string")).alias(name)
    if kind == "flag":
        return parse_flag(c).alias(name)
    return c.cast("string").alias(name)


def type_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns with their types (no deduplication)."""
    missing = [c for c in spec.kinds if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.source}: missing columns {missing}")
    return df.select(*[typed_column(df, c, k) for c, k in spec.kinds.items()])


def conform_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Type a table and keep one row per key (rows sharing a key are copies)."""
    return distinct_by_key(type_table(df, spec), spec.key)


def oversized(df: DataFrame, kinds: dict[str, str]) -> Column:
    """Whether a row has a number in one of these columns that is too large for its kind.

    Typing turns such a number into NULL, as it does with text that is no plain number.
    """
    return F.exists(F.array(*[is_decimal(c) & typed_column(df, c, kind).isNull() for c, kind in kinds.items()]), lambda x: x)
