"""Sales lines from both channels, and the catalogue joins around them.

Online lines come from the order exports; offline lines come only from the
printed invoices, so an offline order is never counted twice and lines lost
to page truncation stay lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.coerce import (FINISHED_GOODS_TRUE, line_total, strip_ws,
                                         strip_unicode)
from lakewright.plans.invoices import explode_lines

SALES_COLUMNS = ["sales_line_id", "salesorderid", "salesorderdetailid", "order_date",
                 "ship_date", "customer_id", "product_id", "product_number", "product_name",
                 "order_qty", "unit_price", "unit_price_discount", "line_total", "channel",
                 "source_type", "truncated_flag"]


def channel_of(flag_text) -> F.Column:
    """'online' for flag text 'true', 'offline' for 'false', else NULL."""
    t = F.lower(strip_ws(flag_text))
    return F.when(t == "true", "online").when(t == "false", "offline")


def channel_split(headers: DataFrame) -> DataFrame:
    """Every header row with a 'true' or 'false' flag, labelled with its side."""
    return headers.select("salesorderid", channel_of(F.col("onlineorderflag")).alias("channel")) \
        .where(F.col("channel").isNotNull())


def channel_children(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines sent to the side of their order header.

    Headers are reduced to distinct ``(salesorderid, channel)`` first, so a
    repeated header never repeats a line; the join is then an equi-join on
    the order id.
    """
    sides = channel_split(headers).distinct()
    return lines.select("salesorderdetailid", "salesorderid").join(sides, "salesorderid") \
        .select("salesorderdetailid", "salesorderid", "channel")


def product_names(products: DataFrame) -> DataFrame:
    """Product id to number and name; NULL ids dropped, one row per id."""
    return products.where(F.col("productid").isNotNull()) \
        .groupBy("productid").agg(F.min(F.struct("productnumber", "name")).alias("_p")) \
        .select(F.col("productid").alias("product_id"),
                F.col("_p.productnumber").alias("product_number"),
                F.col("_p.name").alias("product_name"))


def product_numbers(products: DataFrame) -> DataFrame:
    """Printed product number to the lowest catalogue product id and its name."""
    return products.where(F.col("productid").isNotNull() & F.col("productnumber").isNotNull()) \
        .groupBy("productnumber").agg(F.min(F.struct("productid", "name")).alias("_p")) \
        .select(F.col("productnumber").alias("product_number"),
                F.col("_p.productid").alias("product_id"),
                F.col("_p.name").alias("catalogue_name"))


def online_sales(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines of online headers as sales rows keyed by the detail id.

    ``headers`` and ``lines`` are typed but may hold repeated rows. Lines are
    deduplicated after a shuffle on the order id, which the join to the
    headers then reuses, so the largest table is shuffled once.
    """
    online = headers.where(F.col("onlineorderflag")) \
        .select("salesorderid", "orderdate", "shipdate", "customerid") \
        .dropDuplicates(["salesorderid"])
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_lines = lines.repartition(n, "salesorderid") \
        .dropDuplicates(["salesorderid", "salesorderdetailid"])
    joined = distinct_lines.join(online, "salesorderid")
    joined = joined.join(product_names(products),
                         joined["productid"] == F.col("product_id"), "left").drop("product_id")
    discount = F.coalesce(F.col("unitpricediscount"), F.lit(0).cast("decimal(18,4)"))
    return joined.select(
        F.col("salesorderdetailid").cast("string").alias("sales_line_id"),
        "salesorderid", "salesorderdetailid",
        F.col("orderdate").alias("order_date"), F.col("shipdate").alias("ship_date"),
        F.col("customerid").alias("customer_id"), F.col("productid").alias("product_id"),
        "product_number", "product_name",
        F.col("orderqty").alias("order_qty"),
        F.col("unitprice").alias("unit_price"),
        discount.alias("unit_price_discount"),
        line_total(F.col("orderqty"), F.col("unitprice"), discount).alias("line_total"),
        F.lit("Online").alias("channel"), F.lit("csv_online").alias("source_type"),
        F.lit(False).alias("truncated_flag"))


def offline_sales(parsed_pages: DataFrame, products: DataFrame) -> DataFrame:
    """Parsed invoice lines with their header fields as offline sales rows.

    Lines are exploded from the parsed page that also carries the header, so
    the header-to-line join needs no shuffle.
    """
    keep = ["order_date", "ship_date", "customer_id", "truncated_flag"]
    lines = explode_lines(parsed_pages, keep)
    lines = lines.join(product_numbers(products).select("product_number", "product_id"),
                       "product_number", "left")
    return lines.select(
        F.concat(F.col("salesorderid").cast("string"), F.lit("-"),
                 F.col("line_no").cast("string")).alias("sales_line_id"),
        "salesorderid",
        F.lit(None).cast("bigint").alias("salesorderdetailid"),
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        F.col("ship_date").cast("timestamp_ntz").alias("ship_date"),
        "customer_id", "product_id", "product_number", "product_name",
        F.col("qty").alias("order_qty"), "unit_price",
        F.col("disc_pct").alias("unit_price_discount"), "line_total",
        F.lit("Offline").alias("channel"), F.lit("pdf_offline").alias("source_type"),
        F.coalesce(F.col("truncated_flag"), F.lit(False)).alias("truncated_flag"))


def unified_sales(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Both channels as one table of 16 columns."""
    return online.select(*SALES_COLUMNS).unionByName(offline.select(*SALES_COLUMNS))


def sales_profile(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Online, offline, truncated and unmatched-product lines in one pass."""
    known = products.where(F.col("productid").isNotNull()).select(
        F.col("productid").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    s = sales.join(known, sales["product_id"] == F.col("_pid"), "left")
    return s.agg(
        F.count_if(F.col("channel") == "Online").alias("online_lines"),
        F.count_if(F.col("channel") == "Offline").alias("offline_lines"),
        F.count_if(F.col("truncated_flag")).alias("truncated_lines"),
        F.count_if(F.col("_known").isNull()).alias("unmatched_product_lines"))


def product_hierarchy(products: DataFrame, subcategories: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Product, subcategory and category flattened to one row per product.

    Subcategory and category tables are a fixed catalogue (tens of rows), so
    they are broadcast.
    """
    sub = subcategories.select(F.col("productsubcategoryid").alias("_sid"),
                               F.col("productcategoryid").alias("_cid"),
                               F.col("name").alias("subcategory"))
    cat = categories.select(F.col("productcategoryid").alias("_cid2"),
                            F.col("name").alias("category"))
    p = products.join(F.broadcast(sub), products["productsubcategoryid"] == F.col("_sid"), "left")
    p = p.join(F.broadcast(cat), F.col("_cid") == F.col("_cid2"), "left")
    return p.select("productid", "name", "subcategory",
                    F.when(F.col("subcategory").isNotNull(), F.col("category")).alias("category"))


def sellable_products(products: DataFrame, subcategories: DataFrame, categories: DataFrame,
                      include_nonsellable: bool = False,
                      finished_values=FINISHED_GOODS_TRUE) -> DataFrame:
    """Named finished-goods products with a subcategory, with their labels."""
    h = product_hierarchy(products, subcategories, categories)
    p = products.select("productid", "productsubcategoryid", "finishedgoodsflag")
    h = h.join(p, "productid")
    name = strip_unicode(F.col("name"))
    keep = F.coalesce(name, F.lit("")) != ""
    if not include_nonsellable:
        keep = keep & F.col("productsubcategoryid").isNotNull() & \
            F.coalesce(F.lower(strip_ws(F.col("finishedgoodsflag"))).isin(*finished_values),
                       F.lit(False))
    return h.where(keep).select(
        "productid", name.alias("name"),
        F.coalesce("subcategory", F.lit("Unknown")).alias("subcategory"),
        F.coalesce("category", F.lit("Unknown")).alias("category"))
