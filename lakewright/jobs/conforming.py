"""Jobs over single exported tables: typing, flags, keys and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.coerce import (decimal_text, lenient_date, lenient_number,
                                         line_total as line_total_expr, parse_flag as flag_expr,
                                         timestamp_text, whole_number)
from lakewright.jobs.common import lakehouse, rows_table, source
from lakewright.operators.concurrent import run_all
from lakewright.operators.dedup import dedup_first as dedup_first_op
from lakewright.operators.keys import assign_keys as assign_keys_op
from lakewright.plans import sales as S
from lakewright.plans.conform import TABLE_SPECS
from lakewright.plans.documents import address_lines as address_blocks


def conform_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type and deduplicate the nine exports, writing each as a silver table,
    and report rows read and rows kept per table."""
    lh = lakehouse(spark, source_dir, "conform")
    def conform(name):
        kept = lh.conformed(name, write=True)
        return name, lh.raw(name).count(), kept.count()

    done = run_all({name: (lambda n=name: conform(n)) for name in TABLE_SPECS})
    rows = [done[name] for name in TABLE_SPECS]
    return rows_table(spark, rows, "table_name string, rows_in bigint, rows_out bigint")


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw quantity and discount text with the number each becomes."""
    lines = source(spark, source_dir, "order_lines")
    qty = lines.groupBy(F.col("orderqty").alias("raw")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("orderqty").alias("column_name"), "raw",
                whole_number(F.col("raw")).alias("int_value"),
                F.lit(None).cast("decimal(18,4)").alias("dec_value"), "rows")
    disc = lines.groupBy(F.col("unitpricediscount").alias("raw")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("unitpricediscount").alias("column_name"), "raw",
                F.lit(None).cast("bigint").alias("int_value"),
                decimal_text(F.col("raw")).alias("dec_value"), "rows")
    return qty.unionByName(disc)


def coerce_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    h = source(spark, source_dir, "order_headers").dropDuplicates(["salesorderid"])
    return h.select("salesorderid", timestamp_text("orderdate").alias("order_ts"),
                    timestamp_text("duedate").alias("due_ts"),
                    timestamp_text("shipdate").alias("ship_ts"))


def parse_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    h = source(spark, source_dir, "order_headers")
    return h.groupBy(F.col("onlineorderflag").alias("raw")).agg(F.count(F.lit(1)).alias("rows")) \
        .select("raw", flag_expr(F.col("raw")).alias("flag"), "rows")


def lenient_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    h = source(spark, source_dir, "order_headers").dropDuplicates(["salesorderid"])
    return h.select("salesorderid", lenient_date("orderdate").alias("order_date"),
                    lenient_number("subtotal", 0.0).alias("subtotal_value"))


def line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = source(spark, source_dir, "order_lines").dropDuplicates(["salesorderdetailid"])
    qty = whole_number("orderqty")
    price = decimal_text("unitprice")
    disc = F.coalesce(decimal_text("unitpricediscount"), F.lit(0).cast("decimal(18,4)"))
    return lines.select("salesorderdetailid", qty.alias("order_qty"), price.alias("unit_price"),
                        disc.alias("unit_price_discount"),
                        line_total_expr(qty, price, disc).alias("line_total"))


def channel_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.channel_split(source(spark, source_dir, "order_headers"))


def channel_children(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.channel_children(source(spark, source_dir, "order_headers"),
                              source(spark, source_dir, "order_lines"))


def assign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense keys for the distinct customer ids of the order headers."""
    ids = source(spark, source_dir, "order_headers").select("customerid") \
        .where(F.col("customerid").isNotNull()).distinct()
    return assign_keys_op(ids, ["customerid"], "surrogate_key")


def dedup_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """First fetch of every post id: by daily file, then creation time and counts."""
    posts = source(spark, source_dir, "social_posts").where(F.col("id_str").isNotNull()) \
        .select("id_str", "source_file", "retweet_count", "favorite_count", "created_at")
    return dedup_first_op(posts, ["id_str"], ["source_file", "created_at", "retweet_count", "favorite_count"])


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "catalogue")
    return S.product_hierarchy(lh.conformed("products"), lh.conformed("product_subcategories"),
                               lh.conformed("product_categories"))


def sellable_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.sellable_products(source(spark, source_dir, "products"),
                               source(spark, source_dir, "product_subcategories"),
                               source(spark, source_dir, "product_categories"))


def surrogate_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line's product natural key replaced by the product key."""
    from lakewright.operators.keys import lookup_key
    lh = lakehouse(spark, source_dir, "lookup")
    dim = lh.dimension("dim_product")
    lines = source(spark, source_dir, "order_lines").dropDuplicates(["salesorderdetailid"]) \
        .select("salesorderdetailid", "productid")
    return lookup_key(lines, dim, [("productid", "product_id")], "product_key", "product_key")


def customer_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Printable customer label: the customer number with its account."""
    from lakewright.plans.documents import customer_labels
    c = source(spark, source_dir, "shoppers").dropDuplicates(["customerid"])
    return customer_labels(c).select("customerid", "label")


def address_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing and shipping address of every order as printable lines.

    An order whose address is not in the address table has null there.
    """
    orders = source(spark, source_dir, "order_headers").select(
        "salesorderid", "billtoaddressid", "shiptoaddressid").dropDuplicates(["salesorderid"])
    blocks = address_blocks(source(spark, source_dir, "addresses").dropDuplicates(["addressid"]),
                            source(spark, source_dir, "state_provinces"))

    def block(column: str, name: str) -> DataFrame:
        return blocks.select(F.col("addressid").alias(column), F.col("lines").alias(name))
    return orders.join(block("billtoaddressid", "bill_to"), "billtoaddressid", "left") \
        .join(block("shiptoaddressid", "ship_to"), "shiptoaddressid", "left") \
        .select("salesorderid", "bill_to", "ship_to")


def invoice_assemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested invoices of the offline orders from the order exports."""
    from lakewright.plans.documents import invoice_assemble as assemble
    return assemble(source(spark, source_dir, "order_headers"),
                    source(spark, source_dir, "order_lines"),
                    source(spark, source_dir, "products"),
                    source(spark, source_dir, "territories"))


def invoice_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Printable page text of every offline invoice."""
    from lakewright.plans.documents import invoice_text as render
    return render(invoice_assemble(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables as views, stating what
# the jobs above return.

PARSE_FLAG_SQL = r"""
SELECT onlineorderflag AS raw,
       coalesce(lower(regexp_replace(onlineorderflag, '^\s+|\s+$', '', 'g')) IN ('true', '1', 't'),
                false) AS flag,
       count(*) AS rows
FROM order_headers
GROUP BY onlineorderflag
"""

COERCE_NUMERIC_SQL = r"""
WITH q AS (
  SELECT orderqty AS raw, regexp_replace(orderqty, '^\s+|\s+$', '', 'g') AS t, count(*) AS rows
  FROM order_lines GROUP BY orderqty
), d AS (
  SELECT unitpricediscount AS raw, regexp_replace(unitpricediscount, '^\s+|\s+$', '', 'g') AS t,
         count(*) AS rows
  FROM order_lines GROUP BY unitpricediscount
)
SELECT 'orderqty' AS column_name, raw,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.0*)?')
            THEN TRY_CAST(regexp_extract(t, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS int_value,
       CAST(NULL AS DECIMAL(18,4)) AS dec_value, rows
FROM q
UNION ALL
SELECT 'unitpricediscount', raw, CAST(NULL AS BIGINT),
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(t AS DECIMAL(18,4)) END, rows
FROM d
"""

COERCE_TIMESTAMP_SQL = r"""
WITH h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers)
SELECT salesorderid,
       CASE WHEN regexp_full_match(trim(orderdate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
            THEN TRY_CAST(trim(orderdate) AS TIMESTAMP) END AS order_ts,
       CASE WHEN regexp_full_match(trim(duedate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
            THEN TRY_CAST(trim(duedate) AS TIMESTAMP) END AS due_ts,
       CASE WHEN regexp_full_match(trim(shipdate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
            THEN TRY_CAST(trim(shipdate) AS TIMESTAMP) END AS ship_ts
FROM h
"""

LINE_TOTAL_SQL = r"""
WITH l AS (SELECT DISTINCT ON (salesorderdetailid) * FROM order_lines),
t AS (
  SELECT salesorderdetailid,
         regexp_replace(orderqty, '^\s+|\s+$', '', 'g') AS q,
         regexp_replace(unitprice, '^\s+|\s+$', '', 'g') AS p,
         regexp_replace(unitpricediscount, '^\s+|\s+$', '', 'g') AS d
  FROM l
), v AS (
  SELECT salesorderdetailid,
         CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(q, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS order_qty,
         CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(p AS DECIMAL(18,4)) END AS unit_price,
         coalesce(CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN TRY_CAST(d AS DECIMAL(18,4)) END, 0)::DECIMAL(18,4) AS unit_price_discount
  FROM t
)
SELECT salesorderdetailid, order_qty, unit_price, unit_price_discount,
       round(CAST(order_qty AS DECIMAL(10,0)) * unit_price
             * (1 - CAST(unit_price_discount AS DECIMAL(5,4))), 4)::DECIMAL(18,4) AS line_total
FROM v
"""

CHANNEL_SPLIT_SQL = r"""
SELECT salesorderid,
       CASE lower(regexp_replace(onlineorderflag, '^\s+|\s+$', '', 'g'))
            WHEN 'true' THEN 'online' WHEN 'false' THEN 'offline' END AS channel
FROM order_headers
WHERE lower(regexp_replace(onlineorderflag, '^\s+|\s+$', '', 'g')) IN ('true', 'false')
"""

CHANNEL_CHILDREN_SQL = r"""
WITH sides AS (
  SELECT DISTINCT salesorderid,
         CASE lower(regexp_replace(onlineorderflag, '^\s+|\s+$', '', 'g'))
              WHEN 'true' THEN 'online' WHEN 'false' THEN 'offline' END AS channel
  FROM order_headers
  WHERE lower(regexp_replace(onlineorderflag, '^\s+|\s+$', '', 'g')) IN ('true', 'false')
)
SELECT l.salesorderdetailid, l.salesorderid, s.channel
FROM order_lines l JOIN sides s USING (salesorderid)
"""

ASSIGN_KEYS_SQL = r"""
SELECT customerid, row_number() OVER (ORDER BY customerid) AS surrogate_key
FROM (SELECT DISTINCT customerid FROM order_headers WHERE customerid IS NOT NULL)
"""

DEDUP_FIRST_SQL = r"""
SELECT DISTINCT ON (id_str) id_str, source_file, retweet_count, favorite_count, created_at
FROM social_posts
WHERE id_str IS NOT NULL
ORDER BY id_str, source_file, created_at NULLS FIRST, retweet_count NULLS FIRST,
         favorite_count NULLS FIRST
"""

SELLABLE_PRODUCTS_SQL = r"""
SELECT p.productid, trim(p.name) AS name,
       coalesce(s.name, 'Unknown') AS subcategory,
       coalesce(CASE WHEN s.name IS NOT NULL THEN c.name END, 'Unknown') AS category
FROM products p
LEFT JOIN product_subcategories s ON p.productsubcategoryid = s.productsubcategoryid
LEFT JOIN product_categories c ON s.productcategoryid = c.productcategoryid
WHERE coalesce(trim(p.name), '') <> ''
  AND p.productsubcategoryid IS NOT NULL
  AND lower(trim(p.finishedgoodsflag)) IN ('true', '1', 'yes')
"""

PRODUCT_HIERARCHY_SQL = r"""
SELECT p.productid, p.name, s.name AS subcategory,
       CASE WHEN s.name IS NOT NULL THEN c.name END AS category
FROM (SELECT DISTINCT ON (productid) * FROM products) p
LEFT JOIN product_subcategories s ON p.productsubcategoryid = s.productsubcategoryid
LEFT JOIN product_categories c ON s.productcategoryid = c.productcategoryid
"""

CUSTOMER_LABEL_SQL = r"""
SELECT customerid,
       'Customer #' || CAST(customerid AS VARCHAR)
       || coalesce(' (Acct ' || nullif(trim(accountnumber), '') || ')', '') AS label
FROM (SELECT DISTINCT ON (customerid) * FROM shoppers)
"""

CONFORM_TABLES_SQL = r"""
SELECT 'order_headers' AS table_name, count(*) AS rows_in, count(DISTINCT salesorderid) AS rows_out FROM order_headers
UNION ALL SELECT 'order_lines', count(*), count(DISTINCT salesorderdetailid) FROM order_lines
UNION ALL SELECT 'shoppers', count(*), count(DISTINCT customerid) FROM shoppers
UNION ALL SELECT 'products', count(*), count(DISTINCT productid) FROM products
UNION ALL SELECT 'product_subcategories', count(*), count(DISTINCT productsubcategoryid) FROM product_subcategories
UNION ALL SELECT 'product_categories', count(*), count(DISTINCT productcategoryid) FROM product_categories
UNION ALL SELECT 'territories', count(*), count(DISTINCT territoryid) FROM territories
UNION ALL SELECT 'stock_levels', count(*), count(DISTINCT (productid, locationid)) FROM stock_levels
UNION ALL SELECT 'locations', count(*), count(DISTINCT locationid) FROM locations
"""

LENIENT_PARSE_SQL = r"""
WITH h AS (SELECT DISTINCT ON (salesorderid) salesorderid,
                  regexp_replace(orderdate, '^\s+|\s+$', '', 'g') AS t,
                  regexp_replace(replace(subtotal, ',', ''), '^\s+|\s+$', '', 'g') AS n
           FROM order_headers)
SELECT salesorderid,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN CAST(TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) AS DATE)
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t AS DATE)
            WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END AS order_date,
       coalesce(CASE WHEN regexp_full_match(n, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(n AS DOUBLE) END, 0.0) AS subtotal_value
FROM h
"""
