"""Gold jobs: dimensions, facts, lookups, audits and the published model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.jobs.common import lakehouse, rows_table
from lakewright.operators.concurrent import run_all
from lakewright.plans import facts as FX
from lakewright.plans import model as M
from lakewright.plans.conform import SALES_EXPORTS, TABLE_SPECS


def _dimension(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return lakehouse(spark, source_dir, "gold").dimension(name)
    job.__name__ = name
    job.__doc__ = f"The {name} dimension built from all data."
    return job


dim_date = _dimension("dim_date")
dim_product = _dimension("dim_product")
dim_customer = _dimension("dim_customer")
dim_territory = _dimension("dim_territory")
dim_location = _dimension("dim_location")
dim_source = _dimension("dim_source")
dim_author = _dimension("dim_author")
dim_tweet_context = _dimension("dim_tweet_context")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse(spark, source_dir, "gold").fact("fact_sales")


def fact_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse(spark, source_dir, "gold").fact("fact_sentiment")


def fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse(spark, source_dir, "gold").fact("fact_inventory")


def territory_via_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "gold")
    s = FX.territory_via_customer(lh.online_sales(), lh.dimension("dim_customer"),
                                  lh.dimension("dim_territory"))
    return s.select("sales_line_id", "customer_id", "territory_key")


def name_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "gold")
    return FX.name_bridge(lh.posts(), lh.dimension("dim_product")).select("tweet_id", "product_key")


def context_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "gold")
    p = FX.context_lookup(lh.posts(), lh.dimension("dim_tweet_context"))
    return p.select("tweet_id", F.col("_lang").alias("lang"), F.col("_app").alias("source_app"),
                    "context_key")


def checked_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "gold")
    s = FX.checked_date_key(lh.stock(), lh.dimension("dim_date"))
    return s.select(FX.inventory_bk("productid", "locationid").alias("inv_bk"), "date_key")


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all 14 gold tables for the full window; report their row counts."""
    lh = lakehouse(spark, source_dir, "gold")
    gold = lh.gold()
    lh.report("unknown_keys", M.unknown_key_counts(gold))
    return rows_table(spark, [(name, df.count()) for name, df in gold.items()],
                      "table_name string, rows bigint")


def unknown_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.unknown_key_counts(lakehouse(spark, source_dir, "gold").gold())


def fk_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.orphan_counts(lakehouse(spark, source_dir, "gold").gold())


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "gold")
    published = M.publish(lh.gold(), f"{lh.workspace}/model", check=False)
    return M.with_oversized(M.violation_counts(published), lh.oversized(published["fact_sales"]))


def model_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the validated model; one row per table with its columns."""
    lh = lakehouse(spark, source_dir, "gold")
    gold = lh.gold()
    published = M.publish(gold, f"{lh.workspace}/model", oversized=lh.oversized(gold["fact_sales"]))
    write_contract(spark, f"{lh.workspace}/model/_contract")
    return rows_table(spark, [(name, ",".join(df.columns), df.count())
                              for name, df in published.items()],
                      "table_name string, columns string, rows bigint")


def write_contract(spark: SparkSession, path: str) -> None:
    """Write the model contract description as one JSON record per table."""
    import json
    rows = [(json.dumps(r),) for r in M.contract_description()]
    spark.createDataFrame(rows, "value string").coalesce(1).write.mode("overwrite").text(path)


def lakehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole build for the last 30 days up to 2024-06-30, stage by stage.

    Stages run in order and the first failure stops the build: bronze, invoice
    parsing, sales silver, social silver, inventory silver, gold dimensions,
    facts for the window, and the validated model.
    """
    lh = lakehouse(spark, source_dir, "build")
    lh.bronze([*TABLE_SPECS, "invoice_pages", "social_posts"])
    lh.refresh_invoices()
    run_all({n: (lambda n=n: lh.conformed(n, write=True)) for n in SALES_EXPORTS})
    lh.sales()
    lh.posts()
    lh.stock()
    lh.locations()
    window = lh.window("last30", as_of=dt.date(2024, 6, 30))
    gold = lh.gold(window)
    published = M.publish(gold, f"{lh.workspace}/model", oversized=lh.oversized(gold["fact_sales"]))
    return rows_table(spark, [(name, df.count()) for name, df in published.items()],
                      "table_name string, rows bigint")



# Reference SQL (DuckDB dialect) over the raw tables as views.

DIM_CUSTOMER_SQL = r"""
WITH c AS (SELECT DISTINCT ON (customerid) * FROM shoppers WHERE customerid IS NOT NULL)
SELECT row_number() OVER (ORDER BY customerid) AS customer_key, customerid AS customer_id,
       CASE WHEN personid IS NOT NULL THEN 'Individual'
            WHEN storeid IS NOT NULL THEN 'Store' ELSE 'Unknown' END AS customer_type,
       territoryid AS territory_id
FROM c
UNION ALL
SELECT -1, NULL, 'Unknown', NULL
"""

DIM_TERRITORY_SQL = r"""
SELECT row_number() OVER (ORDER BY territoryid) AS territory_key, territoryid AS territory_id,
       name AS territory_name, countryregioncode AS country_region_code,
       "group" AS territory_group
FROM territories
UNION ALL
SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown'
"""

DIM_LOCATION_SQL = r"""
SELECT row_number() OVER (ORDER BY locationid) AS location_key, locationid AS location_id,
       name AS location_name,
       CASE WHEN regexp_full_match(trim(costrate), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(costrate) AS DECIMAL(10,4)) END AS cost_rate
FROM locations
UNION ALL
SELECT -1, NULL, 'Unknown', 0
"""


def _gold_sql(select: str) -> str:
    from lakewright.jobs.reports import _gold_sql as gold_sql
    return gold_sql(select)


DIM_DATE_SQL = _gold_sql("SELECT * FROM ddate")

DIM_PRODUCT_SQL = _gold_sql(r"""
SELECT d.product_key, d.product_id, d.product_name, p.productnumber AS product_number,
       p.color, p.size, d.category, d.subcategory, d.standard_cost,
       CASE WHEN regexp_full_match(trim(p.listprice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(p.listprice) AS DECIMAL(18,4)) END AS list_price
FROM dproduct d JOIN (SELECT DISTINCT ON (productid) * FROM products) p ON p.productid = d.product_id
UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown', NULL, NULL, 'Unknown', 'Unknown', 0, 0
""")

DIM_SOURCE_SQL = _gold_sql(r"""
SELECT row_number() OVER (ORDER BY source_type) AS source_key, source_type
FROM (SELECT DISTINCT source_type FROM sales WHERE source_type IS NOT NULL AND source_type <> 'Unknown')
UNION ALL SELECT -1, 'Unknown'
""")

DIM_AUTHOR_SQL = _gold_sql(r"""
, firsts AS (
  SELECT DISTINCT ON (screen_name) screen_name, verified
  FROM posts
  WHERE screen_name IS NOT NULL AND screen_name <> 'Unknown'
  ORDER BY screen_name, source_file NULLS FIRST, created_ts NULLS FIRST, id_str NULLS FIRST,
           verified NULLS FIRST
)
SELECT row_number() OVER (ORDER BY screen_name) AS author_key, screen_name, verified FROM firsts
UNION ALL SELECT -1, 'Unknown', false
""")

DIM_TWEET_CONTEXT_SQL = _gold_sql(r"""
SELECT row_number() OVER (ORDER BY lang, source_app) AS context_key, lang, source_app
FROM (SELECT DISTINCT coalesce(lang, 'Unknown') AS lang, coalesce(source, 'Unknown') AS source_app
      FROM posts)
WHERE NOT (lang = 'Unknown' AND source_app = 'Unknown')
UNION ALL SELECT -1, 'Unknown', 'Unknown'
""")

CONTEXT_LOOKUP_SQL = _gold_sql(r"""
, ctx AS (
  SELECT row_number() OVER (ORDER BY lang, source_app) AS context_key, lang, source_app
  FROM (SELECT DISTINCT coalesce(lang, 'Unknown') AS lang, coalesce(source, 'Unknown') AS source_app
        FROM posts)
  WHERE NOT (lang = 'Unknown' AND source_app = 'Unknown')
)
SELECT p.id_str AS tweet_id, coalesce(p.lang, 'Unknown') AS lang,
       coalesce(p.source, 'Unknown') AS source_app, coalesce(c.context_key, -1) AS context_key
FROM posts p LEFT JOIN ctx c
  ON c.lang = coalesce(p.lang, 'Unknown') AND c.source_app = coalesce(p.source, 'Unknown')
""")

NAME_BRIDGE_SQL = _gold_sql(r"""
SELECT p.id_str AS tweet_id, coalesce(n.product_key, -1) AS product_key
FROM posts p LEFT JOIN names n ON n.nm = p.pname
""")

INVENTORY_SILVER_SQL = _gold_sql("SELECT productid, locationid, quantity, modifieddate FROM stock")

CHECKED_DATE_KEY_SQL = _gold_sql(r"""
SELECT CAST(s.productid AS VARCHAR) || '_' || CAST(s.locationid AS VARCHAR) AS inv_bk,
       coalesce(d.date_key, -1) AS date_key
FROM stock s LEFT JOIN ddate d
  ON d.date_key <> -1 AND d.date_key = year(s.modifieddate) * 10000 + month(s.modifieddate) * 100
                                       + day(s.modifieddate)
""")

FACT_INVENTORY_SQL = _gold_sql(r"""
SELECT coalesce(d.date_key, -1) AS date_key, coalesce(dp.product_key, -1) AS product_key,
       coalesce(dl.location_key, -1) AS location_key, s.quantity AS quantity_on_hand,
       CAST(s.productid AS VARCHAR) || '_' || CAST(s.locationid AS VARCHAR) AS inv_bk
FROM stock s
LEFT JOIN ddate d ON d.date_key <> -1 AND d.date_key = year(s.modifieddate) * 10000
                     + month(s.modifieddate) * 100 + day(s.modifieddate)
LEFT JOIN dproduct dp ON dp.product_id = s.productid AND dp.product_key <> -1
LEFT JOIN dlocation dl ON dl.locationid = s.locationid AND dl.location_key <> -1
""")

SURROGATE_LOOKUP_SQL = _gold_sql(r"""
SELECT l.salesorderdetailid, l.productid, coalesce(d.product_key, -1) AS product_key
FROM (SELECT DISTINCT ON (salesorderdetailid) salesorderdetailid, productid FROM order_lines) l
LEFT JOIN dproduct d ON d.product_id = l.productid AND d.product_key <> -1
""")

TERRITORY_VIA_CUSTOMER_SQL = _gold_sql(r"""
SELECT o.sales_line_id, o.customer_id, coalesce(t.territory_key, -1) AS territory_key
FROM online o
LEFT JOIN cust ON cust.customerid = o.customer_id
LEFT JOIN dterritory t ON t.territoryid = cust.territoryid AND t.territory_key <> -1
""")

FACT_SALES_SQL = _gold_sql(r"""
, dcustomer AS (
  SELECT row_number() OVER (ORDER BY customerid) AS customer_key, customerid FROM cust
), dsource AS (
  SELECT row_number() OVER (ORDER BY source_type) AS source_key, source_type
  FROM (SELECT DISTINCT source_type FROM sales WHERE source_type IS NOT NULL AND source_type <> 'Unknown')
)
SELECT CAST(year(f.order_date) * 10000 + month(f.order_date) * 100 + day(f.order_date) AS BIGINT)
         AS date_key,
       coalesce(c.customer_key, -1) AS customer_key, f.territory_key, f.product_key,
       CASE f.channel WHEN 'Online' THEN 1 WHEN 'Offline' THEN 2 END AS channel_key,
       coalesce(s.source_key, -1) AS source_key, f.sales_line_id, f.salesorderid AS sales_order_id,
       f.order_qty, f.unit_price, f.unit_price_discount, f.line_total, 1 AS sales_count
FROM fsales f
LEFT JOIN dcustomer c ON c.customerid = f.customer_id
LEFT JOIN dsource s ON s.source_type = f.source_type
""")

FACT_SENTIMENT_SQL = _gold_sql(r"""
, authors AS (
  SELECT row_number() OVER (ORDER BY screen_name) AS author_key, screen_name
  FROM (SELECT DISTINCT screen_name FROM posts WHERE screen_name IS NOT NULL AND screen_name <> 'Unknown')
), ctx AS (
  SELECT row_number() OVER (ORDER BY lang, source_app) AS context_key, lang, source_app
  FROM (SELECT DISTINCT coalesce(lang, 'Unknown') AS lang, coalesce(source, 'Unknown') AS source_app
        FROM posts)
  WHERE NOT (lang = 'Unknown' AND source_app = 'Unknown')
), aspects AS (
  SELECT * FROM (VALUES (1, 'Quality'), (2, 'Delivery'), (3, 'Price'), (4, 'Service'),
                        (5, 'Durability'), (6, 'General')) v(aspect_key, aspect_name)
), windowed AS (
  SELECT p.*, fp.retweet_count, fp.favorite_count, fp."user".followers_count AS followers
  FROM posts p JOIN first_post fp USING (id_str), bounds
  WHERE p.event_date BETWEEN bounds.first_day AND bounds.last_day
)
SELECT CAST(year(w.event_date) * 10000 + month(w.event_date) * 100 + day(w.event_date) AS BIGINT)
         AS date_key,
       coalesce(n.product_key, -1) AS product_key, a.aspect_key,
       CASE w.sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 3 ELSE 2 END AS sentiment_key,
       coalesce(au.author_key, -1) AS author_key, coalesce(c.context_key, -1) AS context_key,
       w.id_str AS tweet_id, coalesce(w.followers, 0) AS followers_count,
       coalesce(w.favorite_count, 0) AS favorite_count, coalesce(w.retweet_count, 0) AS retweet_count,
       coalesce(w.favorite_count, 0) + coalesce(w.retweet_count, 0) AS engagement_total,
       CASE w.sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS sentiment_score,
       1 AS tweet_count
FROM windowed w
LEFT JOIN names n ON n.nm = w.pname
JOIN aspects a ON a.aspect_name = CASE w.aspect WHEN 'kualitas' THEN 'Quality'
     WHEN 'pengiriman' THEN 'Delivery' WHEN 'harga' THEN 'Price' WHEN 'layanan' THEN 'Service'
     WHEN 'durabilitas' THEN 'Durability' ELSE 'General' END
LEFT JOIN authors au ON au.screen_name = w.screen_name
LEFT JOIN ctx c ON c.lang = coalesce(w.lang, 'Unknown') AND c.source_app = coalesce(w.source, 'Unknown')
""")


def _audit_sql(orphans: bool) -> str:
    from lakewright.plans.model import CONTRACT, FOREIGN_KEYS
    facts = {"fact_sales": FACT_SALES_SQL, "fact_sentiment": FACT_SENTIMENT_SQL,
             "fact_inventory": FACT_INVENTORY_SQL}
    fixed = {"dim_channel": "SELECT * FROM (VALUES (1), (2)) v(channel_key)",
             "dim_aspect": "SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) v(aspect_key)",
             "dim_sentiment": "SELECT * FROM (VALUES (1), (2), (3)) v(sentiment_key)"}
    dims = {"dim_date": DIM_DATE_SQL, "dim_product": DIM_PRODUCT_SQL,
            "dim_customer": DIM_CUSTOMER_SQL, "dim_territory": DIM_TERRITORY_SQL,
            "dim_source": DIM_SOURCE_SQL, "dim_author": DIM_AUTHOR_SQL,
            "dim_tweet_context": DIM_TWEET_CONTEXT_SQL, "dim_location": DIM_LOCATION_SQL, **fixed}
    parts = []
    for fact, col, dim in FOREIGN_KEYS:
        if orphans:
            pk = CONTRACT[dim].primary_key
            parts.append(
                f"SELECT '{fact}' AS fact_name, '{col}' AS key_column, '{dim}' AS dimension, "
                f"count(*) AS orphan_rows FROM ({facts[fact]}) f "
                f"WHERE f.{col} IS NULL OR f.{col} NOT IN (SELECT {pk} FROM ({dims[dim]}) d "
                f"WHERE {pk} IS NOT NULL)")
        else:
            parts.append(
                f"SELECT '{fact}' AS fact_name, '{col}' AS key_column, "
                f"count(*) FILTER (WHERE {col} IS NULL OR {col} = -1) AS unknown_rows, "
                f"count(*) AS rows FROM ({facts[fact]})")
    return "\nUNION ALL ".join(parts)


UNKNOWN_KEY_AUDIT_SQL = _audit_sql(orphans=False)
FK_ORPHANS_SQL = _audit_sql(orphans=True)
