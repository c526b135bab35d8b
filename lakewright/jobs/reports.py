"""Report jobs over the gold model of the full window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.jobs.common import lakehouse
from lakewright.plans import reports as R
from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer


def _gold(spark, source_dir, *names):
    return lakehouse(spark, source_dir, "report").tables(list(names))


def revenue_x_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir, "fact_sales", "fact_sentiment", "dim_product")
    return R.revenue_x_sentiment(g["fact_sales"], g["fact_sentiment"], g["dim_product"])


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "report")
    return R.revenue_by_product(lh.fact("fact_sales"), lh.dimension("dim_product"))


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "report")
    return R.revenue_by_channel(lh.fact("fact_sales"), lh.dimension("dim_channel"))


def revenue_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "report")
    return R.revenue_by_territory(lh.fact("fact_sales"), lh.dimension("dim_territory"))


def category_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir, "fact_sales", "fact_sentiment", "dim_product")
    rxs = R.revenue_x_sentiment(g["fact_sales"], g["fact_sentiment"], g["dim_product"])
    # Written first, since both medians and the result read it.
    return R.category_quadrants(write_layer(rxs, f"{new_workspace(spark, 'report')}/categories"))


def aspect_pain_points(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "report")
    return R.aspect_pain_points(lh.fact("fact_sentiment"), lh.dimension("dim_aspect"))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "report")
    return R.product_margin(lh.fact("fact_sales"), lh.dimension("dim_product"))


def stock_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "report")
    return R.stock_by_location(lh.fact("fact_inventory"), lh.dimension("dim_location"))


def inventory_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    g = _gold(spark, source_dir, "fact_sales", "fact_inventory", "dim_product")
    return R.inventory_turnover(g["fact_sales"], g["fact_inventory"], g["dim_product"])


# Reference SQL (DuckDB dialect): revenue per channel over every dated sales
# line, which is what the full window keeps.
def _revenue_by_channel_sql() -> str:
    from lakewright.jobs.silver import SALES_LINES_SQL
    return SALES_LINES_SQL + r"""
SELECT channel AS channel_name, CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue,
       count(*) AS lines, count(DISTINCT salesorderid) AS orders
FROM sales
WHERE order_date IS NOT NULL
GROUP BY channel
"""


REVENUE_BY_CHANNEL_SQL = _revenue_by_channel_sql()


def _gold_sql(select: str) -> str:
    """Reference SQL over the gold model of the full window, built from the
    sales lines, the first fetch of each post and the stock rows."""
    from lakewright.jobs.silver import SALES_LINES_SQL
    return SALES_LINES_SQL + r"""
, dproduct AS (
  SELECT row_number() OVER (ORDER BY p.productid) AS product_key, p.productid AS product_id,
         p.name AS product_name,
         coalesce(CASE WHEN s.name IS NOT NULL THEN c.name END, 'Components') AS category,
         coalesce(s.name, 'Other Components') AS subcategory,
         CASE WHEN regexp_full_match(trim(p.standardcost), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(p.standardcost) AS DECIMAL(18,4)) END AS standard_cost
  FROM (SELECT DISTINCT ON (productid) * FROM products WHERE productid IS NOT NULL) p
  LEFT JOIN product_subcategories s ON p.productsubcategoryid = s.productsubcategoryid
  LEFT JOIN product_categories c ON s.productcategoryid = c.productcategoryid
  UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown', 'Unknown', 0
), dterritory AS (
  SELECT row_number() OVER (ORDER BY territoryid) AS territory_key, territoryid,
         name AS territory_name, "group" AS territory_group
  FROM territories
  UNION ALL SELECT -1, NULL, 'Unknown', 'Unknown'
), cust AS (
  SELECT DISTINCT ON (customerid) customerid, territoryid FROM shoppers WHERE customerid IS NOT NULL
), bounds AS (
  SELECT min(CAST(order_date AS DATE)) AS first_day, max(CAST(order_date AS DATE)) AS last_day
  FROM sales
), fsales AS (
  SELECT s.*, coalesce(dp.product_key, -1) AS product_key,
         coalesce(dt.territory_key, -1) AS territory_key
  FROM sales s
  LEFT JOIN dproduct dp ON dp.product_id = s.product_id
  LEFT JOIN cust ON cust.customerid = s.customer_id
  LEFT JOIN dterritory dt ON dt.territoryid = cust.territoryid
  WHERE s.order_date IS NOT NULL
), first_post AS (
  SELECT DISTINCT ON (id_str) *
  FROM social_posts
  WHERE id_str IS NOT NULL AND trim(id_str) <> ''
  ORDER BY id_str, source_file NULLS FIRST, created_at NULLS FIRST, text NULLS FIRST, lang NULLS FIRST,
           source NULLS FIRST, retweet_count NULLS FIRST, favorite_count NULLS FIRST, "user" NULLS FIRST,
           _meta NULLS FIRST
), posts AS (
  SELECT id_str, source_file, lang, source, "user".screen_name AS screen_name,
         coalesce("user".verified, false) AS verified,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_ts,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS event_date,
         coalesce(lower(trim(_meta.sentiment)), '') AS sentiment,
         coalesce(lower(trim(_meta.aspect)), '') AS aspect,
         lower(trim(_meta.product)) AS pname
  FROM first_post
), names AS (
  SELECT lower(trim(product_name)) AS nm, min(product_key) AS product_key
  FROM dproduct WHERE product_key <> -1 AND coalesce(trim(product_name), '') <> '' GROUP BY 1
), fsent AS (
  SELECT coalesce(n.product_key, -1) AS product_key,
         CASE p.sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS score,
         CASE p.sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 3 ELSE 2 END AS sentiment_key,
         CASE p.aspect WHEN 'kualitas' THEN 'Quality' WHEN 'pengiriman' THEN 'Delivery'
              WHEN 'harga' THEN 'Price' WHEN 'layanan' THEN 'Service'
              WHEN 'durabilitas' THEN 'Durability' ELSE 'General' END AS aspect_name
  FROM posts p LEFT JOIN names n ON n.nm = p.pname, bounds
  WHERE p.event_date BETWEEN bounds.first_day AND bounds.last_day
), stock AS (
  SELECT productid, locationid,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(trim(quantity), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(trim(modifieddate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
              THEN TRY_CAST(trim(modifieddate) AS TIMESTAMP) END AS modifieddate
  FROM (SELECT DISTINCT ON (productid, locationid) * FROM stock_levels)
), days AS (
  SELECT DISTINCT d FROM (
    SELECT CAST(order_date AS DATE) AS d FROM sales
    UNION ALL SELECT event_date FROM posts
    UNION ALL SELECT CAST(modifieddate AS DATE) FROM stock) WHERE d IS NOT NULL
), ddate AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key, d AS full_date,
         CAST(day(d) AS BIGINT) AS day, CAST(month(d) AS BIGINT) AS month,
         strftime(d, '%B') AS month_name, CAST(quarter(d) AS BIGINT) AS quarter,
         CAST(year(d) AS BIGINT) AS year
  FROM days
  UNION ALL SELECT -1, NULL, -1, -1, 'Unknown', -1, -1
), dlocation AS (
  SELECT row_number() OVER (ORDER BY locationid) AS location_key, locationid, name AS location_name
  FROM locations
  UNION ALL SELECT -1, NULL, 'Unknown'
), finv AS (
  SELECT coalesce(dp.product_key, -1) AS product_key, coalesce(dl.location_key, -1) AS location_key,
         CASE WHEN regexp_full_match(trim(s.quantity), '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(trim(s.quantity), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS qoh
  FROM (SELECT DISTINCT ON (productid, locationid) * FROM stock_levels) s
  LEFT JOIN dproduct dp ON dp.product_id = s.productid
  LEFT JOIN dlocation dl ON dl.locationid = s.locationid
)
""" + select


REVENUE_BY_PRODUCT_SQL = _gold_sql(r"""
SELECT f.product_key, d.product_name, d.category, d.subcategory,
       CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue, count(*) AS lines
FROM fsales f JOIN dproduct d USING (product_key)
GROUP BY ALL
""")

REVENUE_BY_TERRITORY_SQL = _gold_sql(r"""
SELECT f.territory_key, d.territory_name, d.territory_group,
       CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue, count(*) AS lines
FROM fsales f JOIN dterritory d USING (territory_key)
GROUP BY ALL
""")

PRODUCT_MARGIN_SQL = _gold_sql(r"""
, m AS (
  SELECT f.product_key, d.product_name, CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue,
         CAST(sum(CAST(order_qty AS DECIMAL(20,0)) * d.standard_cost) AS DECIMAL(38,4)) AS cost
  FROM fsales f JOIN dproduct d USING (product_key)
  WHERE order_qty IS NOT NULL AND line_total IS NOT NULL
  GROUP BY ALL
)
SELECT product_key, product_name, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct
FROM m
""")

REVENUE_X_SENTIMENT_SQL = _gold_sql(r"""
, r AS (SELECT d.category, CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue
        FROM fsales JOIN dproduct d USING (product_key) GROUP BY 1),
t AS (SELECT d.category, sum(score) AS s, count(*) AS tweets
      FROM fsent JOIN dproduct d USING (product_key) GROUP BY 1)
SELECT category, revenue,
       sign(s) * floor((abs(s) * 2000 + tweets) / (2 * tweets)) / 1000.0 AS avg_sentiment,
       tweets
FROM r JOIN t USING (category)
""")

ASPECT_PAIN_POINTS_SQL = _gold_sql(r"""
, a AS (SELECT * FROM (VALUES ('Quality'), ('Delivery'), ('Price'), ('Service'), ('Durability'),
                              ('General')) v(aspect_name))
SELECT a.aspect_name, count(f.aspect_name) FILTER (WHERE f.sentiment_key = 3) AS negative_tweets,
       count(f.aspect_name) AS tweets,
       CASE WHEN count(f.aspect_name) > 0
            THEN (count(f.aspect_name) FILTER (WHERE f.sentiment_key = 3)) / count(f.aspect_name) END
            AS negative_share
FROM a LEFT JOIN fsent f USING (aspect_name)
GROUP BY a.aspect_name
""")

STOCK_BY_LOCATION_SQL = _gold_sql(r"""
SELECT f.location_key, d.location_name, CAST(sum(qoh) AS BIGINT) AS quantity_on_hand,
       count(DISTINCT product_key) AS products, count(*) AS rows
FROM finv f JOIN dlocation d USING (location_key)
GROUP BY ALL
""")

POST_LOAD_REPORT_SQL = REVENUE_X_SENTIMENT_SQL

INVENTORY_TURNOVER_SQL = _gold_sql(r"""
, c AS (
  SELECT d.category,
         CAST(sum(CAST(f.order_qty AS DECIMAL(20,0)) * d.standard_cost) AS DECIMAL(38,4)) AS cogs
  FROM fsales f JOIN dproduct d USING (product_key)
  WHERE f.order_qty IS NOT NULL
  GROUP BY 1
), h AS (
  SELECT d.category, avg(qoh) AS avg_on_hand FROM finv f JOIN dproduct d USING (product_key)
  GROUP BY 1
)
SELECT category, cogs, avg_on_hand,
       CASE WHEN avg_on_hand <> 0 THEN CAST(cogs AS DOUBLE) / avg_on_hand END AS turnover
FROM c JOIN h USING (category)
""")

CATEGORY_QUADRANTS_SQL = (
    "WITH r AS (" + REVENUE_X_SENTIMENT_SQL + r"""),
n AS (SELECT count(*) AS n FROM r),
rv AS (SELECT revenue, row_number() OVER (ORDER BY revenue) AS i FROM r),
sv AS (SELECT avg_sentiment, row_number() OVER (ORDER BY avg_sentiment) AS i FROM r),
m AS (
  SELECT (SELECT avg(revenue) FROM rv, n WHERE i IN (floor((n + 1) / 2), ceil((n + 1) / 2))) AS mr,
         (SELECT avg(avg_sentiment) FROM sv, n WHERE i IN (floor((n + 1) / 2), ceil((n + 1) / 2))) AS ms
)
SELECT category, revenue, avg_sentiment,
       CASE WHEN revenue >= mr AND avg_sentiment >= ms THEN 'champion'
            WHEN revenue >= mr THEN 'at_risk'
            WHEN avg_sentiment >= ms THEN 'niche' ELSE 'laggard' END AS quadrant
FROM r, m
""")


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, lines and orders per channel over the full window."""
    lh = lakehouse(spark, source_dir, "report")
    return R.revenue_by_month(lh.fact("fact_sales"), lh.dimension("dim_date"),
                              lh.dimension("dim_channel"))


REVENUE_BY_MONTH_SQL = _gold_sql(r"""
SELECT CAST(year(order_date) AS BIGINT) AS year, CAST(month(order_date) AS BIGINT) AS month,
       channel AS channel_name, CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue,
       count(*) AS lines, count(DISTINCT salesorderid) AS orders
FROM fsales
GROUP BY ALL
""")
