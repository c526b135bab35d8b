"""Silver jobs: invoices, sales lines, posts and stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.jobs.common import lakehouse, rows_table, source
from lakewright.operators.concurrent import run_all
from lakewright.operators.windows import date_bounds as date_bounds_op
from lakewright.plans import invoices as I
from lakewright.plans import sales as S
from lakewright.plans import social as P
from lakewright.plans.conform import SALES_EXPORTS
from lakewright.plans.lakehouse import Lakehouse
from lakewright.plans.sales import SALES_COLUMNS
from lakewright.plans.social import POST_COLUMNS


def invoice_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse(spark, source_dir, "invoices").invoice_headers()


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse(spark, source_dir, "invoices").invoice_lines()


def invoice_silver(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """Write both invoice tables and the parse report, return the header table.

    In a ``workspace`` that an earlier run filled, both tables stay as they are while
    the files of the pages are the same. By default the workspace is new.
    """
    lh = Lakehouse(spark, source_dir, workspace) if workspace else lakehouse(spark, source_dir, "invoices")
    lh.refresh_invoices()
    return lh.invoice_headers()


def invoice_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "invoices")
    return I.parse_report(lh.raw("invoice_pages"), lh.invoice_headers())


def online_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse(spark, source_dir, "sales").online_sales().select(*SALES_COLUMNS)


def offline_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return lakehouse(spark, source_dir, "sales").offline_sales().select(*SALES_COLUMNS)


def sales_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the typed exports and the unified sales table; return the sales."""
    lh = lakehouse(spark, source_dir, "sales")
    run_all({n: (lambda n=n: lh.conformed(n, write=True)) for n in SALES_EXPORTS})
    sales = lh.sales()
    lh.report("sales_profile", S.sales_profile(sales, lh.conformed("products")))
    return sales


def sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "sales")
    return S.sales_profile(lh.sales(), lh.conformed("products"))


def product_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Printed invoice product numbers resolved against the catalogue."""
    lh = lakehouse(spark, source_dir, "invoices")
    printed = lh.invoice_lines().select("product_number").distinct()
    return printed.join(S.product_numbers(lh.conformed("products")), "product_number", "left") \
        .select("product_number", "product_id", "catalogue_name")


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_bounds_op(lakehouse(spark, source_dir, "sales").sales())


# Requests resolved by the window job: (id, window, as_of, start).
WINDOW_REQUESTS = [
    (1, "full", None, None),
    (2, "full", dt.date(2022, 12, 31), None),
    (3, "today", dt.date(2024, 3, 1), None),
    (4, "last7", dt.date(2024, 3, 1), None),
    (5, "last30", dt.date(2024, 3, 1), None),
    (6, "custom", None, dt.date(2023, 1, 1)),
]


def resolve_window(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "sales")
    rows = []
    for rid, name, as_of, start in WINDOW_REQUESTS:
        w = lh.window(name, as_of=as_of, start=start)
        rows.append((rid, name, w.start, w.end, w.as_of, w.label))
    return rows_table(spark, rows, "request_id int, window string, start_date date, "
                                   "end_date date, as_of_date date, label string")


def window_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines of the last seven days up to 2024-03-01."""
    lh = lakehouse(spark, source_dir, "sales")
    w = lh.window("last7", as_of=dt.date(2024, 3, 1))
    return lh.sales().where(w.predicate("order_date")).select("sales_line_id", "order_date")


def flatten_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.flatten_posts(source(spark, source_dir, "social_posts"))


def social_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one row per post, with reports of rejected posts and of sentiment.

    Without any post the job fails, since then the export is missing.
    """
    lh = lakehouse(spark, source_dir, "social")
    raw = lh.raw("social_posts")
    if raw.isEmpty():
        raise P.NoPostsError(f"no posts in {source_dir}")
    posts = lh.posts()
    lh.report("rejected_posts", P.rejected_posts(raw).agg(F.count("*").alias("rows")))
    lh.report("sentiment_distribution", P.sentiment_distribution(posts))
    return posts.select(*POST_COLUMNS)


def sentiment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.sentiment_distribution(lakehouse(spark, source_dir, "social").posts())


def normalize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.label_counts(source(spark, source_dir, "social_posts"))


def clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    from lakewright.functions.text import clean_text as clean
    texts = source(spark, source_dir, "social_posts").select("text").distinct()
    return texts.select("text", clean(F.col("text")).alias("clean_text"))


def alias_coalesce(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.author_labels(source(spark, source_dir, "social_posts"))


def inventory_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    lh = lakehouse(spark, source_dir, "inventory")
    lh.locations()
    return lh.stock()


# Reference SQL (DuckDB dialect) over the raw tables as views.

SENTIMENT_DISTRIBUTION_SQL = r"""
WITH first_fetch AS (
  SELECT DISTINCT ON (id_str) id_str, _meta
  FROM social_posts
  WHERE id_str IS NOT NULL AND trim(id_str) <> ''
  ORDER BY id_str, source_file NULLS FIRST, created_at NULLS FIRST, text NULLS FIRST, lang NULLS FIRST,
           source NULLS FIRST, retweet_count NULLS FIRST, favorite_count NULLS FIRST, "user" NULLS FIRST,
           _meta NULLS FIRST
)
SELECT coalesce(lower(trim(_meta.sentiment)), '') AS sentiment, count(*) AS tweets
FROM first_fetch
GROUP BY 1
"""

NORMALIZE_LABELS_SQL = r"""
WITH s AS (SELECT _meta.sentiment AS raw, count(*) AS rows FROM social_posts GROUP BY 1),
a AS (SELECT _meta.aspect AS raw, count(*) AS rows FROM social_posts GROUP BY 1)
SELECT 'sentiment' AS label_kind, raw, coalesce(lower(trim(raw)), '') AS normalized,
       CASE coalesce(lower(trim(raw)), '') WHEN 'positive' THEN 1 WHEN 'negative' THEN -1
            ELSE 0 END::BIGINT AS score,
       CAST(NULL AS VARCHAR) AS aspect_en, rows
FROM s
UNION ALL
SELECT 'aspect', raw, coalesce(lower(trim(raw)), ''), CAST(NULL AS BIGINT),
       CASE coalesce(lower(trim(raw)), '') WHEN 'kualitas' THEN 'Quality'
            WHEN 'pengiriman' THEN 'Delivery' WHEN 'harga' THEN 'Price'
            WHEN 'layanan' THEN 'Service' WHEN 'durabilitas' THEN 'Durability'
            ELSE 'General' END, rows
FROM a
"""

# Kept invoice pages (first per invoice number) with their matched line rows.
INVOICE_PAGE_ROWS_SQL = r"""
WITH p AS (
  SELECT path, source_page, text,
         CAST(regexp_extract(text, 'Invoice #:[ \t]*SO([0-9]+)', 1) AS BIGINT) AS salesorderid
  FROM invoice_pages
  WHERE regexp_matches(text, 'Invoice #:[ \t]*SO[0-9]+')
), k AS (
  SELECT DISTINCT ON (salesorderid) * FROM p ORDER BY salesorderid, path, source_page, text
), l AS (
  SELECT *, string_split_regex(text, '\r?\n') AS lines FROM k
), s AS (
  SELECT *, list_position(list_transform(lines, lambda x: contains(x, 'Product No.')), true) AS start
  FROM l
), e AS (
  SELECT *, coalesce(list_position(list_transform(lines,
              lambda x, i: start IS NOT NULL AND i > start AND starts_with(x, 'Subtotal')), true),
              len(lines) + 1) AS stop
  FROM s
), pages AS (
  SELECT *,
         CASE WHEN start IS NULL THEN []::VARCHAR[] ELSE
           list_filter(list_transform(lines[start + 1 : stop - 1],
                                      lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
             lambda x: NOT contains(x, 'additional line items truncated')
                  AND regexp_full_match(x, '(.+?)[ \t]+(\S+)[ \t]+([0-9]+)[ \t]+\$([0-9,]+\.[0-9]+)[ \t]+(-|[0-9]+%)[ \t]+\$([0-9,]+\.[0-9]+)'))
         END AS line_rows
  FROM e
)
"""

INVOICE_HEADERS_SQL = INVOICE_PAGE_ROWS_SQL + r"""
SELECT salesorderid,
       CASE WHEN regexp_matches(text, 'PO #:[ \t]*\S+')
            THEN regexp_extract(text, 'PO #:[ \t]*(\S+)', 1) END AS po,
       TRY_CAST(regexp_extract(text, 'Order date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS order_date,
       TRY_CAST(regexp_extract(text, 'Due date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS due_date,
       TRY_CAST(regexp_extract(text, 'Ship date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS ship_date,
       CASE WHEN regexp_matches(text, 'Ship via:') THEN regexp_replace(
            regexp_extract(text, 'Ship via:([^\n]*)', 1), '^\s+|\s+$', '', 'g') END AS ship_via,
       CASE WHEN regexp_matches(text, 'Territory:') THEN regexp_replace(
            regexp_extract(text, 'Territory:([^\n]*)', 1), '^\s+|\s+$', '', 'g') END AS territory,
       CASE WHEN regexp_matches(text, 'Salesperson:') THEN regexp_replace(
            regexp_extract(text, 'Salesperson:([^\n]*)', 1), '^\s+|\s+$', '', 'g') END AS salesperson,
       TRY_CAST(replace(regexp_extract(text, 'Subtotal[ \t]*\$([0-9,]+(\.[0-9]+)?)', 1), ',', '') AS DECIMAL(18,4)) AS subtotal,
       TRY_CAST(replace(regexp_extract(text, '\bTax[ \t]*\$([0-9,]+(\.[0-9]+)?)', 1), ',', '') AS DECIMAL(18,4)) AS tax,
       TRY_CAST(replace(regexp_extract(text, 'Freight[ \t]*\$([0-9,]+(\.[0-9]+)?)', 1), ',', '') AS DECIMAL(18,4)) AS freight,
       TRY_CAST(replace(regexp_extract(text, 'Total[ \t]+Due[ \t]*\$([0-9,]+(\.[0-9]+)?)', 1), ',', '') AS DECIMAL(18,4)) AS total_due,
       source_page,
       contains(text, 'additional line items truncated') AS truncated_flag,
       TRY_CAST(regexp_extract(text, 'Customer #([0-9]+)[ \t]*\(Acct', 1) AS BIGINT) AS customer_id,
       CASE WHEN regexp_matches(text, 'Customer #[0-9]+[ \t]*\(Acct[ \t]*[^)\n]*\)') THEN regexp_replace(
            regexp_extract(text, 'Customer #[0-9]+[ \t]*\(Acct[ \t]*([^)\n]*)\)', 1), '^\s+|\s+$', '', 'g')
       END AS customer_account,
       len(line_rows) AS line_item_count
FROM pages
"""

INVOICE_LINES_SQL = INVOICE_PAGE_ROWS_SQL + r"""
, rows AS (
  SELECT salesorderid, unnest(line_rows) AS r, unnest(generate_series(1, len(line_rows))) AS line_no
  FROM pages
  WHERE len(line_rows) > 0
), f AS (
  SELECT *, '^(.+?)[ \t]+(\S+)[ \t]+([0-9]+)[ \t]+\$([0-9,]+\.[0-9]+)[ \t]+(-|[0-9]+%)[ \t]+\$([0-9,]+\.[0-9]+)$' AS pat
  FROM rows
)
SELECT salesorderid, line_no,
       regexp_replace(regexp_extract(r, pat, 1), '^\s+|\s+$', '', 'g') AS product_name,
       regexp_extract(r, pat, 2) AS product_number,
       CAST(regexp_extract(r, pat, 3) AS BIGINT) AS qty,
       CAST(replace(regexp_extract(r, pat, 4), ',', '') AS DECIMAL(18,4)) AS unit_price,
       CASE WHEN regexp_extract(r, pat, 5) = '-' THEN 0::DECIMAL(18,4)
            ELSE (CAST(replace(regexp_extract(r, pat, 5), '%', '') AS DECIMAL(18,4)) / 100)::DECIMAL(18,4)
       END AS disc_pct,
       CAST(replace(regexp_extract(r, pat, 6), ',', '') AS DECIMAL(18,4)) AS line_total
FROM f
"""

# Sales lines of both channels, as the unified sales table.
SALES_LINES_SQL = INVOICE_PAGE_ROWS_SQL + r"""
, inv_rows AS (
  SELECT salesorderid, unnest(line_rows) AS r, unnest(generate_series(1, len(line_rows))) AS line_no,
         TRY_CAST(regexp_extract(text, 'Order date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS od,
         TRY_CAST(regexp_extract(text, 'Ship date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS sd,
         TRY_CAST(regexp_extract(text, 'Customer #([0-9]+)[ \t]*\(Acct', 1) AS BIGINT) AS cid,
         contains(text, 'additional line items truncated') AS trunc
  FROM pages WHERE len(line_rows) > 0
), pat AS (
  SELECT *, '^(.+?)[ \t]+(\S+)[ \t]+([0-9]+)[ \t]+\$([0-9,]+\.[0-9]+)[ \t]+(-|[0-9]+%)[ \t]+\$([0-9,]+\.[0-9]+)$' AS p
  FROM inv_rows
), by_number AS (
  SELECT productnumber, min(productid) AS product_id FROM products
  WHERE productid IS NOT NULL AND productnumber IS NOT NULL GROUP BY productnumber
), offline AS (
  SELECT CAST(salesorderid AS VARCHAR) || '-' || CAST(line_no AS VARCHAR) AS sales_line_id,
         salesorderid, CAST(NULL AS BIGINT) AS salesorderdetailid,
         CAST(od AS TIMESTAMP) AS order_date, CAST(sd AS TIMESTAMP) AS ship_date,
         cid AS customer_id, b.product_id,
         regexp_extract(r, p, 2) AS product_number,
         regexp_replace(regexp_extract(r, p, 1), '^\s+|\s+$', '', 'g') AS product_name,
         CAST(regexp_extract(r, p, 3) AS BIGINT) AS order_qty,
         CAST(replace(regexp_extract(r, p, 4), ',', '') AS DECIMAL(18,4)) AS unit_price,
         CASE WHEN regexp_extract(r, p, 5) = '-' THEN 0::DECIMAL(18,4)
              ELSE (CAST(replace(regexp_extract(r, p, 5), '%', '') AS DECIMAL(18,4)) / 100)::DECIMAL(18,4)
         END AS unit_price_discount,
         CAST(replace(regexp_extract(r, p, 6), ',', '') AS DECIMAL(18,4)) AS line_total,
         'Offline' AS channel, 'pdf_offline' AS source_type, coalesce(trunc, false) AS truncated_flag
  FROM pat LEFT JOIN by_number b ON b.productnumber = regexp_extract(r, p, 2)
), hdr AS (
  SELECT DISTINCT ON (salesorderid) salesorderid,
         CASE WHEN regexp_full_match(trim(orderdate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
              THEN TRY_CAST(trim(orderdate) AS TIMESTAMP) END AS order_date,
         CASE WHEN regexp_full_match(trim(shipdate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
              THEN TRY_CAST(trim(shipdate) AS TIMESTAMP) END AS ship_date,
         customerid
  FROM order_headers
  WHERE lower(regexp_replace(onlineorderflag, '^\s+|\s+$', '', 'g')) IN ('true', '1', 't')
), ln AS (
  SELECT DISTINCT ON (salesorderdetailid) salesorderdetailid, salesorderid, productid,
         regexp_replace(orderqty, '^\s+|\s+$', '', 'g') AS q,
         regexp_replace(unitprice, '^\s+|\s+$', '', 'g') AS pr,
         regexp_replace(unitpricediscount, '^\s+|\s+$', '', 'g') AS d
  FROM order_lines
), typed AS (
  SELECT ln.*, hdr.order_date, hdr.ship_date, hdr.customerid,
         CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.0*)?')
              THEN TRY_CAST(regexp_extract(q, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS order_qty,
         CASE WHEN regexp_full_match(pr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(pr AS DECIMAL(18,4)) END AS unit_price,
         coalesce(CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN TRY_CAST(d AS DECIMAL(18,4)) END, 0)::DECIMAL(18,4) AS unit_price_discount
  FROM ln JOIN hdr USING (salesorderid)
), online AS (
  SELECT CAST(salesorderdetailid AS VARCHAR) AS sales_line_id, salesorderid, salesorderdetailid,
         order_date, ship_date, customerid AS customer_id, productid AS product_id,
         pr.productnumber AS product_number, pr.name AS product_name,
         order_qty, unit_price, unit_price_discount,
         round(CAST(order_qty AS DECIMAL(10,0)) * unit_price
               * (1 - CAST(unit_price_discount AS DECIMAL(5,4))), 4)::DECIMAL(18,4) AS line_total,
         'Online' AS channel, 'csv_online' AS source_type, false AS truncated_flag
  FROM typed LEFT JOIN (SELECT DISTINCT ON (productid) productid AS pid, productnumber, name
                        FROM products WHERE productid IS NOT NULL ORDER BY productid, productnumber, name) pr
       ON pr.pid = typed.productid
), sales AS (
  SELECT * FROM online UNION ALL SELECT * FROM offline
)
"""

ONLINE_SALES_SQL = SALES_LINES_SQL + "SELECT * FROM online"
OFFLINE_SALES_SQL = SALES_LINES_SQL + "SELECT * FROM offline"

SALES_PROFILE_SQL = SALES_LINES_SQL + r"""
SELECT count(*) FILTER (WHERE channel = 'Online') AS online_lines,
       count(*) FILTER (WHERE channel = 'Offline') AS offline_lines,
       count(*) FILTER (WHERE truncated_flag) AS truncated_lines,
       count(*) FILTER (WHERE product_id IS NULL
                        OR product_id NOT IN (SELECT productid FROM products
                                              WHERE productid IS NOT NULL)) AS unmatched_product_lines
FROM sales
"""

DATE_BOUNDS_SQL = SALES_LINES_SQL + r"""
SELECT min(CAST(order_date AS DATE)) AS first_date, max(CAST(order_date AS DATE)) AS last_date,
       CAST(max(CAST(order_date AS DATE)) - min(CAST(order_date AS DATE)) + 1 AS BIGINT) AS days
FROM sales
"""

# White space as in the cleaner: Unicode White_Space plus the four C0
# separators; as an RE2 class for the SQL below.
_WS_CLASS = (r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
             r"\x{202f}\x{205f}\x{3000}]")

CLEAN_TEXT_SQL = r"""
WITH t AS (SELECT DISTINCT text FROM social_posts),
s1 AS (SELECT text, regexp_replace(coalesce(text, ''), 'https?://[^WS]+', '', 'g') AS c FROM t),
s2 AS (SELECT text, regexp_replace(c, '@[\p{L}\p{N}_]+', '', 'g') AS c FROM s1),
s3 AS (SELECT text, regexp_replace(c, '[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{2190}-\x{21FF}\x{2300}-\x{23FF}\x{FE00}-\x{FE0F}\x{2B00}-\x{2BFF}]', '', 'g') AS c FROM s2),
s4 AS (SELECT text, regexp_replace(replace(c, '#', ''), 'WS+', ' ', 'g') AS c FROM s3)
SELECT text, regexp_replace(c, '^ | $', '', 'g') AS clean_text FROM s4
""".replace("[^WS]", "[^" + _WS_CLASS[1:]).replace("WS+", _WS_CLASS + "+")

ALIAS_COALESCE_SQL = (r"""
WITH l AS (
  SELECT coalesce(nullif(regexp_replace("user".screen_name, '^WS+|WS+$', '', 'g'), ''),
                  nullif(regexp_replace("user".name, '^WS+|WS+$', '', 'g'), ''),
                  nullif(regexp_replace("user".id_str, '^WS+|WS+$', '', 'g'), ''),
                  'unknown') AS label
  FROM social_posts
)
SELECT label, count(*) AS rows FROM l GROUP BY label
""").replace("WS+", _WS_CLASS + "+")

INVOICE_PARSE_REPORT_SQL = INVOICE_PAGE_ROWS_SQL + r"""
SELECT (SELECT count(*) FROM invoice_pages) AS pages, count(*) AS invoices,
       count(*) FILTER (WHERE contains(text, 'additional line items truncated')) AS truncated_invoices,
       sum(len(line_rows)) AS lines
FROM pages
"""

PRODUCT_LOOKUP_SQL = SALES_LINES_SQL + r"""
, printed AS (SELECT DISTINCT product_number FROM offline)
SELECT p.product_number, m.productid AS product_id, m.name AS catalogue_name
FROM printed p
LEFT JOIN (SELECT productnumber, arg_min(productid, productid) AS productid,
                  arg_min(name, productid) AS name
           FROM products WHERE productid IS NOT NULL AND productnumber IS NOT NULL
           GROUP BY productnumber) m
  ON m.productnumber = p.product_number
"""

WINDOW_FILTER_SQL = SALES_LINES_SQL + r"""
SELECT sales_line_id, order_date FROM sales
WHERE order_date >= TIMESTAMP '2024-02-24 00:00:00' AND order_date < TIMESTAMP '2024-03-02 00:00:00'
"""

SALES_SILVER_SQL = SALES_LINES_SQL + "SELECT * FROM sales"

INVOICE_SILVER_SQL = INVOICE_HEADERS_SQL

# One flat row per post record, before deduplication.
_FLAT_POSTS_SQL = (r"""
flat AS (
  SELECT coalesce(id_str, '') AS tweet_id,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_at,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                   AND TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL
              THEN TRY_CAST(substr(created_at, 1, 10) AS DATE) END AS event_date,
         lang, source, "user".screen_name AS screen_name, "user".name AS user_name,
         coalesce("user".followers_count, 0) AS followers_count,
         coalesce("user".verified, false) AS verified,
         coalesce(favorite_count, 0) AS favorite_count, coalesce(retweet_count, 0) AS retweet_count,
         coalesce(favorite_count, 0) + coalesce(retweet_count, 0) AS engagement_total,
         coalesce(lower(regexp_replace(_meta.sentiment, '^WS+|WS+$', '', 'g')), '') AS sentiment,
         coalesce(lower(regexp_replace(_meta.aspect, '^WS+|WS+$', '', 'g')), '') AS aspect,
         _meta.product AS product_name, _meta.category AS category,
         _meta.subcategory AS subcategory, _meta.product_bias AS product_bias,
         coalesce(_meta.spike, false) AS is_spike, text
  FROM src
), cleaned AS (
  SELECT *, regexp_replace(regexp_replace(replace(regexp_replace(regexp_replace(regexp_replace(
              coalesce(text, ''), 'https?://[^NOTWS]+', '', 'g'), '@[\p{L}\p{N}_]+', '', 'g'),
              '[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{2190}-\x{21FF}\x{2300}-\x{23FF}\x{FE00}-\x{FE0F}\x{2B00}-\x{2BFF}]', '', 'g'),
              '#', ''), 'WS+', ' ', 'g'), '^ | $', '', 'g') AS clean_text
  FROM flat
)
SELECT tweet_id, created_at, event_date, lang, source, screen_name, user_name, followers_count,
       verified, favorite_count, retweet_count, engagement_total, sentiment,
       CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS sentiment_score,
       aspect,
       CASE aspect WHEN 'kualitas' THEN 'Quality' WHEN 'pengiriman' THEN 'Delivery'
            WHEN 'harga' THEN 'Price' WHEN 'layanan' THEN 'Service'
            WHEN 'durabilitas' THEN 'Durability' ELSE 'General' END AS aspect_en,
       product_name, category, subcategory, product_bias, is_spike, text, clean_text
FROM cleaned
""").replace("[^NOTWS]", "[^" + _WS_CLASS[1:]).replace("WS+", _WS_CLASS + "+")

FLATTEN_POSTS_SQL = "WITH src AS (SELECT * FROM social_posts),\n" + _FLAT_POSTS_SQL

SOCIAL_SILVER_SQL = (r"""
WITH src AS (
  SELECT DISTINCT ON (id_str) * FROM social_posts
  WHERE id_str IS NOT NULL AND trim(id_str) <> ''
  ORDER BY id_str, source_file NULLS FIRST, created_at NULLS FIRST, text NULLS FIRST, lang NULLS FIRST,
           source NULLS FIRST, retweet_count NULLS FIRST, favorite_count NULLS FIRST, "user" NULLS FIRST,
           _meta NULLS FIRST
),
"""
                     + _FLAT_POSTS_SQL)

RESOLVE_WINDOW_SQL = SALES_LINES_SQL + r"""
, b AS (SELECT min(CAST(order_date AS DATE)) AS f, max(CAST(order_date AS DATE)) AS l FROM sales)
SELECT 1 AS request_id, 'full' AS window, f AS start_date, l AS end_date, l AS as_of_date,
       'full<= ' || strftime(l, '%Y-%m-%d') AS label FROM b
UNION ALL SELECT 2, 'full', f, DATE '2022-12-31', DATE '2022-12-31', 'full<= 2022-12-31' FROM b
UNION ALL SELECT 3, 'today', DATE '2024-03-01', DATE '2024-03-01', DATE '2024-03-01', 'today:2024-03-01'
UNION ALL SELECT 4, 'last7', DATE '2024-02-24', DATE '2024-03-01', DATE '2024-03-01', 'last7@2024-03-01'
UNION ALL SELECT 5, 'last30', DATE '2024-02-01', DATE '2024-03-01', DATE '2024-03-01', 'last30@2024-03-01'
UNION ALL SELECT 6, 'custom', DATE '2023-01-01', l, l,
                 'custom:2023-01-01..' || strftime(l, '%Y-%m-%d') FROM b
"""
