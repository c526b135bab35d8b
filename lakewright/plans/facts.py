"""Facts of the galaxy schema: sales, sentiment and inventory.

Facts hold only dimension keys, degenerate keys and measures. Each natural
key is resolved with a left join to a two-column projection of its
dimension; the planner broadcasts that projection when its runtime size is
under the broadcast threshold and otherwise shuffles both sides (with skew
splitting), so no dimension is broadcast on an unchecked size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.coerce import date_key, strip_unicode
from lakewright.operators.keys import UNKNOWN_KEY, lookup_key
from lakewright.operators.windows import BatchWindow

SALES_FACT_COLUMNS = ["date_key", "customer_key", "territory_key", "product_key", "channel_key",
                      "source_key", "sales_line_id", "sales_order_id", "order_qty", "unit_price",
                      "unit_price_discount", "line_total", "sales_count"]
SENTIMENT_FACT_COLUMNS = ["date_key", "product_key", "aspect_key", "sentiment_key", "author_key",
                          "context_key", "tweet_id", "followers_count", "favorite_count",
                          "retweet_count", "engagement_total", "sentiment_score", "tweet_count"]
INVENTORY_FACT_COLUMNS = ["date_key", "product_key", "location_key", "quantity_on_hand", "inv_bk"]


def customer_territory(dim_customer: DataFrame, dim_territory: DataFrame) -> DataFrame:
    """Customer id to the key of the customer's territory (-1 on a miss).

    The two dimensions are joined first so the fact is joined only once.
    """
    c = dim_customer.where(F.col("customer_id").isNotNull()).select("customer_id", "territory_id")
    t = dim_territory.where(F.col("territory_id").isNotNull()).select(
        F.col("territory_id").alias("_tid"), "territory_key")
    return c.join(t, F.col("territory_id") == F.col("_tid"), "left").select(
        "customer_id", F.coalesce("territory_key", F.lit(UNKNOWN_KEY)).cast("bigint")
        .alias("territory_key"))


def territory_via_customer(sales: DataFrame, dim_customer: DataFrame,
                           dim_territory: DataFrame) -> DataFrame:
    """Sales rows with the territory key of their customer."""
    ct = customer_territory(dim_customer, dim_territory).select(
        F.col("customer_id").alias("_cid"), F.col("territory_key").alias("_tk"))
    joined = sales.join(ct, sales["customer_id"] == F.col("_cid"), "left")
    return joined.withColumn("territory_key", F.coalesce("_tk", F.lit(UNKNOWN_KEY)).cast("bigint")) \
        .drop("_cid", "_tk")


# Tasks among which sales without a customer are spread.
NO_CUSTOMER_PARTS = 64


def customer_keys(sales: DataFrame, dim_customer: DataFrame, dim_territory: DataFrame) -> DataFrame:
    """Sales rows with the keys of their customer and of its territory, -1 on a miss.

    Both keys come from one join, so Spark can split a customer with very many
    sales. Sales without a customer match nothing and are spread by their line.
    """
    known = dim_customer.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_key") \
        .join(customer_territory(dim_customer, dim_territory), "customer_id") \
        .select(F.col("customer_id").alias("_cid"), F.col("customer_key").alias("_ck"),
                F.col("territory_key").alias("_tk"), F.lit(0).alias("_part"))
    part = F.when(F.col("customer_id").isNull(),
                  F.pmod(F.hash("sales_line_id"), F.lit(NO_CUSTOMER_PARTS)) + 1).otherwise(0)
    joined = sales.withColumn("_own", part).join(
        known, (F.coalesce("customer_id", F.lit(-1)) == F.col("_cid")) & (F.col("_own") == F.col("_part")), "left")
    return joined.withColumn("customer_key", F.coalesce("_ck", F.lit(UNKNOWN_KEY)).cast("bigint")) \
        .withColumn("territory_key", F.coalesce("_tk", F.lit(UNKNOWN_KEY)).cast("bigint")) \
        .drop("_cid", "_ck", "_tk", "_part", "_own")


def fact_sales(sales: DataFrame, window: BatchWindow, dims: dict) -> DataFrame:
    """One row per sales line inside the window."""
    s = sales.where(window.predicate("order_date"))
    s = s.withColumn("date_key", date_key(F.to_date("order_date")))
    s = customer_keys(s, dims["dim_customer"], dims["dim_territory"])
    s = lookup_key(s, dims["dim_product"], [("product_id", "product_id")], "product_key",
                   "product_key")
    s = lookup_key(s, dims["dim_source"], [("source_type", "source_type")], "source_key",
                   "source_key")
    return s.select(
        "date_key", "customer_key", "territory_key", "product_key",
        F.when(F.col("channel") == "Online", 1).when(F.col("channel") == "Offline", 2)
         .cast("bigint").alias("channel_key"),
        "source_key", "sales_line_id", F.col("salesorderid").alias("sales_order_id"),
        "order_qty", "unit_price", "unit_price_discount", "line_total",
        F.lit(1).cast("bigint").alias("sales_count"))


def normalized_name(c) -> F.Column:
    return F.lower(strip_unicode(c))


def name_bridge(posts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Posts with the lowest product key whose normalised name matches."""
    names = dim_product.where(F.col("product_key") != UNKNOWN_KEY) \
        .select(normalized_name(F.col("product_name")).alias("_nm"), "product_key") \
        .where(F.col("_nm").isNotNull() & (F.col("_nm") != "")) \
        .groupBy("_nm").agg(F.min("product_key").alias("_pk"))
    p = posts.withColumn("_pn", normalized_name(F.col("product_name")))
    joined = p.join(names, p["_pn"] == names["_nm"], "left")
    return joined.withColumn("product_key", F.coalesce("_pk", F.lit(UNKNOWN_KEY)).cast("bigint")) \
        .drop("_pn", "_nm", "_pk")


def context_lookup(posts: DataFrame, dim_context: DataFrame) -> DataFrame:
    """Posts with the key of their (lang, source_app) pair."""
    p = posts.withColumn("_lang", F.coalesce("lang", F.lit("Unknown"))) \
        .withColumn("_app", F.coalesce("source", F.lit("Unknown")))
    return lookup_key(p, dim_context.where(F.col("context_key") != UNKNOWN_KEY),
                      [("_lang", "lang"), ("_app", "source_app")], "context_key", "context_key")


def fact_sentiment(posts: DataFrame, window: BatchWindow, dims: dict) -> DataFrame:
    """One row per post whose UTC day is inside the window."""
    p = posts.where(window.predicate("event_date"))
    p = p.withColumn("date_key", date_key("event_date"))
    p = name_bridge(p, dims["dim_product"])
    aspects = dims["dim_aspect"]
    p = lookup_key(p, aspects, [("aspect_en", "aspect_name")], "aspect_key", "aspect_key",
                   default=aspects_default_key())
    p = p.withColumn("sentiment_key",
                     F.when(F.col("sentiment") == "positive", 1)
                      .when(F.col("sentiment") == "negative", 3).otherwise(2).cast("bigint"))
    p = lookup_key(p, dims["dim_author"].where(F.col("author_key") != UNKNOWN_KEY),
                   [("screen_name", "screen_name")], "author_key", "author_key")
    p = context_lookup(p, dims["dim_tweet_context"])
    return p.select(
        "date_key", "product_key", "aspect_key", "sentiment_key", "author_key", "context_key",
        "tweet_id", "followers_count", "favorite_count", "retweet_count", "engagement_total",
        "sentiment_score", F.lit(1).cast("bigint").alias("tweet_count"))


def aspects_default_key() -> int:
    """Key of the General aspect, which a missing aspect falls back to."""
    from lakewright.functions.text import ASPECT_NAMES, DEFAULT_ASPECT
    return list(ASPECT_NAMES.values()).index(DEFAULT_ASPECT) + 1


def inventory_bk(product_id, location_id) -> F.Column:
    """``<productid>_<locationid>`` as decimal text."""
    return F.concat(F.col(product_id).cast("string"), F.lit("_"), F.col(location_id).cast("string"))


def checked_date_key(stock: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Stock rows with a YYYYMMDD key present in ``dim_date``, else -1."""
    s = stock.withColumn("_dk", date_key(F.to_date("modifieddate")))
    known = dim_date.where(F.col("date_key") != UNKNOWN_KEY).select(F.col("date_key").alias("_k"))
    joined = s.join(known, s["_dk"] == known["_k"], "left")
    return joined.withColumn("date_key", F.coalesce("_k", F.lit(UNKNOWN_KEY)).cast("bigint")) \
        .drop("_dk", "_k")


def fact_inventory(stock: DataFrame, window: BatchWindow, dims: dict,
                   cut_full: bool = False) -> DataFrame:
    """Quantity on hand per product and location.

    Under the ``full`` window no stock row is cut (undated rows included);
    other windows keep rows whose modification day lies inside them.
    """
    s = stock
    if window.name != "full" or cut_full:
        s = s.where(window.predicate("modifieddate"))
    s = checked_date_key(s, dims["dim_date"])
    s = lookup_key(s, dims["dim_product"], [("productid", "product_id")], "product_key",
                   "product_key")
    s = lookup_key(s, dims["dim_location"], [("locationid", "location_id")], "location_key",
                   "location_key")
    return s.select("date_key", "product_key", "location_key",
                    F.col("quantity").alias("quantity_on_hand"),
                    inventory_bk("productid", "locationid").alias("inv_bk"))
