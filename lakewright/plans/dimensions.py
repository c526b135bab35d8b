"""Dimensions of the galaxy schema.

Every dimension with a natural key numbers its members 1..n in natural-key
order (``assign_keys``) and adds an Unknown member with key -1 that facts
point to on a miss. Channel, aspect and sentiment are fixed lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.coerce import date_key
from lakewright.functions.text import ASPECT_NAMES
from lakewright.operators.keys import UNKNOWN_KEY, assign_keys, with_unknown


def dim_date(*day_columns: DataFrame) -> DataFrame:
    """Observed days (one-column frames of dates) with calendar parts."""
    days = None
    for df in day_columns:
        d = df.select(F.col(df.columns[0]).cast("date").alias("full_date"))
        days = d if days is None else days.unionByName(d)
    days = days.where(F.col("full_date").isNotNull()).distinct()
    dim = days.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.dayofmonth("full_date").cast("bigint").alias("day"),
        F.month("full_date").cast("bigint").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").cast("bigint").alias("quarter"),
        F.year("full_date").cast("bigint").alias("year"))
    return with_unknown(dim, {"date_key": UNKNOWN_KEY, "day": -1, "month": -1,
                              "month_name": "Unknown", "quarter": -1, "year": -1})


def dim_product(products: DataFrame, subcategories: DataFrame,
                categories: DataFrame) -> DataFrame:
    """Products with subcategory and category; components labelled as such."""
    from lakewright.plans.sales import product_hierarchy

    p = products.dropDuplicates(["productid"]).where(F.col("productid").isNotNull())
    h = product_hierarchy(p, subcategories, categories).select(
        "productid", "subcategory", "category")
    p = p.join(h, "productid")
    p = p.select(
        F.col("productid").alias("product_id"), F.col("name").alias("product_name"),
        F.col("productnumber").alias("product_number"), "color", "size",
        F.coalesce("category", F.lit("Components")).alias("category"),
        F.coalesce("subcategory", F.lit("Other Components")).alias("subcategory"),
        F.col("standardcost").alias("standard_cost"), F.col("listprice").alias("list_price"))
    keyed = assign_keys(p, ["product_id"], "product_key")
    dim = keyed.select("product_key", "product_id", "product_name", "product_number", "color",
                       "size", "category", "subcategory", "standard_cost", "list_price")
    return with_unknown(dim, {"product_key": UNKNOWN_KEY, "product_name": "Unknown",
                              "product_number": "Unknown", "category": "Unknown",
                              "subcategory": "Unknown", "standard_cost": 0, "list_price": 0})


def customer_type() -> Column:
    """Individual (has a person), Store, or Unknown."""
    return (F.when(F.col("personid").isNotNull(), "Individual")
            .when(F.col("storeid").isNotNull(), "Store").otherwise("Unknown").alias("customer_type"))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customers typed Individual (has a person), Store, or Unknown."""
    c = customers.where(F.col("customerid").isNotNull()).dropDuplicates(["customerid"]).select(
        F.col("customerid").alias("customer_id"),
        customer_type(),
        F.col("territoryid").alias("territory_id"))
    dim = assign_keys(c, ["customer_id"], "customer_key").select(
        "customer_key", "customer_id", "customer_type", "territory_id")
    return with_unknown(dim, {"customer_key": UNKNOWN_KEY, "customer_type": "Unknown"})


def dim_territory(territories: DataFrame) -> DataFrame:
    t = territories.where(F.col("territoryid").isNotNull()).dropDuplicates(["territoryid"]).select(
        F.col("territoryid").alias("territory_id"), F.col("name").alias("territory_name"),
        F.col("countryregioncode").alias("country_region_code"),
        F.col("group").alias("territory_group"))
    dim = assign_keys(t, ["territory_id"], "territory_key", buckets=1).select(
        "territory_key", "territory_id", "territory_name", "country_region_code",
        "territory_group")
    return with_unknown(dim, {"territory_key": UNKNOWN_KEY, "territory_name": "Unknown",
                              "country_region_code": "Unknown", "territory_group": "Unknown"})


def dim_location(locations: DataFrame) -> DataFrame:
    loc = locations.where(F.col("locationid").isNotNull()).dropDuplicates(["locationid"]).select(
        F.col("locationid").alias("location_id"), F.col("name").alias("location_name"),
        F.col("costrate").cast("decimal(10,4)").alias("cost_rate"))
    dim = assign_keys(loc, ["location_id"], "location_key", buckets=1).select(
        "location_key", "location_id", "location_name", "cost_rate")
    return with_unknown(dim, {"location_key": UNKNOWN_KEY, "location_name": "Unknown",
                              "cost_rate": 0})


def dim_source(sales: DataFrame) -> DataFrame:
    """Distinct source types of the sales rows, in binary order."""
    s = sales.select("source_type").where(
        F.col("source_type").isNotNull() & (F.col("source_type") != "Unknown")).distinct()
    dim = assign_keys(s, ["source_type"], "source_key", buckets=1).select("source_key", "source_type")
    return with_unknown(dim, {"source_key": UNKNOWN_KEY, "source_type": "Unknown"})


def dim_author(posts: DataFrame) -> DataFrame:
    """One member per screen name with the verified flag of its first post.

    First means ordered by daily file, then creation time, then post id; the
    choice is a ``min`` over that ordering in a hash aggregate.
    """
    a = posts.where(F.col("screen_name").isNotNull() & (F.col("screen_name") != "Unknown")) \
        .groupBy("screen_name").agg(
            F.min(F.struct(F.col("source_file"), F.col("created_at"), F.col("tweet_id"),
                           F.coalesce(F.col("verified"), F.lit(False)).alias("v"))).alias("_f")) \
        .select("screen_name", F.col("_f.v").alias("verified"))
    dim = assign_keys(a, ["screen_name"], "author_key").select("author_key", "screen_name",
                                                              "verified")
    return with_unknown(dim, {"author_key": UNKNOWN_KEY, "screen_name": "Unknown",
                              "verified": False})


def context_pair(posts: DataFrame) -> DataFrame:
    """Posts' (lang, source_app) with NULL read as 'Unknown'."""
    return posts.select(F.coalesce("lang", F.lit("Unknown")).alias("lang"),
                        F.coalesce("source", F.lit("Unknown")).alias("source_app"))


def dim_tweet_context(posts: DataFrame) -> DataFrame:
    """Observed (language, posting app) pairs as a junk dimension."""
    pairs = context_pair(posts).distinct().where(
        ~((F.col("lang") == "Unknown") & (F.col("source_app") == "Unknown")))
    dim = assign_keys(pairs, ["lang", "source_app"], "context_key").select(
        "context_key", "lang", "source_app")
    return with_unknown(dim, {"context_key": UNKNOWN_KEY, "lang": "Unknown",
                              "source_app": "Unknown"})


def dim_channel(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(1, "Online"), (2, "Offline")],
                                 "channel_key bigint, channel_name string")


def dim_aspect(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, name) for i, name in enumerate(ASPECT_NAMES.values())]
    return spark.createDataFrame(rows, "aspect_key bigint, aspect_name string")


def dim_sentiment(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "positive", 1), (2, "neutral", 0), (3, "negative", -1)],
        "sentiment_key bigint, sentiment_label string, sentiment_score bigint")
