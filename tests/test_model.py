"""Dimensions, facts, lookups and model validation on hand-written rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakewright.operators.windows import resolve_window
from lakewright.plans import dimensions as D
from lakewright.plans import facts as FX
from lakewright.plans import model as M
from lakewright.plans.conform import oversized
from lakewright.plans.lakehouse import Lakehouse
from lakewright.plans import reports as R


def products(spark):
    return spark.createDataFrame(
        [(1, "Bell", "BE-1", None, None, Decimal("2.0000"), Decimal("5.0000"), 1),
         (2, "bell ", "BE-2", "Red", "S", Decimal("3.0000"), Decimal("6.0000"), 2),
         (3, "Chain", "CH-1", None, None, None, Decimal("7.0000"), None),
         (4, "Crank", "CR-1", None, None, Decimal("1.0000"), Decimal("2.0000"), 99)],
        "productid bigint, name string, productnumber string, color string, size string, "
        "standardcost decimal(18,4), listprice decimal(18,4), productsubcategoryid bigint")


def catalogue(spark):
    sub = spark.createDataFrame([(1, 1, "Bells"), (2, 9, "Odd")],
                                "productsubcategoryid bigint, productcategoryid bigint, name string")
    cat = spark.createDataFrame([(1, "Accessories")], "productcategoryid bigint, name string")
    return sub, cat


def test_dim_product_components_and_unknown(spark):
    sub, cat = catalogue(spark)
    dim = {r["product_id"]: r for r in D.dim_product(products(spark), sub, cat).collect()}
    assert dim[1]["category"] == "Accessories" and dim[1]["subcategory"] == "Bells"
    assert (dim[2]["category"], dim[2]["subcategory"]) == ("Components", "Odd")
    assert (dim[3]["category"], dim[3]["subcategory"]) == ("Components", "Other Components")
    assert (dim[4]["category"], dim[4]["subcategory"]) == ("Components", "Other Components")
    assert [dim[i]["product_key"] for i in (1, 2, 3, 4)] == [1, 2, 3, 4]
    u = dim[None]
    assert (u["product_key"], u["product_name"], u["standard_cost"]) == (-1, "Unknown", Decimal(0))


def test_dim_customer_types(spark):
    c = spark.createDataFrame([(5, 1, 7, 2), (6, None, 8, None), (7, None, None, 1),
                               (5, 1, 7, 2)],
                              "customerid bigint, personid bigint, storeid bigint, territoryid bigint")
    dim = {r["customer_id"]: r for r in D.dim_customer(c).collect()}
    assert [dim[i]["customer_type"] for i in (5, 6, 7)] == ["Individual", "Store", "Unknown"]
    assert len(dim) == 4 and dim[None]["customer_key"] == -1


def test_name_bridge_lowest_key_and_case(spark):
    sub, cat = catalogue(spark)
    dim = D.dim_product(products(spark), sub, cat)
    posts = spark.createDataFrame([("t1", " BELL "), ("t2", "nothing"), ("t3", None), ("t4", "")],
                                  "tweet_id string, product_name string")
    got = {r["tweet_id"]: r["product_key"] for r in FX.name_bridge(posts, dim).collect()}
    assert got == {"t1": 1, "t2": -1, "t3": -1, "t4": -1}


def test_context_and_author_unknowns(spark):
    posts = spark.createDataFrame(
        [("a", None, None, None, False, "f1", None), ("b", "en", "Web", "amy", None, "f1", None),
         ("c", "EN", "Web", "amy", True, "f0", None)],
        "tweet_id string, lang string, source string, screen_name string, verified boolean, "
        "source_file string, created_at timestamp")
    ctx = D.dim_tweet_context(posts)
    assert sorted((r["lang"], r["source_app"], r["context_key"]) for r in ctx.collect()) == [
        ("EN", "Web", 1), ("Unknown", "Unknown", -1), ("en", "Web", 2)]
    keys = {r["tweet_id"]: r["context_key"] for r in FX.context_lookup(posts, ctx).collect()}
    assert keys == {"a": -1, "b": 2, "c": 1}
    authors = D.dim_author(posts).collect()
    assert sorted((r["screen_name"], r["verified"]) for r in authors) == [
        ("Unknown", False), ("amy", True)]


def test_inventory_business_key(spark):
    s = spark.createDataFrame([(1, 50), (15, 0)], "productid bigint, locationid bigint")
    got = [r[0] for r in s.select(FX.inventory_bk("productid", "locationid")).collect()]
    assert got == ["1_50", "15_0"]


def small_model(spark):
    d = {
        "dim_date": D.dim_date(spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")),
        "dim_product": D.dim_product(products(spark), *catalogue(spark)),
        "dim_customer": D.dim_customer(spark.createDataFrame(
            [(5, 1, None, None)], "customerid bigint, personid bigint, storeid bigint, territoryid bigint")),
        "dim_territory": D.dim_territory(spark.createDataFrame(
            [(1, "N", "NA", "G")], "territoryid bigint, name string, countryregioncode string, `group` string")),
        "dim_channel": D.dim_channel(spark), "dim_aspect": D.dim_aspect(spark),
        "dim_sentiment": D.dim_sentiment(spark),
        "dim_source": D.dim_source(spark.createDataFrame([("csv_online",)], "source_type string")),
        "dim_location": D.dim_location(spark.createDataFrame(
            [(10, "Bin", Decimal("1.5"))], "locationid bigint, name string, costrate decimal(10,4)")),
    }
    posts = spark.createDataFrame(
        [("t1", "Bell", dt.date(2024, 1, 1), "negative", -1, "Quality", "amy", "en", "Web", "f",
          None, False, 1, 0, 0, 1)] * 1 +
        [(f"t{i}", "Bell", dt.date(2024, 1, 1), "positive", 1, "Price", "amy", "en", "Web", "f",
          None, False, 1, 0, 0, 1) for i in (2, 3)],
        "tweet_id string, product_name string, event_date date, sentiment string, "
        "sentiment_score bigint, aspect_en string, screen_name string, lang string, source string, "
        "source_file string, created_at timestamp, verified boolean, followers_count bigint, "
        "favorite_count bigint, retweet_count bigint, engagement_total bigint")
    d["dim_author"] = D.dim_author(posts)
    d["dim_tweet_context"] = D.dim_tweet_context(posts)
    sales = spark.createDataFrame(
        [(f"L{i}", 1, dt.datetime(2024, 1, 1), 5, 1, 1, Decimal("10"), Decimal("0"),
          Decimal("10.0000"), "Online", "csv_online") for i in (1, 2)],
        "sales_line_id string, salesorderid bigint, order_date timestamp_ntz, customer_id bigint, "
        "product_id bigint, order_qty bigint, unit_price decimal(18,4), "
        "unit_price_discount decimal(18,4), line_total decimal(18,4), channel string, "
        "source_type string")
    w = resolve_window("full", dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    d["fact_sales"] = FX.fact_sales(sales, w, d)
    d["fact_sentiment"] = FX.fact_sentiment(posts, w, d)
    stock = spark.createDataFrame([(1, 10, 4, dt.datetime(2024, 1, 1)), (2, 11, None, None)],
                                  "productid bigint, locationid bigint, quantity bigint, "
                                  "modifieddate timestamp_ntz")
    d["fact_inventory"] = FX.fact_inventory(stock, w, d)
    return d


def test_cross_fact_report_aggregates_before_joining(spark):
    d = small_model(spark)
    rows = R.revenue_x_sentiment(d["fact_sales"], d["fact_sentiment"], d["dim_product"]).collect()
    assert [(r["category"], r["revenue"], r["tweets"]) for r in rows] == [
        ("Accessories", Decimal("20.0000"), 3)]
    assert rows[0]["avg_sentiment"] == 0.333


def test_audits_and_validation(spark, scratch):
    d = small_model(spark)
    audit = {(r["fact_name"], r["key_column"]): r["unknown_rows"]
             for r in M.unknown_key_counts(d).collect()}
    assert audit[("fact_inventory", "location_key")] == 1
    assert audit[("fact_inventory", "date_key")] == 1
    assert audit[("fact_sales", "territory_key")] == 2
    orphans = {r["key_column"]: r["orphan_rows"] for r in M.orphan_counts(d).collect()
               if r["fact_name"] == "fact_sales"}
    assert set(orphans.values()) == {0}
    published = M.publish(d, f"{scratch}/model")
    assert published["fact_sales"].columns[0] == "sales_key"
    assert sorted(r[0] for r in published["fact_sales"].select("sales_key").collect()) == [1, 2]
    bad = dict(d)
    bad["fact_sales"] = d["fact_sales"].withColumn("product_key", F.lit(77).cast("bigint"))
    with pytest.raises(M.ContractError):
        M.publish(bad, f"{scratch}/bad")
    # A price that had too many digits for its type counts although its column is NULL.
    prices = spark.createDataFrame([("1" + "0" * 14, "1"), ("5", "2"), (None, "x"), ("nan", "1e20"), ("inf", " -Infinity")],
                                   "listprice string, standardcost string")
    lost = prices.where(oversized(prices, {"listprice": "money", "standardcost": "money"})) \
        .agg(F.count("*").alias("violations")).withColumn("table_name", F.lit("dim_product"))
    assert lost.first()["violations"] == 1
    with pytest.raises(M.ContractError, match="dim_product.out_of_precision=1"):
        M.publish(d, f"{scratch}/large", oversized=lost)
    assert not os.path.exists(f"{scratch}/large")
    long_name = dict(d)
    long_name["dim_source"] = d["dim_source"].withColumn(
        "source_type", F.when(F.col("source_key") == 1, F.lit("x" * 30)).otherwise(F.col("source_type")))
    v = {(r["table_name"], r["check"]): r["violations"]
         for r in M.violation_counts({k: M.finalize(k, x) for k, x in long_name.items()}).collect()}
    assert v[("dim_source", "too_long")] == 1 and v[("fact_sales", "null_key")] == 0


def test_only_numbers_of_model_rows_count_as_oversized(spark, scratch):
    """A price that is no number, and one on a line that never entered the model, do not block publishing."""
    huge = "9" * 20
    lines = [(1, "nan"), (2, huge), (2, huge), (3, huge), (4, "5.0")]
    spark.createDataFrame([(i, p, None) for i, p in lines], "salesorderdetailid long, unitprice string, unitpricediscount string") \
        .write.parquet(f"{scratch}/order_lines.parquet")
    spark.createDataFrame([(1, "nan", huge), (2, "1e20", "1")], "productid long, standardcost string, listprice string") \
        .write.parquet(f"{scratch}/products.parquet")
    spark.createDataFrame([(1, "12345678"), (2, "inf")], "locationid long, costrate string") \
        .write.parquet(f"{scratch}/locations.parquet")
    sales = spark.createDataFrame([("1",), ("2",), ("7-1",)], "sales_line_id string")
    counts = Lakehouse(spark, scratch, f"{scratch}/build").oversized(sales)
    assert dict(counts.collect()) == {"dim_product": 1, "dim_location": 1, "fact_sales": 1}
