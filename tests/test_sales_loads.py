"""Loads of the sales tables alone: they do no work for posts, and number facts once."""

import os

from lakewright.jobs import loading
from lakewright.operators import keys
from lakewright.plans import model as M
from lakewright.plans.lakehouse import Lakehouse
from lakewright.plans.social import post_days, social_silver

SCHEMA = ("id_str string, created_at string, text string, lang string, source string, retweet_count bigint, "
          "favorite_count bigint, user struct<screen_name:string,name:string,followers_count:bigint,verified:boolean>, "
          "_meta struct<sentiment:string,aspect:string,product:string,category:string,subcategory:string,"
          "product_bias:string,spike:boolean>, source_file string")


def test_post_days_are_those_of_silver(spark):
    # Posts made up for this test: fetched twice with other times, without an id, and with a bad time.
    rows = [("1", "2024-01-02T00:00:00Z", "b", "d2"), ("1", "2024-01-03T00:00:00Z", "a", "d1"),
            ("2", "2024-01-05T00:00:00Z", "a", "d1"), ("2", "2024-01-04T00:00:00Z", "z", "d1"),
            ("3", None, "a", "d1"), ("3", "2024-01-06T00:00:00Z", "a", "d1"),
            (None, "2024-01-07T00:00:00Z", "a", "d1"), ("4", "2024-02-30T00:00:00Z", "a", "d1")]
    posts = spark.createDataFrame([(i, c, t, None, None, None, None, None, None, f) for i, c, t, f in rows], SCHEMA)
    want = sorted(str(r.event_date) for r in social_silver(posts).select("event_date").collect())
    assert sorted(str(r.event_date) for r in post_days(posts).collect()) == want
    assert want == ["2024-01-03", "2024-01-04", "None", "None"]


def test_sales_tables_do_not_build_posts(spark, data_root, scratch):
    lake = Lakehouse(spark, os.path.join(data_root, "sf0.001"), scratch)
    lake.tables(loading.SALES_TABLES)
    assert not os.path.exists(f"{scratch}/silver/sentiment")
    assert os.path.exists(f"{scratch}/gold/dim_date")


def test_loaded_facts_are_not_numbered_before(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("a fact is numbered before its load numbers it")

    monkeypatch.setattr(M, "number_rows", refuse)
    monkeypatch.setattr(keys, "number_rows", refuse)
    fact = spark.createDataFrame([(1, 2, 3, 4, "5_6")], "date_key int, product_key int, location_key int, "
                                                        "quantity_on_hand bigint, inv_bk string")
    assert M.finalize("fact_inventory", fact, number=False).columns == list(M.CONTRACT["fact_inventory"].columns[1:])
