"""Warehouse loads: keys kept across batches, repeat loads, interrupted
loads, snapshot keys and full refresh."""

import datetime as dt

from pyspark.sql import functions as F

from lakewright.plans import model as M
from lakewright.plans.dimensions import dim_customer
from lakewright.plans.warehouse import Warehouse
from tests.test_model import small_model

DAY = dt.date(2024, 1, 1)
AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def customers(spark, ids):
    return dim_customer(spark.createDataFrame(
        [(i, 1, None, None) for i in ids],
        "customerid bigint, personid bigint, storeid bigint, territoryid bigint"))


def test_new_members_numbered_after_stored_max(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.load({"dim_customer": customers(spark, [20, 30])}, DAY, "b1", loaded_at=AT)
    wh.load({"dim_customer": customers(spark, [10, 20, 30])}, DAY, "b2", loaded_at=AT)
    got = {r["customer_id"]: (r["customer_key"], r["batch_key"])
           for r in wh.read("dim_customer").collect()}
    assert got == {20: (1, 1), 30: (2, 1), 10: (3, 2), None: (-1, 1)}
    assert [r["batch_id"] for r in wh.batches().collect()] == [1, 2]


def model(spark):
    d = small_model(spark)
    return {k: M.finalize(k, v).cache() for k, v in d.items()}


def test_repeat_load_adds_only_a_batch_row(spark, scratch):
    wh = Warehouse(spark, scratch)
    m = model(spark)
    first = wh.load(m, DAY, "full<= 2024-01-01", loaded_at=AT)
    assert first.rows_added["fact_sales"] == 2 and first.rows_added["fact_inventory"] == 2
    again = wh.load(m, DAY, "full<= 2024-01-01", loaded_at=AT)
    assert again.batch_id == 2
    assert {k: v for k, v in again.rows_added.items() if k != "dim_batch"} == \
        {k: 0 for k in again.rows_added if k != "dim_batch"}
    assert wh.read("fact_sales").count() == 2


def test_interrupted_load_is_invisible_then_retried(spark, scratch):
    wh = Warehouse(spark, scratch)
    m = model(spark)
    wh.load(m, DAY, "full<= 2024-01-01", loaded_at=AT, stop_after="fact_sales")
    assert wh.read("fact_sales").count() == 0 and wh.committed() == []
    wh.load(m, DAY, "full<= 2024-01-01", loaded_at=AT)
    rows = wh.read("fact_sales").collect()
    assert len(rows) == 2 and {r["batch_key"] for r in rows} == {1}
    assert [r["window_label"] for r in wh.batches().collect()] == ["full<= 2024-01-01"]


def test_duplicate_and_blank_fact_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    m = model(spark)
    dup = m["fact_sales"].unionByName(m["fact_sales"]).unionByName(
        m["fact_sales"].limit(1).withColumn("sales_line_id", F.lit(" ")))
    m = dict(m, fact_sales=dup)
    res = wh.load(m, DAY, "b1", loaded_at=AT)
    assert res.rows_added["fact_sales"] == 2 and res.rows_rejected["fact_sales"] == 1


def test_rows_of_an_interrupted_load_stay_hidden_from_a_smaller_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    m = model(spark)
    wh.load(m, DAY, "b1", loaded_at=AT, stop_after="fact_inventory")
    wh.load({k: v for k, v in m.items() if k not in ("fact_sentiment", "fact_inventory")}, DAY, "b1", loaded_at=AT)
    assert wh.read("fact_sales").count() == 2
    assert wh.read("fact_sentiment").count() == 0 and wh.read("fact_inventory").count() == 0


def test_snapshot_key_lets_later_stock_dates_accumulate(spark, scratch):
    m = model(spark)
    later = m["fact_inventory"].withColumn(
        "date_key", F.when(F.col("date_key") > 0, F.col("date_key") + 1).otherwise(F.col("date_key")))
    later_dates = m["dim_date"].withColumn(
        "date_key", F.when(F.col("date_key") > 0, F.col("date_key") + 1).otherwise(F.col("date_key")))
    for key, expected in ((None, 0), (("inv_bk", "date_key"), 1)):
        wh = Warehouse(spark, f"{scratch}/{expected}")
        keys = {"fact_inventory": key} if key else None
        wh.load({"dim_date": m["dim_date"], "dim_product": m["dim_product"],
                 "dim_location": m["dim_location"], "fact_inventory": m["fact_inventory"]},
                DAY, "b1", loaded_at=AT, fact_keys=keys)
        res = wh.load({"dim_date": later_dates, "dim_product": m["dim_product"],
                       "dim_location": m["dim_location"], "fact_inventory": later},
                      DAY, "b2", loaded_at=AT, fact_keys=keys)
        assert res.rows_added["fact_inventory"] == expected


def test_full_refresh_restarts_at_batch_one(spark, scratch):
    wh = Warehouse(spark, scratch)
    m = model(spark)
    wh.load(m, DAY, "b1", loaded_at=AT)
    wh.load(m, DAY, "b2", loaded_at=AT)
    res = wh.load(m, DAY, "b3", loaded_at=AT, full_refresh=True)
    assert res.batch_id == 1 and res.rows_added["fact_sales"] == 2
    assert [r["batch_id"] for r in wh.batches().collect()] == [1]
    assert wh.read("fact_sales").count() == 2


def test_a_batch_without_rows_is_recorded_before_the_first_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.load({}, None, "no dated sales", loaded_at=AT, stream_batch_id=0).batch_id == 1
    assert wh.load(model(spark), DAY, "b2", loaded_at=AT, stream_batch_id=1).rows_added["fact_sales"] == 2
    assert [r["stream_batch_id"] for r in wh.batches().collect()] == [0, 1]
    assert {r["batch_key"] for r in wh.read("fact_sales").collect()} == {2}


def test_a_load_that_revises_replaces_and_removes_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    m = model(spark)
    wh.load(m, DAY, "b1", loaded_at=AT)
    before = {r.sales_line_id: r for r in wh.read("fact_sales").collect()}
    one, other = sorted(before)
    orders = m["fact_sales"].select("sales_order_id").distinct()
    changed = m["fact_sales"].where(F.col("sales_line_id") == one).withColumn("order_qty", F.lit(77).cast("bigint"))
    result = wh.load({**m, "fact_sales": changed}, DAY, "b2", loaded_at=AT, revise={"fact_sales": orders})
    assert result.rows_added["fact_sales"] == 1
    after = wh.read("fact_sales").collect()
    assert [(r.sales_line_id, r.order_qty, r.batch_key) for r in after] == [(one, 77, 2)]
    assert after[0].sales_key > max(r.sales_key for r in before.values())
    # What the first batch reported stays as it was, and the same revision again changes nothing.
    assert {r.sales_line_id for r in wh.read("fact_sales", [1]).collect()} == {one, other}
    assert wh.load({**m, "fact_sales": changed}, DAY, "b3", loaded_at=AT, revise={"fact_sales": orders}).rows_added["fact_sales"] == 0
    assert wh.read("fact_sales").collect() == after


def test_a_load_reads_keys_of_its_months_only(spark, scratch):
    wh = Warehouse(spark, scratch)
    m = model(spark)
    wh.load(m, DAY, "b1", loaded_at=AT)
    later = m["fact_sales"].withColumns({"date_key": F.lit(20240301).cast("bigint"), "sales_line_id": F.concat("sales_line_id", F.lit("x"))})
    dates = m["dim_date"].unionByName(m["dim_date"].where("date_key > 0").withColumn("date_key", F.lit(20240301).cast("bigint")))
    wh.load({**m, "dim_date": dates, "fact_sales": later}, DAY, "b2", loaded_at=AT)
    assert wh.read("fact_sales").count() == 4
    plan = wh.read("fact_sales", months=[202403])._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
