import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakewright.plans.history import customer_history, sales_customer_version

DAYS = [dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1)]
EXPORTS = [  # type and territory by customer
    {1: ("Store", 1), 2: ("Individual", None), 3: ("Store", 5)},
    {1: ("Store", 2), 2: ("Individual", None), 4: ("Store", None)},
    {1: ("Store", 1), 2: ("Individual", 7), 3: ("Store", 5), 4: ("Store", None)},
]


def rows(history):
    return sorted((tuple(r) for r in history.read().drop("customer_key").collect()), key=lambda r: (r[0], r[3]))


@pytest.fixture()
def history(spark, scratch):
    return customer_history(spark, f"{scratch}/customers")


def export(spark, members):
    return spark.createDataFrame([(i, *v) for i, v in members.items()], "customer_id long, customer_type string, territory_id long")


def test_versions_follow_the_exports(spark, history):
    keys = {}
    for day, members in zip(DAYS, EXPORTS):
        history.load(export(spark, members), day)
        now = {(r.customer_id, r.valid_from): r.customer_key for r in history.read().collect()}
        assert len(set(now.values())) == len(now)
        assert all(now[version] == key for version, key in keys.items())
        keys = now
    a, b, c = DAYS
    before = dt.timedelta(days=1)
    assert rows(history) == [
        (1, "Store", 1, a, b - before, False), (1, "Store", 2, b, c - before, False), (1, "Store", 1, c, None, True),
        (2, "Individual", None, a, c - before, False), (2, "Individual", 7, c, None, True),
        (3, "Store", 5, a, None, True), (4, "Store", None, b, None, True)]


def test_loading_an_export_again_changes_nothing(spark, history):
    history.load(export(spark, EXPORTS[0]), DAYS[0])
    history.load(export(spark, EXPORTS[1]), DAYS[1])
    before = sorted(map(str, history.read().collect()))
    for day, members in zip(DAYS[:2], EXPORTS):
        history.load(export(spark, members), day)
    assert sorted(map(str, history.read().collect())) == before
    with pytest.raises(ValueError):
        history.load(export(spark, EXPORTS[2]), dt.date(2022, 6, 1))


def test_a_load_that_stopped_midway_is_not_seen(spark, history):
    history.load(export(spark, EXPORTS[0]), DAYS[0])
    before = sorted(map(str, history.read().collect()))
    ended = history.read().drop("is_current").withColumn("valid_to", F.lit(DAYS[1]))
    ended.write.parquet(f"{history.root}/ended/load={DAYS[1]}")
    assert sorted(map(str, history.read().collect())) == before
    history.load(export(spark, EXPORTS[1]), DAYS[1])
    assert history.read().count() == 5


def test_sales_take_the_version_of_their_day(spark, history):
    for day, members in zip(DAYS, EXPORTS):
        history.load(export(spark, members), day)
    sales = spark.createDataFrame(
        [("before", 1, dt.datetime(2021, 5, 1)), ("first", 1, dt.datetime(2022, 12, 31, 23, 59)), ("moved", 1, dt.datetime(2023, 1, 1)),
         ("back", 1, dt.datetime(2024, 6, 1)), ("none", 2, dt.datetime(2022, 5, 1)), ("unknown", 99, dt.datetime(2022, 5, 1)),
         ("nobody", None, dt.datetime(2022, 5, 1)), ("undated", 1, None)],
        "sales_line_id string, customer_id long, order_date timestamp_ntz").withColumn("line_total", F.lit(1).cast("decimal(18,4)"))
    found = {r.sales_line_id: (r.valid_from, r.customer_type, r.territory_id) for r in sales_customer_version(sales, history.read()).collect()}
    assert found == {"before": (DAYS[0], "Store", 1), "first": (DAYS[0], "Store", 1), "moved": (DAYS[1], "Store", 2),
                     "back": (DAYS[2], "Store", 1), "none": (DAYS[0], "Individual", None),
                     "unknown": (None, "Unknown", None), "nobody": (None, "Unknown", None)}
