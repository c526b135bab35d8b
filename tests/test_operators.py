"""Generic operators: dense keys, first rows, windows."""

import datetime as dt

from lakewright.operators.dedup import dedup_first
from lakewright.operators.keys import assign_keys, lookup_key, with_unknown
from lakewright.operators.windows import resolve_window


def test_assign_keys_equals_global_rank_under_any_split(spark):
    ids = [(i * 7919) % 1000 for i in range(1000)]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    want = {k: r + 1 for r, k in enumerate(sorted(ids))}
    for parts in (1, 3, 7):
        for buckets in (None, 1, 5):
            got = assign_keys(df.repartition(parts), ["k"], "key", buckets=buckets)
            assert {r["k"]: r["key"] for r in got.collect()} == want


def test_assign_keys_from_an_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "n string")
    got = assign_keys(df, ["n"], "key", start=11, buckets=2)
    assert sorted((r["n"], r["key"]) for r in got.collect()) == [("a", 11), ("b", 12), ("c", 13)]


def test_dedup_first_independent_of_partitioning(spark):
    rows = [("p1", "tweets_2024-01-02.json", 9), ("p1", "tweets_2024-01-01.json", 3),
            ("p2", "tweets_2024-01-05.json", 1), ("p2", "tweets_2024-01-05.json", 1)]
    df = spark.createDataFrame(rows, "id string, f string, n bigint")
    for parts in (1, 2, 4):
        got = dedup_first(df.repartition(parts), ["id"], ["f"]).orderBy("id").collect()
        assert [(r["id"], r["f"], r["n"]) for r in got] == [
            ("p1", "tweets_2024-01-01.json", 3), ("p2", "tweets_2024-01-05.json", 1)]


def test_lookup_key_miss_and_null_get_unknown(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "id bigint")
    dim = with_unknown(spark.createDataFrame([(10, 1)], "k bigint, id bigint"), {"k": -1})
    got = lookup_key(facts, dim, [("id", "id")], "k", "key").orderBy("id").collect()
    assert [(r["id"], r["key"]) for r in got] == [(None, -1), (1, 10), (2, -1)]


def test_resolve_window_labels():
    first, last = dt.date(2021, 1, 3), dt.date(2024, 6, 30)
    w = resolve_window("last7", first, last, as_of=dt.date(2024, 3, 1))
    assert (w.start, w.end, w.label) == (dt.date(2024, 2, 24), dt.date(2024, 3, 1),
                                         "last7@2024-03-01")
    assert resolve_window("full", first, last).label == "full<= 2024-06-30"
    assert resolve_window("today", first, last, as_of=dt.date(2024, 3, 1)).label == "today:2024-03-01"
    c = resolve_window("custom", first, last, start=dt.date(2023, 1, 1))
    assert c.label == "custom:2023-01-01..2024-06-30"


def test_window_predicate_is_inclusive_and_drops_nulls(spark):
    w = resolve_window("last7", None, None, as_of=dt.date(2024, 3, 1))
    rows = [(dt.datetime(2024, 2, 23, 23, 59, 59),), (dt.datetime(2024, 2, 24),),
            (dt.datetime(2024, 3, 1, 23, 59, 59),), (dt.datetime(2024, 3, 2),), (None,)]
    df = spark.createDataFrame(rows, "d timestamp_ntz")
    kept = [r[0] for r in df.where(w.predicate("d")).orderBy("d").collect()]
    assert kept == [dt.datetime(2024, 2, 24), dt.datetime(2024, 3, 1, 23, 59, 59)]
