"""Readers, sinks and landing decisions on small files the tests write."""

import datetime as dt
import json
import os

import pytest
from lakewright.sources import landing as L
from lakewright.sources.tables import read_layer, write_layer


def write_text(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_latest_snapshot_and_bronze_route(spark):
    at = dt.datetime(2024, 1, 1)
    listing = spark.createDataFrame(
        [("in/s/oltp/a_202401010000.csv", 1, at), ("in/s/oltp/a_202402010000.CSV", 2, at),
         ("in/s/oltp/b.txt", 3, at), ("in/s/oltp/_manifest.json", 4, at),
         ("in/s/social_media/tweets_2024-01-01.json", 5, at), ("in/s/document/x.PDF", 6, at)],
        "path string, size_bytes bigint, modified_at timestamp")
    latest = L.latest_snapshot(listing).collect()
    assert [(r["table_name"], r["file_name"]) for r in latest] == [("a", "a_202402010000.CSV")]
    routed = {(r["format"], r["bronze_name"]): r["source_path"]
              for r in L.bronze_route(listing).collect()}
    assert routed == {("csv", "a.csv"): "in/s/oltp/a_202402010000.CSV",
                      ("json", "tweets_2024-01-01.json"): "in/s/social_media/tweets_2024-01-01.json",
                      ("pdf", "x.pdf"): "in/s/document/x.PDF"}
    m = L.landing_manifest(listing, "r1", dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)).collect()
    assert sorted((r["file_name"], r["source_type"], r["status"]) for r in m) == [
        ("a_202402010000.CSV", "oltp", "copied"), ("tweets_2024-01-01.json", "social_media", "copied"),
        ("x.PDF", "document", "copied")]


def test_manifest_keeps_last_entry(spark):
    cols = "run_id string, file_name string, source_path string, status string"
    r1 = spark.createDataFrame([("r1", "f", "a/f", "copied"), ("r1", "g", "a/g", "copied")], cols)
    r2 = spark.createDataFrame([("r2", "f", "b/f", "skipped"), ("r2", "f", "c/f", "skipped")], cols)
    got = {r["file_name"]: (r["run_id"], r["source_path"])
           for r in L.manifest_latest(r1, r2, ["r1", "r2"]).collect()}
    assert got == {"f": ("r2", "c/f"), "g": ("r1", "a/g")}


def test_stale_inputs(spark):
    at = dt.datetime(2024, 1, 1)
    rec = spark.createDataFrame([("a", at, 1), ("b", at, 2)],
                                "path string, modified_at timestamp, size_bytes bigint")
    cur = spark.createDataFrame([("a", at, 1), ("b", at, 3), ("c", at, 1)],
                                "path string, modified_at timestamp, size_bytes bigint")
    assert sorted(r["path"] for r in L.stale_inputs(cur, rec).collect()) == ["b", "c"]


def test_copy_files(spark, scratch):
    write_text(f"{scratch}/inbox/s/oltp/a_202401010000.csv", "x,y\n1,2\n")
    plan = spark.createDataFrame([("s/oltp/a_202401010000.csv", "pool/oltp/a_202401010000.csv")],
                                 "source_path string, destination_path string")
    assert L.copy_files(plan, f"{scratch}/inbox", f"{scratch}/lake") == 1
    with open(f"{scratch}/lake/pool/oltp/a_202401010000.csv") as fh:
        assert fh.read() == "x,y\n1,2\n"
    assert os.path.exists(f"{scratch}/inbox/s/oltp/a_202401010000.csv")


def test_layer_round_trip_and_missing_layer(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    back = write_layer(df, f"{scratch}/bronze/t")
    assert back.count() == 2 and back.schema == df.schema
    with pytest.raises(FileNotFoundError):
        read_layer(spark, f"{scratch}/bronze/never")
