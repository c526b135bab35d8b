import json
import os
import time

from pyspark.sql import functions as F

from lakewright.sources.tables import read_source
from lakewright.streaming import warehouse_stream
from lakewright.streaming.inbox import drain_inbox

MONTH = 30 * 24 * 3600


def test_a_late_file_with_an_old_time_is_kept(spark, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)

    def arrive(name, age):
        with open(f"{inbox}/{name}", "w") as out:
            out.write(json.dumps({"id_str": name}) + "\n")
        os.utime(f"{inbox}/{name}", (time.time() - age,) * 2)

    def ids():
        drain_inbox(spark, inbox, f"{scratch}/bronze", f"{scratch}/checkpoint")
        return sorted(r.id_str for r in spark.read.parquet(f"{scratch}/bronze").collect())

    arrive("first.json", 0)
    assert ids() == ["first.json"]
    arrive("late.json", MONTH)
    assert ids() == ["first.json", "late.json"]
    assert ids() == ["first.json", "late.json"]


def test_a_micro_batch_builds_its_sales_lines_once(spark, data_root, scratch, monkeypatch):
    source = os.path.join(data_root, "sf0.001")
    for table in warehouse_stream.STREAMED:
        read_source(spark, source, table).write.parquet(f"{scratch}/inputs/{table}")
    built, unified_sales = spark.sparkContext.accumulator(0), warehouse_stream.unified_sales

    def count(source_type):
        built.add(1)
        return source_type

    def counted(online, offline):
        return unified_sales(online, offline).withColumn("source_type", F.udf(count)("source_type"))

    monkeypatch.setattr(warehouse_stream, "unified_sales", counted)
    warehouse = warehouse_stream.run_sales_stream(spark, f"{scratch}/inputs", scratch, lambda name: read_source(spark, source, name))
    # Every line of these tables has a date, so each is one row of the fact.
    assert built.value == warehouse.read("fact_sales").count() > 0
