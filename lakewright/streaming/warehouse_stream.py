"""Load newly arrived orders and invoices into the warehouse as batches.

Order headers, order lines and invoice pages arrive as Parquet files in
three folders. One stream over the three (as a union of envelopes, each holding a row of one
table) drives ``foreachBatch``. Each micro-batch:

1. writes its rows once, partitioned by their table and a hash of the order id,
2. collects the order ids it touches (a line may arrive before its header,
   a page may repeat an invoice),
3. rebuilds the sales lines of those orders only, once, from its own rows and the earlier ones
   in the partitions of these orders, and
4. loads them as one warehouse batch recording the micro-batch id: new sales lines
   are added, and lines that differ now or are gone are replaced.

A replayed micro-batch whose id is already committed is skipped, so the
at-least-once delivery of ``foreachBatch`` loads every row once. No
watermark is used: a late row is loaded whenever it arrives. Of an invoice printed
twice, the first page counts, whichever arrived first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.windows import BatchWindow, sales_bounds
from lakewright.plans import dimensions as D
from lakewright.plans import facts as FX
from lakewright.plans.conform import TABLE_SPECS, conform_table, type_table
from lakewright.plans.invoices import INVOICE_NO, kept_pages, parse_pages
from lakewright.plans.model import finalize
from lakewright.plans.sales import offline_sales, online_sales, unified_sales
from lakewright.plans.warehouse import Warehouse
from lakewright.session import new_workspace
from lakewright.sources.tables import write_layer
from lakewright.streaming.inbox import NO_AGE_LIMIT

STREAMED = ("order_headers", "order_lines", "invoice_pages")
SALES_DIMENSIONS = ("dim_date", "dim_product", "dim_customer", "dim_territory", "dim_channel",
                    "dim_source")


class SalesStreamLoader:
    """The per-micro-batch load, usable directly or through ``foreachBatch``."""

    def __init__(self, spark: SparkSession, arrived_root: str, warehouse: Warehouse,
                 read_static, input_schemas: dict, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        self.input_schemas = input_schemas
        self.arrived_root = arrived_root.rstrip("/")
        self.warehouse = warehouse
        self.read_static = read_static

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("_order"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        """All arrived rows: a struct column for each table, of which one is set."""
        tables = ", ".join(f"{t} {self.input_schemas[t].simpleString()}" for t in STREAMED)
        return self.spark.read.schema(f"{tables}, _order bigint, stream_batch bigint, _table string, _bucket int") \
            .parquet(self.arrived_root)

    def _arrived(self, table: str, affected: DataFrame, buckets: list[int], batch_id: int) -> DataFrame:
        """Arrived rows of the affected orders: all of this micro-batch, and earlier ones from their buckets only."""
        rows = self._stored().where(F.col("_table") == table)
        earlier = rows.where((F.col("stream_batch") != batch_id) & F.col("_bucket").isin(buckets)) \
            .join(affected, "_order", "left_semi")
        return rows.where(F.col("stream_batch") == batch_id).select(f"{table}.*").unionByName(earlier.select(f"{table}.*"))

    def committed_stream_batches(self) -> set[int]:
        b = self.warehouse.batches()
        return {r["stream_batch_id"] for r in b.select("stream_batch_id").collect()
                if r["stream_batch_id"] is not None}

    def __call__(self, envelopes: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed_stream_batches():
            return
        table = F.coalesce(*[F.when(F.col(t).isNotNull(), t) for t in STREAMED])
        order = F.coalesce(F.col("order_headers.salesorderid").try_cast("bigint"),
                           F.col("order_lines.salesorderid").try_cast("bigint"),
                           F.regexp_extract("invoice_pages.text", INVOICE_NO, 1).try_cast("bigint"))
        # Replays rewrite the same batch folder, so arrivals never double.
        envelopes.withColumns({"_table": table, "_order": order}).where("_order is not null") \
            .withColumn("_bucket", self._bucket()).hint("rebalance", "_table", "_bucket") \
            .write.mode("overwrite").partitionBy("_table", "_bucket").parquet(f"{self.arrived_root}/stream_batch={batch_id}")
        self.load_orders(batch_id)

    def load_orders(self, batch_id: int) -> None:
        """Rebuild and load the sales lines of all orders that a micro-batch touches."""
        workspace = new_workspace(self.spark, "stream_batch")
        affected = write_layer(self._stored().where(F.col("stream_batch") == batch_id).select("_order").distinct(),
                               f"{workspace}/orders")
        buckets = [r[0] for r in affected.select(self._bucket()).distinct().collect()]
        headers, lines, pages = (self._arrived(t, affected, buckets, batch_id) for t in STREAMED)
        products = conform_table(self.read_static("products"), TABLE_SPECS["products"])
        # Written once: the dates, two dimensions and the fact are all taken from these lines.
        sales = write_layer(unified_sales(
            online_sales(type_table(headers, TABLE_SPECS["order_headers"]),
                         type_table(lines, TABLE_SPECS["order_lines"]), products),
            offline_sales(parse_pages(kept_pages(pages)), products)), f"{workspace}/sales")
        _, last = sales_bounds(sales)
        # Without a dated sale there is nothing to add, but stored lines may have to go.
        window = BatchWindow("full", None, last or dt.date.min, last, f"full<= {last:%Y-%m-%d}" if last else "no dated sales")
        dims = self.sales_dimensions(sales, products)
        fact = write_layer(FX.fact_sales(sales, window, dims), f"{workspace}/fact_sales")
        model = {name: finalize(name, dims[name]) for name in SALES_DIMENSIONS}
        model["fact_sales"] = finalize("fact_sales", fact, number=False)
        self.warehouse.load(model, last, window.label, stream_batch_id=batch_id,
                            revise={"fact_sales": affected.select(F.col("_order").alias("sales_order_id"))})

    def sales_dimensions(self, sales: DataFrame, products: DataFrame) -> dict:
        rs = self.read_static
        sub = conform_table(rs("product_subcategories"), TABLE_SPECS["product_subcategories"])
        cat = conform_table(rs("product_categories"), TABLE_SPECS["product_categories"])
        return {
            "dim_date": D.dim_date(sales.select(F.to_date("order_date"))),
            "dim_product": D.dim_product(products, sub, cat),
            "dim_customer": D.dim_customer(conform_table(rs("shoppers"), TABLE_SPECS["shoppers"])),
            "dim_territory": D.dim_territory(conform_table(rs("territories"),
                                                           TABLE_SPECS["territories"])),
            "dim_channel": D.dim_channel(self.spark),
            "dim_source": D.dim_source(sales),
        }


def envelope_stream(spark: SparkSession, inputs_root: str, schemas: dict) -> DataFrame:
    """The three input folders as one stream with a struct column for each table, of which one is set."""
    streams = []
    for table in STREAMED:
        s = spark.readStream.schema(schemas[table]).option("maxFileAge", NO_AGE_LIMIT).parquet(f"{inputs_root}/{table}")
        streams.append(s.select(*[(F.struct(*s.columns) if t == table else F.lit(None).cast(schemas[t])).alias(t)
                                  for t in STREAMED]))
    return streams[0].unionByName(streams[1]).unionByName(streams[2])


def run_sales_stream(spark: SparkSession, inputs_root: str, workspace: str,
                     read_static) -> Warehouse:
    """Drain the input folders into the warehouse under ``workspace``.

    ``read_static(name)`` returns the static catalogue and customer tables.
    """
    wh = Warehouse(spark, f"{workspace}/warehouse")
    schemas = {t: read_static(t).schema for t in STREAMED}
    loader = SalesStreamLoader(spark, f"{workspace}/arrived", wh, read_static, schemas)
    query = (envelope_stream(spark, inputs_root, schemas).writeStream
             .option("checkpointLocation", f"{workspace}/_stream_checkpoint")
             .foreachBatch(loader).trigger(availableNow=True).start())
    query.awaitTermination()
    return wh
