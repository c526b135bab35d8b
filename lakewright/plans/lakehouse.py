"""The medallion build: silver and gold tables written under one workspace.

``Lakehouse`` reads the raw tables from a source folder, writes each silver
table once and serves later stages from the written files, so the invoice
parse or the order join is never recomputed by a downstream branch. Gold
dimensions are built from all data; sales and sentiment facts are cut to a
batch window.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.concurrent import run_all
from lakewright.operators.windows import BatchWindow, resolve_window, sales_bounds
from lakewright.plans import dimensions as D
from lakewright.plans import facts as FX
from lakewright.plans.conform import TABLE_SPECS, conform_table, oversized, type_table
from lakewright.plans.invoices import (invoice_headers, invoice_lines, kept_pages,
                                       parse_pages, parse_report)
from lakewright.plans.model import FOREIGN_KEYS
from lakewright.plans.inventory import location_silver, stock_silver
from lakewright.plans.sales import offline_sales, online_sales, unified_sales
from lakewright.plans.social import post_days, social_silver
from lakewright.sources.landing import list_files, stale_inputs
from lakewright.sources.tables import read_if_written, read_layer, read_source, write_layer

DIMENSIONS = ["dim_date", "dim_product", "dim_customer", "dim_territory", "dim_channel",
              "dim_source", "dim_aspect", "dim_sentiment", "dim_author", "dim_tweet_context",
              "dim_location"]
FACTS = ["fact_sales", "fact_sentiment", "fact_inventory"]


class _LazyDimensions:
    """Dimensions built on first lookup, so a fact builds only its own."""

    def __init__(self, lakehouse: "Lakehouse"):
        self._lh = lakehouse

    def __getitem__(self, name: str) -> DataFrame:
        return self._lh.dimension(name)


class Lakehouse:
    """Layer tables of one build, materialised on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, workspace: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.workspace = workspace.rstrip("/")
        self._tables: dict[str, DataFrame] = {}
        self._bounds = None

    # raw and silver -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        """A raw table: its bronze copy if this build has one, else the source."""
        if f"bronze/{name}" in self._tables:
            return self._tables[f"bronze/{name}"]
        return read_source(self.spark, self.source_dir, name)

    def use(self, key: str, table: DataFrame) -> None:
        """Take ``table`` for a layer table such as ``bronze/order_lines`` instead of building it."""
        self._tables[key] = table

    def bronze(self, names: list[str]) -> None:
        """Copy raw tables into the build's bronze layer, which later stages then read."""
        run_all({n: (lambda n=n: self._materialise(f"bronze/{n}", lambda: self.raw(n))) for n in names})

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Keep a small report table beside the layers, under ``reports/``."""
        return write_layer(rows, f"{self.workspace}/reports/{name}")

    def refresh_invoices(self) -> bool:
        """Parse the invoice pages, unless an earlier build of this workspace read the same files.

        Returns whether the pages were parsed. The files read are recorded last, so a
        build that stopped midway is done again.
        """
        record = f"{self.workspace}/silver/invoice_inputs"
        current = list_files(self.spark, f"{self.source_dir}/invoice_pages.parquet")
        recorded = read_if_written(self.spark, record)
        if recorded is not None and stale_inputs(current, recorded).isEmpty() \
                and stale_inputs(recorded, current).isEmpty():
            for name in ("silver/invoice_headers", "silver/invoice_lines"):
                self._tables[name] = read_layer(self.spark, f"{self.workspace}/{name}")
            return False
        headers = self.invoice_headers()
        self.invoice_lines()
        self.report("invoice_parse", parse_report(self.raw("invoice_pages"), headers))
        write_layer(current, record)
        return True

    def _materialise(self, key: str, build) -> DataFrame:
        if key not in self._tables:
            self._tables[key] = write_layer(build(), f"{self.workspace}/{key}")
        return self._tables[key]

    # Fixed-size catalogue tables: typed on use, written only when asked.
    CATALOGUE = ("products", "product_subcategories", "product_categories", "territories")

    def conformed(self, name: str, write: bool | None = None) -> DataFrame:
        """Typed, deduplicated export table (silver).

        Large tables are written on first use. The small catalogue tables
        are typed lazily unless ``write`` is set (as the silver job does), so
        a report does not pay for writing them.
        """
        key = f"silver/{name}"
        if write is None:
            write = name not in self.CATALOGUE
        if not write and key not in self._tables:
            return conform_table(self.raw(name), TABLE_SPECS[name])
        return self._materialise(key, lambda: conform_table(self.raw(name), TABLE_SPECS[name]))

    def typed(self, name: str) -> DataFrame:
        """Typed export table: the written one if there is, else with repeated rows kept and not written."""
        if f"silver/{name}" in self._tables:
            return self._tables[f"silver/{name}"]
        return type_table(self.raw(name), TABLE_SPECS[name])

    def parsed_pages(self, write: bool = False) -> DataFrame:
        """Kept invoice pages with header fields and matched line rows.

        Written when both invoice tables are built from it; the sales build
        alone reads it once, inline.
        """
        key = "silver/invoice_pages_parsed"
        if not write and key not in self._tables:
            return parse_pages(kept_pages(self.raw("invoice_pages")))
        return self._materialise(key, lambda: parse_pages(kept_pages(self.raw("invoice_pages"))))

    def invoice_headers(self) -> DataFrame:
        return self._materialise("silver/invoice_headers",
                                 lambda: invoice_headers(self.parsed_pages(write=True)))

    def invoice_lines(self) -> DataFrame:
        return self._materialise("silver/invoice_lines",
                                 lambda: invoice_lines(self.parsed_pages(write=True)))

    def online_sales(self) -> DataFrame:
        return online_sales(self.typed("order_headers"), self.typed("order_lines"),
                            self.conformed("products"))

    def offline_sales(self) -> DataFrame:
        return offline_sales(self.parsed_pages(), self.conformed("products"))

    def sales(self) -> DataFrame:
        """Unified sales lines of both channels (silver)."""
        return self._materialise(
            "silver/sales", lambda: unified_sales(self.online_sales(), self.offline_sales()))

    def posts(self) -> DataFrame:
        """One flattened row per post id (silver), with its daily file."""
        return self._materialise("silver/sentiment",
                                 lambda: social_silver(self.raw("social_posts")))

    def post_days(self) -> DataFrame:
        """The day of every post, from the silver table if this build has one."""
        if "silver/sentiment" in self._tables:
            return self._tables["silver/sentiment"].select("event_date")
        return post_days(self.raw("social_posts"))

    def stock(self) -> DataFrame:
        return self._materialise("silver/stock", lambda: stock_silver(self.raw("stock_levels")))

    def locations(self) -> DataFrame:
        return self._materialise("silver/locations",
                                 lambda: location_silver(self.raw("locations")))

    # windows ----------------------------------------------------------------
    def bounds(self) -> tuple[dt.date | None, dt.date | None]:
        """First and last sales day (one collected row)."""
        if self._bounds is None:
            self._bounds = sales_bounds(self.sales())
        return self._bounds

    def window(self, name: str = "full", as_of: dt.date | None = None,
               start: dt.date | None = None, end: dt.date | None = None) -> BatchWindow:
        first, last = self.bounds()
        return resolve_window(name, first, last, as_of, start, end)

    # gold -------------------------------------------------------------------
    def dimension(self, name: str) -> DataFrame:
        """A gold dimension, built from all data and written once."""
        builders = {
            "dim_date": lambda: D.dim_date(
                self.sales().select(F.to_date("order_date")),
                self.post_days(),
                self.stock().select(F.to_date("modifieddate"))),
            "dim_product": lambda: D.dim_product(self.conformed("products"),
                                                 self.conformed("product_subcategories"),
                                                 self.conformed("product_categories")),
            "dim_customer": lambda: D.dim_customer(self.conformed("shoppers")),
            "dim_territory": lambda: D.dim_territory(self.conformed("territories")),
            "dim_channel": lambda: D.dim_channel(self.spark),
            "dim_source": lambda: D.dim_source(self.sales()),
            "dim_aspect": lambda: D.dim_aspect(self.spark),
            "dim_sentiment": lambda: D.dim_sentiment(self.spark),
            "dim_author": lambda: D.dim_author(self.posts()),
            "dim_tweet_context": lambda: D.dim_tweet_context(self.posts()),
            "dim_location": lambda: D.dim_location(self.locations()),
        }
        return self._materialise(f"gold/{name}", builders[name])

    def dimensions(self) -> dict[str, DataFrame]:
        """All dimensions. Their silver inputs are written first, then the
        dimensions, which are independent, are built concurrently."""
        self.sales()
        self.posts()
        self.stock()
        self.locations()
        built = run_all({name: (lambda n=name: self.dimension(n)) for name in DIMENSIONS})
        return {name: built[name] for name in DIMENSIONS}

    def fact(self, name: str, window: BatchWindow | None = None) -> DataFrame:
        """A gold fact for ``window`` (default: full), written once per window."""
        window = window or self.window("full")
        dims = _LazyDimensions(self)
        builders = {
            "fact_sales": lambda: FX.fact_sales(self.sales(), window, dims),
            "fact_sentiment": lambda: FX.fact_sentiment(self.posts(), window, dims),
            "fact_inventory": lambda: FX.fact_inventory(self.stock(), window, dims),
        }
        tag = window.label.replace(" ", "").replace("<=", "le").replace(":", "_") \
            .replace("@", "_").replace(".", "_")
        return self._materialise(f"gold_{tag}/{name}", builders[name])

    def tables(self, names: list[str], window: BatchWindow | None = None) -> dict[str, DataFrame]:
        """Only the named gold tables and the dimensions that their facts refer to."""
        window = window or self.window("full")
        facts = [n for n in names if n in FACTS]
        needed = {dim for fact, _, dim in FOREIGN_KEYS if fact in facts} | (set(names) - set(facts))
        # What several dimensions read is written before they are built at once.
        if "fact_sentiment" in facts or needed & {"dim_author", "dim_tweet_context"}:
            self.posts()
        if "dim_date" in needed:
            self.stock()
        built = run_all({n: (lambda n=n: self.dimension(n)) for n in DIMENSIONS if n in needed})
        built.update(run_all({n: (lambda n=n: self.fact(n, window)) for n in facts}))
        return {n: built[n] for n in names}

    def oversized(self, sales: DataFrame) -> DataFrame:
        """Per model table, rows with an exported number too large for its type, which typing made NULL.

        ``sales`` is the sales fact: only order lines that entered it count.
        """
        def found(source: str, key: str, kinds: dict[str, str]) -> DataFrame:
            raw = self.raw(source)
            return raw.where(oversized(raw, kinds) & F.col(key).isNotNull()).select(key).distinct()
        lines = found("order_lines", "salesorderdetailid", {"unitprice": "money", "unitpricediscount": "money"})
        parts = {"dim_product": found("products", "productid", {"standardcost": "money", "listprice": "money"}),
                 "dim_location": found("locations", "locationid", {"costrate": "rate"}),
                 "fact_sales": sales.select("sales_line_id").join(
                     lines.select(F.col("salesorderdetailid").cast("string").alias("sales_line_id")), "sales_line_id", "left_semi")}
        return functools.reduce(DataFrame.unionByName, [
            rows.agg(F.count("*").alias("violations")).select(F.lit(table).alias("table_name"), "violations")
            for table, rows in parts.items()])

    def gold(self, window: BatchWindow | None = None) -> dict[str, DataFrame]:
        """All 11 dimensions and 3 facts for ``window``."""
        tables = dict(self.dimensions())
        window = window or self.window("full")
        tables.update(run_all({name: (lambda n=name: self.fact(n, window)) for name in FACTS}))
        return tables
