"""Warehouse loading jobs: batches, upserts, retries and batch reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.jobs.common import lakehouse, rows_table
from lakewright.plans import history as H
from lakewright.plans import model as M
from lakewright.plans import reports as R
from lakewright.plans.dimensions import dim_customer
from lakewright.plans.lakehouse import Lakehouse
from lakewright.plans.rebuild import Rebuild
from lakewright.plans.warehouse import Warehouse
from lakewright.session import new_workspace

# Fixed load time stamped on batches, so reruns give identical tables.
LOAD_TIME = dt.datetime(2024, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
FIRST_CUTOFF = dt.date(2022, 12, 31)


def load_window(lh: Lakehouse, wh: Warehouse, window, tables=None, **kwargs):
    """Build the model for ``window`` and load it as one batch."""
    gold = lh.tables(tables, window) if tables else lh.gold(window)
    names = tables or list(gold)
    model = {n: M.finalize(n, gold[n], number=False) for n in names}
    return wh.load(model, window.as_of, window.label, loaded_at=LOAD_TIME, **kwargs)


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the published full-window model into an empty warehouse."""
    lh = lakehouse(spark, source_dir, "load")
    window = lh.window("full")
    gold = lh.gold(window)
    published = M.publish(gold, f"{lh.workspace}/model", oversized=lh.oversized(gold["fact_sales"]))
    wh = Warehouse(spark, f"{lh.workspace}/warehouse")
    result = wh.load(published, window.as_of, window.label, loaded_at=LOAD_TIME)
    return rows_table(spark, list(result.rows_added.items()), "table_name string, rows_added bigint")


def _two_batches(spark, source_dir, tables=None):
    lh = lakehouse(spark, source_dir, "load")
    wh = Warehouse(spark, f"{lh.workspace}/warehouse")
    load_window(lh, wh, lh.window("full", as_of=FIRST_CUTOFF), tables)
    load_window(lh, wh, lh.window("full"), tables)
    return lh, wh


SALES_TABLES = ["dim_date", "dim_product", "dim_customer", "dim_territory", "dim_channel",
                "dim_source", "fact_sales"]


def two_window_load(spark: SparkSession, source_dir: str) -> DataFrame:
    _, wh = _two_batches(spark, source_dir, SALES_TABLES)
    return wh.read("fact_sales").select("sales_line_id", F.col("batch_key").cast("bigint").alias("batch_id"),
                                        "date_key", "line_total")


def customer_history(spark: SparkSession, exports: dict[dt.date, DataFrame]) -> DataFrame:
    """Load customer exports in date order and return every version of every customer."""
    history = H.customer_history(spark, f"{new_workspace(spark, 'customers')}/history")
    for day in sorted(exports):
        history.load(H.customer_versions(exports[day]), day)
    return history.read().select("customer_key", "customer_id", "customer_type", "territory_id", "valid_from", "valid_to", "is_current")


def sales_customer_version(spark: SparkSession, source_dir: str, exports: dict[dt.date, DataFrame]) -> DataFrame:
    """Every dated sale with its customer's type and territory on the order day."""
    return H.sales_customer_version(lakehouse(spark, source_dir, "versions").sales(), customer_history(spark, exports))


def full_rebuild(spark: SparkSession, inbox: str) -> DataFrame:
    """Build everything from the files of an inbox, twice; the second run finds no new files.

    Returns the rows that each run added to each warehouse table.
    """
    rebuild = Rebuild(spark, inbox, new_workspace(spark, "rebuild"))
    rows = [(run, table, added) for run in (1, 2) for table, added in rebuild.run(LOAD_TIME).rows_added.items()]
    return rows_table(spark, rows, "run bigint, table_name string, rows_added bigint")


def batch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    _, wh = _two_batches(spark, source_dir)
    return batch_count_table(wh)


def batch_count_table(wh: Warehouse) -> DataFrame:
    """Rows per warehouse table, and fact rows per batch."""
    parts = [wh.batches().agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit("dim_batch").alias("table_name"),
                     F.lit(None).cast("bigint").alias("batch_id"), "rows")]
    for name in M.DIMENSION_ORDER + M.FACT_ORDER:
        t = wh.read(name)
        if t is None:
            continue
        parts.append(t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("batch_id"), "rows"))
        if name in M.FACT_ORDER:
            parts.append(t.groupBy(F.col("batch_key").cast("bigint").alias("batch_id"))
                         .agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"), "batch_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_over_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    _, wh = _two_batches(spark, source_dir, SALES_TABLES)
    per = wh.read("fact_sales").groupBy(F.col("batch_key").cast("bigint").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("line_total").cast("decimal(28,4)").alias("revenue"))
    b = wh.batches().select("batch_id", "window_label")
    # One row per batch: a window over the batch list, which grows by one row
    # per load.
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    j = b.join(per, "batch_id", "left").select(
        "batch_id", "window_label", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("revenue", F.lit(0).cast("decimal(28,4)")).alias("revenue"))
    return j.select("batch_id", "window_label", "rows", "revenue",
                    F.sum("rows").over(w).cast("bigint").alias("cumulative_rows"),
                    F.sum("revenue").over(w).cast("decimal(28,4)").alias("cumulative_revenue"))


def post_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """After one full load: batches, counts, and revenue x sentiment read
    back from the warehouse."""
    lh = lakehouse(spark, source_dir, "load")
    window = lh.window("full")
    wh = Warehouse(spark, f"{lh.workspace}/warehouse")
    load_window(lh, wh, window)
    lh.report("batches", wh.batches())
    lh.report("batch_counts", batch_count_table(wh))
    return R.revenue_x_sentiment(wh.read("fact_sales"), wh.read("fact_sentiment"),
                                 wh.read("dim_product"))


def load_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load stopped after fact_sales and before its batch row, then retried."""
    lh = lakehouse(spark, source_dir, "load")
    wh = Warehouse(spark, f"{lh.workspace}/warehouse")
    window = lh.window("full")
    load_window(lh, wh, window, SALES_TABLES, stop_after="fact_sales")
    if wh.read("fact_sales") is not None and wh.read("fact_sales").count() != 0:
        raise RuntimeError("an unfinished batch is visible")
    load_window(lh, wh, window, SALES_TABLES)
    return wh.read("fact_sales").select("sales_line_id", F.col("batch_key").cast("bigint").alias("batch_id"),
                                        "line_total")


def upsert_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers known by 2022-12-31 stored first, then all customers upserted."""
    lh = lakehouse(spark, source_dir, "load")
    wh = Warehouse(spark, f"{lh.workspace}/warehouse")
    customers = lh.conformed("shoppers")
    early = dim_customer(customers.where(F.col("modifieddate") < F.lit(dt.date(2023, 1, 1))))
    wh.load({"dim_customer": early}, FIRST_CUTOFF, f"full<= {FIRST_CUTOFF:%Y-%m-%d}",
            loaded_at=LOAD_TIME)
    last = lh.bounds()[1]
    wh.load({"dim_customer": dim_customer(customers)}, last, f"full<= {last:%Y-%m-%d}",
            loaded_at=LOAD_TIME)
    return wh.read("dim_customer").select(
        "customer_key", "customer_id", "customer_type", "territory_id",
        F.col("batch_key").cast("bigint").alias("added_in_batch"))


def upsert_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts of batch 2 inserted after a first batch up to 2022-12-31."""
    _, wh = _two_batches(spark, source_dir, SALES_TABLES)
    return wh.read("fact_sales").where(F.col("batch_key") == 2).select(
        "sales_line_id", "sales_key", F.col("batch_key").cast("bigint").alias("batch_id"),
        "date_key", "line_total")


def inventory_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock snapshots accumulating under an (inv_bk, date_key) key.

    Batch 2 re-reads the same stock with modification dates 30 days later,
    standing for a later snapshot of the same export.
    """
    lh = lakehouse(spark, source_dir, "load")
    wh = Warehouse(spark, f"{lh.workspace}/warehouse")
    window = lh.window("full")
    inv_tables = ["dim_date", "dim_product", "dim_location", "fact_inventory"]
    key = {"fact_inventory": ("inv_bk", "date_key")}
    load_window(lh, wh, window, inv_tables, fact_keys=key)
    later = Lakehouse(spark, lh.source_dir, f"{lh.workspace}/later")
    later._tables["silver/stock"] = lh.stock().withColumn(
        "modifieddate", F.col("modifieddate") + F.expr("INTERVAL 30 DAYS"))
    for name in ["silver/sales", "silver/sentiment", "silver/locations"]:
        later._tables[name] = {"silver/sales": lh.sales, "silver/sentiment": lh.posts,
                               "silver/locations": lh.locations}[name]()
    for name in ["silver/products", "silver/product_subcategories",
                 "silver/product_categories"]:
        later._tables[name] = lh.conformed(name.split("/")[1])
    later._bounds = lh.bounds()
    load_window(later, wh, window, inv_tables, fact_keys=key)
    return wh.read("fact_inventory").select(
        "inv_bk", "date_key", F.col("batch_key").cast("bigint").alias("batch_id"),
        "quantity_on_hand")



def _over(sql: str, select: str) -> str:
    return f"WITH f AS ({sql})\n{select}"


def _warehouse_sql():
    from lakewright.jobs import gold as G
    fs, fsent, finv = G.FACT_SALES_SQL, G.FACT_SENTIMENT_SQL, G.FACT_INVENTORY_SQL
    dims = {"dim_date": G.DIM_DATE_SQL, "dim_product": G.DIM_PRODUCT_SQL,
            "dim_customer": G.DIM_CUSTOMER_SQL, "dim_territory": G.DIM_TERRITORY_SQL,
            "dim_channel": "SELECT * FROM (VALUES (1), (2)) v(channel_key)",
            "dim_source": G.DIM_SOURCE_SQL,
            "dim_aspect": "SELECT * FROM (VALUES (1), (2), (3), (4), (5), (6)) v(aspect_key)",
            "dim_sentiment": "SELECT * FROM (VALUES (1), (2), (3)) v(sentiment_key)",
            "dim_author": G.DIM_AUTHOR_SQL, "dim_tweet_context": G.DIM_TWEET_CONTEXT_SQL,
            "dim_location": G.DIM_LOCATION_SQL}
    facts = {"fact_sales": fs, "fact_sentiment": fsent, "fact_inventory": finv}
    counts = "\nUNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM ({q})"
                                 for n, q in {**dims, **facts}.items())
    return fs, fsent, finv, dims, facts, counts


_FS, _FSENT, _FINV, _DIMS, _FACTS, _COUNTS = _warehouse_sql()

TWO_WINDOW_LOAD_SQL = _over(_FS, r"""
SELECT sales_line_id, CASE WHEN date_key <= 20221231 THEN 1 ELSE 2 END AS batch_id,
       date_key, line_total
FROM f
""")

# All columns but sales_key, which is any number above those of the first batch.
UPSERT_FACT_SQL = _over(_FS, r"""
SELECT sales_line_id, 2 AS batch_id, date_key, line_total
FROM f WHERE date_key > 20221231
""")

LOAD_RETRY_SQL = _over(_FS, "SELECT sales_line_id, 1 AS batch_id, line_total FROM f")

BATCH_OVER_BATCH_SQL = _over(_FS, r"""
, b AS (
  SELECT CASE WHEN date_key <= 20221231 THEN 1 ELSE 2 END AS batch_id, count(*) AS rows,
         CAST(sum(line_total) AS DECIMAL(28,4)) AS revenue
  FROM f GROUP BY 1
), labels AS (
  SELECT 1 AS batch_id, 'full<= 2022-12-31' AS window_label
  UNION ALL
  SELECT 2, 'full<= ' || strftime(CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE), '%Y-%m-%d')
  FROM f
)
SELECT l.batch_id, l.window_label, coalesce(b.rows, 0) AS rows,
       coalesce(b.revenue, 0)::DECIMAL(28,4) AS revenue,
       sum(coalesce(b.rows, 0)) OVER (ORDER BY l.batch_id) AS cumulative_rows,
       CAST(sum(coalesce(b.revenue, 0)) OVER (ORDER BY l.batch_id) AS DECIMAL(28,4)) AS cumulative_revenue
FROM labels l LEFT JOIN b USING (batch_id)
""")

GOLD_BUILD_SQL = _COUNTS

WAREHOUSE_LOAD_SQL = ("SELECT 'dim_batch' AS table_name, 1 AS rows_added UNION ALL "
                      "SELECT table_name, rows FROM (" + _COUNTS + ")")

BATCH_COUNTS_SQL = (
    "SELECT 'dim_batch' AS table_name, CAST(NULL AS BIGINT) AS batch_id, 2 AS rows\n"
    "UNION ALL SELECT table_name, CAST(NULL AS BIGINT), rows FROM (" + _COUNTS + ")\n"
    "UNION ALL SELECT 'fact_sales', CASE WHEN date_key <= 20221231 THEN 1 ELSE 2 END, count(*) "
    "FROM (" + _FS + ") GROUP BY 2\n"
    "UNION ALL SELECT 'fact_sentiment', CASE WHEN date_key <= 20221231 THEN 1 ELSE 2 END, count(*) "
    "FROM (" + _FSENT + ") GROUP BY 2\n"
    "UNION ALL SELECT 'fact_inventory', 1, count(*) FROM (" + _FINV + ")")

UPSERT_DIM_SQL = r"""
WITH c AS (
  SELECT DISTINCT ON (customerid) customerid, personid, storeid, territoryid,
         CASE WHEN regexp_full_match(trim(modifieddate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?')
              THEN TRY_CAST(trim(modifieddate) AS TIMESTAMP) END AS ts
  FROM shoppers WHERE customerid IS NOT NULL
), b AS (
  SELECT *, CASE WHEN ts < TIMESTAMP '2023-01-01 00:00:00' THEN 1 ELSE 2 END AS added_in_batch FROM c
), k AS (
  SELECT *, row_number() OVER (PARTITION BY added_in_batch ORDER BY customerid)
            + CASE WHEN added_in_batch = 2
                   THEN (SELECT count(*) FROM b WHERE added_in_batch = 1) ELSE 0 END AS customer_key
  FROM b
)
SELECT customer_key, customerid AS customer_id,
       CASE WHEN personid IS NOT NULL THEN 'Individual'
            WHEN storeid IS NOT NULL THEN 'Store' ELSE 'Unknown' END AS customer_type,
       territoryid AS territory_id, added_in_batch
FROM k
UNION ALL SELECT -1, NULL, 'Unknown', NULL, 1
"""


def _snapshots_sql() -> str:
    from lakewright.jobs import gold as G
    first = G.FACT_INVENTORY_SQL
    return (
        "WITH f AS (" + first + ")\n"
        "SELECT inv_bk, date_key, 1 AS batch_id, quantity_on_hand FROM f\n"
        "UNION ALL\n"
        "SELECT inv_bk, CAST(strftime(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') "
        "+ INTERVAL 30 DAY, '%Y%m%d') AS BIGINT), 2, quantity_on_hand FROM f WHERE date_key <> -1")


INVENTORY_SNAPSHOTS_SQL = _snapshots_sql()


def _publish_sql() -> str:
    from lakewright.plans.model import CONTRACT
    cols = "\nUNION ALL ".join(f"SELECT '{n}' AS table_name, '{','.join(c.columns)}' AS columns"
                               for n, c in CONTRACT.items())
    return (f"WITH c AS ({cols}), n AS ({_COUNTS})\n"
            "SELECT table_name, columns, rows FROM c JOIN n USING (table_name)")


MODEL_PUBLISH_SQL = _publish_sql()

LAKEHOUSE_BUILD_SQL = (
    "SELECT table_name, rows FROM (" + _COUNTS + ") WHERE table_name LIKE 'dim_%'\n"
    "UNION ALL SELECT 'fact_sales', count(*) FROM (" + _FS + ") "
    "WHERE date_key BETWEEN 20240601 AND 20240630\n"
    "UNION ALL SELECT 'fact_sentiment', count(*) FROM (" + _FSENT + ") "
    "WHERE date_key BETWEEN 20240601 AND 20240630\n"
    "UNION ALL SELECT 'fact_inventory', count(*) FROM (" + _FINV + ") "
    "WHERE date_key BETWEEN 20240601 AND 20240630")


def _violations_sql() -> str:
    from lakewright.plans.model import (CONTRACT, DIMENSION_ORDER, FACT_ORDER,
                                        NUMERIC_PRECISION, TEXT_LENGTHS, key_columns)
    fixed = {"dim_channel": "SELECT * FROM (VALUES (1, 'Online'), (2, 'Offline')) v(channel_key, channel_name)",
             "dim_aspect": "SELECT * FROM (VALUES (1, 'Quality'), (2, 'Delivery'), (3, 'Price'), "
                           "(4, 'Service'), (5, 'Durability'), (6, 'General')) v(aspect_key, aspect_name)",
             "dim_sentiment": "SELECT * FROM (VALUES (1, 'positive', 1), (2, 'neutral', 0), "
                              "(3, 'negative', -1)) v(sentiment_key, sentiment_label, sentiment_score)"}
    tables = {**{n: q for n, q in _DIMS.items() if n not in fixed}, **fixed}
    for name in FACT_ORDER:
        c = CONTRACT[name]
        order = ", ".join(c.natural_key)
        tables[name] = (f"SELECT *, row_number() OVER (ORDER BY {order}) AS {c.primary_key} "
                        f"FROM ({_FACTS[name]})")
    parts = []
    for name in DIMENSION_ORDER + FACT_ORDER:
        c = CONTRACT[name]
        keys = key_columns(name)
        null_key = " OR ".join(f"{k} IS NULL" for k in keys)
        longs = [col for col in c.columns if col in TEXT_LENGTHS]
        too_long = " OR ".join(f"coalesce(length({col}) > {TEXT_LENGTHS[col]}, false)"
                               for col in longs) or "false"
        nums = [col for col in c.columns if col in NUMERIC_PRECISION]
        out = " OR ".join(
            f"coalesce(abs({col}) >= 1e{NUMERIC_PRECISION[col][0] - NUMERIC_PRECISION[col][1]}, false)"
            for col in nums) or "false"
        q = tables[name]
        parts.append(
            f"SELECT '{name}' AS table_name, unnest(['null_key', 'duplicate_key', 'too_long', "
            f"'out_of_precision']) AS \"check\", unnest([count(*) FILTER (WHERE {null_key}), "
            f"count({c.primary_key}) - count(DISTINCT {c.primary_key}), "
            f"count(*) FILTER (WHERE {too_long}), count(*) FILTER (WHERE {out})]) AS violations "
            f"FROM ({q})")
    return "\nUNION ALL ".join(parts)


CONTRACT_VIOLATIONS_SQL = _violations_sql()
