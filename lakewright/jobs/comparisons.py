"""Reports that put the facts, or an export and its loaded table, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.coerce import line_total
from lakewright.jobs.common import lakehouse
from lakewright.jobs.conforming import LINE_TOTAL_SQL
from lakewright.jobs.gold import DIM_PRODUCT_SQL, FACT_INVENTORY_SQL, FACT_SALES_SQL, FACT_SENTIMENT_SQL
from lakewright.jobs.silver import SALES_SILVER_SQL
from lakewright.plans import reports as R


def product_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, sentiment and stock of every product side by side."""
    g = lakehouse(spark, source_dir, "report").tables(["fact_sales", "fact_sentiment", "fact_inventory", "dim_product"])
    return R.product_scorecard(g["fact_sales"], g["fact_sentiment"], g["fact_inventory"], g["dim_product"])


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose exported lines were lost or counted twice on the way to the sales table."""
    lh = lakehouse(spark, source_dir, "report")
    lines = lh.typed("order_lines").dropDuplicates(["salesorderdetailid"])
    total = line_total("orderqty", "unitprice", "unitpricediscount")
    return R.sales_reconciliation(lines.select("salesorderid", total.alias("line_total")), lh.sales())


PRODUCT_SCORECARD_SQL = f"""
WITH s AS ({FACT_SALES_SQL}), t AS ({FACT_SENTIMENT_SQL}), i AS ({FACT_INVENTORY_SQL}), p AS ({DIM_PRODUCT_SQL}),
k AS (SELECT product_key FROM s UNION SELECT product_key FROM t UNION SELECT product_key FROM i)
SELECT product_key, product_name, category,
       (SELECT sum(order_qty) FROM s WHERE s.product_key = k.product_key)::BIGINT AS units,
       (SELECT sum(line_total) FROM s WHERE s.product_key = k.product_key)::DECIMAL(38,4) AS revenue,
       (SELECT count(*) FROM t WHERE t.product_key = k.product_key) AS tweets,
       (SELECT avg(sentiment_score) FROM t WHERE t.product_key = k.product_key) AS avg_sentiment,
       (SELECT sum(quantity_on_hand) FROM i WHERE i.product_key = k.product_key)::BIGINT AS on_hand
FROM k LEFT JOIN p USING (product_key)
"""

SALES_RECONCILIATION_SQL = f"""
WITH e AS (SELECT l.salesorderid, t.line_total
           FROM ({LINE_TOTAL_SQL}) t
           JOIN (SELECT DISTINCT salesorderdetailid, salesorderid FROM order_lines) l USING (salesorderdetailid)),
s AS ({SALES_SILVER_SQL}),
a AS (SELECT salesorderid, count(*) AS n, sum(line_total) AS total FROM e GROUP BY 1),
b AS (SELECT salesorderid, count(*) AS n, sum(line_total) AS total, bool_or(truncated_flag) AS cut FROM s GROUP BY 1)
SELECT salesorderid, coalesce(a.n, 0) AS exported_lines, coalesce(b.n, 0) AS loaded_lines,
       a.total AS exported_total, b.total AS loaded_total, coalesce(b.cut, false) AS truncated,
       CASE WHEN coalesce(b.n, 0) = coalesce(a.n, 0) THEN 'complete' WHEN b.n IS NULL THEN 'missing'
            WHEN b.n < coalesce(a.n, 0) THEN 'partial' ELSE 'surplus' END AS status
FROM a FULL JOIN b USING (salesorderid)
"""
