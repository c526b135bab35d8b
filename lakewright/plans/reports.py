"""Business questions over the model: revenue, sentiment, margin and stock.

Facts are aggregated to their dimension key first (combined map-side), and
only the per-key totals meet the dimension, so no join sees fact-sized rows
and no row is multiplied. Cross-fact reports aggregate each fact to the
shared attribute before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mean_3_places(total, count) -> F.Column:
    """``total / count`` rounded half-up (away from zero) to 3 places, exactly,
    from whole numbers: sign x floor((|total| x 2000 + count) / (2 x count)) / 1000."""
    t = total.cast("bigint")
    n = count.cast("bigint")
    scaled = F.floor((F.abs(t) * 2000 + n) / (n * 2))
    return (F.signum(t) * scaled / 1000).cast("double")


def _by_category(per_product: DataFrame, dim_product: DataFrame) -> DataFrame:
    return per_product.join(dim_product.select("product_key", "category"), "product_key")


def revenue_x_sentiment(fact_sales: DataFrame, fact_sentiment: DataFrame,
                        dim_product: DataFrame) -> DataFrame:
    """Per category: revenue, mean sentiment score (3 places) and post count."""
    sales = fact_sales.groupBy("product_key").agg(F.sum("line_total").alias("revenue"))
    sales = _by_category(sales, dim_product).groupBy("category").agg(
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"))
    posts = fact_sentiment.groupBy("product_key").agg(
        F.sum("sentiment_score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    posts = _by_category(posts, dim_product).groupBy("category").agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("tweets"))
    posts = posts.select("category", mean_3_places(F.col("_s"), F.col("tweets")).alias("avg_sentiment"),
                         F.col("tweets").cast("bigint").alias("tweets"))
    return sales.join(posts, "category").select("category", "revenue", "avg_sentiment", "tweets") \
        .orderBy(F.col("revenue").desc_nulls_last(), "category")


def revenue_by_product(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    per = fact_sales.groupBy("product_key").agg(
        F.sum("line_total").cast("decimal(28,4)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    return per.join(dim_product.select("product_key", "product_name", "category", "subcategory"),
                    "product_key", "left") \
        .select("product_key", "product_name", "category", "subcategory", "revenue", "lines")


def revenue_by_channel(fact_sales: DataFrame, dim_channel: DataFrame) -> DataFrame:
    per = fact_sales.groupBy("channel_key").agg(
        F.sum("line_total").cast("decimal(28,4)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sales_order_id").alias("orders"))
    return per.join(F.broadcast(dim_channel), "channel_key") \
        .select("channel_name", "revenue", "lines", "orders")


def revenue_by_territory(fact_sales: DataFrame, dim_territory: DataFrame) -> DataFrame:
    per = fact_sales.groupBy("territory_key").agg(
        F.sum("line_total").cast("decimal(28,4)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    return per.join(dim_territory.select("territory_key", "territory_name", "territory_group"),
                    "territory_key", "left") \
        .select("territory_key", "territory_name", "territory_group", "revenue", "lines")


def _median(df: DataFrame, col: str):
    """Exact median of ``col``: the middle value, or the mean of the two."""
    w = Window.orderBy(F.col(col))
    ranked = df.select(col, F.row_number().over(w).alias("_r"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    middle = ranked.where((F.col("_r") == F.floor((F.col("_n") + 1) / 2))
                          | (F.col("_r") == F.ceil((F.col("_n") + 1) / 2)))
    return middle.agg(F.avg(col).alias("m")).first()["m"]


def category_quadrants(rxs: DataFrame) -> DataFrame:
    """Champion, at risk, niche or laggard by median revenue and sentiment.

    The input holds one row per product category, a set bounded by the
    catalogue, so its two medians are computed with plain windows and come
    back to the driver as two values.
    """
    rev_med = _median(rxs, "revenue")
    sent_med = _median(rxs, "avg_sentiment")
    high_rev = F.col("revenue") >= F.lit(rev_med)
    high_sent = F.col("avg_sentiment") >= F.lit(sent_med)
    quadrant = (F.when(high_rev & high_sent, "champion").when(high_rev, "at_risk")
                .when(high_sent, "niche").otherwise("laggard"))
    return rxs.select("category", "revenue", "avg_sentiment", quadrant.alias("quadrant"))


def aspect_pain_points(fact_sentiment: DataFrame, dim_aspect: DataFrame) -> DataFrame:
    per = fact_sentiment.groupBy("aspect_key").agg(
        F.count_if(F.col("sentiment_key") == 3).alias("negative_tweets"),
        F.count(F.lit(1)).alias("tweets"))
    j = F.broadcast(dim_aspect).join(per, "aspect_key", "left")
    neg = F.coalesce("negative_tweets", F.lit(0)).cast("bigint")
    tw = F.coalesce("tweets", F.lit(0)).cast("bigint")
    return j.select("aspect_name", neg.alias("negative_tweets"), tw.alias("tweets"),
                    F.when(tw > 0, neg / tw).cast("double").alias("negative_share"))


def product_margin(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, cost at standard cost, margin and margin share per product."""
    counts = F.col("order_qty").isNotNull() & F.col("line_total").isNotNull()
    per = fact_sales.groupBy("product_key").agg(F.sum(F.when(counts, F.col("line_total"))).alias("revenue"),
                                                F.sum(F.when(counts, F.col("order_qty"))).alias("_qty"))
    j = per.join(dim_product.select("product_key", "product_name", "standard_cost"),
                 "product_key", "left")
    cost = (F.col("_qty").cast("decimal(20,0)") * F.col("standard_cost")).cast("decimal(38,4)")
    revenue = F.col("revenue").cast("decimal(28,4)")
    margin = (revenue - cost).cast("decimal(38,4)")
    return j.select("product_key", "product_name", revenue.alias("revenue"), cost.alias("cost"),
                    margin.alias("margin"),
                    F.when(revenue != 0, margin.cast("double") / revenue.cast("double"))
                    .alias("margin_pct"))


def stock_by_location(fact_inventory: DataFrame, dim_location: DataFrame) -> DataFrame:
    per = fact_inventory.groupBy("location_key").agg(
        F.sum("quantity_on_hand").cast("bigint").alias("quantity_on_hand"),
        F.count_distinct("product_key").alias("products"),
        F.count(F.lit(1)).alias("rows"))
    return per.join(dim_location.select("location_key", "location_name"), "location_key", "left") \
        .select("location_key", "location_name", "quantity_on_hand", "products", "rows")


def inventory_turnover(fact_sales: DataFrame, fact_inventory: DataFrame,
                       dim_product: DataFrame) -> DataFrame:
    """Cost of goods sold over mean quantity on hand, per category."""
    sold = fact_sales.groupBy("product_key").agg(F.sum("order_qty").alias("_qty"))
    sold = sold.join(dim_product.select("product_key", "category", "standard_cost"), "product_key")
    cogs = sold.groupBy("category").agg(
        F.sum(F.col("_qty").cast("decimal(20,0)") * F.col("standard_cost"))
        .cast("decimal(38,4)").alias("cogs"))
    held = fact_inventory.groupBy("product_key").agg(
        F.sum("quantity_on_hand").alias("_s"), F.count("quantity_on_hand").alias("_c"))
    held = _by_category(held, dim_product).groupBy("category").agg(
        (F.sum("_s") / F.sum("_c")).cast("double").alias("avg_on_hand"))
    j = cogs.join(held, "category")
    return j.select("category", "cogs", "avg_on_hand",
                    F.when(F.col("avg_on_hand") != 0,
                           F.col("cogs").cast("double") / F.col("avg_on_hand")).alias("turnover"))


def revenue_by_month(fact_sales: DataFrame, dim_date: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Revenue, lines and orders per calendar month and channel.

    The fact is reduced to (date_key, channel_key) first; orders are counted
    per month after that, from distinct (month, channel, order) triples.
    """
    days = dim_date.select("date_key", "year", "month")
    lines = fact_sales.groupBy("date_key", "channel_key").agg(
        F.sum("line_total").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    per = lines.join(days, "date_key").groupBy("year", "month", "channel_key").agg(
        F.sum("_rev").cast("decimal(28,4)").alias("revenue"), F.sum("_n").alias("lines"))
    orders = fact_sales.select("date_key", "channel_key", "sales_order_id").distinct() \
        .join(days, "date_key").groupBy("year", "month", "channel_key") \
        .agg(F.count_distinct("sales_order_id").alias("orders"))
    return per.join(orders, ["year", "month", "channel_key"]) \
        .join(F.broadcast(dim_channel), "channel_key") \
        .select("year", "month", "channel_name", "revenue", "lines", "orders")


def product_scorecard(fact_sales: DataFrame, fact_sentiment: DataFrame, fact_inventory: DataFrame,
                      dim_product: DataFrame) -> DataFrame:
    """Sales, sentiment and stock of every product that any fact refers to.

    Each fact is reduced to one row per product before the three are put
    together, so no fact multiplies another.
    """
    empty = {"units": "bigint", "revenue": "decimal(38,4)", "tweets": "bigint", "_score": "double",
             "_scored": "bigint", "on_hand": "bigint"}

    def totals(fact: DataFrame, **sums) -> DataFrame:
        per = fact.groupBy("product_key").agg(*[v.alias(k) for k, v in sums.items()])
        return per.select("product_key", *[(F.col(c) if c in sums else F.lit(None)).cast(t).alias(c)
                                           for c, t in empty.items()])
    parts = totals(fact_sales, units=F.sum("order_qty"), revenue=F.sum("line_total")) \
        .unionByName(totals(fact_sentiment, tweets=F.count("*"), _score=F.sum("sentiment_score"),
                            _scored=F.count("sentiment_score"))) \
        .unionByName(totals(fact_inventory, on_hand=F.sum("quantity_on_hand")))
    per = parts.groupBy("product_key").agg(*[F.sum(c).cast(t).alias(c) for c, t in empty.items()])
    return per.join(dim_product.select("product_key", "product_name", "category"), "product_key", "left") \
        .select("product_key", "product_name", "category", "units", "revenue",
                F.coalesce("tweets", F.lit(0)).cast("bigint").alias("tweets"),
                F.when(F.col("_scored") > 0, F.col("_score") / F.col("_scored")).alias("avg_sentiment"),
                "on_hand")


def sales_reconciliation(exported: DataFrame, loaded: DataFrame) -> DataFrame:
    """Exported order lines against loaded sales lines, per order.

    ``exported`` has salesorderid and line_total, ``loaded`` also truncated_flag.
    Orders present on one side only are kept.
    """
    def totals(lines: DataFrame, side: str, *more) -> DataFrame:
        return lines.groupBy("salesorderid").agg(
            F.count("*").alias(f"{side}_lines"), F.sum("line_total").cast("decimal(38,4)").alias(f"{side}_total"), *more)
    both = totals(exported, "exported").join(
        totals(loaded, "loaded", F.max("truncated_flag").alias("truncated")), "salesorderid", "full")
    was, now = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("exported_lines", "loaded_lines"))
    status = F.when(now == was, "complete").when(now == 0, "missing").when(now < was, "partial").otherwise("surplus")
    return both.select("salesorderid", was.alias("exported_lines"), now.alias("loaded_lines"), "exported_total",
                       "loaded_total", F.coalesce("truncated", F.lit(False)).alias("truncated"), status.alias("status"))
