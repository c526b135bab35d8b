"""Offline invoices as documents: assembly from the order exports, customer
labels, addresses, and rendering to printable page text.

Rendering is the inverse of the extraction in ``invoices``: parsing a
rendered page gives back its header fields and its first ``max_lines``
lines, with money in cents, discounts in whole percents and names cut to
the printed width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.coerce import (decimal_text, line_total, strip_unicode, strip_ws,
                                         timestamp_text, whole_number)

NAME_WIDTH = 38
MAX_LINES = 15
SELLER = "Larkspur Cycle Supply"


def customer_labels(customers: DataFrame, stores: DataFrame | None = None,
                    persons: DataFrame | None = None) -> DataFrame:
    """Printable label per customer: store name, else the person's non-blank
    name parts, else ``Customer #<id>`` with ``(Acct <account>)`` if known.

    ``stores`` has (storeid, name); ``persons`` has (personid, firstname,
    middlename, lastname). Both are optional.
    """
    c = customers
    store_name = F.lit(None).cast("string")
    person_name = F.lit(None).cast("string")
    if stores is not None:
        c = c.join(stores.select(F.col("storeid").alias("_sid"), F.col("name").alias("_store")),
                   c["storeid"] == F.col("_sid"), "left")
        store_name = F.nullif(strip_unicode(F.col("_store")), F.lit(""))
    if persons is not None:
        p = persons.select(F.col("personid").alias("_pid"), "firstname", "middlename", "lastname")
        c = c.join(p, c["personid"] == F.col("_pid"), "left")
        parts = [F.nullif(strip_unicode(F.col(x)), F.lit("")) for x in
                 ("firstname", "middlename", "lastname")]
        person_name = F.nullif(F.concat_ws(" ", *parts), F.lit(""))
    acct = F.nullif(strip_unicode(F.col("accountnumber")), F.lit(""))
    fallback = F.concat(F.lit("Customer #"), F.col("customerid").cast("string"),
                        F.coalesce(F.concat(F.lit(" (Acct "), acct, F.lit(")")), F.lit("")))
    return c.withColumn("label", F.coalesce(store_name, person_name, fallback))


def address_lines(addresses: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Street lines then ``city, state postal`` per address.

    ``addresses`` has (addressid, addressline1, addressline2, city,
    stateprovinceid, postalcode); ``states`` has (stateprovinceid, name). An
    unresolved numeric state id is hidden; blank parts are dropped.
    """
    a = addresses
    state = F.col("stateprovinceid").cast("string")
    if states is not None:
        a = a.join(states.select(F.col("stateprovinceid").alias("_spid"),
                                 F.col("name").alias("_state")),
                   a["stateprovinceid"] == F.col("_spid"), "left")
        state = F.coalesce(F.col("_state"), state)
    state = F.when(strip_ws(state).rlike("^[0-9]+$"), None).otherwise(strip_ws(state))
    city = F.nullif(strip_ws(F.col("city")), F.lit(""))
    region = F.nullif(F.concat_ws(" ", F.nullif(state, F.lit("")),
                                  F.nullif(strip_ws(F.col("postalcode")), F.lit(""))), F.lit(""))
    last = F.nullif(F.concat_ws(", ", city, region), F.lit(""))
    lines = F.array_compact(F.array(F.nullif(strip_ws(F.col("addressline1")), F.lit("")),
                                    F.nullif(strip_ws(F.col("addressline2")), F.lit("")), last))
    return a.select("addressid", lines.alias("lines"))


def invoice_assemble(headers: DataFrame, lines: DataFrame, products: DataFrame | None = None,
                     territories: DataFrame | None = None,
                     offline_flag: str = "false") -> DataFrame:
    """One nested invoice per order of a channel, with its sorted lines.

    Inputs are raw exports (text values). Lookups are optional: a missing
    product gives ``Product <id>`` and the id as number, a missing price the
    list price, a missing territory NULL. Lines are gathered per order with
    ``collect_list`` (an order holds tens of lines) and sorted by detail id.
    """
    flag = F.lower(strip_ws(F.col("onlineorderflag")))
    orders = headers.where(flag == offline_flag).dropDuplicates(["salesorderid"]).select(
        "salesorderid",
        F.to_date(timestamp_text("orderdate")).alias("order_date"),
        F.to_date(timestamp_text("duedate")).alias("due_date"),
        F.to_date(timestamp_text("shipdate")).alias("ship_date"),
        F.col("customerid").cast("bigint").alias("customer_id"),
        F.col("accountnumber").alias("account_number"),
        F.col("territoryid").cast("bigint").alias("_territoryid"),
        whole_number(F.col("salespersonid").cast("string")).alias("salesperson_id"))
    if territories is not None:
        t = territories.select(F.col("territoryid").alias("_tid"), F.col("name").alias("territory"))
        orders = orders.join(F.broadcast(t), orders["_territoryid"] == F.col("_tid"), "left") \
            .drop("_tid")
    else:
        orders = orders.withColumn("territory", F.lit(None).cast("string"))

    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ls = lines.repartition(n, "salesorderid").dropDuplicates(["salesorderid", "salesorderdetailid"]) \
        .join(orders.select("salesorderid"), "salesorderid", "left_semi")
    if products is not None:
        p = products.select(F.col("productid").alias("_pid"), F.col("name").alias("_pname"),
                            F.col("productnumber").alias("_pnum"),
                            F.col("listprice").alias("_list"))
        ls = ls.join(p, ls["productid"] == F.col("_pid"), "left")
    else:
        ls = ls.select("*", *[F.lit(None).cast("string").alias(c) for c in ("_pname", "_pnum",
                                                                          "_list")])
    qty = whole_number(F.col("orderqty").cast("string"))
    price = F.coalesce(decimal_text(F.col("unitprice").cast("string")),
                       decimal_text(F.col("_list").cast("string")))
    disc = F.coalesce(decimal_text(F.col("unitpricediscount").cast("string")),
                      F.lit(0).cast("decimal(18,4)"))
    item = F.struct(
        F.col("salesorderdetailid").alias("detail_id"),
        F.coalesce(F.nullif(strip_unicode(F.col("_pname")), F.lit("")),
                   F.concat(F.lit("Product "), F.col("productid").cast("string"))).alias("product_name"),
        F.coalesce(F.col("_pnum"), F.col("productid").cast("string")).alias("product_number"),
        qty.alias("qty"), price.alias("unit_price"), disc.alias("discount"),
        line_total(qty, price, disc).alias("line_total"))
    gathered = ls.groupBy("salesorderid").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    numbered = F.transform(F.col("_items"), lambda x, i: F.struct(
        (i + 1).cast("int").alias("line_no"), x["product_name"].alias("product_name"),
        x["product_number"].alias("product_number"), x["qty"].alias("qty"),
        x["unit_price"].alias("unit_price"), x["discount"].alias("discount"),
        x["line_total"].alias("line_total")))
    out = orders.join(gathered, "salesorderid", "left")
    empty = F.array().cast("array<struct<line_no:int,product_name:string,product_number:string,"
                           "qty:bigint,unit_price:decimal(18,4),discount:decimal(18,4),"
                           "line_total:decimal(18,4)>>")
    return out.select("salesorderid", "order_date", "due_date", "ship_date", "customer_id",
                      "account_number", "territory", "salesperson_id",
                      F.when(F.col("_items").isNull(), empty).otherwise(numbered).alias("lines"))


def _money(c: Column) -> Column:
    """``$1,234.50``: rounded half-up to cents, then grouped."""
    return F.concat(F.lit("$"), F.format_number(F.round(c.cast("decimal(20,4)"), 2), 2))


def _day(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit("-"))


def invoice_text(invoices: DataFrame, max_lines: int = MAX_LINES, seller: str = SELLER) -> DataFrame:
    """Render each assembled invoice as one page of text."""
    shown = F.slice(F.col("lines"), 1, max_lines)

    def row(x):
        disc = F.round(x["discount"] * 100, 0).cast("bigint")
        return F.concat_ws(" ", F.substring(x["product_name"], 1, NAME_WIDTH), x["product_number"],
                           F.coalesce(x["qty"], F.lit(0)).cast("string"),
                           _money(F.coalesce(x["unit_price"], F.lit(0))),
                           F.when(F.coalesce(disc, F.lit(0)) == 0, F.lit("-"))
                           .otherwise(F.concat(disc.cast("string"), F.lit("%"))),
                           _money(F.coalesce(x["line_total"], F.lit(0))))
    subtotal = F.aggregate(F.col("lines"), F.lit(0).cast("decimal(28,4)"),
                           lambda acc, x: (acc + F.coalesce(x["line_total"], F.lit(0))).cast("decimal(28,4)"))
    customer = F.concat(F.lit("Customer #"), F.col("customer_id").cast("string"),
                        F.coalesce(F.concat(F.lit(" (Acct "), F.col("account_number"), F.lit(")")),
                                   F.lit("")))
    parts = [
        F.lit(f"{seller} INVOICE"),
        F.concat(F.lit("Invoice #: SO"), F.col("salesorderid").cast("string")),
        F.lit("PO #: -"),
        F.concat(F.lit("Order date: "), _day(F.col("order_date"))),
        F.concat(F.lit("Due date: "), _day(F.col("due_date"))),
        F.concat(F.lit("BILL TO Ship date: "), _day(F.col("ship_date"))),
        F.concat(customer, F.lit(" Ship via: -")),
        F.concat(F.lit("Territory: "), F.coalesce(F.col("territory"), F.lit("-"))),
        F.when(F.col("salesperson_id").isNotNull(),
               F.concat(F.lit("Salesperson: SP-"), F.col("salesperson_id").cast("string"))),
        F.lit("Product Product No. Qty Unit Price Disc Line Total"),
        F.array_join(F.transform(shown, row), "\n"),
        F.when(F.size("lines") > max_lines, F.lit("... additional line items truncated ...")),
        F.concat(F.lit("Subtotal "), _money(subtotal)),
        F.lit("Thank you for your business."),
    ]
    text = F.concat_ws("\n", *[F.nullif(p, F.lit("")) for p in parts])
    return invoices.select("salesorderid", text.alias("text"))
