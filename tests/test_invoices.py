"""Invoice extraction on hand-written pages, and the render-parse round trip."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakewright.jobs import silver
from lakewright.plans import invoices as I
from lakewright.plans.documents import invoice_assemble, invoice_text
from lakewright.plans.lakehouse import Lakehouse

# Made-up invoice pages for the test.
PAGE = """Acme INVOICE
Invoice #:  SO100
PO #: PO1
Order date: 2024-13-45
Due date: 2024-01-20
BILL TO Ship date: -
Customer #11 (Acct AC-000000011) Ship via: CARGO 5
Territory: North
Product Product No. Qty Unit Price Disc Line Total
Road Bike, 52 RB-1-52 2 $1,234.50 5% $2,345.55
  note: backordered
Helmet HE-2 1 $10.00 - $10.00
... additional line items truncated ...
Subtotal $2,355.55
Tax $1.00
Freight $2.00
Total Due $2,358.55"""
STORE_PAGE = PAGE.replace("SO100", "SO200").replace("Customer #11 (Acct AC-000000011)",
                                                      "Bike World Ltd")


def pages(spark, rows):
    return spark.createDataFrame(rows, "path string, source_page bigint, text string")


def test_headers_and_lines(spark):
    p = pages(spark, [("a.pdf", 1, "cover page"), ("a.pdf", 2, PAGE), ("a.pdf", 3, PAGE),
                      ("b.pdf", 1, STORE_PAGE), ("b.pdf", 2, "")])
    parsed = I.parse_pages(I.kept_pages(p))
    h = {r["salesorderid"]: r for r in I.invoice_headers(parsed).collect()}
    assert sorted(h) == [100, 200]
    a = h[100]
    assert a["source_page"] == 2 and a["po"] == "PO1"
    assert a["order_date"] is None and a["due_date"] == dt.date(2024, 1, 20)
    assert a["ship_date"] is None and a["ship_via"] == "CARGO 5" and a["territory"] == "North"
    assert a["salesperson"] is None
    assert (a["customer_id"], a["customer_account"]) == (11, "AC-000000011")
    assert (a["subtotal"], a["tax"], a["freight"], a["total_due"]) == (
        Decimal("2355.55"), Decimal("1.00"), Decimal("2.00"), Decimal("2358.55"))
    assert a["truncated_flag"] and a["line_item_count"] == 2
    assert h[200]["customer_id"] is None
    lines = I.invoice_lines(parsed).where(F.col("salesorderid") == 100).orderBy("line_no").collect()
    assert [(r["line_no"], r["product_name"], r["product_number"], r["qty"], r["unit_price"],
             r["disc_pct"], r["line_total"]) for r in lines] == [
        (1, "Road Bike, 52", "RB-1-52", 2, Decimal("1234.50"), Decimal("0.05"),
         Decimal("2345.55")),
        (2, "Helmet", "HE-2", 1, Decimal("10.00"), Decimal("0"), Decimal("10.00"))]


def test_zero_invoices_is_fatal(spark):
    import pytest
    p = pages(spark, [("a.pdf", 1, "nothing here")])
    parsed = I.parse_pages(I.kept_pages(p))
    with pytest.raises(I.NoInvoicesError):
        I.parse_report(p, I.invoice_headers(parsed))


def test_render_then_parse_round_trip(spark):
    headers = spark.createDataFrame(
        [(1, "2024-01-05 00:00:00.000", "2024-01-17 00:00:00.000", None, " False ", 7,
          "AC-000000007", "279.0", 3),
         (2, "2024-02-30 00:00:00.000", "2024-03-01 00:00:00.000", "2024-03-05 00:00:00.000",
          "false", 8, "AC-000000008", None, 99)],
        "salesorderid bigint, orderdate string, duedate string, shipdate string, "
        "onlineorderflag string, customerid bigint, accountnumber string, salespersonid string, "
        "territoryid bigint")
    lines = spark.createDataFrame(
        [(1, i, 500 + (i % 3), "3", "1234.5678" if i % 2 else None, "0.05" if i % 4 == 0 else None)
         for i in range(1, 19)] + [(2, 100, 999, "2", "10", None)],
        "salesorderid bigint, salesorderdetailid bigint, productid bigint, orderqty string, "
        "unitprice string, unitpricediscount string")
    products = spark.createDataFrame(
        [(500, "A very long product name that goes past the printed width", "P-500", "99.99"),
         (501, "Short ", "P-501", "5.00"), (502, "Mid", "P-502", "1,5")],
        "productid bigint, name string, productnumber string, listprice string")
    territories = spark.createDataFrame([(3, "North")], "territoryid bigint, name string")
    inv = invoice_assemble(headers, lines, products, territories)
    text = invoice_text(inv, max_lines=15)
    p = text.select(F.lit("x.pdf").alias("path"), F.col("salesorderid").alias("source_page"),
                    F.col("text"))
    parsed = I.parse_pages(I.kept_pages(p))
    h = {r["salesorderid"]: r for r in I.invoice_headers(parsed).collect()}
    assert h[1]["customer_id"] == 7 and h[1]["customer_account"] == "AC-000000007"
    assert h[1]["order_date"] == dt.date(2024, 1, 5) and h[1]["ship_date"] is None
    assert h[2]["order_date"] is None and h[2]["line_item_count"] == 1
    assert h[1]["truncated_flag"] and not h[2]["truncated_flag"]
    want = {r["salesorderid"]: r["lines"] for r in inv.collect()}
    sub = sum(x["line_total"] for x in want[1] if x["line_total"] is not None)
    assert h[1]["subtotal"] == sub.quantize(Decimal("0.01"))
    got = I.invoice_lines(parsed).where(F.col("salesorderid") == 1).orderBy("line_no").collect()
    assert len(got) == 15
    for g, w in zip(got, want[1][:15]):
        assert g["product_name"] == w["product_name"][:38].strip()
        assert g["product_number"] == w["product_number"] and g["qty"] == w["qty"]
        # A line with no price anywhere prints as $0.00.
        assert g["unit_price"] == (w["unit_price"] or Decimal(0)).quantize(Decimal("0.01"))
        assert g["disc_pct"] == (w["discount"] * 100).quantize(Decimal("1")) / 100
        assert g["line_total"] == (w["line_total"] or Decimal(0)).quantize(Decimal("0.01"))


def test_unchanged_invoices_are_not_parsed_again(spark, scratch):
    pages = spark.createDataFrame([("a.pdf", 1, PAGE)], "path string, source_page bigint, text string")
    pages.write.parquet(f"{scratch}/in/invoice_pages.parquet")

    def refreshed():
        return Lakehouse(spark, f"{scratch}/in", f"{scratch}/lake").refresh_invoices()
    assert refreshed() and not refreshed()
    assert silver.invoice_silver(spark, f"{scratch}/in", f"{scratch}/lake").count() == 1
    pages.withColumn("text", F.lit(STORE_PAGE)).write.mode("append").parquet(f"{scratch}/in/invoice_pages.parquet")
    assert refreshed()
    assert silver.invoice_silver(spark, f"{scratch}/in", f"{scratch}/lake").count() == 2


def test_each_invoice_row_is_split_once(spark):
    parsed = spark.createDataFrame([(1, ["Lamp LA-1 2 $1,234.50 5% $2,345.55"])], "salesorderid bigint, line_rows array<string>")
    lines = I.explode_lines(parsed)
    assert str(lines._jdf.queryExecution().optimizedPlan()).count("split(_row") == 1
    row = lines.first()
    assert (row.product_name, row.product_number, row.qty) == ("Lamp", "LA-1", 2)
    assert [str(v) for v in (row.unit_price, row.disc_pct, row.line_total)] == ["1234.5000", "0.0500", "2345.5500"]


def test_product_names_need_a_search_only_between_wide_gaps(spark):
    rows = ["HL Vista Rim - Red, L  RI-1 2 $1.00 - $2.00", "HL Vista Rim - Red, L RI-1 2 $1.00 - $2.00",
            "HL  Vista Rim RI-1 2 $1.00 - $2.00", "HL Vista\tRim\tRI-1 2 $1.00 - $2.00", "A B 1 $1.00 5% $0.95"]
    lines = I.explode_lines(spark.createDataFrame([(1, rows)], "salesorderid bigint, line_rows array<string>"))
    assert [r.product_name for r in lines.orderBy("line_no").collect()] == [
        "HL Vista Rim - Red, L", "HL Vista Rim - Red, L", "HL  Vista Rim", "HL Vista\tRim", "A"]
    plan = str(lines._jdf.queryExecution().optimizedPlan())
    assert plan.index("Contains(_row") < plan.index("regexp_replace(_row") < plan.index("substring_index(_row")


def test_kept_pages_are_parsed_by_all_tasks_of_a_shuffle(spark):
    # Numbered copies of the made-up page: a few short texts, which Spark would give to one task.
    pages = spark.createDataFrame([(f"p{i}", 1, PAGE.replace("SO100", f"SO{i}")) for i in range(100)],
                                  "path string, source_page bigint, text string")
    parsed = I.parse_pages(I.kept_pages(pages))
    assert parsed.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert parsed.count() == 100
