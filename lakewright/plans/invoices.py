"""Invoice extraction from page text.

A page holds one printed invoice: header fields, a table of line items and
totals. Extraction is native regex and array expressions over a table of
``(path, source_page, text)`` rows, so it runs in parallel over pages with no
Python on the executors. A page's lines are cut out as an array, filtered to
the rows that parse, and exploded once with their positions as line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.coerce import date_text, strip_ws

INVOICE_NO = r"Invoice #:[ \t]*SO([0-9]+)"
TABLE_HEADER = "Product No."
TOTALS_START = "Subtotal"
TRUNCATION_MARK = "additional line items truncated"
_MONEY = r"[0-9,]++\.[0-9]++"
# name, number, qty, $price, disc ('-' or 'N%'), $total at the end of a row. What follows a field
# or a gap never belongs to it, so neither is tried again at other lengths ('++').
LINE_ROW = (r"^.+?[ \t]++\S++[ \t]++[0-9]++[ \t]++\$" + _MONEY
            + r"[ \t]++(?:-|[0-9]++%)[ \t]++\$" + _MONEY + r"$")


def _first(text: Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` in ``text``, NULL when there is none."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def _money(text: Column, label_pattern: str) -> Column:
    amount = F.regexp_extract(text, label_pattern + r"[ \t]*\$([0-9,]+(\.[0-9]+)?)", 1)
    return F.regexp_replace(amount, ",", "").try_cast("decimal(18,4)")


# All that follows the first line holding the table header, from its line break on.
_AFTER_HEADER = r"(?s)Product No\.[^\n]*(\n.*)"


def _line_rows(text: Column) -> Column:
    """The matched line-item rows of a page, trimmed, in printed order.

    The line table ends before the first later line that starts with the totals label,
    or with the page; its rows are split, trimmed and kept when they parse as a line item.
    """
    after = F.regexp_extract(F.coalesce(text, F.lit("")), _AFTER_HEADER, 1)
    block = F.substring_index(after, f"\n{TOTALS_START}", 1)
    rows = F.transform(F.split(block, r"\r?\n"), strip_ws)
    return F.filter(rows, lambda x: ~x.contains(TRUNCATION_MARK) & x.rlike(LINE_ROW))


def kept_pages(pages: DataFrame) -> DataFrame:
    """One page per invoice number: its first in ``(path, source_page)`` order.

    Pages without an invoice number (cover and empty pages) are dropped. The
    choice is ``min`` over ``(path, source_page, text)`` per invoice number,
    combined map-side. The kept pages are then dealt over as many tasks as a shuffle
    has: parsing them takes far longer than their size suggests, by which Spark would
    give them to a few tasks.
    """
    numbered = pages.select(
        F.regexp_extract("text", INVOICE_NO, 1).try_cast("bigint").alias("_no"), "path", "source_page", "text"
    ).where(F.col("_no").isNotNull())
    first = numbered.groupBy("_no").agg(
        F.min(F.struct("path", "source_page", "text")).alias("_p"))
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return first.select(
        F.col("_no").alias("salesorderid"),
        F.col("_p.path").alias("path"),
        F.col("_p.source_page").cast("bigint").alias("source_page"),
        F.col("_p.text").alias("text")).repartition(n, "salesorderid", "path")


def parse_pages(kept: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Header fields of each kept page plus its matched line rows (an array), and the columns of ``keep``."""
    t = F.col("text")
    return kept.select(
        "salesorderid",
        strip_ws(_first(t, r"PO #:[ \t]*(\S+)")).alias("po"),
        date_text(F.regexp_extract(t, r"Order date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("order_date"),
        date_text(F.regexp_extract(t, r"Due date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("due_date"),
        date_text(F.regexp_extract(t, r"Ship date:[ \t]*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)).alias("ship_date"),
        strip_ws(_first(t, r"Ship via:([^\n]*)")).alias("ship_via"),
        strip_ws(_first(t, r"Territory:([^\n]*)")).alias("territory"),
        strip_ws(_first(t, r"Salesperson:([^\n]*)")).alias("salesperson"),
        _money(t, "Subtotal").alias("subtotal"),
        _money(t, r"\bTax").alias("tax"),
        _money(t, "Freight").alias("freight"),
        _money(t, r"Total[ \t]+Due").alias("total_due"),
        "source_page",
        t.contains(TRUNCATION_MARK).alias("truncated_flag"),
        F.regexp_extract(t, r"Customer #([0-9]+)[ \t]*\(Acct", 1).try_cast("bigint").alias("customer_id"),
        strip_ws(_first(t, r"Customer #[0-9]+[ \t]*\(Acct[ \t]*([^)\n]*)\)")).alias("customer_account"),
        _line_rows(t).alias("line_rows"),
        *(keep or []),
    )


HEADER_COLUMNS = ["salesorderid", "po", "order_date", "due_date", "ship_date", "ship_via",
                  "territory", "salesperson", "subtotal", "tax", "freight", "total_due",
                  "source_page", "truncated_flag", "customer_id", "customer_account",
                  "line_item_count"]


def invoice_headers(parsed: DataFrame) -> DataFrame:
    """One header row per invoice, with its parsed line count."""
    return parsed.withColumn("line_item_count", F.size("line_rows").cast("bigint")) \
        .select(*HEADER_COLUMNS)


def explode_lines(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per matched line item, numbered from 1 within its invoice."""
    keep = keep or []
    # A plain posexplode makes Spark cut out the rows of a page a second time, to skip pages without any.
    exploded = parsed.select("salesorderid", *keep,
                             F.posexplode_outer("line_rows").alias("_pos", "_row")).where("_row is not null")
    # A kept row ends in five space-separated fields; the name is the rest. The fields are a column
    # of their own, so that a row is split once.
    exploded = exploded.withColumn("_fields", F.split("_row", r"[ \t]+"))

    def field(back: int) -> Column:
        return F.element_at("_fields", -back)

    # A regular expression would look for the five fields from each gap in turn. With single spaces
    # between all words, the name ends where the space before the fifth last word is.
    row = F.col("_row")
    name = F.when(row.contains("  ") | row.contains("\t"), F.regexp_replace(row, r"(?:[ \t]++\S++){5}$", "")) \
        .otherwise(F.call_function("substring_index", row, F.lit(" "), F.size("_fields") - 5))
    disc = field(2)

    def money(c: Column) -> Column:
        """'$1,234.50' as a decimal."""
        return F.replace(F.ltrim(c, F.lit("$")), F.lit(","), F.lit("")).try_cast("decimal(18,4)")

    return exploded.select(
        "salesorderid", *keep,
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        strip_ws(name).alias("product_name"),
        field(5).alias("product_number"),
        field(4).try_cast("bigint").alias("qty"),
        money(field(3)).alias("unit_price"),
        F.when(disc == "-", F.lit(0).cast("decimal(18,4)"))
         .otherwise((F.rtrim(disc, F.lit("%")).try_cast("decimal(18,4)") / 100)
                    .cast("decimal(18,4)")).alias("disc_pct"),
        money(field(1)).alias("line_total"),
    )


LINE_COLUMNS = ["salesorderid", "line_no", "product_name", "product_number", "qty",
                "unit_price", "disc_pct", "line_total"]


def invoice_lines(parsed: DataFrame) -> DataFrame:
    return explode_lines(parsed).select(*LINE_COLUMNS)


class NoInvoicesError(RuntimeError):
    """Raised when no page yields an invoice."""


def parse_report(pages: DataFrame, headers: DataFrame) -> DataFrame:
    """Pages read, invoices parsed, truncated invoices and lines recovered.

    Two one-row aggregates are computed; zero invoices fails the job.
    """
    n_pages = pages.agg(F.count(F.lit(1)).alias("pages")).first()["pages"]
    h = headers.agg(F.count(F.lit(1)).alias("invoices"),
                    F.count_if(F.col("truncated_flag")).alias("truncated_invoices"),
                    F.coalesce(F.sum("line_item_count"), F.lit(0)).alias("lines")).first()
    if not h["invoices"]:
        raise NoInvoicesError(f"no invoice parsed from {n_pages} pages")
    schema = "pages bigint, invoices bigint, truncated_invoices bigint, lines bigint"
    return pages.sparkSession.createDataFrame(
        [(n_pages, h["invoices"], h["truncated_invoices"], h["lines"])], schema)
