"""Column expressions on hand-written values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakewright.functions import coerce as C
from lakewright.functions.text import aspect_english, clean_text, normalize_label, sentiment_score


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_number(spark):
    got = one_col(spark, ["2.0", " 7 ", "2.5", "x", None, "", "279.0", "-3", "1e3"], C.whole_number)
    assert got == [2, 7, None, None, None, None, 279, -3, None]


def test_decimal_text(spark):
    got = one_col(spark, ["880.6500", " 0.05 ", "", None, "n/a", ".5", "12"], C.decimal_text)
    assert got == [Decimal("880.6500"), Decimal("0.0500"), None, None, None, Decimal("0.5000"),
                   Decimal("12.0000")]


def test_timestamp_text_rejects_impossible_dates(spark):
    got = one_col(spark, ["2023-04-05 00:00:00.000", "2023-02-30 00:00:00", "2023-04-05",
                          "05/04/2023", None, "2023-04-05 10:11:12"], C.timestamp_text)
    assert got == [dt.datetime(2023, 4, 5), None, dt.datetime(2023, 4, 5), None, None,
                   dt.datetime(2023, 4, 5, 10, 11, 12)]


def test_parse_flag_ignores_case_and_spaces(spark):
    got = one_col(spark, [" True ", "t", "1", "yes", None, "", "False", " TRUE "], C.parse_flag)
    assert got == [True, True, True, False, False, False, False, True]


def test_line_total_keeps_large_discounts_and_quantities(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (2L, 10.0000BD, 10.0000BD), (30000000000L, 0.0001BD, 0.5000BD), (1L, 99999999999999.9999BD, 1.0000BD),
        (3L, 1.0000BD, -0.3333BD), (null, 1.0000BD, 0.0000BD), (1L, 99999999999999.0000BD, -9.0000BD) AS t(q, p, d)""")
    got = [None if r[0] is None else str(r[0]) for r in df.select(C.line_total("q", "p", "d")).collect()]
    assert got == ["-180.0000", "1500000.0000", "0.0000", "3.9999", None, None]


def test_line_total_rounds_half_up(spark):
    df = spark.createDataFrame([(3, Decimal("10.00"), None), (1, Decimal("0.0025"), Decimal("0.5")),
                                (None, Decimal("1.00"), None)],
                               "q bigint, p decimal(18,4), d decimal(18,4)")
    got = [r[0] for r in df.select(C.line_total("q", "p", "d")).collect()]
    assert got == [Decimal("30.0000"), Decimal("0.0013"), None]


def test_lenient_parse(spark):
    dates = one_col(spark, ["2023-04-05 10:00:00.123", "2023-04-05T10:00:00", "2023-04-05",
                            "4/5/2023", "2023-02-30", "junk"], C.lenient_date)
    assert dates == [dt.date(2023, 4, 5)] * 4 + [None, None]
    nums = one_col(spark, ["1,234.50", " 7 ", "", None, "x"], C.lenient_number)
    assert nums == [1234.5, 7.0, 0.0, 0.0, 0.0]


def test_alias_coalesce(spark):
    df = spark.createDataFrame([(" ", "Ann", "1"), (None, None, None), (" bo ", "x", "2")],
                               "a string, b string, c string")
    got = [r[0] for r in df.select(C.alias_coalesce("a", "b", "c", default="unknown")).collect()]
    assert got == ["Ann", "unknown", "bo"]


def test_clean_text(spark):
    got = one_col(spark, ["RT @josé1: great 🔥 #bike https://x.io/a#b", "mail a@b.com", None,
                          "  many\t\nspaces  "], clean_text)
    assert got == ["RT : great bike", "mail a.com", "", "many spaces"]


def test_clean_text_white_space(spark):
    got = one_col(spark, ["a b", "a  b", "a\u00a0b", "a \u2003 b", "\u0085a\n", " # ", "a \n"], clean_text)
    assert got == ["a b", "a b", "a b", "a b", "a", "", "a"]


def test_white_space_around_numbers_and_times(spark):
    gap = "\t\n\x0b\f\r "
    assert one_col(spark, [f"{gap}1.5{gap}", "1 .5", "1\u00a0"], C.decimal_text) == [Decimal("1.5000"), None, None]
    assert one_col(spark, [f"{gap}+2.00{gap}", "2 .0", "- 2"], C.whole_number) == [2, None, None]
    assert [str(t) for t in one_col(spark, [f"{gap}2023-04-05{gap}", "2023-04-05  01:00:00"], C.timestamp_text)] \
        == ["2023-04-05 00:00:00", "None"]


def test_labels(spark):
    norm = one_col(spark, [" POSITIVE ", "negative", "mixed", None], normalize_label)
    assert norm == ["positive", "negative", "mixed", ""]
    scores = one_col(spark, norm, sentiment_score)
    assert scores == [1, -1, 0, 0]
    aspects = one_col(spark, ["kualitas", "harga", "warna", ""], aspect_english)
    assert aspects == ["Quality", "Price", "General", "General"]


def test_date_key(spark):
    got = one_col(spark, [dt.date(2024, 3, 1), None], C.date_key, "date")
    assert got == [20240301, -1]
