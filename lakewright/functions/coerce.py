"""Typing of exported text columns.

Exports keep every value as text. These expressions turn that text into typed
columns without ever failing a task: text that does not fit becomes NULL.
All of them are native Catalyst expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import as_col

# Default vocabularies of true values; each reader keeps its own.
ORDER_FLAG_TRUE = ("true", "1", "t")
FINISHED_GOODS_TRUE = ("true", "1", "yes")

# White space around a value is matched and left to the cast, which ignores it: trimming costs more.
_GAP = r"[ \t\n\x0b\f\r]*+"
_WHOLE = rf"^{_GAP}[+-]?[0-9]++(\.0*+)?{_GAP}$"
_DECIMAL = rf"^{_GAP}[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++){_GAP}$"
_TIMESTAMP = rf"^{_GAP}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?)?{_GAP}$"
_TIMESTAMP_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(as_col(c), F.lit(" \t\n\x0b\f\r"))


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(as_col(c), r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")


def whole_number(c) -> Column:
    """Trimmed integer text, or a decimal with an all-zero fraction, as bigint.

    ``'2.0'`` gives 2; a nonzero fraction, blank or other text gives NULL.
    """
    t = as_col(c)
    return F.when(t.rlike(_WHOLE), F.substring_index(t, ".", 1).try_cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def is_decimal(c) -> Column:
    """Whether trimmed text is a plain decimal number of any size; false for NULL."""
    return F.coalesce(as_col(c).rlike(_DECIMAL), F.lit(False))


def decimal_text(c, precision: int = 18, scale: int = 4) -> Column:
    """Trimmed plain decimal text as a decimal; other text gives NULL."""
    t = as_col(c)
    dtype = f"decimal({precision},{scale})"
    return F.when(t.rlike(_DECIMAL), t.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def timestamp_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` or ``yyyy-MM-dd`` as timestamp_ntz.

    Impossible dates such as ``2023-02-30`` give NULL.
    """
    t = as_col(c)
    return (F.when(t.rlike(_TIMESTAMP), t.try_cast("timestamp_ntz"))
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def date_text(c) -> Column:
    """``yyyy-MM-dd`` text (alone) as a date; impossible dates give NULL."""
    t = strip_ws(c)
    return (F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))
            .otherwise(F.lit(None).cast("date")))


def parse_flag(c, true_values=ORDER_FLAG_TRUE) -> Column:
    """True when the trimmed, lower-cased text is one of ``true_values``."""
    return F.coalesce(F.lower(strip_ws(c)).isin(*true_values), F.lit(False))


def alias_coalesce(*cols, default: str | None = "") -> Column:
    """First value among ``cols`` that is non-blank after trimming, trimmed."""
    parts = [F.nullif(strip_unicode(as_col(c)), F.lit("")) for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def lenient_number(c, default: float = 0.0) -> Column:
    """Number text with thousands commas, as a double; else ``default``."""
    t = strip_ws(F.regexp_replace(as_col(c), ",", ""))
    parsed = F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                    t.try_cast("double"))
    return F.coalesce(parsed, F.lit(default).cast("double"))


def lenient_date(c) -> Column:
    """The date of text in the first format that fits the whole trimmed text.

    Formats, in order: ISO date and time with a fraction, ISO date and time
    (space or ``T``), ISO date, and ``M/d/yyyy``.
    """
    t = strip_ws(c)
    as_datetime = F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz").cast("date")
    return (F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+$"), as_datetime)
            .when(t.rlike(_TIMESTAMP_T), as_datetime)
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))
            .when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "M/d/yyyy")))


def date_key(c) -> Column:
    """``YYYYMMDD`` integer key of a date or timestamp; NULL gives -1."""
    d = as_col(c)
    return F.coalesce(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint"),
        F.lit(-1).cast("bigint"))


def line_total(qty, price, discount) -> Column:
    """``qty x price x (1 - discount)``, exact, rounded half-up to 4 places.

    The amount is multiplied by the whole and by the fractional part of
    ``1 - discount`` apart, so that neither product runs out of digits. A total
    beyond decimal(18,4) is NULL. Each argument is used several times, so give
    typed columns, not expressions that parse text.
    """
    q = as_col(qty).try_cast("decimal(20,0)")
    p = as_col(price).cast("decimal(18,4)")
    share = F.lit(1) - F.coalesce(as_col(discount), F.lit(0)).cast("decimal(18,4)")
    whole = F.floor(share).cast("decimal(15,0)")
    part = (share - whole).cast("decimal(5,4)")
    amount = (q * p).try_cast("decimal(22,4)")
    exact = (amount * whole).cast("decimal(38,4)") + (amount * part).cast("decimal(30,8)")
    return F.when((q * p).isNotNull() & (share == 0), F.lit(0)).otherwise(F.round(exact, 4)) \
        .try_cast("decimal(18,4)")
