"""Batch windows over days: resolution, filtering and date bounds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_col

WINDOW_NAMES = ("full", "today", "last7", "last30", "custom")


@dataclass(frozen=True)
class BatchWindow:
    """An inclusive range of days with the anchor it was resolved on."""

    name: str
    start: dt.date | None
    end: dt.date
    as_of: dt.date
    label: str

    def predicate(self, c) -> Column:
        """Rows whose day lies in the window, written on the raw column so a
        scan can push it down; NULL dates never match."""
        col = as_col(c)
        pred = col < F.lit(self.end + dt.timedelta(days=1))
        if self.start is not None:
            pred = (col >= F.lit(self.start)) & pred
        return pred


def date_bounds(sales: DataFrame, date_col: str = "order_date") -> DataFrame:
    """First and last day of ``date_col`` and the inclusive day count."""
    day = F.to_date(F.col(date_col))
    return sales.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date")) \
        .withColumn("days", (F.datediff("last_date", "first_date") + 1).cast("bigint"))


def sales_bounds(sales: DataFrame, date_col: str = "order_date") -> tuple[dt.date | None, dt.date | None]:
    """Collect the one-row bounds to the driver (two values)."""
    row = date_bounds(sales, date_col).first()
    return row["first_date"], row["last_date"]


def resolve_window(window: str, first_date: dt.date | None, last_date: dt.date | None,
                   as_of: dt.date | None = None, start: dt.date | None = None,
                   end: dt.date | None = None) -> BatchWindow:
    """Resolve a named window. The anchor is ``as_of``, else the last sales day.

    ``full`` runs from the first sales day to the anchor, ``today`` is the
    anchor alone, ``last7`` and ``last30`` end on the anchor, and ``custom``
    defaults its start to the first sales day and its end to the anchor.
    """
    if window not in WINDOW_NAMES:
        raise ValueError(f"unknown window {window!r}; expected one of {WINDOW_NAMES}")
    anchor = as_of or last_date
    if anchor is None:
        raise ValueError("no anchor: give as_of or sales data with dates")
    if window == "full":
        return BatchWindow(window, first_date, anchor, anchor, f"full<= {anchor:%Y-%m-%d}")
    if window == "today":
        return BatchWindow(window, anchor, anchor, anchor, f"today:{anchor:%Y-%m-%d}")
    if window in ("last7", "last30"):
        span = 6 if window == "last7" else 29
        s = anchor - dt.timedelta(days=span)
        return BatchWindow(window, s, anchor, anchor, f"{window}@{anchor:%Y-%m-%d}")
    s = start or first_date
    e = end or anchor
    return BatchWindow(window, s, e, anchor, f"custom:{s:%Y-%m-%d}..{e:%Y-%m-%d}")


def window_filter(df: DataFrame, date_col: str, window: BatchWindow) -> DataFrame:
    """Keep rows whose ``date_col`` day is inside the window."""
    return df.where(window.predicate(date_col))
