"""Stock and location silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakewright.plans.conform import TABLE_SPECS, conform_table


def stock_silver(stock_levels: DataFrame) -> DataFrame:
    """One typed stock row per (productid, locationid)."""
    return conform_table(stock_levels, TABLE_SPECS["stock_levels"]) \
        .select("productid", "locationid", "quantity", "modifieddate")


def location_silver(locations: DataFrame) -> DataFrame:
    """One typed location row per locationid."""
    return conform_table(locations, TABLE_SPECS["locations"]) \
        .select("locationid", "name", "costrate")
