"""Ranked metric queries over stored marts, as a metric service serves them.

Each reads a mart (never the raw log) and returns at most `limit` rows in a
fixed order; Spark plans every one as a distributed top-k. A limit out of the
allowed range is rejected, not clamped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.aggregates import category_totals
from shoplens.plans.marts import item_order


def check_limit(limit: int, low: int, high: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer from {low} to {high}, got {limit!r}")
    return limit


def metrics_daily(daily: DataFrame, limit: int = 30) -> DataFrame:
    """The newest `limit` days (1..180), newest first."""
    n = check_limit(limit, 1, 180)
    return daily.orderBy(F.desc("event_date")).limit(n)


def metrics_categories(category_sales: DataFrame, limit: int = 20) -> DataFrame:
    """Categories (1..100 of them) ranked by GMV summed over all dates."""
    n = check_limit(limit, 1, 100)
    totals = category_totals(category_sales).select("category", "orders", "gmv", "units")
    return totals.orderBy(F.desc("gmv"), F.asc_nulls_last("category")).limit(n)


def metrics_top_items(top_items: DataFrame, limit: int = 20) -> DataFrame:
    """The first `limit` (1..100) stored best sellers, highest GMV first."""
    n = check_limit(limit, 1, 100)
    return top_items.orderBy(*item_order()).limit(n)


def metrics_retention(retention: DataFrame, limit: int = 100) -> DataFrame:
    """The first `limit` (1..500) rows, newest cohort first, offsets ascending."""
    n = check_limit(limit, 1, 500)
    return retention.orderBy(F.desc("cohort_date"), F.asc("days_after")).limit(n)
