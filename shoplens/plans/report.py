"""The data behind the report page: headline figures and four short tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import safe_rate
from shoplens.plans.marts import item_order
from shoplens.schemas import MONEY, RATE

REPORT_ROWS = 12


def overall_totals(daily: DataFrame) -> DataFrame:
    """total_gmv, avg_cvr (unweighted mean of rounded daily cvr) and days.

    One row, or none when the mart is empty.
    """
    totals = daily.agg(
        F.sum("gmv").alias("total_gmv"),
        F.sum("cvr").alias("cvr_sum"),
        F.count(F.lit(1)).alias("days"),
    ).where(F.col("days") > 0)
    return totals.select(
        F.col("total_gmv").cast(MONEY).alias("total_gmv"),
        safe_rate("cvr_sum", "days", RATE).alias("avg_cvr"),
        F.col("days").cast("bigint"),
    )


def latest_day(daily: DataFrame) -> DataFrame:
    """The row of the newest date; no row when the mart is empty."""
    return daily.orderBy(F.desc("event_date")).limit(1)


def report_kpis(daily: DataFrame) -> DataFrame:
    """latest_date, latest_dau, total_gmv and avg_cvr in one aggregation."""
    kpis = daily.agg(
        F.max("event_date").alias("latest_date"),
        F.max_by("dau", "event_date").alias("latest_dau"),
        F.sum("gmv").alias("total_gmv"),
        F.sum("cvr").alias("cvr_sum"),
        F.count(F.lit(1)).alias("days"),
    ).where(F.col("days") > 0)
    return kpis.select(
        "latest_date",
        F.col("latest_dau").cast("bigint"),
        F.col("total_gmv").cast(MONEY).alias("total_gmv"),
        safe_rate("cvr_sum", "days", RATE).alias("avg_cvr"),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Display text: ISO date, grouped DAU, whole-yuan GMV, CVR percentage."""
    return kpis.select(
        F.date_format("latest_date", "yyyy-MM-dd").alias("latest_date"),
        F.format_number(F.col("latest_dau"), 0).alias("latest_dau"),
        F.concat(F.lit("¥"), F.format_number(F.round(F.col("total_gmv"), 0), 0)).alias("total_gmv"),
        F.concat((F.col("avg_cvr") * F.lit(100)).cast("decimal(16,2)").cast("string"), F.lit("%")).alias("avg_cvr"),
    )


def report_daily(daily: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    return daily.orderBy(F.desc("event_date")).limit(n)


def report_categories(category_sales: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """Best date-and-category rows by GMV; not summed over dates."""
    return category_sales.orderBy(F.desc("gmv"), F.asc("event_date"), F.asc_nulls_last("category")).limit(n)


def report_top_items(top_items: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    return top_items.orderBy(*item_order()).limit(n)


def report_retention(retention: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    return retention.orderBy(F.desc("cohort_date"), F.asc("days_after")).limit(n)
