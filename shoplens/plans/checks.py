"""Cross-mart checks and service views of the marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.prepare import filter_purchases
from shoplens.plans.marts import category_sales, daily_overview, ensure_prepared, item_sales
from shoplens.schemas import MONEY


def _totals(df: DataFrame, **figures: Column) -> DataFrame:
    return df.agg(*[value.cast("decimal(38,2)").alias(name) for name, value in figures.items()])


def gmv_reconciliation(events: DataFrame, items: DataFrame) -> DataFrame:
    """One row comparing GMV across the daily, category and item marts.

    fanout_gmv is what catalogue ids held k times add to the sales marts;
    balanced is true when the daily mart agrees with the purchases.
    """
    prepared = ensure_prepared(events)
    daily = daily_overview(prepared)
    bought = filter_purchases(prepared)
    figures = [
        _totals(daily, daily_gmv=F.sum("gmv"), purchase=F.sum("purchase")),
        _totals(category_sales(prepared, items), category_gmv=F.sum("gmv")),
        _totals(item_sales(prepared, items), item_gmv=F.sum("gmv")),
        _totals(bought, purchase_gmv=F.sum("gmv"), orders=F.count("event_id")),
    ]
    # One row for each source, the others' figures NULL; the maximum finds each.
    long = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    wide = long.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in long.columns])
    return wide.select(
        F.col("daily_gmv").cast(MONEY).alias("daily_gmv"),
        F.col("category_gmv").cast(MONEY).alias("category_gmv"),
        F.col("item_gmv").cast(MONEY).alias("item_gmv"),
        F.col("purchase_gmv").cast(MONEY).alias("purchase_gmv"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("purchase").cast("bigint").alias("purchase"),
        (F.col("category_gmv") - F.col("purchase_gmv")).cast(MONEY).alias("fanout_gmv"),
        ((F.col("daily_gmv") == F.col("purchase_gmv")) & (F.col("orders") == F.col("purchase"))).alias("balanced"),
    )


def rows_as_json(df: DataFrame, key: str) -> DataFrame:
    """Each row as one JSON object with every column, NULLs written as null."""
    return df.select(
        F.col(key),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
        .alias("json"),
    )
