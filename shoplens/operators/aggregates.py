"""Aggregations over prepared events.

Every count is exact. Measures that add up (counts, units, revenue) are
combined map-side before any shuffle; exact distinct counts shuffle on
(group key, counted value), which spreads a hot user or item over many tasks
instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_TYPES, is_type
from shoplens.schemas import MONEY


def _zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def activity_measures() -> list[Column]:
    """dau, sessions, events and gmv of a group of prepared events."""
    return [
        F.count_distinct("user_id").alias("dau"),
        F.count_distinct("session_id").alias("sessions"),
        F.count("event_id").alias("events"),
        F.coalesce(F.sum("gmv"), _zero_money()).cast(MONEY).alias("gmv"),
    ]


def funnel_measures(types: tuple[str, ...] = FUNNEL_TYPES) -> list[Column]:
    """One count per funnel type: rows with an event id and exactly that type.

    Equivalent to a pivot with fixed values, without a discovery pass.
    """
    return [F.count(F.when(is_type("event_type", t), F.col("event_id"))).alias(t) for t in types]


def daily_activity(prepared: DataFrame) -> DataFrame:
    """`dau`, `sessions`, `events`, `gmv` per `event_date`."""
    return prepared.groupBy("event_date").agg(*activity_measures())


def funnel_counts(prepared: DataFrame, types: tuple[str, ...] = FUNNEL_TYPES) -> DataFrame:
    """Per `event_date`, one count column for each funnel type.

    Every date with any event has a row, with zeros where no funnel event
    happened.
    """
    return prepared.groupBy("event_date").agg(*funnel_measures(types))


def event_type_pivot(prepared: DataFrame, types: list[str]) -> DataFrame:
    """Per `event_date`, one count column for each of the given types.

    For a known, short list of types; `event_type_counts` holds every type of
    the log. Types that differ only in case are an error, since Spark takes
    their column names for the same.
    """
    if len({t.lower() for t in types}) < len(types):
        raise ValueError("event types that differ only in case can't be columns of one table")
    return prepared.groupBy("event_date").agg(
        *[F.count(F.when(is_type("event_type", t), F.col("event_id"))).alias(t) for t in types]
    )


def event_type_counts(prepared: DataFrame) -> DataFrame:
    """Long form of the pivot: events per date and exact event type."""
    return prepared.groupBy("event_date", "event_type").agg(F.count("event_id").alias("events"))


def purchase_facts(purchases: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Purchases combined per `keys` + user: orders, units and revenue.

    `buyers` stays exact because the user id is kept.
    """
    return purchases.groupBy(*keys, "user_id").agg(
        F.count("event_id").alias("orders"),
        F.sum(F.coalesce(F.col("quantity").cast("bigint"), F.lit(0).cast("bigint"))).alias("units"),
        F.sum("gmv").alias("gmv"),
    )


def purchase_rows(purchases: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Purchases as per-row sales measures (orders 1 or 0, units, revenue).

    The shape of `purchase_facts` without aggregating. Per date and item most
    purchases are distinct anyway, so the catalogue is joined first and
    Spark's partial aggregation combines rows inside the aggregate's shuffle.
    """
    return purchases.select(
        *keys, "user_id",
        F.col("event_id").isNotNull().cast("bigint").alias("orders"),
        F.coalesce(F.col("quantity").cast("bigint"), F.lit(0).cast("bigint")).alias("units"),
        F.col("gmv"),
    )


def catalogue_groups(items: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct catalogue rows over `keys` with their multiplicity `copies`.

    An event matching k identical catalogue rows counts k times; carrying k
    as a number keeps that rule without fanning rows out. NULL ids are
    dropped here because they can never match.
    """
    return items.where(F.col("item_id").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def sales_measures(buyers: Column) -> list[Column]:
    """orders, buyers, units, gmv over joined purchase facts with `copies`."""
    k = F.coalesce(F.col("copies"), F.lit(1))
    return [
        F.coalesce(F.sum(F.col("orders") * k), F.lit(0)).cast("bigint").alias("orders"),
        buyers.cast("bigint").alias("buyers"),
        F.coalesce(F.sum(F.col("units") * k), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("gmv") * k), _zero_money()).cast(MONEY).alias("gmv"),
    ]


def category_sales_from_facts(facts: DataFrame, items: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Sales per date and category from facts keyed by (event_date, item_id, user_id).

    A plain join: where one item holds many rows, adaptive execution splits
    its partition.
    """
    dims = catalogue_groups(items, ("item_id", "category"))
    joined = facts.join(dims, "item_id", "inner" if drop_unmatched else "left")
    return joined.groupBy("event_date", "category").agg(*sales_measures(F.count_distinct("user_id")))


def item_sales_from_facts(facts: DataFrame, items: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Sales per item group from facts of one row per (item_id, user_id).

    Facts are summed per item before the catalogue is joined, so every item
    is one row by then, however often it sold.
    """
    per_item = facts.groupBy("item_id").agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), F.sum("units").alias("units"), F.sum("gmv").alias("gmv"))
    dims = catalogue_groups(items, ("item_id", "item_name", "category"))
    k = F.coalesce(F.col("copies"), F.lit(1))
    return per_item.join(dims, "item_id", "inner" if drop_unmatched else "left").select(
        "item_id", "item_name", "category",
        (F.col("orders") * k).cast("bigint").alias("orders"),
        "buyers",
        (F.col("units") * k).cast("bigint").alias("units"),
        F.coalesce(F.col("gmv") * k, _zero_money()).cast(MONEY).alias("gmv"),
    )


def sales_by_date_category(purchases: DataFrame, items: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """orders, buyers, units, gmv per `event_date` and stored `category`."""
    return category_sales_from_facts(purchase_rows(purchases, ("event_date", "item_id")), items, drop_unmatched)


def sales_by_item(purchases: DataFrame, items: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """The same measures per item group (`item_id`, `item_name`, `category`)."""
    return item_sales_from_facts(purchase_facts(purchases, ("item_id",)), items, drop_unmatched)


def category_totals(category_sales: DataFrame) -> DataFrame:
    """Sum orders, gmv and units of the category mart over dates.

    `buyers` is left out: distinct buyers of different days don't add.
    """
    return category_sales.groupBy("category").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("gmv").cast(MONEY).alias("gmv"),
        F.sum("units").cast("bigint").alias("units"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, in one union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
