"""Approximate measures for very large logs.

HyperLogLog distinct counts and a mergeable quantile sketch: both aggregate
partially on each task and merge small sketches in the shuffle, so a hot
day or category costs one sketch, never one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.aggregates import catalogue_groups
from shoplens.operators.prepare import filter_purchases
from shoplens.plans.marts import ensure_prepared
from shoplens.schemas import MONEY

# Size of the distinct-count sketch as a power of two. 14 has a standard error
# under 1%, so 5% is out of reach, and counts small groups exactly.
SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, size: int) -> Column:
    """Estimated distinct non-NULL values; 0 where there are none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, size)), F.lit(0)).cast("double")


def approx_daily_distincts(events: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct users and sessions per date."""
    return ensure_prepared(events).groupBy("event_date").agg(
        _distinct("user_id", size).alias("approx_dau"),
        _distinct("session_id", size).alias("approx_sessions"),
    )


def approx_category_buyers(events: DataFrame, items: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct buyers per date and category, orphans under NULL."""
    bought = filter_purchases(ensure_prepared(events)).select("event_date", "item_id", "user_id")
    dims = catalogue_groups(items, ("item_id", "category")).select("item_id", "category")
    joined = bought.join(dims, "item_id", "left")
    return joined.groupBy("event_date", "category").agg(
        _distinct("user_id", size).alias("approx_buyers")
    )


def approx_purchase_value_quantiles(
    events: DataFrame, items: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """n_values and approximate p50, p90, p99 of purchase value per category.

    The value of a purchase is quantity x price; rows where it is NULL are
    left out. A purchase matching k catalogue rows counts k times, so the
    catalogue is joined row by row here, not collapsed.
    """
    bought = (
        filter_purchases(events)
        .select("item_id", (F.col("quantity") * F.col("price")).cast(MONEY).alias("value"))
        .where(F.col("value").isNotNull())
    )
    cats = items.where(F.col("item_id").isNotNull()).select("item_id", "category")
    joined = bought.join(cats, "item_id", "left")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("category").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q")).select(
        "category",
        F.col("n_values").cast("bigint"),
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )
