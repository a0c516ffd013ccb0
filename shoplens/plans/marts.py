"""The four marts and their variants, from raw events and the catalogue.

Every function takes raw (or already prepared) events and returns a
conformed DataFrame. The plans are lazy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import safe_rate
from shoplens.operators import aggregates as agg
from shoplens.operators import cohorts
from shoplens.operators.prepare import filter_purchases, prepare_events
from shoplens.schemas import CATEGORY_SALES, MONEY_RATE, TOP_ITEMS, conform, conform_mart

DEFAULT_TOP_N = 50
STORED_TOP_N = 100


def ensure_prepared(events: DataFrame, date_source: str = "time") -> DataFrame:
    """Prepared events pass through; raw events are prepared."""
    return events if "gmv" in events.columns else prepare_events(events, date_source)


def daily_rates(daily: DataFrame) -> DataFrame:
    """Add ctr, cart_rate, cvr (purchase per click) and arpu."""
    return daily.withColumns(
        {
            "ctr": safe_rate("click", "impression"),
            "cart_rate": safe_rate("add_cart", "click"),
            "cvr": safe_rate("purchase", "click"),
            "arpu": safe_rate("gmv", "dau", MONEY_RATE),
        }
    )


def daily_overview(events: DataFrame, date_source: str = "time") -> DataFrame:
    """Daily traffic, funnel counts, GMV and rates in a single aggregation.

    Activity measures and funnel counts share one `groupBy`, so the log is
    scanned once. date_source="column" groups by the logged `event_date`
    instead of the date of `event_time` (NULL then forms its own group).
    """
    prepared = ensure_prepared(events, date_source)
    daily = prepared.groupBy("event_date").agg(*agg.activity_measures(), *agg.funnel_measures())
    return conform_mart(daily_rates(daily), "daily_overview")


def daily_overview_file_date(events: DataFrame) -> DataFrame:
    """Daily overview grouped by the logged `event_date` column.

    Takes raw events: prepared events no longer carry the logged date.
    """
    if "gmv" in events.columns:
        raise ValueError("daily_overview_file_date needs raw events; prepared events lost the logged date")
    return daily_overview(events, date_source="column")


def with_avg_order_value(sales: DataFrame) -> DataFrame:
    return sales.withColumn("avg_order_value", safe_rate("gmv", "orders", MONEY_RATE))


def category_sales(events: DataFrame, items: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Orders, buyers, units, GMV and average order value per date and category.

    Unmatched purchases are kept under a NULL category unless
    `drop_unmatched`; a catalogue id held k times counts k times.
    """
    bought = filter_purchases(ensure_prepared(events))
    sales = agg.sales_by_date_category(bought, items, drop_unmatched)
    return conform(with_avg_order_value(sales), CATEGORY_SALES)


def item_sales(events: DataFrame, items: DataFrame, drop_unmatched: bool = False) -> DataFrame:
    """Sales measures for every sold item group, untruncated."""
    bought = filter_purchases(ensure_prepared(events))
    return conform(with_avg_order_value(agg.sales_by_item(bought, items, drop_unmatched)), TOP_ITEMS)


def item_order() -> list:
    """GMV descending, then item_id, item_name, category ascending, NULLs last."""
    return [F.desc("gmv"), F.asc_nulls_last("item_id"), F.asc_nulls_last("item_name"), F.asc_nulls_last("category")]


def top_by_gmv(df: DataFrame, n: int) -> DataFrame:
    """The first n item groups by GMV with full tie-breaks; a distributed top-k."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(*item_order()).limit(n)


def top_items(
    events: DataFrame, items: DataFrame, top_n: int = DEFAULT_TOP_N, drop_unmatched: bool = False,
) -> DataFrame:
    """The top_n item groups by GMV over the whole log."""
    return top_by_gmv(item_sales(events, items, drop_unmatched), top_n)


def retention(events: DataFrame, offsets: Iterable[int] = cohorts.DEFAULT_OFFSETS) -> DataFrame:
    """Exact-day cohort retention at the given offsets (0 always included)."""
    return conform_mart(cohorts.retention(ensure_prepared(events), offsets), "retention")


def mart_order(name: str) -> list:
    """Row order of a stored mart: by date, by GMV within a date, by cohort."""
    return {
        "daily_overview": [F.asc("event_date")],
        "category_sales": [F.asc("event_date"), F.desc("gmv"), F.asc_nulls_last("category")],
        "top_items": item_order(),
        "retention": [F.asc("cohort_date"), F.asc("days_after")],
    }[name]


def build_marts(events: DataFrame, items: DataFrame, top_n: int = STORED_TOP_N, bought: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four stored marts by name, over one set of prepared events; `bought` may hold their purchases."""
    prepared = ensure_prepared(events)
    bought = prepared if bought is None else bought
    return {
        "daily_overview": daily_overview(prepared),
        "category_sales": category_sales(bought, items),
        "top_items": top_items(bought, items, top_n),
        "retention": retention(prepared),
    }
