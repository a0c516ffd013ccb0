"""Breakdowns of user behaviour beyond the four marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_TYPES, days_after, is_type, safe_rate
from shoplens.operators.aggregates import catalogue_groups
from shoplens.operators.cohorts import days_with_first
from shoplens.plans.marts import ensure_prepared
from shoplens.schemas import MONEY, MONEY_RATE


def new_returning_users(events: DataFrame) -> DataFrame:
    """Per date: active users, those on their first day, and returning ones.

    Events are reduced to distinct days per user; a day is new when it is the
    user's first.
    """
    days = days_with_first(ensure_prepared(events))
    out = days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("dau"),
        F.count(F.when(F.col("event_date") == F.col("cohort_date"), 1)).alias("new_users"),
    )
    return out.select(
        "event_date",
        F.col("dau").cast("bigint"),
        F.col("new_users").cast("bigint"),
        (F.col("dau") - F.col("new_users")).cast("bigint").alias("returning_users"),
        safe_rate("new_users", "dau").alias("new_user_share"),
    )


def category_funnel(events: DataFrame, items: DataFrame) -> DataFrame:
    """Funnel counts and rates per catalogue category over the whole log.

    Events are counted per item first (a hot item becomes one row per type
    before any join); an item held k times in the catalogue counts k times
    and unknown items fall under a NULL category.
    """
    per_item = ensure_prepared(events).groupBy("item_id").agg(
        *[F.count(F.when(is_type("event_type", t), F.col("event_id"))).alias(t) for t in FUNNEL_TYPES]
    )
    joined = per_item.join(catalogue_groups(items, ("item_id", "category")), on="item_id", how="left")
    k = F.coalesce(F.col("copies"), F.lit(1))
    counts = joined.groupBy("category").agg(*[F.sum(F.col(t) * k).cast("bigint").alias(t) for t in FUNNEL_TYPES])
    return counts.select(
        "category", *FUNNEL_TYPES,
        safe_rate("click", "impression").alias("ctr"),
        safe_rate("add_cart", "click").alias("cart_rate"),
        safe_rate("purchase", "click").alias("cvr"),
    )


def active_users_by_period(events: DataFrame) -> DataFrame:
    """Exact distinct active users and events per day, week and month.

    Distinct users of a week can't be summed from daily figures, so all
    three periods come from one scan with grouping sets; weeks start on
    Monday. Columns: period ('day', 'week', 'month'), period_start,
    active_users, events.
    """
    prepared = ensure_prepared(events).select(
        "user_id", "event_id",
        F.col("event_date").alias("day"),
        F.to_date(F.date_trunc("week", F.col("event_date"))).alias("week"),
        F.trunc(F.col("event_date"), "month").alias("month"),
    )
    grouped = prepared.groupingSets([["day"], ["week"], ["month"]], "day", "week", "month").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count("event_id").alias("events"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id sets a bit for every column rolled up: (day, week, month).
    period = F.when(F.col("gid") == 3, F.lit("day")).when(F.col("gid") == 5, F.lit("week")).otherwise(F.lit("month"))
    return grouped.select(
        period.alias("period"),
        F.coalesce("day", "week", "month").alias("period_start"),
        F.col("active_users").cast("bigint"),
        F.col("events").cast("bigint"),
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Per day, how many sessions reached each funnel step.

    A session counts on the date of its first event (a session may cross
    midnight) and reaches a step when it has any event of that exact type;
    unlike event counts these rates can't exceed 1. One aggregation per
    session (flags and first time, combined map-side), then one per day.
    """
    prepared = ensure_prepared(events).where(F.col("session_id").isNotNull())
    per_session = prepared.groupBy("session_id").agg(
        F.min("event_time").alias("first_time"),
        *[F.max(is_type("event_type", t).cast("int")).alias(t) for t in FUNNEL_TYPES],
    )
    daily = per_session.groupBy(F.to_date("first_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(F.coalesce(F.col(t), F.lit(0))).cast("bigint").alias(f"{t}_sessions") for t in FUNNEL_TYPES],
    )
    return daily.select(
        "event_date", F.col("sessions").cast("bigint"), *[f"{t}_sessions" for t in FUNNEL_TYPES],
        safe_rate("click_sessions", "sessions").alias("click_rate"),
        safe_rate("add_cart_sessions", "sessions").alias("cart_rate"),
        safe_rate("purchase_sessions", "sessions").alias("purchase_rate"),
    )


def traffic_by_hour(events: DataFrame) -> DataFrame:
    """Events and distinct users by weekday (1 = Monday) and hour of the day."""
    prepared = ensure_prepared(events)
    keyed = prepared.select(
        "user_id", "event_id",
        ((F.dayofweek("event_time") + 5) % 7 + 1).alias("weekday"),
        F.hour("event_time").alias("hour"),
    )
    return keyed.groupBy("weekday", "hour").agg(
        F.count("event_id").alias("events"), F.count_distinct("user_id").alias("users")
    ).select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "events", "users")


def cohort_revenue(events: DataFrame) -> DataFrame:
    """Revenue curve of each first-activity cohort, by days since its first day.

    Per cohort and offset with any active cohort user: active users, buyers
    (users with an exact 'purchase' that day), gmv of that day, cumulative
    gmv up to that offset, cohort size and cumulative gmv per cohort user.
    Like retention it needs no join: events are combined per user and day,
    then per user (a list bounded by the days of the log), then exploded.
    """
    prepared = ensure_prepared(events).where(F.col("user_id").isNotNull())
    per_day = prepared.groupBy("user_id", "event_date").agg(
        F.sum("gmv").alias("gmv"),
        F.max(is_type("event_type", "purchase").cast("int")).alias("bought"),
    )
    per_user = per_day.groupBy("user_id").agg(
        F.min("event_date").alias("cohort_date"),
        F.collect_list(F.struct("event_date", "gmv", "bought")).alias("days"),
    )
    days = per_user.select("cohort_date", F.explode("days").alias("d")).select(
        "cohort_date",
        days_after(F.col("d.event_date"), F.col("cohort_date")).alias("days_after"),
        F.col("d.gmv").alias("gmv"),
        F.col("d.bought").alias("bought"),
    )
    curve = days.groupBy("cohort_date", "days_after").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("bought").alias("buyers"),
        F.sum("gmv").alias("gmv"),
    )
    by_cohort = Window.partitionBy("cohort_date")
    upto = by_cohort.orderBy("days_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = curve.withColumn("cumulative_gmv", F.sum("gmv").over(upto)).withColumn(
        "cohort_users", F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(by_cohort)
    )
    return out.select(
        "cohort_date", "days_after",
        F.col("active_users").cast("bigint"), F.col("buyers").cast("bigint"),
        F.col("gmv").cast(MONEY).alias("gmv"),
        F.col("cumulative_gmv").cast(MONEY).alias("cumulative_gmv"),
        F.col("cohort_users").cast("bigint"),
        safe_rate("cumulative_gmv", "cohort_users", MONEY_RATE).alias("gmv_per_cohort_user"),
    )


def buyer_frequency(events: DataFrame) -> DataFrame:
    """How many buyers purchased on 1, 2, 3, ... distinct days.

    A buyer is a non-NULL user with an exact 'purchase'; days are calendar
    days of event_time. Per (user, day) pairs are combined map-side, so a
    heavy buyer costs one row per active day.
    """
    bought = ensure_prepared(events).where(is_type("event_type", "purchase") & F.col("user_id").isNotNull())
    per_user = bought.groupBy("user_id").agg(F.count_distinct("event_date").alias("purchase_days"))
    return per_user.groupBy("purchase_days").agg(F.count(F.lit(1)).alias("buyers")).select(
        F.col("purchase_days").cast("int"), F.col("buyers").cast("bigint")
    )


def price_response(events: DataFrame, items: DataFrame) -> DataFrame:
    """Funnel counts by the shown price relative to the item's list price.

    The ratio price / base_price is cut into 5% bands (band_start 0.80,
    0.85, ...), computed in whole cents so band edges are exact. Events of
    items without a positive list price or outside the catalogue are left
    out; an item held k times counts k times. Events are combined per item
    and price first, so a hot item is one row per distinct price.
    """
    per_price = ensure_prepared(events).where(F.col("price").isNotNull()).groupBy("item_id", "price").agg(
        *[F.count(F.when(is_type("event_type", t), F.col("event_id"))).alias(t) for t in FUNNEL_TYPES]
    )
    list_prices = catalogue_groups(items.where(F.col("base_price") > 0), ("item_id", "base_price"))
    joined = per_price.join(list_prices, on="item_id", how="inner")
    banded = joined.withColumn("band", F.expr("(cast(price * 100 as bigint) * 20) div cast(base_price * 100 as bigint)"))
    counts = banded.groupBy("band").agg(
        *[F.sum(F.col(t) * F.col("copies")).cast("bigint").alias(t) for t in FUNNEL_TYPES]
    )
    return counts.select(
        (F.col("band").cast("decimal(10,0)") / F.lit(20)).cast("decimal(6,2)").alias("band_start"),
        *FUNNEL_TYPES,
        safe_rate("click", "impression").alias("ctr"),
        safe_rate("purchase", "click").alias("cvr"),
    )
