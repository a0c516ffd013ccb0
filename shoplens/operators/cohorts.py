"""Exact-day cohort retention.

A user's cohort is the first calendar date on which the user has any event
in the input (not the registration date). A user counts as retained at
offset d when the user has any event exactly d days after that first date.

Events are first reduced to distinct days per user, combined map-side, so even
a crawler account with millions of events costs no more rows than the log has
days. A window per user then gives the first day. No join back to the activity
table is needed, and the cohort size is simply the day-0 count, because every
user is active on their first day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import days_after, safe_rate

DEFAULT_OFFSETS: tuple[int, ...] = (0, 1, 7, 14, 30)


def _known_users(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull())


def user_active_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date) pairs of non-NULL users."""
    return _known_users(events).select("user_id", "event_date").distinct()


def user_first_seen(events: DataFrame) -> DataFrame:
    """Each non-NULL user's earliest event date, as `cohort_date`."""
    return _known_users(events).groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))


def cohort_sizes(events: DataFrame) -> DataFrame:
    """`cohort_users` per `cohort_date`."""
    return user_first_seen(events).groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))


def _check_offsets(offsets: Iterable[int]) -> list[int]:
    out = sorted({int(o) for o in offsets} | {0})
    if out[0] < 0:
        raise ValueError("retention offsets must be non-negative whole days")
    return out


def days_with_first(events: DataFrame) -> DataFrame:
    """Each user's active days with the first of them, as `cohort_date`."""
    return user_active_days(events).withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("user_id")))


def user_offsets(events: DataFrame, offsets: Iterable[int] = DEFAULT_OFFSETS) -> DataFrame:
    """(user_id, cohort_date, days_after) for every listed offset a user reached."""
    wanted = _check_offsets(offsets)
    days = days_with_first(events).withColumn("days_after", days_after("event_date", "cohort_date"))
    return days.where(F.col("days_after").isin(wanted)).select("user_id", "cohort_date", "days_after")


def retained_users(events: DataFrame, offsets: Iterable[int] = DEFAULT_OFFSETS) -> DataFrame:
    """Users of each cohort active exactly `days_after` days after it."""
    return (
        user_offsets(events, offsets)
        .groupBy("cohort_date", "days_after")
        .agg(F.count(F.lit(1)).alias("retained_users"))
    )


def retention(events: DataFrame, offsets: Iterable[int] = DEFAULT_OFFSETS) -> DataFrame:
    """retained_users, cohort_users and retention_rate per cohort and offset.

    Offset 0 is always included, listed or not, because it is the
    denominator. The window only spans the small (cohort, offset) counts.
    """
    counts = retained_users(events, offsets)
    by_cohort = Window.partitionBy("cohort_date")
    out = counts.withColumn(
        "cohort_users",
        F.max(F.when(F.col("days_after") == 0, F.col("retained_users"))).over(by_cohort),
    ).withColumn("retention_rate", safe_rate("retained_users", "cohort_users"))
    return out
