"""Exact user figures from stored bits, without reading the event log again.

Each user gets a number for good. A day's users are kept as words of 64 bits,
one bit for each number, so set operations on users become operations on a few
integers. A new delivery adds its own words and never touches earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import calendar_date, safe_rate
from shoplens.operators.cohorts import DEFAULT_OFFSETS, user_active_days
from shoplens.schemas import conform_mart
from shoplens.sources import storage

#: Users that first appear on one day are numbered in so many groups, each by a task of its own.
GROUPS = 256


def _numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The number of each user so far."""
    schema, path = "user_id string, number long", f"{folder}/users"
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def _numbered(users: DataFrame, start: int) -> DataFrame:
    """New users (`user_id`, `first_date`) with numbers from `start` on, without gaps.

    Users of one first day get numbers next to each other, so that a cohort
    fills few words. The counts of all groups tell where each begins.
    """
    grouped = users.withColumn("part", F.expr(f"pmod(xxhash64(user_id), {GROUPS})"))
    before = Window.orderBy("first_date", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("first_date", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "first_date", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("first_date", "part").orderBy("user_id"))
    return grouped.withColumn("nth", nth).join(starts, ["first_date", "part"]).select("user_id", (F.col("start") + F.col("nth") + (start - 1)).alias("number"))


def add_delivery(events: DataFrame, folder: str, delivery: str) -> None:
    """Store which users a delivery of the event log shows on each day.

    Adding a delivery again replaces its days, also after a run that stopped
    half-way; users keep their numbers. Add one delivery at a time.
    Events without a user are left out.
    """
    spark, folder = events.sparkSession, folder.rstrip("/")
    days = user_active_days(events.select("user_id", calendar_date("event_time").alias("event_date"))).checkpoint()
    known = _numbers(spark, folder)
    start = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    new = days.groupBy("user_id").agg(F.min("event_date").alias("first_date")).join(known, "user_id", "left_anti")
    _numbered(new, start).write.mode("append").parquet(f"{folder}/users")
    words = days.join(_numbers(spark, folder), "user_id").groupBy("event_date", F.expr("number div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(number % 64 AS int))")).alias("bits"))
    words.write.mode("overwrite").parquet(f"{folder}/days/delivery={delivery}")


def _days(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each day, those of all deliveries put together."""
    stored = spark.read.schema("event_date date, word long, bits long, delivery string").parquet(f"{folder.rstrip('/')}/days")
    return stored.groupBy("event_date", "word").agg(F.bit_or("bits").alias("bits"))


def retention(spark: SparkSession, folder: str, offsets: Iterable[int] = DEFAULT_OFFSETS) -> DataFrame:
    """The retention mart over all deliveries, equal to one computed from their events.

    A word's new bits on a day are those that no earlier day has; its bits so
    many days later tell which of these users came back. All offsets are read in
    one pass over the days of a word.
    """
    wanted = sorted({0, *map(int, offsets)})
    if wanted[0] < 0:
        raise ValueError("retention offsets must be non-negative whole days")
    by_day = Window.partitionBy("word").orderBy(F.unix_date("event_date"))
    earlier = F.coalesce(F.bit_or("bits").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    later = [F.coalesce(F.max("bits").over(by_day.rangeBetween(k, k)), F.lit(0)).alias(f"after_{k}") for k in wanted]
    firsts = _days(spark, folder).select("event_date", F.col("bits").bitwiseAND(F.bitwise_not(earlier)).alias("new"), *later).where("new != 0")
    back = [F.sum(F.bit_count(F.col("new").bitwiseAND(F.col(f"after_{k}")))).alias(f"after_{k}") for k in wanted]
    cohorts = firsts.groupBy(F.col("event_date").alias("cohort_date")).agg(*back)
    each = F.array(*[F.struct(F.lit(k).alias("days_after"), F.col(f"after_{k}").alias("retained_users")) for k in wanted])
    rows = cohorts.select("cohort_date", F.col("after_0").alias("cohort_users"), F.inline(each)).where("retained_users > 0")
    return conform_mart(rows.withColumn("retention_rate", safe_rate("retained_users", "cohort_users")), "retention")


def rolling_active_users(spark: SparkSession, folder: str, week: int = 7, month: int = 30) -> DataFrame:
    """Exact distinct users of each day, of the `week` and of the `month` days that end with it.

    `stickiness` is the share of the month's users who came on the day itself.
    Days without users have a row too, as long as the month before has some; no
    row is later than the last day of the log.
    """
    days = _days(spark, folder)
    reached = days.select("word", "bits", "event_date", F.explode(F.sequence(F.lit(0), F.lit(month - 1))).alias("age"))
    spans = {"daily_users": 1, "weekly_users": week, "monthly_users": month}
    merged = reached.groupBy(F.date_add("event_date", F.col("age")).alias("event_date"), "word").agg(
        *[F.bit_or(F.when(F.col("age") < n, F.col("bits")).otherwise(F.lit(0))).alias(name) for name, n in spans.items()])
    counted = merged.groupBy("event_date").agg(*[F.sum(F.bit_count(name)).alias(name) for name in spans])
    last = days.agg(F.max("event_date")).scalar()
    return counted.where(F.col("event_date") <= last).withColumn("stickiness", safe_rate("daily_users", "monthly_users"))
