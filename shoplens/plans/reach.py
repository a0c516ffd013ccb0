"""Distinct users of any span of days, from small summaries of each day.

Distinct counts of days can't be added up, but sketches of them can be merged.
Each delivery adds its own sketches, so earlier ones are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import calendar_date

#: Sketches have 2 to this power registers, which keeps errors below 1% for the most part.
PRECISION = 14


def add_daily_summaries(events: DataFrame, folder: str, delivery: str) -> None:
    """Store a sketch of each day's users; adding a delivery again replaces it."""
    days = events.groupBy(calendar_date("event_time").alias("event_date")).agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))
    days.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/delivery={delivery}")


def reach_by_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """About how many users each span of days reached, for all pairs of a first and a last day.

    Reads the summaries alone. Each first day starts a span that grows by a day
    at a time, so its sketches are merged in one pass.
    """
    stored = spark.read.schema("event_date date, users binary, delivery string").parquet(folder)
    days = stored.groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))
    # A row for each day of the log.
    dates = days.agg(F.sort_array(F.collect_list("event_date"))).scalar()
    spans = days.withColumn("dates", dates).select(
        F.explode(F.filter("dates", lambda d: d <= F.col("event_date"))).alias("first_date"), F.col("event_date").alias("last_date"), "users")
    growing = Window.partitionBy("first_date").orderBy("last_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select("first_date", "last_date", F.hll_sketch_estimate(F.hll_union_agg("users").over(growing)).cast("double").alias("approx_users"))
