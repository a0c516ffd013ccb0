"""The clean event log: each event once, with unusable events set apart.

Deliveries overlap and carry re-sent rows, stray spaces and spelling variants.
After spellings are unified, rows that are identical are one event. An event
that can't be used keeps its row and gets the reason, so nothing is lost and
delivering the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_TYPES, PURCHASE, calendar_date, is_type, purchase_value
from shoplens.plans.jobs import materialize

IDS = ("event_id", "session_id", "user_id", "item_id")


def unify_spellings(events: DataFrame) -> DataFrame:
    """Trim ids and types, make empty ids NULL, and give the four known types one spelling."""
    kind = F.trim("event_type")
    return events.withColumns(
        {c: F.nullif(F.trim(c), F.lit("")) for c in IDS}
        | {"event_type": F.when(F.lower(kind).isin(*FUNNEL_TYPES), F.lower(kind)).otherwise(kind), "event_date": calendar_date("event_time")}
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Each distinct event with its `gmv` and the `reason` it can't be used, if any.

    Reasons, the first that applies: missing_id, unknown_type, missing_value
    (a purchase without quantity or price) and conflicting_id (different
    events under one id).
    """
    unified = unify_spellings(events)
    # Events without an id never conflict; the hash spreads them over all tasks.
    spread = F.when(F.col("event_id").isNull(), F.xxhash64(*unified.columns))
    # One shuffle by id serves both steps, and no task holds all rows of a large file in memory.
    distinct = unified.withColumn("spread", spread).repartition("event_id", "spread").distinct()
    same_id = F.count(F.lit(1)).over(Window.partitionBy("event_id", "spread"))
    missing_id = F.col("event_id").isNull() | F.col("user_id").isNull() | F.col("item_id").isNull()
    reason = (
        F.when(missing_id, "missing_id")
        .when(~F.coalesce(F.col("event_type").isin(*FUNNEL_TYPES), F.lit(False)), "unknown_type")
        .when(is_type("event_type", PURCHASE) & (F.col("quantity").isNull() | F.col("price").isNull()), "missing_value")
        .when(same_id > 1, "conflicting_id")
    )
    return distinct.select(*unified.columns, purchase_value().alias("gmv"), reason.alias("reason"))


def publish_clean_log(spark: SparkSession, events: DataFrame, database: str, location: str | None = None) -> DataFrame:
    """Replace the tables `clean_events` and `quarantined_events` of `database`; returns the rows of both.

    The database is created when missing, at `location` when given.
    """
    at = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{at}")
    found = materialize(clean_events(events))
    clean, unusable = f"`{database}`.`clean_events`", f"`{database}`.`quarantined_events`"
    found.where("reason IS NULL").drop("reason").write.mode("overwrite").format("parquet").saveAsTable(clean)
    found.where("reason IS NOT NULL").write.mode("overwrite").format("parquet").saveAsTable(unusable)
    return spark.table(clean).withColumn("reason", F.lit(None).cast("string")).unionByName(spark.table(unusable))
