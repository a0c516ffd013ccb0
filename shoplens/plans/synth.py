"""Synthetic raw layers of any size, generated as Spark jobs.

Users, items and events are built from `spark.range` with the repeatable
draws of `shoplens.functions.draws`, so the rows depend only on the seed and
the sizes, never on the number of partitions. Events can be drawn over any
user and item tables - generated ones or real ones - which are numbered
densely without moving them through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.draws import offset_time, padded_id, seeded_choice, seeded_int, seeded_real
from shoplens.plans import jobs
from shoplens.schemas import MONEY, RAW_EVENTS, RAW_ITEMS, RAW_USERS, conform
from shoplens.sources import raw

# Value lists of the generated dimensions, in their natural order.
PROVINCES = ["北京", "上海", "广东", "浙江", "江苏", "山东", "四川", "湖北", "陕西"]
DEVICES = ["ios", "android", "web"]
DEVICE_WEIGHTS = [0.42, 0.45, 0.13]
CATEGORIES = ["数码", "美妆", "食品", "服饰", "图书", "家居", "运动"]
# Event types in funnel order and their shares of all events.
EVENT_TYPES = ["impression", "click", "add_cart", "purchase"]
EVENT_WEIGHTS = [0.58, 0.25, 0.10, 0.07]

DEFAULT_SEED = 202405

# Demo sizes: users, items, events and days of the generated log.
PROFILES = {
    "small": {"users": 500, "items": 80, "events": 5_000, "days": 30},
    "default": {"users": 5_000, "items": 600, "events": 80_000, "days": 90},
}
REGISTER_START = dt.date(2022, 1, 1)
REGISTER_DAYS = 720


def synth_users(spark: SparkSession, n: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Users u000001.. with province, weighted device and registration date."""
    ids = spark.range(1, n + 1)
    return conform(ids.select(
        padded_id("u", "id", 6).alias("user_id"),
        seeded_choice(seed, "province", "id", PROVINCES).alias("province"),
        seeded_choice(seed, "device", "id", DEVICES, DEVICE_WEIGHTS).alias("device"),
        F.date_add(F.lit(REGISTER_START), seeded_int(seed, "register", "id", 0, REGISTER_DAYS).cast("int"))
        .alias("register_date"),
    ), RAW_USERS)


def synth_items(spark: SparkSession, n: int = 600, seed: int = DEFAULT_SEED) -> DataFrame:
    """Items sku00001.. with category, name and a base price of 19..799."""
    ids = spark.range(1, n + 1)
    category = seeded_choice(seed, "category", "id", CATEGORIES)
    return conform(ids.select(
        padded_id("sku", "id", 5).alias("item_id"),
        F.concat(category, F.lit("商品"), F.format_string("%05d", F.col("id"))).alias("item_name"),
        category.alias("category"),
        F.round(seeded_real(seed, "base_price", "id", 19.0, 799.0), 2).cast(MONEY).alias("base_price"),
    ), RAW_ITEMS)


def dense_index(df: DataFrame, name: str = "idx") -> DataFrame:
    """Number the rows of df 0..n-1 without gathering them in one task.

    Rows are counted per input partition (one small row each), the counts
    are turned into offsets, and every row gets offset + its position in
    its partition. On a globally sorted input (a distributed range sort)
    the number is the row's rank, whatever the partitioning.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).fillna(0, subset=["_offset"])
    # One row per input partition: a bounded, broadcastable table.
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_offset", "_first")


def synth_events(
    users: DataFrame,
    items: DataFrame,
    n: int = 80_000,
    seed: int = DEFAULT_SEED,
    start: str = "2024-01-01",
    days: int = 90,
) -> DataFrame:
    """n events over the given users and items.

    Users and items are drawn uniformly among the distinct ids (and item
    prices) of the dimensions, so repeated dimension rows don't weigh more.
    Each event draws a user, an item, a type (funnel shares), a time within
    `days` days from `start`, a quantity of 1..3 on purchases and a price of
    0.82..1.18 x the item's base price. Sessions are drawn from
    max(1, n // 3) ids.
    """
    spark = users.sparkSession
    # Distinct ids first: the range sort below then never meets a group of
    # equal keys, whatever the number of copies in the dimension.
    user_ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    item_rows = items.select("item_id", "base_price").where(F.col("item_id").isNotNull()).distinct()
    n_users, n_items = user_ids.count(), item_rows.count()
    if n_users == 0 or n_items == 0:
        raise ValueError("events need at least one user and one item")
    u = dense_index(user_ids.orderBy("user_id"), "u_idx")
    i = dense_index(item_rows.orderBy("item_id", "base_price"), "i_idx")
    sessions = max(1, n // 3)
    base = spark.range(1, n + 1).select(
        F.col("id"),
        seeded_int(seed, "user", "id", 0, n_users - 1).alias("u_idx"),
        seeded_int(seed, "item", "id", 0, n_items - 1).alias("i_idx"),
        seeded_choice(seed, "type", "id", EVENT_TYPES, EVENT_WEIGHTS).alias("event_type"),
    )
    joined = base.join(u, "u_idx").join(i, "i_idx")
    event_time = offset_time(start, seeded_int(seed, "day", "id", 0, days - 1),
                             seeded_int(seed, "second", "id", 0, 86399))
    out = joined.select(
        padded_id("e", "id", 9).alias("event_id"),
        event_time.alias("event_time"),
        F.to_date(event_time).alias("event_date"),
        padded_id("s", seeded_int(seed, "session", "id", 1, sessions), 8).alias("session_id"),
        "user_id",
        "item_id",
        "event_type",
        F.when(F.col("event_type") == "purchase", seeded_int(seed, "quantity", "id", 1, 3)).otherwise(0)
        .cast("int").alias("quantity"),
        F.round(F.col("base_price") * seeded_real(seed, "price", "id", 0.82, 1.18), 2).cast(MONEY).alias("price"),
    )
    return conform(out, RAW_EVENTS)


def write_raw_layer(users: DataFrame, items: DataFrame, events: DataFrame, raw_dir: str) -> None:
    """Write a raw folder of parquet tables the readers of `sources.raw` accept."""
    for table, df in ((raw.USERS_TABLE, users), (raw.ITEMS_TABLE, items), (raw.EVENTS_TABLE, events)):
        df.write.mode("overwrite").parquet(raw.table_path(raw_dir, table))


def run_demo(spark: SparkSession, users: DataFrame, items: DataFrame, work_dir: str, n_events: int,
             seed: int = DEFAULT_SEED, start: str = "2024-01-01", days: int = 90) -> dict[str, DataFrame]:
    """Generate events over the users and items, run the ETL, return the report.

    The generated raw layer and the marts are written under `work_dir`; the
    report tables are read from the stored marts, as a report would.
    """
    raw_dir = f"{work_dir.rstrip('/')}/raw"
    write_raw_layer(users, items, synth_events(users, items, n_events, seed, start, days), raw_dir)
    marts_dir = f"{work_dir.rstrip('/')}/marts"
    jobs.run_etl(spark, raw_dir, marts_dir)
    return jobs.report_tables(spark, marts_dir)


def run_pipeline(spark: SparkSession, work_dir: str, profile: str = "default",
                 seed: int = DEFAULT_SEED, start: str = "2024-01-01") -> dict[str, DataFrame]:
    """Generate a whole synthetic raw layer of a named size and run the demo.

    `profile` is one of PROFILES; users and items are generated too, so the
    run needs no input. Returns the report tables.
    """
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {sorted(PROFILES)}")
    size = PROFILES[profile]
    users = synth_users(spark, size["users"], seed)
    items = synth_items(spark, size["items"], seed)
    return run_demo(spark, users, items, work_dir, size["events"], seed, start, size["days"])
