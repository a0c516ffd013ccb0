"""Readers of the raw layer.

A raw folder holds one parquet table per raw input: `shop_events`,
`shop_events_late`, `shop_items` and `shop_users`. Every reader applies the
declared schema, so nothing is inferred and a type change in the data fails
the read instead of silently changing a metric. Reads are lazy; Catalyst
pushes filters and column selection down into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens.schemas import RAW_EVENTS, RAW_ITEMS, RAW_USERS, conform

EVENTS_TABLE = "shop_events"
LATE_EVENTS_TABLE = "shop_events_late"
ITEMS_TABLE = "shop_items"
USERS_TABLE = "shop_users"


def table_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table against a declared schema."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def load_events(spark: SparkSession, raw_dir: str, table: str = EVENTS_TABLE) -> DataFrame:
    """The event log as delivered: one row per logged event, repeats kept."""
    return read_parquet_table(spark, table_path(raw_dir, table), RAW_EVENTS)


def load_late_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The late delivery of the event log."""
    return load_events(spark, raw_dir, LATE_EVENTS_TABLE)


def load_full_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load and late delivery together, every row of both kept."""
    return load_events(spark, raw_dir).unionByName(load_late_events(spark, raw_dir))


def load_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The item catalogue."""
    return read_parquet_table(spark, table_path(raw_dir, ITEMS_TABLE), RAW_ITEMS)


def load_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The user dimension."""
    return read_parquet_table(spark, table_path(raw_dir, USERS_TABLE), RAW_USERS)
