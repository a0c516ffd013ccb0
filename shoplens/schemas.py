"""Declared schemas of the raw layer and of the four marts.

Nothing is inferred: raw tables are read against these schemas and every mart
is conformed to its declared column order and types before it is returned or
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(10, 4)
MONEY_RATE = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_EVENTS = _struct(
    ("event_id", T.StringType()),
    ("event_time", T.TimestampNTZType()),
    ("event_date", T.DateType()),
    ("session_id", T.StringType()),
    ("user_id", T.StringType()),
    ("item_id", T.StringType()),
    ("event_type", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", MONEY),
)

RAW_ITEMS = _struct(
    ("item_id", T.StringType()),
    ("item_name", T.StringType()),
    ("category", T.StringType()),
    ("base_price", MONEY),
)

RAW_USERS = _struct(
    ("user_id", T.StringType()),
    ("province", T.StringType()),
    ("device", T.StringType()),
    ("register_date", T.DateType()),
)

PREPARED_EVENTS = T.StructType(RAW_EVENTS.fields + [T.StructField("gmv", MONEY, True)])

DAILY_OVERVIEW = _struct(
    ("event_date", T.DateType()),
    ("dau", T.LongType()),
    ("sessions", T.LongType()),
    ("events", T.LongType()),
    ("gmv", MONEY),
    ("impression", T.LongType()),
    ("click", T.LongType()),
    ("add_cart", T.LongType()),
    ("purchase", T.LongType()),
    ("ctr", RATE),
    ("cart_rate", RATE),
    ("cvr", RATE),
    ("arpu", MONEY_RATE),
)

CATEGORY_SALES = _struct(
    ("event_date", T.DateType()),
    ("category", T.StringType()),
    ("orders", T.LongType()),
    ("buyers", T.LongType()),
    ("units", T.LongType()),
    ("gmv", MONEY),
    ("avg_order_value", MONEY_RATE),
)

TOP_ITEMS = _struct(
    ("item_id", T.StringType()),
    ("item_name", T.StringType()),
    ("category", T.StringType()),
    ("orders", T.LongType()),
    ("buyers", T.LongType()),
    ("units", T.LongType()),
    ("gmv", MONEY),
    ("avg_order_value", MONEY_RATE),
)

RETENTION = _struct(
    ("cohort_date", T.DateType()),
    ("days_after", T.IntegerType()),
    ("retained_users", T.LongType()),
    ("cohort_users", T.LongType()),
    ("retention_rate", RATE),
)

# Marts by stored name, with their primary keys.
MARTS: dict[str, T.StructType] = {
    "daily_overview": DAILY_OVERVIEW,
    "category_sales": CATEGORY_SALES,
    "top_items": TOP_ITEMS,
    "retention": RETENTION,
}

MART_KEYS: dict[str, tuple[str, ...]] = {
    "daily_overview": ("event_date",),
    "category_sales": ("event_date", "category"),
    "top_items": ("item_id",),
    "retention": ("cohort_date", "days_after"),
}

# Characters that a database column holds at most, where names may be longer.
MART_TEXT_LIMITS: dict[str, dict[str, int]] = {"top_items": {"item_name": 128}}

RAW_TABLES: dict[str, T.StructType] = {
    "users": RAW_USERS,
    "items": RAW_ITEMS,
    "events": RAW_EVENTS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in declared order, cast to declared types."""
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def conform_mart(df: DataFrame, name: str) -> DataFrame:
    """Give a mart its declared column order and types."""
    return conform(df, MARTS[name])
