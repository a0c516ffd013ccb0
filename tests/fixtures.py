"""A small hand-made raw layer with known marts.

All rows are made up for the tests. They cover midnight boundaries, a
session spanning two days, purchases on a day without clicks, a GMV tie, an
unknown event type, a repeat buyer, a rate above 1, an orphan item, every
retention offset, an unsold item and an inactive user.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import RAW_EVENTS, RAW_ITEMS, RAW_USERS


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


USERS = [
    ("u000001", "北京", "ios", d("2022-01-01")),
    ("u000002", "上海", "android", d("2022-06-15")),
    ("u000003", "广东", "web", d("2023-12-22")),
    ("u000004", "四川", "ios", d("2023-03-01")),
]

ITEMS = [
    ("sku00001", "数码商品00001", "数码", D("100.00")),
    ("sku00002", "图书商品00002", "图书", D("20.00")),
    ("sku00003", "图书商品00003", "图书", D("40.00")),
    ("sku00004", "食品商品00004", "食品", D("30.00")),
]


def ev(i, time, sess, user, item, typ, qty, price):
    tm = t(time)
    return (f"e{i:09d}", tm, tm.date(), sess, user, item, typ, qty, D(price))


EVENTS = [
    ev(1, "2024-01-01 00:00:00", "s00000001", "u000001", "sku00001", "impression", 0, "100.00"),
    ev(2, "2024-01-01 09:00:00", "s00000001", "u000001", "sku00001", "click", 0, "100.00"),
    ev(3, "2024-01-01 09:01:00", "s00000001", "u000001", "sku00001", "add_cart", 0, "100.00"),
    ev(4, "2024-01-01 09:02:00", "s00000001", "u000001", "sku00001", "purchase", 2, "99.99"),
    ev(5, "2024-01-01 12:00:00", "s00000002", "u000002", "sku00002", "impression", 0, "20.00"),
    ev(6, "2024-01-01 23:59:59", "s00000003", "u000002", "sku00004", "impression", 0, "30.00"),
    ev(7, "2024-01-02 00:00:00", "s00000003", "u000002", "sku00002", "purchase", 2, "20.00"),
    ev(8, "2024-01-02 10:00:00", "s00000004", "u000003", "sku00003", "purchase", 1, "40.00"),
    ev(9, "2024-01-04 10:00:00", "s00000005", "u000001", "sku00001", "refund", 1, "99.99"),
    ev(10, "2024-01-08 10:00:00", "s00000006", "u000001", "sku00001", "click", 0, "100.00"),
    ev(11, "2024-01-08 10:05:00", "s00000006", "u000001", "sku00001", "purchase", 1, "100.01"),
    ev(12, "2024-01-08 10:06:00", "s00000006", "u000001", "sku99999", "purchase", 3, "5.00"),
    ev(13, "2024-01-16 08:00:00", "s00000007", "u000003", "sku00004", "impression", 0, "30.00"),
    ev(14, "2024-01-31 08:00:00", "s00000008", "u000002", "sku00004", "click", 0, "30.00"),
]


def frames(spark: SparkSession, events=None, items=None, users=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.createDataFrame(EVENTS if events is None else events, RAW_EVENTS),
        spark.createDataFrame(ITEMS if items is None else items, RAW_ITEMS),
        spark.createDataFrame(USERS if users is None else users, RAW_USERS),
    )


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
