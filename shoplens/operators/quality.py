"""Data-quality checks on raw tables and marts.

Spark doesn't enforce primary keys, and the raw deliveries carry repeats,
NULLs, orphans and unknown types. These operators report such rows; none of
them changes or removes data. Each check is an aggregation. All but the profile's
count of identical rows combine map-side before they shuffle, so their cost
grows with the data, not with the size of the largest group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_TYPES


def _key_text(keys: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def mart_key_violations(df: DataFrame, mart: str, keys: Sequence[str]) -> DataFrame:
    """Key values of `df` that contain a NULL or occur on more than one row.

    Columns: mart, key_value (fields as text joined by '|', NULL as empty),
    rows (rows holding that key).
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(any_null | (F.col("rows") > 1)).select(
        F.lit(mart).alias("mart"), _key_text(keys).alias("key_value"), F.col("rows").cast("bigint")
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long_form(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of counts into (check, rows) rows."""
    return df.unpivot([], list(names), "check", "rows").select("check", F.col("rows").cast("bigint"))


def _orphan_rows(events: DataFrame, column: str, dim: DataFrame, dim_column: str, name: str) -> DataFrame:
    """Rows whose non-NULL `column` matches no `dim_column` value.

    Only the id column is read; rows are counted per id (combined map-side)
    before the anti-join, so a hot id is one row.
    """
    per_id = events.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    known = dim.select(F.col(dim_column).alias(column)).distinct()
    return per_id.join(known, on=column, how="left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias(name))


def raw_event_profile(events: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """Validation report on a raw event delivery: (check, rows) per check.

    Checks: NULLs per column, unknown types, orphan items and users, logged
    dates disagreeing with the time, and repeated rows (rows beyond the first
    of each group of identical rows, NULLs equal).

    Identical rows are counted first and the NULL, type, date and repeat checks
    are sums over those groups: one full read of the log. Most rows differ, so
    they are shuffled before they are counted, and no task holds all rows of a
    large file in memory. The orphan checks each read one id column.
    """
    null_cols = ["event_id", "user_id", "session_id", "item_id", "quantity", "price", "event_date"]
    grouped = events.repartition(*events.columns).groupBy(*events.columns).agg(F.count(F.lit(1)).alias("n"))
    known_type = F.col("event_type").isin(list(FUNNEL_TYPES))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))

    single = grouped.agg(
        *[rows_where(F.col(c).isNull()).alias(f"null_{c}") for c in null_cols],
        rows_where(known_type.isNull() | ~known_type).alias("unknown_type"),
        rows_where(F.col("event_date").isNotNull() & (F.col("event_date") != F.to_date("event_time")))
        .alias("date_mismatch"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row"),
    )
    parts = [
        _long_form(single, [f"null_{c}" for c in null_cols] + ["unknown_type", "date_mismatch", "repeated_row"]),
        _long_form(_orphan_rows(events, "item_id", items, "item_id", "orphan_item"), ["orphan_item"]),
        _long_form(_orphan_rows(events, "user_id", users, "user_id", "orphan_user"), ["orphan_user"]),
    ]
    return union_all(parts)


def key_versions(df: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key: rows holding it and distinct full rows among them.

    Identical rows are counted first, combined map-side, so a key held by a
    huge group of copies reaches the second aggregation as one row per
    version; no task ever holds all rows of one key.
    """
    keyed = df.where(F.col(key).isNotNull())
    full_rows = keyed.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return full_rows.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )


def dimension_key_violations(items: DataFrame, users: DataFrame) -> DataFrame:
    """Item and user ids held by more than one dimension row."""
    parts = []
    for name, df, key in (("shop_items", items, "item_id"), ("shop_users", users, "user_id")):
        parts.append(
            key_versions(df, key)
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "rows", "versions")
        )
    return union_all(parts)


def duplicate_event_rows(events: DataFrame, late_events: DataFrame) -> DataFrame:
    """Event ids held by more than one row across both deliveries.

    copies: rows with the id; in_late: how many are in the late delivery;
    variants: distinct full rows among them (NULLs equal). Identical rows
    are counted first, combined map-side, so an id re-sent a million times
    reaches the per-id aggregation as one row per variant.
    """
    cols = events.columns
    tagged = events.withColumn("late", F.lit(0)).unionByName(late_events.withColumn("late", F.lit(1)))
    keyed = tagged.where(F.col("event_id").isNotNull())
    full_rows = keyed.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late_n")
    )
    per_id = full_rows.groupBy("event_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.sum("late_n").cast("bigint").alias("in_late"),
        F.count(F.lit(1)).cast("bigint").alias("variants"),
    )
    return per_id.where(F.col("copies") > 1)
