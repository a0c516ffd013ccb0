"""Marts kept current as events arrive on a stream.

Each micro-batch is combined into totals for each key (such as a date, user and
session), which are written under the batch's id. Exact distinct users, buyers
and cohorts follow from the keys. Reading a mart adds up the totals of all
batches and finishes them as the batch mart does, so a batch needs nothing of
those before it, and no state grows with the stream.

A batch that is replayed after a failure has the same rows and replaces its own
files. Late rows add to the totals of their own date.

In some marts each row depends on the totals of one date. `settle_stream_mart`
stores the finished rows of such a mart, so that later reads only go through the
totals of dates that have changed since.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_TYPES
from shoplens.operators import aggregates as agg
from shoplens.operators import cohorts
from shoplens.operators.prepare import filter_purchases, prepare_events
from shoplens.plans import marts as M
from shoplens.schemas import CATEGORY_SALES, MONEY, RAW_EVENTS, TOP_ITEMS, conform, conform_mart
from shoplens.sources.storage import exists
from shoplens.streaming.source import write_batch_partition


@dataclass(frozen=True)
class StreamMart:
    """A mart maintained from running totals.

    totals: the prepared events of a batch -> one row per key.
    finish: the totals of all batches -> the mart. A key has a row for each batch with events of it.
    by_date: whether the mart has an `event_date` and its rows need only that date's totals.
    """

    totals: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    by_date: bool = False


def daily_totals(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("event_date", "user_id", "session_id").agg(
        F.count("event_id").alias("events"), F.sum("gmv").alias("gmv"), *agg.funnel_measures())


def daily_from_totals(totals: DataFrame) -> DataFrame:
    daily = totals.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("events").alias("events"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
        *[F.sum(t).alias(t) for t in FUNNEL_TYPES],
    )
    return conform_mart(M.daily_rates(daily), "daily_overview")


def _sales(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda prepared: agg.purchase_facts(filter_purchases(prepared), keys)


def _sales_per_item_and_user(facts: DataFrame) -> DataFrame:
    """One row for each item and user from the facts of all batches."""
    return facts.groupBy("item_id", "user_id").agg(*[F.sum(c).alias(c) for c in ("orders", "units", "gmv")])


def stream_marts(items: DataFrame | None = None) -> dict[str, StreamMart]:
    """The stream-maintained marts; sales marts need the (static) catalogue."""
    out = {
        "daily_overview": StreamMart(daily_totals, daily_from_totals, by_date=True),
        "retention": StreamMart(cohorts.user_active_days, lambda days: conform_mart(cohorts.retention(days), "retention")),
    }
    if items is not None:
        out["category_sales"] = StreamMart(
            _sales("event_date", "item_id"),
            lambda facts: conform(M.with_avg_order_value(agg.category_sales_from_facts(facts, items)), CATEGORY_SALES), by_date=True)
        out["item_sales"] = StreamMart(
            _sales("item_id"),
            lambda facts: conform(M.with_avg_order_value(agg.item_sales_from_facts(_sales_per_item_and_user(facts), items)), TOP_ITEMS))
    return out


def _totals_path(work_dir: str) -> str:
    return f"{work_dir.rstrip('/')}/totals"


def _settled_path(work_dir: str) -> str:
    return f"{work_dir.rstrip('/')}/settled"


def start_stream_mart(spark: SparkSession, stream: DataFrame, mart: StreamMart, work_dir: str,
                      checkpoint: str, available_now: bool = True):
    """Start maintaining `mart` from `stream`; progress is kept in `checkpoint`."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(mart.totals(prepare_events(batch)), _totals_path(work_dir), batch_id, ("event_date",) if mart.by_date else ())

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _written_totals(spark: SparkSession, mart: StreamMart, work_dir: str) -> DataFrame:
    declared = mart.totals(prepare_events(spark.createDataFrame([], RAW_EVENTS))).schema
    return spark.read.schema(declared.add("batch_id", "long")).parquet(_totals_path(work_dir))


def _last_batches(table: DataFrame) -> dict:
    """The last batch of each date; a row for each day of the log, from folder names alone."""
    return dict(table.groupBy("event_date").agg(F.max("batch_id")).collect())


def _settled_and_open(spark: SparkSession, mart: StreamMart, work_dir: str) -> tuple[DataFrame | None, DataFrame, dict]:
    """Finished rows that still hold, the totals of all other dates, and those dates with their last batch."""
    written = _written_totals(spark, mart, work_dir)
    last = _last_batches(written)
    if not exists(spark, _settled_path(work_dir)):
        return None, written, last
    finished = mart.finish(written)
    settled = spark.read.schema(finished.withColumn("batch_id", F.lit(0).cast("long")).schema).parquet(_settled_path(work_dir))
    held = {date: batch for date, batch in _last_batches(settled).items() if last.get(date) == batch}
    changed = {date: batch for date, batch in last.items() if date not in held}
    still = F.struct("event_date", "batch_id").isin([F.struct(F.lit(d), F.lit(b).cast("long")) for d, b in held.items()])
    return settled.where(still).select(*finished.columns), written.where(F.col("event_date").isin(list(changed))), changed


def settle_stream_mart(spark: SparkSession, mart: StreamMart, work_dir: str) -> int:
    """Store the finished rows of all dates that changed since the last call; returns how many dates.

    Run it now and then beside the stream, such as once a day. A date that a
    later batch touches is finished from its totals again. Settled sales keep the
    catalogue's categories of that time.
    """
    if not mart.by_date:
        raise ValueError("rows of this mart depend on more than one date")
    _, totals, changed = _settled_and_open(spark, mart, work_dir)
    if changed:
        # Rows are stored under the last batch that they include. Batches written meanwhile are left out.
        last = spark.createDataFrame(list(changed.items()), "event_date date, last long")
        known = totals.join(F.broadcast(last), "event_date").where(F.col("batch_id") <= F.col("last")).drop("last")
        finished = mart.finish(known).join(F.broadcast(last.withColumnRenamed("last", "batch_id")), "event_date")
        (finished.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(_settled_path(work_dir)))
    return len(changed)


def read_stream_mart(spark: SparkSession, mart: StreamMart, work_dir: str) -> DataFrame:
    """The mart as of the last finished micro-batch."""
    if not mart.by_date:
        return mart.finish(_written_totals(spark, mart, work_dir))
    settled, totals, _ = _settled_and_open(spark, mart, work_dir)
    current = mart.finish(totals)
    return current if settled is None else settled.unionByName(current)


def run_stream_mart(spark: SparkSession, stream: DataFrame, mart: StreamMart, work_dir: str) -> DataFrame:
    """Process everything available now, then return the mart."""
    query = start_stream_mart(spark, stream, mart, work_dir, f"{work_dir.rstrip('/')}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_stream_mart(spark, mart, work_dir)
