"""Cart reminders, kept current as events arrive on a stream.

What counts are the distinct times at which a user added or bought an item.
Each micro-batch writes those that it has. Which reminders are due follows from
all times written so far, so a purchase that is delivered late withdraws its reminder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import PURCHASE, is_type
from shoplens.streaming.marts import StreamMart

WAIT_HOURS = 24


def cart_steps(events: DataFrame) -> DataFrame:
    """A row for each distinct time at which a user added or bought an item, and one for each day with the latest time of any event."""
    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    step = F.when(known & F.col("event_type").isin("add_cart", PURCHASE), F.col("event_type"))
    only = lambda c: F.when(step.isNotNull(), F.col(c))
    at = F.when(step.isNotNull(), F.col("event_time")).otherwise(F.to_date("event_time").cast("timestamp_ntz"))
    rows = events.select(only("user_id").alias("user_id"), only("item_id").alias("item_id"), step.alias("step"), at.alias("at"), "event_time")
    return rows.groupBy("user_id", "item_id", "step", "at").agg(F.max("event_time").alias("latest"))


def due_reminders(steps: DataFrame, wait_hours: int = WAIT_HOURS) -> DataFrame:
    """Carts that nothing followed for a day, and whose day is over by the latest event.

    A purchase at the time of the addition or later answers it, as does a later
    addition, which gets a reminder of its own.
    """
    wait = F.expr(f"INTERVAL '{wait_hours}' HOUR")
    now: Column = steps.agg(F.max("latest")).scalar()
    # At one time, a purchase comes after the addition that it answers.
    in_order = Window.partitionBy("user_id", "item_id").orderBy("at", is_type("step", PURCHASE))
    carts = steps.where("step IS NOT NULL").withColumn("next", F.lead("at").over(in_order)).where("step = 'add_cart'")
    due = carts.select("user_id", "item_id", F.col("at").alias("added"), (F.col("at") + wait).alias("due"), "next")
    return due.where((F.col("next").isNull() | (F.col("next") > F.col("due"))) & (F.col("due") <= now)).drop("next")


def _merged(steps: DataFrame) -> DataFrame:
    """Steps that several batches have, once."""
    return steps.groupBy("user_id", "item_id", "step", "at").agg(F.max("latest").alias("latest"))


CART_REMINDERS = StreamMart(cart_steps, lambda steps: due_reminders(_merged(steps)))
