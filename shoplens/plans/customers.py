"""What customers do and are worth: scores, audiences, open carts and the clicks behind purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import PURCHASE, days_after, is_type, purchase_value
from shoplens.operators.prepare import filter_purchases
from shoplens.schemas import MONEY

SCORES = 5


def _latest_date(events: DataFrame) -> Column:
    return events.agg(F.to_date(F.max("event_time"))).scalar()


def score_limits(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """The least value of each score (1 to 5) per measure; larger values are better.

    A value's score is 1 plus the whole part of 5 * w / n, where w of the n
    rows have a smaller value. Ranking all rows in one window would put them in
    one task. Instead, equal values are counted first and grouped into steps of
    0.07% of their size: there are at most some 100,000 steps, whatever the
    data, so rows before a step come from one small window and rows before a
    value from a window within its step.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast(MONEY).alias("value")) for m, v in measures.items()]))
    counts = rows.select(pairs.alias("p")).groupBy("p.measure", "p.value").agg(F.count(F.lit(1)).alias("n"))
    size = F.col("value").cast("double")
    counts = counts.withColumn("step", F.floor(F.signum(size) * F.log2(F.abs(size) + 1) * 1000))
    in_measure = Window.partitionBy("measure")
    earlier = (Window.unboundedPreceding, -1)
    steps = counts.groupBy("measure", "step").agg(F.sum("n").alias("n")).select(
        "measure", "step", F.sum("n").over(in_measure).alias("total"),
        F.coalesce(F.sum("n").over(in_measure.orderBy("step").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    in_step = F.coalesce(F.sum("n").over(Window.partitionBy("measure", "step").orderBy("value").rowsBetween(*earlier)), F.lit(0))
    worse = counts.withColumn("within", in_step).join(steps, ["measure", "step"])
    score = F.floor(F.lit(SCORES) * (F.col("before") + F.col("within")) / F.col("total")) + 1
    return worse.groupBy("measure", score.cast("int").alias("score")).agg(F.min("value").alias("least"))


def score_customers(events: DataFrame) -> DataFrame:
    """Every buyer with scores for how recently, how often and for how much they bought.

    Identical rows count once. Scores run from 1 to 5, and equal values get
    equal scores.
    """
    bought = filter_purchases(events).where("user_id IS NOT NULL").distinct()
    buyers = bought.groupBy("user_id").agg(
        F.to_date(F.max("event_time")).alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(purchase_value()).cast(MONEY).alias("gmv"),
    ).withColumn("recency_days", days_after(_latest_date(events), "last_purchase"))
    measures = {"recency": -F.col("recency_days"), "orders": F.col("orders"), "gmv": F.col("gmv")}
    # Five limits for each measure: one small value that every task gets.
    limits = score_limits(buyers, measures).agg(F.collect_list(F.struct("measure", "score", "least"))).scalar()

    def score(measure: str) -> Column:
        reached = F.filter("limits", lambda s: (s.measure == measure) & (s.least <= measures[measure].cast(MONEY)))
        return F.array_max(F.transform(reached, lambda s: s.score)).alias(f"{measure}_score")

    return buyers.withColumn("limits", limits).select(
        "user_id", "last_purchase", "recency_days", "orders", "gmv", *[score(m) for m in measures])


def purchase_attribution(events: DataFrame) -> DataFrame:
    """Each purchase with the buyer's last click on the item at or before it.

    Identical rows count once. Clicks and purchases of a user and item are
    sorted by time once, and each purchase takes the last click passed. Among
    clicks of one time the greatest event id wins, then the greatest session.
    """
    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    buys = is_type("event_type", PURCHASE)
    rows = events.where(buys | (is_type("event_type", "click") & known)).distinct()
    # Purchases without a user or item have no click; the hash spreads them over all tasks.
    together = Window.partitionBy("user_id", "item_id", F.when(~known, F.xxhash64("event_id", "event_time", "session_id")))
    order = together.orderBy("event_time", buys, F.col("event_id").asc_nulls_first(), F.col("session_id").asc_nulls_first())
    click = F.when(~buys, F.struct("event_id", "event_time", "session_id"))
    passed = F.last(click, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("click", passed).where(buys)

    def second_of_day(time: str) -> Column:
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)

    # By calendar, as these times have no zone in which a clock could change.
    waited = F.datediff("event_time", "click.event_time").cast("long") * 86400 + second_of_day("event_time") - second_of_day("click.event_time")
    return found.select(
        "event_id", "event_time", "user_id", "item_id", purchase_value().alias("gmv"),
        F.col("click.event_id").alias("click_id"), F.col("click.event_time").alias("click_time"),
        F.col("click.session_id").alias("click_session_id"), waited.alias("seconds_to_purchase"))


def sales_by_audience(events: DataFrame, users: DataFrame) -> DataFrame:
    """Users, buyers, orders and GMV by province and device, with subtotals for each and all.

    Events are summed per user before the join, so a busy account is one row.
    Of several entries for a user the first by province, then device counts.
    """
    buys = is_type("event_type", PURCHASE)
    activity = events.groupBy("user_id").agg(
        F.count(F.when(buys, 1)).alias("purchases"),
        F.count(F.when(buys, F.col("event_id"))).alias("orders"),
        F.sum(purchase_value()).alias("gmv"))
    device = F.lower(F.trim("device"))
    # False sorts before true, so missing values come last.
    entry = F.struct(F.col("province").isNull().alias("a"), F.col("province"), device.isNull().alias("b"), device.alias("device"))
    homes = users.groupBy("user_id").agg(F.min(entry).alias("home")).select("user_id", "home.province", "home.device")
    level = F.element_at(F.array(*map(F.lit, ("province_device", "province", "device", "all"))), (F.grouping_id() + 1).cast("int"))
    sums = activity.join(homes, "user_id", "left").cube("province", "device").agg(
        level.alias("level"),
        F.count("user_id").alias("active_users"),
        F.count(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
        F.sum("orders").alias("orders"),
        F.sum("gmv").cast(MONEY).alias("gmv"))
    return sums.select("level", "province", "device", "active_users", "buyers", "orders", "gmv")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Items that users added to their cart and haven't bought since.

    A purchase at the time of the latest addition or later cancels it.
    """
    def latest(kind: str) -> Column:
        return F.max(F.when(is_type("event_type", kind), F.col("event_time")))

    carts = events.where("user_id IS NOT NULL AND item_id IS NOT NULL AND event_type IN ('add_cart', 'purchase')").groupBy("user_id", "item_id").agg(
        latest("add_cart").alias("last_added"), latest(PURCHASE).alias("last_bought"))
    waiting = carts.where("last_added IS NOT NULL AND (last_bought IS NULL OR last_bought < last_added)")
    return waiting.select("user_id", "item_id", "last_added", days_after(_latest_date(events), F.to_date("last_added")).alias("days_waiting"))
