"""What sales are usual, and what to expect next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_TYPES, PURCHASE, is_type
from shoplens.plans.marts import category_sales
from shoplens.schemas import MONEY

WEEKS = 8
#: How many times the usual spread a day's sales must be off to stand out.
TIMES_SPREAD = 8
DAYS_AHEAD = 7


def daily_category_sales(events: DataFrame, items: DataFrame, days_ahead: int = 0) -> DataFrame:
    """Orders and GMV of each category on every date of the log, and on some dates after it.

    Categories that differ only in spaces at their ends are one; dates without
    a purchase have 0.
    """
    sales = category_sales(events, items).groupBy(F.trim("category").alias("category"), "event_date").agg(F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv"))
    span = events.agg(F.struct(F.to_date(F.min("event_time")).alias("first"), F.to_date(F.max("event_time")).alias("last"))).scalar()
    dates = F.explode(F.sequence(F.col("span.first"), F.date_add("span.last", days_ahead)))
    grid = sales.select("category").distinct().withColumn("span", span).select("category", "span", dates.alias("event_date"))
    found = sales.withColumnRenamed("category", "sold")
    joined = grid.join(found, grid["category"].eqNullSafe(found["sold"]) & (grid["event_date"] == found["event_date"]), "left")
    return joined.select(grid["category"], grid["event_date"], "span", F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("gmv", F.lit(0)).cast(MONEY).alias("gmv"))


def same_weekdays(amount: str, weeks: int = WEEKS) -> Column:
    """Amounts of the category 7, 14, ... days earlier, from a row for each date."""
    in_order = Window.partitionBy("category").orderBy("event_date")
    return F.array(*[F.lag(amount, 7 * week).over(in_order) for week in range(1, weeks + 1)])


def _median(values: Column, kind: str) -> Column:
    ordered = F.sort_array(values)
    return ((F.get(ordered, F.lit(WEEKS // 2 - 1)) + F.get(ordered, F.lit(WEEKS // 2))) / 2).cast(kind)


def unusual_sales_days(events: DataFrame, items: DataFrame, times_spread: int = TIMES_SPREAD) -> DataFrame:
    """GMV of each category and date against the same weekday of the eight weeks before.

    `usual` is their median and `spread` the median distance from it, so one
    odd week changes neither. The log's last date may be incomplete and is
    left out, as are the first eight weeks and dates without any event.
    """
    days = daily_category_sales(events, items).withColumn("before", same_weekdays("gmv"))
    days = days.where((F.col("event_date") >= F.date_add("span.first", 7 * WEEKS)) & (F.col("event_date") < F.col("span.last")))
    days = days.withColumn("usual", _median(F.col("before"), "decimal(18,3)"))
    days = days.withColumn("spread", _median(F.transform("before", lambda x: F.abs(x - F.col("usual"))), "decimal(18,4)"))
    off, limit = F.col("gmv") - F.col("usual"), times_spread * F.col("spread")
    verdict = F.when(off > limit, "high").when(-off > limit, "low").otherwise("normal")
    logged = events.select(F.to_date("event_time").alias("event_date")).distinct()
    return days.join(logged, "event_date").select("category", "event_date", "gmv", "usual", "spread", verdict.alias("verdict"))


def forecast_sales(events: DataFrame, items: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """Orders and GMV that each category can expect on each of the next days.

    Weekdays differ more than weeks do, so each date gets the mean of the same
    weekday in the weeks before, as many as the log has, up to eight. Averages
    even out single bulk orders, which the last week alone would repeat.
    """
    mean = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b.cast("double")) / F.size(values)
    known = lambda amount: F.filter(same_weekdays(amount), lambda x: x.isNotNull())
    # Dates that are forecast themselves aren't known to later ones.
    days = daily_category_sales(events, items, days_ahead)
    days = days.select("category", "event_date", "span", *[F.when(F.col("event_date") <= F.col("span.last"), F.col(c)).alias(c) for c in ("orders", "gmv")])
    expected = days.select("category", "event_date", "span", known("orders").alias("orders"), known("gmv").alias("gmv")).where("event_date > span.last")
    return expected.select("category", "event_date", *[F.when(F.size(c) > 0, mean(F.col(c))).otherwise(F.lit(0.0)).alias(c) for c in ("orders", "gmv")])


def _user_features(events: DataFrame, until: Column) -> DataFrame:
    """What each user did up to a date: events of each kind in the last weeks and overall, and days since the last one."""
    age = F.datediff(until, F.to_date("event_time"))
    kinds = {kind: is_type("event_type", kind) for kind in FUNNEL_TYPES}
    counts = [F.log1p(F.count_if(test & (age < days))).alias(f"{kind}{days}") for kind, test in kinds.items() for days in (7, 28, 100_000)]
    days_ago = [F.log1p(F.coalesce(F.min(F.when(test, age)), F.lit(400)).cast("double")).alias(f"{kind}_ago") for kind, test in kinds.items()]
    return events.where((age >= 0) & F.col("user_id").isNotNull()).groupBy("user_id").agg(*counts, *days_ago, F.log1p(F.max(age).cast("double")).alias("known_for"))


def predict_buyers(events: DataFrame, days_ahead: int = DAYS_AHEAD) -> DataFrame:
    """The chance of each user to buy within the next days.

    The last days of the log show who bought after what they had done before;
    a logistic regression learns that and is applied to all users as of now.
    Users who were first seen within these days teach nothing. Where nobody or
    everybody bought, all users get that share.
    """
    last = events.agg(F.to_date(F.max("event_time"))).scalar()
    before = F.date_sub(last, days_ahead)
    buyers = events.where(is_type("event_type", PURCHASE) & (F.to_date("event_time") > before) & F.col("user_id").isNotNull()).select("user_id", F.lit(1.0).alias("bought")).distinct()
    past = _user_features(events, before).join(buyers, "user_id", "left").fillna(0.0, ["bought"])
    now = _user_features(events, last)
    assemble = VectorAssembler(inputCols=[c for c in now.columns if c != "user_id"], outputCol="features")
    learned = assemble.transform(past).select("features", "bought").checkpoint()
    share = learned.agg(F.coalesce(F.avg("bought"), F.lit(0.0))).first()[0]
    if share in (0.0, 1.0):
        return now.select("user_id", F.lit(share).alias("chance"))
    model = LogisticRegression(labelCol="bought", maxIter=50, regParam=0.001).fit(learned)
    return model.transform(assemble.transform(now)).select("user_id", F.get(vector_to_array("probability"), F.lit(1)).alias("chance"))
