"""How users move through the shop: visits, ordered steps to a purchase, and sessions at the same time.

Users differ a lot in how many events they have, and a crawler may have a third
of them all. Sorting each user's events in one task would then hold up the
whole job, so events are first summed up by short spans of time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import FUNNEL_TYPES, PURCHASE, epoch_micros, is_type, purchase_value, safe_rate
from shoplens.schemas import MONEY

GAP_MINUTES = 30
#: Length of a span, in pauses that end a visit: long enough that few visits cross an edge, short enough to split up a user who never pauses.
SPAN_GAPS = 12
FUNNEL_HOURS = 168
#: Measures of an item's funnel, in the order of FUNNEL_TYPES.
REACHED = ("seen", "clicked", "added", "bought")
_EARLIER = (Window.unboundedPreceding, -1)


def rebuild_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Visits of each user, whatever the logged sessions: a new one starts after more than `gap_minutes` without an event.

    Identical rows count once, and rows without a user are left out.

    Whole events are shuffled once, by user and span of the log. Most visits lie
    within one span and are summed up where its events are. Only those that go
    on into another span are brought together from several, so even a user who
    never pauses is spread over as many groups as the log has spans.
    """
    length = SPAN_GAPS * gap_minutes * 60_000_000
    known = events.where("user_id IS NOT NULL AND event_time IS NOT NULL").withColumn("span", F.floor(epoch_micros("event_time") / length))
    # Identical rows become neighbours in the order of time that visits need anyway.
    columns = ["user_id", "span", "event_time", *[c for c in events.columns if c not in ("user_id", "event_time")]]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy("event_time"))
    rows = known.repartition("user_id", "span").withColumn("copy", copy).where("copy = 1")
    in_span = Window.partitionBy("user_id", "span").orderBy("event_time")
    starts = F.coalesce(_paused(F.lag("event_time").over(in_span), F.col("event_time"), gap_minutes), F.lit(True))
    rows = rows.withColumn("start", F.when(starts, F.col("event_time"))).withColumn("start", F.max("start").over(in_span))

    seen = rows.join(_shared_spans(rows, gap_minutes, length), ["user_id", "span"], "left")
    comes = F.col("came_from").isNotNull() & (F.col("start") == F.col("first_start"))
    goes = F.col("goes_on") & (F.col("start") == F.col("last_start"))
    # Only what the measures need is sorted again below.
    seen = seen.select(
        "user_id", "span", "event_time", "item_id", "session_id",
        F.when(comes, F.col("came_from")).otherwise(F.col("start")).alias("visit_start"),
        (~F.coalesce(comes | goes, F.lit(False))).alias("within_span"),
        is_type("event_type", PURCHASE).alias("purchase"),
        purchase_value().alias("value"))
    measures = lambda items, sessions: (
        F.max("event_time").alias("visit_end"),
        F.count(F.lit(1)).alias("events"),
        items.alias("items"),
        sessions.alias("logged_sessions"),
        F.count_if("purchase").alias("purchases"),
        F.sum("value").cast(MONEY).alias("gmv"))
    # Two distinct counts in one aggregation always shuffle. Where a visit's events are together, the first event of each id is marked and counted instead.
    first = lambda name: F.col(name).isNotNull() & (F.row_number().over(Window.partitionBy("user_id", "span", "visit_start", name).orderBy("event_time")) == 1)
    within = seen.where("within_span").withColumn("new_item", first("item_id")).withColumn("new_session", first("session_id"))
    within = within.groupBy("user_id", "span", "visit_start").agg(*measures(F.count_if("new_item"), F.count_if("new_session"))).drop("span")
    longer = seen.where("NOT within_span").groupBy("user_id", "visit_start").agg(*measures(F.count_distinct("item_id"), F.count_distinct("session_id")))
    return within.unionByName(longer)


def _paused(before: Column, after: Column, gap_minutes: int) -> Column:
    """Whether more than `gap_minutes` lie between two event times."""
    return after - before > F.lit(dt.timedelta(minutes=gap_minutes))


def _shared_spans(rows: DataFrame, gap_minutes: int, length: int) -> DataFrame:
    """The spans of each user that share a visit with another: when the visit that comes from before began, and whether the last one goes on."""
    spans = rows.groupBy("user_id", "span").agg(F.min("start").alias("first_start"), F.max("start").alias("last_start"), F.max("event_time").alias("end"))
    # Only events this close to a span's edge can belong with those of another span.
    near = gap_minutes * 60_000_000
    spans = spans.where((epoch_micros("first_start") - F.col("span") * length < near) | ((F.col("span") + 1) * length - epoch_micros("end") <= near))
    by_span = Window.partitionBy("user_id").orderBy("span")
    comes = F.coalesce(~_paused(F.lag("end").over(by_span), F.col("first_start"), gap_minutes), F.lit(False))
    goes = F.coalesce(~_paused(F.col("end"), F.lead("first_start").over(by_span), gap_minutes), F.lit(False))
    spans = spans.withColumns({"comes": comes, "goes_on": goes}).where("comes OR goes_on")
    # A span without a pause hands on the visit that it got.
    began = F.when(~F.col("comes") | (F.col("last_start") > F.col("first_start")), F.col("last_start"))
    came_from = F.when(F.col("comes"), F.last(began, ignorenulls=True).over(by_span.rowsBetween(*_EARLIER)))
    return spans.select("user_id", "span", "first_start", "last_start", "goes_on", came_from.alias("came_from"))


def ordered_funnel(events: DataFrame, within_hours: int = FUNNEL_HOURS) -> DataFrame:
    """For each item, how many users saw, clicked, carted and bought it in this order within a week.

    Steps may have the same time. For each step the latest impression counts
    from which the steps before it lead there, as that leaves the most time.
    One shuffle and one sort by user and item serve all steps. Equal steps of
    one time are merged in between, so a pair has at most four rows for each time.
    """
    step = F.array_position(F.array(*map(F.lit, FUNNEL_TYPES)), F.col("event_type"))
    known = events.where(F.col("event_type").isin(*FUNNEL_TYPES)).where("user_id IS NOT NULL AND item_id IS NOT NULL")
    rows = known.select("user_id", "item_id", step.alias("step"), epoch_micros("event_time").alias("at"))
    rows = rows.repartition("user_id", "item_id").distinct()
    in_order = Window.partitionBy("user_id", "item_id").orderBy("at", "step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_all = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    begun = F.col("at")
    for n in range(1, len(FUNNEL_TYPES) + 1):
        rows = rows.withColumn(f"begun{n}", F.max(F.when(F.col("step") == n, begun)).over(so_far))
        begun = F.col(f"begun{n}")
    limit = within_hours * 3_600_000_000
    reached = [F.max((F.col("step") == n) & (F.col("at") - F.col(f"begun{n}") <= limit)).over(at_all).alias(name) for n, name in enumerate(REACHED, 1)]
    pairs = rows.select("item_id", F.row_number().over(in_order).alias("row"), *reached).where("row = 1")
    counts = pairs.groupBy("item_id").agg(*[F.count_if(name).alias(name) for name in REACHED])
    rates = {"ctr": safe_rate("clicked", "seen"), "cart_rate": safe_rate("added", "clicked"), "cvr": safe_rate("bought", "clicked")}
    return counts.where("seen > 0").withColumns(rates)


def shared_accounts(events: DataFrame) -> DataFrame:
    """Users with several sessions at one moment: how many sessions, how many of them overlap, and the peak.

    A session lasts from its first to its last event, both included. Sessions
    are compared day by day, each on every day that it touches, so a busy
    account is spread over many tasks. Two sessions that share a moment do so
    on one of these days.
    """
    known = events.where("user_id IS NOT NULL AND session_id IS NOT NULL")
    sessions = known.groupBy("user_id", "session_id").agg(F.min("event_time").alias("start"), F.max("event_time").alias("end"))
    days = sessions.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    # On later days a session is there from midnight on.
    days = days.withColumn("here_from", F.greatest("start", F.col("day").cast("timestamp_ntz")))
    by_start = Window.partitionBy("user_id", "day").orderBy("here_from", "session_id")
    meets = F.coalesce(F.max("end").over(by_start.rowsBetween(*_EARLIER)) >= F.col("here_from"), F.lit(False)) | F.coalesce(F.lead("here_from").over(by_start) <= F.col("end"), F.lit(False))
    marked = days.select("user_id", "session_id", "day", "here_from", "end", meets.alias("meets"))
    overlapping = marked.where("meets").groupBy("user_id").agg(F.count_distinct("session_id").alias("overlapping_sessions"))
    # Sessions come before they go where both happen at one moment.
    change = F.inline(F.array(F.struct(F.col("here_from").alias("at"), F.lit(0).alias("goes")), F.struct(F.col("end").alias("at"), F.lit(1).alias("goes"))))
    moments = marked.where("meets").select("user_id", "day", change).groupBy("user_id", "day", "at", "goes").agg(F.count(F.lit(1)).alias("n"))
    signed = F.when(F.col("goes") == 0, F.col("n")).otherwise(-F.col("n"))
    present = F.sum(signed).over(Window.partitionBy("user_id", "day").orderBy("at", "goes").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = moments.withColumn("present", present).where("goes = 0").groupBy("user_id", "present").agg(F.min("at").alias("at"))
    peaks = levels.groupBy("user_id").agg(F.max("present").alias("peak_sessions"), F.max_by("at", "present").alias("peak_time"))
    totals = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    return totals.join(overlapping, "user_id").join(peaks, "user_id").select("user_id", "sessions", "overlapping_sessions", "peak_sessions", "peak_time")
