"""Forecasts against what the late delivery shows, and reach against exact counts."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens import queries
from shoplens.plans import outlook, reach
from shoplens.sources import raw
from tests.test_customers import log


@pytest.fixture(scope="module")
def last_day(spark, sf_mid):
    return raw.load_events(spark, sf_mid).agg(F.to_date(F.max("event_time"))).first()[0]


def test_forecasts_beat_repeating_the_last_week(spark, sf_mid, last_day):
    items = raw.load_items(spark, sf_mid)
    sold = lambda events: defaultdict(lambda: (0, 0), {(r.category, r.event_date): (r.orders, float(r.gmv)) for r in outlook.daily_category_sales(events, items).collect()})
    now, late = sold(raw.load_events(spark, sf_mid)), sold(raw.load_late_events(spark, sf_mid))
    end = max(d for _, d in late)
    errors = [[0.0, 0.0], [0.0, 0.0]]
    forecast = queries.forecast_sales(spark, sf_mid).collect()
    assert len(forecast) == 7 * len({c for c, _ in now}) and {(r.event_date - last_day).days for r in forecast} == set(range(1, 8))
    for r in forecast:
        assert r.orders >= 0 and r.gmv >= 0
        if r.event_date < end:
            true, week_ago = late[r.category, r.event_date], now[r.category, r.event_date - dt.timedelta(7)]
            for i, value in enumerate((r.orders, r.gmv)):
                errors[i][0] += (value - true[i]) ** 2
                errors[i][1] += (week_ago[i] - true[i]) ** 2
    assert errors[0][0] < errors[0][1] and errors[1][0] <= 1.25 * errors[1][1]


def test_predicted_buyers_are_found_better_than_by_past_purchases(spark, sf_mid, last_day):
    late = raw.load_late_events(spark, sf_mid).where("event_type = 'purchase'").withColumn("day", F.to_date("event_time"))
    bought = {r.user_id for r in late.where((F.col("day") > F.lit(last_day)) & (F.col("day") <= F.lit(last_day + dt.timedelta(7)))).select("user_id").distinct().collect()}
    before = {r.user_id: r["count"] for r in raw.load_events(spark, sf_mid).where("event_type = 'purchase'").groupBy("user_id").count().collect()}
    chances = {r.user_id: r.chance for r in queries.predict_buyers(spark, sf_mid).collect()}
    assert all(0 <= c <= 1 for c in chances.values()) and None not in chances
    buyers = [u for u in chances if u in bought]

    def order(score):
        """How often a buyer comes before another user."""
        ranked = sorted((score(u), u in bought) for u in chances)
        below, total = 0, 0.0
        by_score = defaultdict(lambda: [0, 0])
        for value, buys in ranked:
            by_score[value][buys] += 1
        for value in sorted(by_score):
            others, own = by_score[value]
            total += own * (below + others / 2)
            below += others
        return total / len(buyers) / below

    assert order(chances.get) > order(lambda u: before.get(u, 0))
    assert len(buyers) / 2 <= sum(chances.values()) <= 2 * len(buyers)


def test_logs_too_short_to_learn_from(spark):
    events = log(spark, ("e1", "01 10:00:00", "s", "u1", "a", "purchase", 1, "3.00"), ("e2", "01 10:00:00", "s", None, "a", "click", 0, "3.00"))
    assert [tuple(r) for r in outlook.predict_buyers(events).collect()] == [("u1", 0.0)]


def test_reach_of_every_span(spark, sf_mid, scratch_dir):
    users = defaultdict(set)
    for r in raw.load_full_log(spark, sf_mid).select(F.to_date("event_time").alias("day"), "user_id").distinct().collect():
        users[r.day] |= {r.user_id} - {None}
    got = {(r.first_date, r.last_date): r.approx_users for r in queries.reach_by_date_range(spark, sf_mid).collect()}
    days = sorted(users)
    assert len(got) == len(days) * (len(days) + 1) // 2
    for i, first in enumerate(days):
        reached = set()
        for last in days[i:]:
            reached |= users[last]
            assert abs(got[first, last] - len(reached)) <= 0.05 * len(reached)
    # Made-up log whose second day has no known user.
    events = log(spark, ("e1", "01 10:00:00", "s", "u1", "a", "click", 0, "3.00"), ("e2", "02 10:00:00", "s", None, "a", "click", 0, "3.00"))
    for _ in range(2):
        reach.add_daily_summaries(events, scratch_dir + "/r", "first")
    assert sorted(r.approx_users for r in reach.reach_by_date_range(spark, scratch_dir + "/r").collect()) == [0.0, 1.0, 1.0]
