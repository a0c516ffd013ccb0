"""Visits, ordered funnels, shared accounts, unusual days and reminders on small made-up logs, with the expected rows written out."""

import datetime as dt
import random
from decimal import Decimal as D

from shoplens.plans import outlook, visits
from shoplens.schemas import RAW_EVENTS, RAW_ITEMS
from shoplens.streaming import reminders
from tests.fixtures import rows, t
from tests.test_customers import log


def at(time):
    return t(f"2024-01-{time}")


def event(time, user="u1", item="a", kind="click", session="s1", n=0, price="1.00", name="e"):
    return (name, time, session, user, item, kind, n, price)


def test_visits_end_after_more_than_half_an_hour(spark):
    events = log(
        spark, event("01 23:50:00"), event("01 23:50:00"), event("02 00:20:00", item=None, session=None), event("02 00:50:01", kind="purchase", n=2, price="3.00"),
        event("02 00:50:01", kind="purchase", n=1, price=None, item="b"), event("02 00:50:00", user=None), event("02 00:30:00", user="u2", session="s1"))
    assert sorted(rows(visits.rebuild_sessions(events))) == [
        ("u1", at("01 23:50:00"), at("02 00:20:00"), 2, 1, 1, 0, D("0.00")),
        ("u1", at("02 00:50:01"), at("02 00:50:01"), 2, 2, 1, 2, D("6.00")),
        ("u2", at("02 00:30:00"), at("02 00:30:00"), 1, 1, 1, 0, D("0.00")),
    ]


def test_visits_over_any_length_of_time_are_whole(spark):
    # Made-up log: one user comes and goes, one pauses seldom, one never does; some events come twice or lack an item, a session, a user or a time.
    draw, start, made = random.Random(7), dt.datetime(2024, 3, 9), []
    for user, longest in (("u1", 90), ("u2", 32), ("u3", 30), (None, 30)):
        time = start
        while time < start + dt.timedelta(days=2):
            made.append(("e", time, None, draw.choice(["s1", "s2", None]), user, draw.choice(["a", "b", "c", None]), draw.choice(["click", "purchase"]), draw.choice([1, None]), D("2.50")))
            time += dt.timedelta(minutes=draw.randint(0, longest))
    expected = []
    for user in ("u1", "u2", "u3"):
        own = sorted({e for e in made if e[4] == user}, key=lambda e: e[1])
        edges = [0, *[i for i in range(1, len(own)) if own[i][1] - own[i - 1][1] > dt.timedelta(minutes=30)], len(own)]
        for visit in (own[i:j] for i, j in zip(edges, edges[1:])):
            bought = [e for e in visit if e[6] == "purchase"]
            expected.append((user, visit[0][1], visit[-1][1], len(visit), len({e[5] for e in visit} - {None}), len({e[3] for e in visit} - {None}), len(bought), sum((D("2.50") for e in bought if e[7]), D("0.00"))))
    assert expected[-1][3] > 150
    events = spark.createDataFrame([*made, *made[::3], ("e", None, None, "s1", "u1", "a", "click", 1, None)], RAW_EVENTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Clocks change there on the second day, which event times know nothing of.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(rows(visits.rebuild_sessions(events))) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_steps_count_in_order_and_within_a_week(spark):
    step = lambda user, *steps: [event(time, user, item, kind) for time, item, kind in steps]
    events = log(
        spark,
        # All steps at one time; a purchase exactly a week after the impression; one a second later.
        *step("u1", ("01 10:00:00", "a", "purchase"), ("01 10:00:00", "a", "add_cart"), ("01 10:00:00", "a", "click"), ("01 10:00:00", "a", "impression")),
        *step("u2", ("01 10:00:00", "a", "impression"), ("02 10:00:00", "a", "click"), ("03 10:00:00", "a", "add_cart"), ("08 10:00:00", "a", "purchase")),
        *step("u3", ("01 10:00:00", "a", "impression"), ("02 10:00:00", "a", "click"), ("03 10:00:00", "a", "add_cart"), ("08 10:00:01", "a", "purchase")),
        # A later impression starts anew; a click before any impression doesn't count.
        *step("u4", ("01 10:00:00", "a", "impression"), ("05 10:00:00", "a", "impression"), ("10 10:00:00", "a", "click"), ("10 10:00:00", "a", "purchase")),
        *step("u5", ("01 09:00:00", "a", "click"), ("01 10:00:00", "a", "impression"), ("01 10:00:00", "b", "click")), *step(None, ("01 10:00:00", "a", "impression")))
    assert rows(visits.ordered_funnel(events.unionAll(events))) == [("a", 5, 4, 3, 2, D("0.8000"), D("0.7500"), D("0.5000"))]


def test_funnels_leave_out_events_without_an_item_a_time_or_a_known_type(spark):
    made = [event("01 10:00:00", item="a", kind="impression"), event("01 11:00:00", item=None, kind="impression"), event("01 11:00:00", item="a", kind=None), event("01 11:00:00", item="a", kind="Click")]
    untimed = [("e", None, None, "s1", user, item, kind, 1, None) for user, item, kind in (("u1", "a", "click"), ("u2", "a", "impression"), ("u2", "b", "impression"))]
    events = log(spark, *made).unionByName(spark.createDataFrame(untimed, RAW_EVENTS))
    assert rows(visits.ordered_funnel(events)) == [("a", 1, 0, 0, 0, D("0.0000"), D("0.0000"), D("0.0000"))]
    assert rows(visits.ordered_funnel(events.where("event_id IS NULL"))) == []


def test_sessions_at_one_moment(spark):
    span = lambda user, session, start, end: [event(start, user, session=session), event(end, user, session=session)]
    events = log(
        spark, *span("u1", "s1", "01 10:00:00", "01 11:00:00"), *span("u1", "s2", "01 11:00:00", "01 12:00:00"), *span("u1", "s3", "01 12:00:01", "01 12:00:01"),
        *span("u2", "s1", "01 22:00:00", "03 01:00:00"), *span("u2", "s2", "01 23:00:00", "02 01:00:00"), *span("u2", "s3", "03 00:30:00", "03 00:30:00"), *span("u2", "s4", "04 00:30:00", "04 00:30:00"),
        *span("u3", "s1", "01 10:00:00", "01 11:00:00"), *span("u3", None, "01 10:00:00", "01 11:00:00"), *span(None, "s1", "01 10:00:00", "01 11:00:00"))
    assert sorted(rows(visits.shared_accounts(events))) == [("u1", 3, 2, 2, at("01 11:00:00")), ("u2", 4, 3, 2, at("01 23:00:00"))]


def test_days_far_from_their_weekday_stand_out(spark):
    first = dt.date(2024, 1, 1)
    amounts = {0: 10, 7: 12, 14: 10, 21: 14, 28: 10, 35: 12, 42: 10, 49: 100, 56: 31, 63: 24, 70: 5}
    made = [("e", dt.datetime.combine(first + dt.timedelta(day), dt.time(9)), None, "s", "u", "a", "purchase", n, D("1.00")) for day, n in amounts.items()]
    events = spark.createDataFrame(made, RAW_EVENTS)
    items = spark.createDataFrame([("a", "A", " toys ", D("1.00"))], RAW_ITEMS)
    # The eight weeks before day 56 have a median of 11 and a median distance of 1; the last day may be incomplete.
    assert sorted(rows(outlook.unusual_sales_days(events, items))) == [
        ("toys", first + dt.timedelta(56), D("31.00"), D("11.000"), D("1.0000"), "high"),
        ("toys", first + dt.timedelta(63), D("24.00"), D("12.000"), D("2.0000"), "normal"),
    ]


def test_reminders_wait_a_day_and_are_withdrawn(spark):
    cart, buy = (lambda time, item, user="u1", kind=kind: event(time, user, item, kind) for kind in ("add_cart", "purchase"))
    events = [
        cart("01 10:00:00", "a"), cart("01 10:00:00", "b"), buy("01 10:00:00", "b"), cart("01 10:00:00", "c"), cart("02 10:00:00", "c"), cart("01 10:00:00", "d"), buy("02 10:00:01", "d"),
        cart("01 10:00:00", None), cart("01 10:00:00", "a", None), cart("02 10:00:01", "a", "u2"), event("03 10:00:00", None, None, "share")]
    due = lambda *more: sorted(r[1:3] for r in rows(reminders.due_reminders(reminders.cart_steps(log(spark, *events, *events, *more)))))
    assert due() == [("a", at("01 10:00:00")), ("c", at("02 10:00:00")), ("d", at("01 10:00:00"))]
    assert due(buy("01 12:00:00", "a")) == [("c", at("02 10:00:00")), ("d", at("01 10:00:00"))]
