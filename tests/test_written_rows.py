"""Queries on the hand-made log, with a repeated row and one without a user, and the expected rows written out."""

from decimal import Decimal as D

import pytest

from shoplens.operators import aggregates, cohorts, quality
from shoplens.operators.prepare import prepare_events
from shoplens.plans import behaviour, marts, report
from tests.fixtures import EVENTS, ITEMS, USERS, d, ev, frames, rows


@pytest.fixture(scope="module")
def events(spark):
    return frames(spark, events=[*EVENTS, EVENTS[-1], ev(15, "2024-02-01 00:00:00", None, None, "sku00001", "click", 0, "1.00")])[0]


def test_active_days_and_first_days(events):
    first, second, third = "u000001", "u000002", "u000003"
    days = [(first, "2024-01-01"), (first, "2024-01-04"), (first, "2024-01-08"), (second, "2024-01-01"), (second, "2024-01-02"), (second, "2024-01-31"), (third, "2024-01-02"), (third, "2024-01-16")]
    active = cohorts.user_active_days(prepare_events(events))
    assert sorted(rows(active.select("user_id", "event_date"))) == [(u, d(day)) for u, day in days]
    assert sorted(rows(cohorts.user_first_seen(active))) == [(first, d("2024-01-01")), (second, d("2024-01-01")), (third, d("2024-01-02"))]


def test_new_and_returning_users(events):
    assert sorted(rows(behaviour.new_returning_users(events))) == [
        (d("2024-01-01"), 2, 2, 0, D("1.0000")), (d("2024-01-02"), 2, 1, 1, D("0.5000")), (d("2024-01-04"), 1, 0, 1, D("0.0000")),
        (d("2024-01-08"), 1, 0, 1, D("0.0000")), (d("2024-01-16"), 1, 0, 1, D("0.0000")), (d("2024-01-31"), 1, 0, 1, D("0.0000"))]


def test_active_users_by_period(events):
    assert sorted(rows(behaviour.active_users_by_period(events))) == [
        ("day", d("2024-01-01"), 2, 6), ("day", d("2024-01-02"), 2, 2), ("day", d("2024-01-04"), 1, 1), ("day", d("2024-01-08"), 1, 3),
        ("day", d("2024-01-16"), 1, 1), ("day", d("2024-01-31"), 1, 2), ("day", d("2024-02-01"), 0, 1),
        ("month", d("2024-01-01"), 3, 15), ("month", d("2024-02-01"), 0, 1),
        ("week", d("2024-01-01"), 3, 9), ("week", d("2024-01-08"), 1, 3), ("week", d("2024-01-15"), 1, 1), ("week", d("2024-01-29"), 1, 3)]


def test_traffic_and_buyers(events):
    assert sorted(rows(behaviour.traffic_by_hour(events))) == [
        (1, 0, 1, 1), (1, 9, 3, 1), (1, 10, 3, 1), (1, 12, 1, 1), (1, 23, 1, 1), (2, 0, 1, 1), (2, 8, 1, 1), (2, 10, 1, 1), (3, 8, 2, 1), (4, 0, 1, 0), (4, 10, 1, 1)]
    assert sorted(rows(behaviour.buyer_frequency(events))) == [(1, 2), (2, 1)]


def test_repeated_ids(spark, events):
    _, items, users = frames(spark, items=[*ITEMS, ITEMS[0], (ITEMS[0][0], "renamed", None, None)], users=[*USERS, USERS[1]])
    assert sorted(rows(quality.dimension_key_violations(items, users))) == [("shop_items", "sku00001", 3, 2), ("shop_users", "u000002", 2, 1)]


def test_category_funnel(spark, events):
    # A repeated catalogue row counts its item's events twice.
    items = frames(spark, items=[*ITEMS, ITEMS[3]])[1]
    assert sorted(rows(behaviour.category_funnel(events, items)), key=str) == sorted([
        ("数码", 1, 3, 1, 2, D("3.0000"), D("0.3333"), D("0.6667")), ("图书", 1, 0, 0, 2, D("0.0000"), D("0.0000"), D("0.0000")),
        ("食品", 4, 4, 0, 0, D("1.0000"), D("0.0000"), D("0.0000")), (None, 0, 0, 0, 1, D("0.0000"), D("0.0000"), D("0.0000"))], key=str)


def test_session_funnel_dates_a_session_by_its_first_event(events):
    none, all_ = D("0.0000"), D("1.0000")
    assert sorted(rows(behaviour.session_funnel(events))) == [
        (d("2024-01-01"), 3, 3, 1, 1, 2, D("0.3333"), D("0.3333"), D("0.6667")), (d("2024-01-02"), 1, 0, 0, 0, 1, none, none, all_),
        (d("2024-01-04"), 1, 0, 0, 0, 0, none, none, none), (d("2024-01-08"), 1, 0, 1, 0, 1, all_, none, all_),
        (d("2024-01-16"), 1, 1, 0, 0, 0, none, none, none), (d("2024-01-31"), 1, 0, 1, 0, 0, all_, none, none)]


def test_cohort_revenue(events):
    first, second = d("2024-01-01"), d("2024-01-02")
    assert sorted(rows(behaviour.cohort_revenue(events))) == [
        (first, 0, 2, 1, D("199.98"), D("199.98"), 2, D("99.9900")), (first, 1, 1, 1, D("40.00"), D("239.98"), 2, D("119.9900")),
        (first, 3, 1, 0, D("0.00"), D("239.98"), 2, D("119.9900")), (first, 7, 1, 1, D("115.01"), D("354.99"), 2, D("177.4950")),
        (first, 30, 1, 0, D("0.00"), D("354.99"), 2, D("177.4950")),
        (second, 0, 1, 1, D("40.00"), D("40.00"), 1, D("40.0000")), (second, 14, 1, 0, D("0.00"), D("40.00"), 1, D("40.0000"))]


def test_price_response_bands(spark, events):
    items = frames(spark)[1]
    assert sorted(rows(behaviour.price_response(events, items))) == [
        (D("0.00"), 0, 1, 0, 0, D("0.0000"), D("0.0000")), (D("0.95"), 0, 0, 0, 1, D("0.0000"), D("0.0000")),
        (D("1.00"), 4, 4, 1, 3, D("1.0000"), D("0.7500"))]


def test_latest_day_without_a_known_user(events):
    assert rows(report.latest_day(marts.daily_overview(events))) == [(d("2024-02-01"), 0, 0, 1, D("0.00"), 0, 1, 0, 0, D("0"), D("0"), D("0"), D("0"))]


def test_daily_overview_by_logged_date(spark):
    logged = lambda event, date: (*event[:2], date, *event[3:])
    events = frames(spark, events=[EVENTS[4], logged(EVENTS[6], d("2024-01-01")), logged(EVENTS[7], None)])[0]
    assert sorted(rows(marts.daily_overview_file_date(events)), key=str) == sorted([
        (d("2024-01-01"), 1, 2, 2, D("40.00"), 1, 0, 0, 1, D("0.0000"), D("0.0000"), D("0.0000"), D("40.0000")),
        (None, 1, 1, 1, D("40.00"), 0, 0, 0, 1, D("0.0000"), D("0.0000"), D("0.0000"), D("40.0000"))], key=str)


def test_row_counts_include_repeats_and_empty_tables(spark, events):
    assert sorted(rows(aggregates.table_row_counts({"log": events, "none": events.limit(0)}))) == [("log", 16), ("none", 0)]


def test_broken_mart_keys(spark):
    days = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), ("b", None), ("b", None)], "category string, day int")
    assert sorted(rows(quality.mart_key_violations(days, "sales", ["day", "category"]))) == [("sales", "1|", 1), ("sales", "1|a", 2), ("sales", "|b", 2)]


def test_event_profile(spark):
    odd = ("e000000016", EVENTS[0][1], d("2024-01-02"), None, "u000009", None, "Click", None, None)
    events, items, users = frames(spark, events=[*EVENTS, EVENTS[-1], EVENTS[-1], odd, (None, *odd[1:2], None, *odd[3:4], None, *odd[5:])])
    assert dict(rows(quality.raw_event_profile(events, items, users))) == {
        "null_event_id": 1, "null_user_id": 1, "null_session_id": 2, "null_item_id": 2, "null_quantity": 2, "null_price": 2, "null_event_date": 1,
        "unknown_type": 3, "date_mismatch": 1, "repeated_row": 2, "orphan_item": 1, "orphan_user": 1}


def test_events_delivered_more_than_once(spark):
    changed = (*EVENTS[1][:7], 5, *EVENTS[1][8:])
    first = frames(spark, events=[*EVENTS[:3], EVENTS[0], (None, *EVENTS[0][1:]), (None, *EVENTS[0][1:])])[0]
    late = frames(spark, events=[EVENTS[0], changed, EVENTS[5]])[0]
    assert sorted(rows(quality.duplicate_event_rows(first, late).select("event_id", "copies", "in_late", "variants"))) == [
        ("e000000001", 3, 1, 1), ("e000000002", 2, 1, 2)]
