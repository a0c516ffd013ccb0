"""Figures from stored user days on a small made-up log, with the expected rows written out."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import cohorts
from shoplens.operators.prepare import prepare_events
from shoplens.plans import user_days
from shoplens.sources import raw
from tests.fixtures import rows
from tests.test_customers import log


def day(n):
    return dt.date(2024, 1, n)


def events(spark, *seen):
    return log(spark, *[("e", f"{n:02} 10:00:00", "s", user, "a", "click", 0, "1.00") for n, user in seen])


def test_late_events_move_users_to_earlier_cohorts(spark, scratch_dir):
    folder = f"{scratch_dir}/days"
    first = events(spark, (2, "u1"), (2, "u1"), (3, "u1"), (2, "u2"), (9, "u2"), (9, "u3"), (9, None))
    user_days.add_delivery(first, folder, "first")
    assert sorted(rows(user_days.retention(spark, folder))) == [
        (day(2), 0, 2, 2, D("1.0000")), (day(2), 1, 1, 2, D("0.5000")), (day(2), 7, 1, 2, D("0.5000")), (day(9), 0, 1, 1, D("1.0000"))]
    # The late delivery has an earlier day of u2, a new user and a row that was sent before; it is added twice.
    for _ in range(2):
        user_days.add_delivery(events(spark, (1, "u2"), (3, "u4"), (2, "u1")), folder, "late")
    expected = [
        (day(1), 0, 1, 1, D("1.0000")), (day(1), 1, 1, 1, D("1.0000")), (day(2), 0, 1, 1, D("1.0000")), (day(2), 1, 1, 1, D("1.0000")),
        (day(3), 0, 1, 1, D("1.0000")), (day(9), 0, 1, 1, D("1.0000"))]
    assert sorted(rows(user_days.retention(spark, folder))) == expected
    assert sorted(rows(user_days.retention(spark, folder, [8]))) == [r for r in expected if r[1] == 0][:1] + [(day(1), 8, 1, 1, D("1.0000"))] + [r for r in expected if r[1] == 0][1:]
    with pytest.raises(ValueError):
        user_days.retention(spark, folder, [-1])


def test_active_users_of_the_days_before(spark, scratch_dir):
    user_days.add_delivery(events(spark, (1, "u1"), (1, "u2"), (2, "u1"), (5, "u3"), (5, None)), scratch_dir, "first")
    assert sorted(rows(user_days.rolling_active_users(spark, scratch_dir, week=2, month=4))) == [
        (day(1), 2, 2, 2, D("1.0000")), (day(2), 1, 2, 2, D("0.5000")), (day(3), 0, 1, 2, D("0.0000")), (day(4), 0, 0, 2, D("0.0000")), (day(5), 1, 1, 2, D("0.5000"))]


def test_no_events(spark, scratch_dir):
    user_days.add_delivery(events(spark, (1, None)), scratch_dir, "first")
    assert user_days.retention(spark, scratch_dir).count() == 0
    assert user_days.rolling_active_users(spark, scratch_dir).count() == 0


def test_numbers_are_dense_and_retention_equals_that_of_the_log(spark, sf_mid, scratch_dir):
    user_days.add_delivery(raw.load_events(spark, sf_mid), scratch_dir, "first")
    user_days.add_delivery(raw.load_late_events(spark, sf_mid), scratch_dir, "late")
    numbers = [r.number for r in spark.read.parquet(f"{scratch_dir}/users").collect()]
    assert sorted(numbers) == list(range(len(numbers)))
    offsets = range(0, 40, 3)
    whole = cohorts.retention(prepare_events(raw.load_full_log(spark, sf_mid)), offsets)
    columns = ["cohort_date", "days_after", "retained_users", "cohort_users", "retention_rate"]
    assert sorted(rows(user_days.retention(spark, scratch_dir, offsets).select(columns))) == sorted(rows(whole.select(columns)))
