"""Invariants that hold on any event log."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from shoplens.operators import cohorts
from shoplens.plans import checks, marts
from shoplens.sources import raw
from tests.fixtures import rows


def test_gmv_agrees_across_marts(spark, sf_mid):
    events, items = raw.load_events(spark, sf_mid), raw.load_items(spark, sf_mid)
    r = checks.gmv_reconciliation(events, items).first()
    assert r["balanced"] is True
    assert r["daily_gmv"] == r["purchase_gmv"]
    assert r["category_gmv"] == r["item_gmv"]
    assert r["fanout_gmv"] == r["category_gmv"] - r["purchase_gmv"]
    assert r["orders"] == r["purchase"]


def test_day_zero_retention_is_one_and_cohorts_cover_all_users(spark, sf_mid):
    events = marts.ensure_prepared(raw.load_events(spark, sf_mid))
    ret = marts.retention(events)
    assert {r[0] for r in ret.where("days_after = 0").select("retention_rate").collect()} == {D("1.0000")}
    users = events.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert cohorts.cohort_sizes(events).agg(F.sum("cohort_users")).first()[0] == users
    sizes = dict(rows(cohorts.cohort_sizes(events)))
    assert all(r["cohort_users"] == sizes[r["cohort_date"]] for r in ret.collect())


def test_repartitioned_input_gives_the_same_marts(spark, sf_mid):
    events, items = raw.load_events(spark, sf_mid), raw.load_items(spark, sf_mid)
    a = marts.build_marts(events, items)
    b = marts.build_marts(events.repartition(13, "user_id"), items.repartition(3))
    for name in a:
        assert sorted(rows(a[name]), key=repr) == sorted(rows(b[name]), key=repr), name


def test_daily_activity_equals_daily_overview_columns(spark, sf_mid):
    from shoplens.operators import aggregates as agg
    events = marts.ensure_prepared(raw.load_events(spark, sf_mid))
    a = sorted(rows(agg.daily_activity(events)))
    b = sorted(rows(marts.daily_overview(events).select("event_date", "dau", "sessions", "events", "gmv")))
    assert a == b
