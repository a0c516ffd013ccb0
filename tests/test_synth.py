"""Synthetic raw layers: repeatable, partition-independent, usable by the ETL."""

from shoplens.plans import marts, synth
from shoplens.sources import raw
from tests.fixtures import rows


def test_rows_do_not_depend_on_partitioning(spark):
    users, items = synth.synth_users(spark, 300), synth.synth_items(spark, 40)
    a = synth.synth_events(users, items, 2000, days=30)
    b = synth.synth_events(users.repartition(7), items.repartition(3), 2000, days=30)
    c = synth.synth_events(users.coalesce(1), items.coalesce(1), 2000, days=30)
    assert sorted(rows(a)) == sorted(rows(b)) == sorted(rows(c))


def test_generated_values_respect_their_ranges(spark):
    users, items = synth.synth_users(spark, 200), synth.synth_items(spark, 30)
    ev = synth.synth_events(users, items, 3000, days=30)
    got = ev.selectExpr(
        "min(event_date)", "max(event_date)", "min(quantity)", "max(quantity)",
        "count(distinct event_type)", "sum(case when event_type = 'purchase' and quantity = 0 then 1 else 0 end)",
        "count(distinct event_id)",
    ).first()
    assert str(got[0]) >= "2024-01-01" and str(got[1]) <= "2024-01-30"
    assert got[2] == 0 and got[3] == 3 and got[4] == 4 and got[5] == 0 and got[6] == 3000
    prices = items.selectExpr("min(base_price) >= 19", "max(base_price) <= 799").first()
    assert all(prices)


def test_one_or_two_events_work(spark):
    users, items = synth.synth_users(spark, 3), synth.synth_items(spark, 2)
    assert synth.synth_events(users, items, 1).count() == 1
    assert synth.synth_events(users, items, 2).count() == 2


def test_events_over_real_dimensions_feed_the_etl(spark, sf_small, scratch_dir):
    users, items = raw.load_users(spark, sf_small), raw.load_items(spark, sf_small)
    tables = synth.run_demo(spark, users, items, scratch_dir, 3000, days=20)
    assert tables["kpis"].count() == 1
    assert tables["daily"].count() == 12
    ev = raw.load_events(spark, f"{scratch_dir}/raw")
    known = users.select("user_id").distinct()
    assert ev.join(known, "user_id", "left_anti").count() == 0
    assert marts.daily_overview(ev).count() == 20


def test_small_profile_pipeline(spark, scratch_dir):
    tables = synth.run_pipeline(spark, scratch_dir, "small")
    daily = tables["daily"]
    assert daily.count() == 12
    kpis = tables["kpis"].first()
    assert str(kpis["latest_date"]) <= "2024-01-30"
    import pytest
    with pytest.raises(ValueError):
        synth.run_pipeline(spark, scratch_dir, "huge")
