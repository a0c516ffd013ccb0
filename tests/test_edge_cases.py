"""Rules on odd rows: NULLs, repeats, fan-out, empty input, rounding."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.functions.expressions import safe_rate
from shoplens.operators.prepare import prepare_events
from shoplens.plans import marts, report
from tests.fixtures import EVENTS, ITEMS, ev, frames, rows


def test_rates_round_half_up_in_decimal(spark):
    df = spark.createDataFrame([(1, 32), (57, 800), (1, 0), (None, 4), (5, 20000)], "n long, d long")
    got = [r[0] for r in df.select(safe_rate("n", "d")).collect()]
    assert got == [D("0.0313"), D("0.0713"), D("0"), D("0"), D("0.0003")]


def test_event_date_comes_from_event_time(spark):
    wrong = [EVENTS[0][:2] + (dt.date(2023, 12, 31),) + EVENTS[0][3:]]
    events, _, _ = frames(spark, events=wrong)
    assert rows(prepare_events(events).select("event_date")) == [(dt.date(2024, 1, 1),)]


def test_null_event_id_counts_in_dau_and_gmv_only(spark):
    row = ev(1, "2024-01-01 10:00:00", "s1", "u1", "sku00001", "purchase", 2, "10.00")
    events, _, _ = frames(spark, events=[(None,) + row[1:]])
    got = rows(marts.daily_overview(events).select("dau", "events", "purchase", "gmv"))
    assert got == [(1, 0, 0, D("20.00"))]


def test_null_price_group_has_zero_gmv(spark):
    row = ev(1, "2024-01-01 10:00:00", "s1", "u1", "sku00001", "purchase", 2, "10.00")
    events, items, _ = frames(spark, events=[row[:-1] + (None,)])
    assert rows(marts.category_sales(events, items).select("orders", "gmv")) == [(1, D("0.00"))]


def test_null_item_ids_never_match(spark):
    row = ev(1, "2024-01-01 10:00:00", "s1", "u1", "x", "purchase", 1, "10.00")
    events, items, _ = frames(spark, events=[row[:5] + (None,) + row[6:]], items=[(None, "n", "c", D("1.00"))])
    assert rows(marts.category_sales(events, items).select("category", "orders")) == [(None, 1)]


def test_null_event_time_fails(spark):
    row = ev(1, "2024-01-01 10:00:00", "s1", "u1", "sku00001", "click", 0, "10.00")
    events, _, _ = frames(spark, events=[row[:1] + (None,) + row[2:]])
    with pytest.raises(Exception, match="event_time"):
        marts.daily_overview(events).collect()


def test_repeated_event_counts_twice_distincts_unchanged(spark):
    once, _, _ = frames(spark)
    twice, _, _ = frames(spark, events=EVENTS + EVENTS[:4])
    a = rows(marts.daily_overview(once).where("event_date = '2024-01-01'"))[0]
    b = rows(marts.daily_overview(twice).where("event_date = '2024-01-01'"))[0]
    assert b[1:3] == a[1:3]
    assert b[3] == a[3] + 4 and b[4] == a[4] * 2


def test_repeated_catalogue_row_fans_out_sales_only(spark):
    events, items, _ = frames(spark)
    events2, items2, _ = frames(spark, items=ITEMS + [ITEMS[0]])
    base = {r[0]: r for r in rows(marts.item_sales(events, items))}
    fan = {r[0]: r for r in rows(marts.item_sales(events2, items2))}
    assert fan["sku00001"][3] == 2 * base["sku00001"][3]
    assert fan["sku00001"][4] == base["sku00001"][4]
    assert rows(marts.daily_overview(events)) == rows(marts.daily_overview(events2))


def test_changed_catalogue_row_makes_two_item_groups(spark):
    events, items, _ = frames(spark, items=ITEMS + [("sku00001", "数码商品00001(新版)", "数码", D("90.00"))])
    got = rows(marts.item_sales(events, items).where("item_id = 'sku00001'"))
    assert len(got) == 2 and all(r[3] == 2 for r in got)


def test_empty_log_gives_empty_marts_and_no_kpis(spark):
    events, items, _ = frames(spark, events=[])
    built = marts.build_marts(events, items)
    assert all(df.count() == 0 for df in built.values())
    assert report.report_kpis(built["daily_overview"]).count() == 0
    assert report.overall_totals(built["daily_overview"]).count() == 0


def test_variant_types_count_nowhere_in_funnel(spark):
    evs = [ev(1, "2024-01-01 10:00:00", "s", "u", "sku00001", t, 1, "1.00") for t in ("Purchase", "click ", "", "purchase")]
    events, _, _ = frames(spark, events=evs)
    got = rows(marts.daily_overview(events).select("events", "click", "purchase", "gmv"))
    assert got == [(4, 0, 1, D("1.00"))]


def test_custom_offsets_always_include_day_zero(spark):
    events, _, _ = frames(spark)
    got = rows(marts.retention(events, [1]).select("days_after").distinct().orderBy("days_after"))
    assert got == [(0,), (1,)]
    with pytest.raises(ValueError):
        marts.retention(events, [-1])


def test_default_offsets_equal_retention(spark):
    events, _, _ = frames(spark)
    a = sorted(rows(marts.retention(events)))
    b = sorted(rows(marts.retention(events, [0, 1, 7, 14, 30])))
    assert a == b
