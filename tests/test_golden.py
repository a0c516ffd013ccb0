"""The marts, metric queries and report of the hand-made raw layer."""

from decimal import Decimal as D

import pytest

from shoplens.plans import marts, metrics, report
from tests.fixtures import d, frames, rows


@pytest.fixture(scope="module")
def raw(spark):
    return frames(spark)


def test_daily_overview(raw):
    events, _, _ = raw
    got = rows(marts.daily_overview(events).orderBy("event_date"))
    assert got == [
        (d("2024-01-01"), 2, 3, 6, D("199.98"), 3, 1, 1, 1, D("0.3333"), D("1.0000"), D("1.0000"), D("99.9900")),
        (d("2024-01-02"), 2, 2, 2, D("80.00"), 0, 0, 0, 2, D("0"), D("0"), D("0"), D("40.0000")),
        (d("2024-01-04"), 1, 1, 1, D("0.00"), 0, 0, 0, 0, D("0"), D("0"), D("0"), D("0")),
        (d("2024-01-08"), 1, 1, 3, D("115.01"), 0, 1, 0, 2, D("0"), D("0"), D("2.0000"), D("115.0100")),
        (d("2024-01-16"), 1, 1, 1, D("0.00"), 1, 0, 0, 0, D("0"), D("0"), D("0"), D("0")),
        (d("2024-01-31"), 1, 1, 1, D("0.00"), 0, 1, 0, 0, D("0"), D("0"), D("0"), D("0")),
    ]


def test_category_sales_keeps_orphans(raw):
    events, items, _ = raw
    got = rows(marts.category_sales(events, items).orderBy("event_date", "category"))
    assert got == [
        (d("2024-01-01"), "数码", 1, 1, 2, D("199.98"), D("199.9800")),
        (d("2024-01-02"), "图书", 2, 2, 3, D("80.00"), D("40.0000")),
        (d("2024-01-08"), None, 1, 1, 3, D("15.00"), D("15.0000")),
        (d("2024-01-08"), "数码", 1, 1, 1, D("100.01"), D("100.0100")),
    ]


def test_top_items_tie_break(raw):
    events, items, _ = raw
    full = rows(marts.top_items(events, items, top_n=50))
    assert full == [
        ("sku00001", "数码商品00001", "数码", 2, 1, 3, D("299.99"), D("149.9950")),
        ("sku00002", "图书商品00002", "图书", 1, 1, 2, D("40.00"), D("40.0000")),
        ("sku00003", "图书商品00003", "图书", 1, 1, 1, D("40.00"), D("40.0000")),
        ("sku99999", None, None, 1, 1, 3, D("15.00"), D("15.0000")),
    ]
    assert [r[0] for r in rows(marts.top_items(events, items, top_n=2))] == ["sku00001", "sku00002"]


def test_top_items_matched_drops_orphans(raw):
    events, items, _ = raw
    assert "sku99999" not in [r[0] for r in rows(marts.top_items(events, items, drop_unmatched=True))]


def test_retention_all_offsets(raw):
    events, _, _ = raw
    got = rows(marts.retention(events).orderBy("cohort_date", "days_after"))
    assert got == [
        (d("2024-01-01"), 0, 2, 2, D("1.0000")),
        (d("2024-01-01"), 1, 1, 2, D("0.5000")),
        (d("2024-01-01"), 7, 1, 2, D("0.5000")),
        (d("2024-01-01"), 30, 1, 2, D("0.5000")),
        (d("2024-01-02"), 0, 1, 1, D("1.0000")),
        (d("2024-01-02"), 14, 1, 1, D("1.0000")),
    ]


def test_metrics_categories(raw):
    events, items, _ = raw
    got = rows(metrics.metrics_categories(marts.category_sales(events, items)))
    assert got == [("数码", 2, D("299.99"), 3), ("图书", 2, D("80.00"), 3), (None, 1, D("15.00"), 3)]


def test_report_kpis_and_format(raw):
    events, _, _ = raw
    kpis = report.report_kpis(marts.daily_overview(events))
    assert rows(kpis) == [(d("2024-01-31"), 1, D("394.99"), D("0.5000"))]
    assert rows(report.format_kpis(kpis)) == [("2024-01-31", "1", "¥395", "50.00%")]


def test_overall_totals(raw):
    events, _, _ = raw
    assert rows(report.overall_totals(marts.daily_overview(events))) == [(D("394.99"), D("0.5000"), 6)]


def test_metric_orders(raw):
    events, items, _ = raw
    daily = marts.daily_overview(events)
    assert [r[0] for r in rows(metrics.metrics_daily(daily, 3))] == [d("2024-01-31"), d("2024-01-16"), d("2024-01-08")]
    ret = marts.retention(events)
    assert [(r[0], r[1]) for r in rows(metrics.metrics_retention(ret, 3))] == [
        (d("2024-01-02"), 0), (d("2024-01-02"), 14), (d("2024-01-01"), 0)]
    assert [r[0] for r in rows(report.report_categories(marts.category_sales(events, items), 2))] == [
        d("2024-01-01"), d("2024-01-08")]


@pytest.mark.parametrize(
    "fn, bad", [(metrics.metrics_daily, 0), (metrics.metrics_daily, 181), (metrics.metrics_categories, 101),
                (metrics.metrics_top_items, 0), (metrics.metrics_retention, 501)]
)
def test_limits_out_of_range_are_rejected(raw, fn, bad):
    events, _, _ = raw
    with pytest.raises(ValueError):
        fn(marts.daily_overview(events), bad)
