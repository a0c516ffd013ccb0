"""Approximate measures stay within their promised error on every row."""

from pyspark.sql import functions as F

from shoplens.operators.prepare import filter_purchases
from shoplens.plans import approx, marts
from shoplens.sources import raw


def test_daily_distincts_within_5_percent(spark, sf_mid):
    events = raw.load_events(spark, sf_mid)
    exact = {r[0]: (r[1], r[2]) for r in marts.daily_overview(events).select("event_date", "dau", "sessions").collect()}
    for d, dau, sess in approx.approx_daily_distincts(events).collect():
        assert abs(dau - exact[d][0]) <= 0.05 * exact[d][0]
        assert abs(sess - exact[d][1]) <= 0.05 * exact[d][1]


def test_category_buyers_within_5_percent(spark, sf_mid):
    events, items = raw.load_events(spark, sf_mid), raw.load_items(spark, sf_mid)
    exact = {(r[0], r[1]): r[2] for r in marts.category_sales(events, items).select("event_date", "category", "buyers").collect()}
    got = approx.approx_category_buyers(events, items).collect()
    assert len(got) == len(exact)
    for d, c, b in got:
        assert abs(b - exact[(d, c)]) <= 0.05 * exact[(d, c)]


def test_quantiles_lie_within_one_percent_of_rank(spark, sf_mid):
    events, items = raw.load_events(spark, sf_mid), raw.load_items(spark, sf_mid)
    values = (filter_purchases(events).join(items.select("item_id", "category"), "item_id", "left")
              .select("category", (F.col("quantity") * F.col("price")).alias("v")).where("v IS NOT NULL"))
    by_cat = {}
    for c, v in values.collect():
        by_cat.setdefault(c, []).append(v)
    for row in approx.approx_purchase_value_quantiles(events, items).collect():
        vals = sorted(by_cat[row["category"]])
        n = len(vals)
        assert row["n_values"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            lo = vals[max(0, int(max(q - 0.01, 0) * n) - 1)]
            hi = vals[min(n - 1, int(min(q + 0.01, 1) * n))]
            assert lo <= got <= hi
