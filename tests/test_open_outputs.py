"""Queries without reference SQL, checked by round trips and brute force."""

import json
from decimal import Decimal as D

import pytest

from shoplens import queries
from shoplens.operators import aggregates as agg
from shoplens.operators.prepare import prepare_events
from shoplens.plans import checks, jobs, marts
from shoplens.sources import csv, raw
from tests.fixtures import rows


def test_json_rows_parse_back_to_the_mart(spark, sf_small):
    daily = marts.daily_overview(raw.load_events(spark, sf_small))
    got = {r["event_date"]: json.loads(r["json"], parse_float=D) for r in checks.rows_as_json(daily, "event_date").collect()}
    for row in daily.collect():
        obj = got[row["event_date"]]
        assert list(obj) == daily.columns
        assert obj["event_date"] == row["event_date"].isoformat()
        for c in daily.columns[1:]:
            assert obj[c] == row[c] and (not isinstance(row[c], D) or obj[c].as_tuple().exponent == row[c].as_tuple().exponent)


def test_json_writes_nulls(spark):
    df = spark.createDataFrame([(1, None)], "k int, v string")
    assert rows(checks.rows_as_json(df, "k")) == [(1, '{"k":1,"v":null}')]


def test_pivot_matches_long_form_counts(spark, sf_small):
    prepared = prepare_events(raw.load_events(spark, sf_small))
    types = ["impression", "click", "add_cart", "purchase", "refund"]
    pivot = agg.event_type_pivot(prepared, types)
    long = {(r[0], r[1]): r[2] for r in agg.event_type_counts(prepared).collect()}
    with pytest.raises(ValueError, match="case"):
        agg.event_type_pivot(prepared, ["click", "Click"])
    for r in pivot.collect():
        for i, t in enumerate(types, start=1):
            assert r[i] == long.get((r[0], t), 0)


def test_raw_csv_round_trip_keeps_every_row(spark, sf_small, scratch_dir):
    counts = dict(rows(jobs.export_raw_csv(spark, sf_small, scratch_dir)))
    originals = {"users": raw.load_users(spark, sf_small), "items": raw.load_items(spark, sf_small),
                 "events": raw.load_events(spark, sf_small)}
    for name, df in originals.items():
        back = csv.scan_raw_csv(spark, scratch_dir, name)
        assert counts[name] == df.count() == back.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_sql_over_marts_binds_parameters(spark, sf_small):
    got = queries.query_marts_sql(spark, sf_small)
    assert got.columns == ["event_date", "category", "gmv", "dau"]
    assert all(r["gmv"] >= 1000 for r in got.collect())
