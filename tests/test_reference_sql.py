"""Every query with reference SQL returns exactly the rows DuckDB returns."""

import os

import pytest

from shoplens import queries
from shoplens import sql as reference
from tests.conftest import data_root
from tests.oracle import assert_same

NAMES = reference.available()
ORDERED = {
    "metrics_daily", "metrics_categories", "metrics_top_items", "metrics_retention",
    "report_daily", "report_categories", "report_top_items", "report_retention", "latest_day",
}


def folders():
    out = ["sf0.001"]
    if os.path.isdir(f"{data_root()}/odd"):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", folders())
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, name, folder):
    raw_dir = f"{data_root()}/{folder}"
    df = getattr(queries, name)(spark, raw_dir)
    assert_same(df, raw_dir, reference.reference_sql(name), ordered=name in ORDERED)
