"""Queries over a raw folder: each takes (spark, raw_dir) and returns a DataFrame.

`raw_dir` holds the raw layer as parquet tables (`shop_events`,
`shop_events_late`, `shop_items`, `shop_users`). These functions only load
the tables and call the DataFrame-level operators and marts, which is where
the work is defined. Jobs that write output live in `shoplens.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import aggregates as agg
from shoplens.operators import cohorts, quality
from shoplens.operators.prepare import events_with_items as _events_with_items
from shoplens.operators.prepare import prepare_events, purchases as _purchases
from shoplens.plans import approx, behaviour, checks, clean_log, customers, jobs, marts, metrics, outlook, reach, recommend, report, synth, user_days, visits
from shoplens.schemas import MART_KEYS
from shoplens.sources import catalog, csv, raw, storage
from shoplens.streaming import marts as smarts
from shoplens.streaming import reminders, source


def _events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return prepare_events(raw.load_events(spark, raw_dir))


def prepared_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _events(spark, raw_dir)


def purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _purchases(raw.load_events(spark, raw_dir))


def events_with_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _events_with_items(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def daily_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.daily_overview(raw.load_events(spark, raw_dir))


def daily_overview_file_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.daily_overview_file_date(raw.load_events(spark, raw_dir))


def daily_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return agg.daily_activity(_events(spark, raw_dir))


def funnel_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return agg.funnel_counts(_events(spark, raw_dir))


def category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.category_sales(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def category_sales_matched(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.category_sales(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir), drop_unmatched=True)


def item_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.item_sales(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def top_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.top_items(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def top_items_stored(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.top_items(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir), marts.STORED_TOP_N)


def top_items_matched(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.top_items(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir), drop_unmatched=True)


def category_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return agg.category_totals(category_sales(spark, raw_dir))


def user_active_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.user_active_days(_events(spark, raw_dir))


def user_first_seen(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.user_first_seen(_events(spark, raw_dir))


def cohort_sizes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(_events(spark, raw_dir))


def retained_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cohorts.retained_users(_events(spark, raw_dir))


def retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.retention(raw.load_events(spark, raw_dir))


# Every day from 0 to 60: the example set of offsets for custom retention.
CUSTOM_OFFSETS = tuple(range(0, 61))


def retention_custom_offsets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.retention(raw.load_events(spark, raw_dir), CUSTOM_OFFSETS)


def overall_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.overall_totals(daily_overview(spark, raw_dir))


def latest_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.latest_day(daily_overview(spark, raw_dir))


def metrics_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.metrics_daily(daily_overview(spark, raw_dir))


def metrics_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.metrics_categories(category_sales(spark, raw_dir))


def metrics_top_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.metrics_top_items(top_items_stored(spark, raw_dir))


def metrics_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.metrics_retention(retention(spark, raw_dir))


def report_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.report_kpis(daily_overview(spark, raw_dir))


def report_kpis_formatted(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.format_kpis(report_kpis(spark, raw_dir))


def report_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.report_daily(daily_overview(spark, raw_dir))


def report_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.report_categories(category_sales(spark, raw_dir))


def report_top_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.report_top_items(top_items(spark, raw_dir))


def report_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report.report_retention(retention(spark, raw_dir))


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return agg.table_row_counts(
        {
            raw.USERS_TABLE: raw.load_users(spark, raw_dir),
            raw.ITEMS_TABLE: raw.load_items(spark, raw_dir),
            raw.EVENTS_TABLE: raw.load_events(spark, raw_dir),
            raw.LATE_EVENTS_TABLE: raw.load_late_events(spark, raw_dir),
        }
    )


def mart_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key violations of the four stored marts (top items as stored, 100 groups)."""
    built = marts.build_marts(_events(spark, raw_dir), raw.load_items(spark, raw_dir), marts.STORED_TOP_N)
    named = {"top_items": "top_items_stored"}
    return quality.union_all(
        [quality.mart_key_violations(df, named.get(name, name), MART_KEYS[name]) for name, df in built.items()]
    )


def marts_as_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.rows_as_json(daily_overview(spark, raw_dir), "event_date")


def gmv_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.gmv_reconciliation(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def raw_event_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.raw_event_profile(
        raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir), raw.load_users(spark, raw_dir)
    )


def dimension_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.dimension_key_violations(raw.load_items(spark, raw_dir), raw.load_users(spark, raw_dir))


def duplicate_event_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_event_rows(raw.load_events(spark, raw_dir), raw.load_late_events(spark, raw_dir))


def approx_daily_distincts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_daily_distincts(raw.load_events(spark, raw_dir))


def approx_category_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_category_buyers(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def approx_purchase_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_purchase_value_quantiles(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


# Jobs. Each run writes into a new folder under the shared checkpoint folder
# and returns what it wrote.

def run_etl(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.run_etl(spark, raw_dir, storage.run_folder(spark, "run_etl"))


def run_etl_csv_native(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.run_etl_csv_native(spark, raw_dir, storage.run_folder(spark, "run_etl_csv_native"))


def export_marts_csv_bom(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.export_marts_csv_bom(spark, raw_dir, storage.run_folder(spark, "export_marts_csv_bom"))


def publish_marts_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.publish_marts_catalog(spark, raw_dir, "shoplens_marts", storage.run_folder(spark, "catalog"))


def export_raw_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.export_raw_csv(spark, raw_dir, storage.run_folder(spark, "export_raw_csv"))


def load_marts_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the daily overview as CSV with a byte-order mark and read it back."""
    folder = storage.run_folder(spark, "load_marts_csv")
    daily = jobs.materialize(daily_overview(spark, raw_dir))
    csv.write_csv_with_bom(spark, daily, folder, "daily_overview")
    return csv.load_mart_csv(spark, f"{folder}/daily_overview.csv", "daily_overview")


def refresh_after_late_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the first delivery into a new event store, then refresh with the late one."""
    work = storage.run_folder(spark, "refresh")
    store = f"{work}/raw_events"
    jobs.store_raw_events(spark, raw.load_events(spark, raw_dir), store, "first_load")
    return jobs.refresh_after_late_delivery(
        spark, store, raw.load_late_events(spark, raw_dir), raw.load_items(spark, raw_dir), f"{work}/marts"
    )


def merge_daily_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the first load's daily overview, then merge in the full log."""
    stored = f"{storage.run_folder(spark, 'merge_daily_overview')}/daily_overview"
    jobs.write_daily_partitioned(daily_overview(spark, raw_dir), stored)
    return jobs.merge_daily_overview(spark, stored, raw.load_full_log(spark, raw_dir))


# SQL over the marts: daily category GMV above a bound, as a caller would ask.
MARTS_SQL_EXAMPLE = (
    "SELECT c.event_date, c.category, c.gmv, d.dau "
    "FROM category_sales c JOIN daily_overview d ON c.event_date = d.event_date "
    "WHERE c.gmv >= :min_gmv"
)


def query_marts_sql(spark: SparkSession, raw_dir: str) -> DataFrame:
    built = marts.build_marts(_events(spark, raw_dir), raw.load_items(spark, raw_dir))
    return catalog.query_marts_sql(spark, built, MARTS_SQL_EXAMPLE, {"min_gmv": 1000})


# Streams. The first load and the late delivery are read as one growing
# stream of parquet files; a batch takes all files that have arrived.

def _event_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return source.event_stream(spark, f"{raw_dir.rstrip('/')}/{raw.EVENTS_TABLE}*.parquet")


def _stream_mart(spark: SparkSession, raw_dir: str, name: str, items: bool) -> DataFrame:
    work = storage.run_folder(spark, f"stream_{name}")
    mart = smarts.stream_marts(raw.load_items(spark, raw_dir) if items else None)[name]
    return smarts.run_stream_mart(spark, _event_stream(spark, raw_dir), mart, work)


def stream_daily_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_mart(spark, raw_dir, "daily_overview", items=False)


def stream_category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_mart(spark, raw_dir, "category_sales", items=True)


def stream_item_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_mart(spark, raw_dir, "item_sales", items=True)


def stream_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _stream_mart(spark, raw_dir, "retention", items=False)


def stream_raw_to_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    work = storage.run_folder(spark, "stream_raw_to_table")
    query = source.ingest_events(_event_stream(spark, raw_dir), f"{work}/events", f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return source.read_event_table(spark, f"{work}/events")


def run_demo(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Generate as many events as the log holds over its users and items,
    run the ETL on them and return the report's daily table."""
    n = raw.load_events(spark, raw_dir).count()
    tables = synth.run_demo(spark, raw.load_users(spark, raw_dir), raw.load_items(spark, raw_dir),
                            storage.run_folder(spark, "run_demo"), max(n, 1))
    return tables["daily"]


def new_returning_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.new_returning_users(raw.load_events(spark, raw_dir))


def category_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.category_funnel(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def event_type_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return agg.event_type_counts(_events(spark, raw_dir))


def active_users_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.active_users_by_period(raw.load_events(spark, raw_dir))


def session_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.session_funnel(raw.load_events(spark, raw_dir))


def traffic_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.traffic_by_hour(raw.load_events(spark, raw_dir))


def cohort_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.cohort_revenue(raw.load_events(spark, raw_dir))


def buyer_frequency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.buyer_frequency(raw.load_events(spark, raw_dir))


def price_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    return behaviour.price_response(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def clean_event_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_log.publish_clean_log(spark, raw.load_full_log(spark, raw_dir), "shoplens_events", storage.run_folder(spark, "catalog"))


def score_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.score_customers(raw.load_full_log(spark, raw_dir))


def purchase_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.purchase_attribution(raw.load_full_log(spark, raw_dir))


def sales_by_audience(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.sales_by_audience(raw.load_events(spark, raw_dir), raw.load_users(spark, raw_dir))


def abandoned_carts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.abandoned_carts(raw.load_full_log(spark, raw_dir))


def related_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recommend.related_items(raw.load_events(spark, raw_dir))


def recommend_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recommend.recommend_items(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def rebuild_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return visits.rebuild_sessions(raw.load_full_log(spark, raw_dir))


def ordered_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return visits.ordered_funnel(raw.load_full_log(spark, raw_dir))


def shared_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return visits.shared_accounts(raw.load_full_log(spark, raw_dir))


def unusual_sales_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return outlook.unusual_sales_days(raw.load_full_log(spark, raw_dir), raw.load_items(spark, raw_dir))


def forecast_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return outlook.forecast_sales(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))


def predict_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return outlook.predict_buyers(raw.load_events(spark, raw_dir))


def reach_by_date_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summaries of the first load, then of the late delivery, and all spans from both."""
    folder = storage.run_folder(spark, "daily-reach")
    reach.add_daily_summaries(raw.load_events(spark, raw_dir), folder, "first")
    reach.add_daily_summaries(raw.load_late_events(spark, raw_dir), folder, "late")
    return reach.reach_by_date_range(spark, folder)


def stream_cart_reminders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return smarts.run_stream_mart(spark, _event_stream(spark, raw_dir), reminders.CART_REMINDERS, storage.run_folder(spark, "stream_cart_reminders"))


def _stored_user_days(spark: SparkSession, raw_dir: str) -> str:
    """A folder with the users of each day, of the first load and then of the late delivery."""
    folder = storage.run_folder(spark, "user-days")
    user_days.add_delivery(raw.load_events(spark, raw_dir), folder, "first")
    user_days.add_delivery(raw.load_late_events(spark, raw_dir), folder, "late")
    return folder


def retention_from_stored_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return user_days.retention(spark, _stored_user_days(spark, raw_dir))


def rolling_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return user_days.rolling_active_users(spark, _stored_user_days(spark, raw_dir))
