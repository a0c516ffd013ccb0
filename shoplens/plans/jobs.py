"""Batch jobs: load the raw layer, build the marts, replace the stored ones.

Each job computes every mart exactly once. A mart with several consumers
(key check, write, row count) is first checkpointed into the shared
checkpoint folder, which also cuts its lineage, so a lost executor costs a
re-read of the checkpoint, not a re-scan of the log. Counts of written marts
come from the written files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import PURCHASE, is_type
from shoplens.operators.prepare import filter_purchases, prepare_events
from shoplens.plans import marts as M
from shoplens.plans import report
from shoplens.schemas import MARTS, RAW_EVENTS, conform, conform_mart
from shoplens.sources import catalog, csv, jdbc, raw

CSV_NATIVE_MARTS = ("daily_overview", "category_sales", "top_items")


def counts_frame(spark: SparkSession, counts: dict[str, int], key: str = "mart") -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{key} string, row_count bigint")


def require_event_times(events: DataFrame, parsed_from_text: bool = False) -> None:
    """Fail before anything is written when an event time is missing or malformed.

    On typed (parquet) input only NULLs are possible, so events that may lack
    a time are enough. On text input every time must also parse, so the check reads
    the column through an aggregate that converts each value: a malformed
    time raises here, before any mart is written.
    """
    if parsed_from_text:
        total, timed, _earliest = events.agg(
            F.count(F.lit(1)), F.count("event_time"), F.min("event_time")
        ).first()
        missing = total - timed
    else:
        missing = events.where(F.col("event_time").isNull()).limit(1).count()
    if missing:
        raise ValueError("the event log has rows without event_time; nothing was written")


def materialize(df: DataFrame) -> DataFrame:
    """Compute df once into the shared checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def load_raw_layer(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame, DataFrame]:
    """users, items and events of a raw folder, with declared schemas.

    fmt="parquet" reads the raw parquet tables; fmt="csv" reads the `users`,
    `items` and `events` CSV folders, where a time that doesn't parse fails
    the job.
    """
    if fmt == "csv":
        return tuple(csv.scan_raw_csv(spark, raw_dir, t) for t in ("users", "items", "events"))
    if fmt != "parquet":
        raise ValueError(f"unknown raw format {fmt!r}")
    return raw.load_users(spark, raw_dir), raw.load_items(spark, raw_dir), raw.load_events(spark, raw_dir)


def build_stored_marts(events: DataFrame, items: DataFrame, parsed_from_text: bool = False) -> dict[str, DataFrame]:
    """The four marts as stored: top items keeps the 100 best groups."""
    if parsed_from_text:
        require_event_times(events, parsed_from_text)
    # Both sales marts read the purchases, a small part of the log, from one stored copy.
    # It also takes in events without a time, so that nobody has to read the whole log to find them.
    kept = materialize(events.where(is_type("event_type", PURCHASE) | F.col("event_time").isNull()))
    if not parsed_from_text:
        require_event_times(kept)
    return M.build_marts(prepare_events(events), items, M.STORED_TOP_N, bought=filter_purchases(prepare_events(kept)))


def run_concurrently(work: Callable[[str, DataFrame], int], frames: dict[str, DataFrame]) -> dict[str, int]:
    """Run `work` on every named frame as concurrent Spark jobs; results by name.

    The frames (marts, raw tables) are independent plans, so submitting them
    together lets the scheduler fill the cluster while one of them runs a
    final, narrow stage. Any failure is raised after all jobs end.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(work, name, df) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def write_marts_parquet(spark: SparkSession, marts: dict[str, DataFrame], output_dir: str) -> dict[str, int]:
    """Replace `<output_dir>/<mart>` with each mart; rows written per mart."""
    def write(name: str, df: DataFrame) -> int:
        path = f"{output_dir.rstrip('/')}/{name}"
        conform_mart(df, name).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()

    return run_concurrently(write, marts)


def read_stored_mart(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return conform(spark.read.schema(MARTS[name]).parquet(f"{output_dir.rstrip('/')}/{name}"), MARTS[name])


def run_etl(spark: SparkSession, raw_dir: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """The batch ETL: raw tables in, four parquet marts out, rows per mart.

    Nothing is written when an event time is missing or malformed.
    """
    _users, items, events = load_raw_layer(spark, raw_dir, fmt)
    built = build_stored_marts(events, items, parsed_from_text=fmt == "csv")
    return counts_frame(spark, write_marts_parquet(spark, built, output_dir))


def run_etl_csv_native(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """Daily overview, category sales and top items as single-file CSV folders."""
    items, events = raw.load_items(spark, raw_dir), raw.load_events(spark, raw_dir)
    built = build_stored_marts(events, items)

    def write(name: str, df: DataFrame) -> int:
        folder = f"{output_dir.rstrip('/')}/{name}"
        csv.write_csv(conform_mart(df, name), folder, single_file=True, order=M.mart_order(name))
        return csv.load_mart_csv(spark, folder, name).count()

    return counts_frame(spark, run_concurrently(write, {n: built[n] for n in CSV_NATIVE_MARTS}))


def export_marts_csv_bom(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """One `<mart>.csv` per mart, with a byte-order mark, for spreadsheets."""
    items, events = raw.load_items(spark, raw_dir), raw.load_events(spark, raw_dir)

    def write(name: str, df: DataFrame) -> int:
        done = materialize(conform_mart(df, name))
        csv.write_csv_with_bom(spark, done, output_dir, name, order=M.mart_order(name))
        return done.count()

    return counts_frame(spark, run_concurrently(write, build_stored_marts(events, items)))


def publish_marts_catalog(spark: SparkSession, raw_dir: str, database: str,
                          location: str | None = None) -> DataFrame:
    """Save the four marts as catalog tables of `database`, replacing old ones."""
    items, events = raw.load_items(spark, raw_dir), raw.load_events(spark, raw_dir)
    tables = catalog.publish_to_catalog(spark, build_stored_marts(events, items), database, location)
    return counts_frame(spark, {name: spark.table(t).count() for name, t in tables.items()})


def publish_marts_jdbc(spark: SparkSession, raw_dir: str, url: str, user: str, password: str,
                       driver: str | None = None) -> DataFrame:
    """Replace each mart's rows in the database; rows that break its key are held back and counted."""
    built = build_stored_marts(raw.load_events(spark, raw_dir), raw.load_items(spark, raw_dir))
    orders = {name: M.mart_order(name) for name in built}
    return jdbc.results_frame(spark, jdbc.publish_to_jdbc(built, orders, url, user, password, driver))


def export_raw_csv(spark: SparkSession, raw_dir: str, output_dir: str) -> DataFrame:
    """users, items and events as CSV folders with a header, many parts each."""
    users, items, events = load_raw_layer(spark, raw_dir)

    def write(name: str, df: DataFrame) -> int:
        csv.write_csv(df, f"{output_dir.rstrip('/')}/{name}")
        return csv.scan_raw_csv(spark, output_dir, name).count()

    return counts_frame(spark, run_concurrently(write, {"users": users, "items": items, "events": events}),
                        key="table_name")


def store_raw_events(spark: SparkSession, events: DataFrame, store: str, delivery: str) -> None:
    """Put one delivery into the raw event store, replacing only that delivery.

    The store is partitioned by delivery; a rerun rewrites its own
    partition and never appends twice.
    """
    out = conform(events, RAW_EVENTS).withColumn("delivery", F.lit(delivery))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("delivery").parquet(store))


def read_raw_event_store(spark: SparkSession, store: str) -> DataFrame:
    return conform(spark.read.parquet(store), RAW_EVENTS)


def refresh_after_late_delivery(spark: SparkSession, store: str, late_events: DataFrame, items: DataFrame,
                                 marts_dir: str, delivery: str = "late") -> DataFrame:
    """Add a late delivery to the event store and rebuild every mart.

    Only the delivery's own partition of the store is written, so earlier
    deliveries are never rewritten and a rerun doesn't append twice.
    Distinct counts and cohorts can't be patched, so all four marts are
    recomputed over the whole store and replace the stored ones.
    """
    store_raw_events(spark, late_events, store, delivery)
    built = build_stored_marts(read_raw_event_store(spark, store), items)
    return counts_frame(spark, write_marts_parquet(spark, built, marts_dir))


DAILY_VALUES = tuple(f.name for f in MARTS["daily_overview"].fields if f.name != "event_date")


def daily_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh daily rows with action 'insert', 'update' or 'same' against stored."""
    s = stored.select("event_date", F.struct(*DAILY_VALUES).alias("old"))
    joined = fresh.join(s, on="event_date", how="left")
    action = (
        F.when(F.col("old").isNull(), F.lit("insert"))
        .when(F.col("old").eqNullSafe(F.struct(*[F.col(c) for c in DAILY_VALUES])), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return joined.select(*[f.name for f in MARTS["daily_overview"].fields], action.alias("action"))


def write_daily_partitioned(df: DataFrame, path: str) -> None:
    """Write daily rows partitioned by date, replacing only those dates."""
    (conform_mart(df, "daily_overview").hint("rebalance", "event_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))


def read_daily_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return conform_mart(spark.read.parquet(path), "daily_overview")


def merge_daily_overview(spark: SparkSession, stored_path: str, events: DataFrame) -> DataFrame:
    """Upsert the stored daily overview from the events, by event_date.

    Only dates that are new or whose figures moved are rewritten (dynamic
    partition overwrite); unchanged dates keep their files. Returns every
    fresh date with its values and action.
    """
    fresh = M.daily_overview(events)
    changes = materialize(daily_changes(read_daily_partitioned(spark, stored_path), fresh))
    moved = changes.where(F.col("action") != "same").drop("action")
    write_daily_partitioned(moved, stored_path)
    return changes


def report_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The report's figures and tables read from stored parquet marts."""
    daily = read_stored_mart(spark, output_dir, "daily_overview")
    cats = read_stored_mart(spark, output_dir, "category_sales")
    top = read_stored_mart(spark, output_dir, "top_items")
    ret = read_stored_mart(spark, output_dir, "retention")
    kpis = report.report_kpis(daily)
    return {
        "kpis": kpis,
        "kpis_formatted": report.format_kpis(kpis),
        "daily": report.report_daily(daily),
        "categories": report.report_categories(cats),
        "top_items": report.report_top_items(M.top_by_gmv(top, M.DEFAULT_TOP_N)),
        "retention": report.report_retention(ret),
    }
