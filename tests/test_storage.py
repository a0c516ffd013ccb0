"""Sinks and sources: round trips keep Unicode, quotes and NULLs."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs, marts
from shoplens.schemas import RAW_ITEMS
from shoplens.sources import catalog, csv, raw, storage
from tests.fixtures import frames, rows


def test_csv_round_trip_keeps_text_quotes_and_nulls(spark, scratch_dir):
    # Made-up catalogue rows with awkward text.
    tricky = [
        ("sku1", 'say "hi", ok', "数码 😀", D("1.50")),
        ("sku2", "", None, None),
        ("sku3", "Crème brûlée, 商品", "a\nb", D("19999.99")),
        ("sku4 ", " leading and trailing ", "Web ", D("0.01")),
    ]
    df = spark.createDataFrame(tricky, RAW_ITEMS)
    csv.write_csv(df, f"{scratch_dir}/items")
    back = csv.scan_raw_csv(spark, scratch_dir, "items")
    assert sorted(rows(back), key=repr) == sorted(tricky, key=repr)


def test_bom_file_is_single_and_marked(spark, sf_small, scratch_dir):
    daily = marts.daily_overview(raw.load_events(spark, sf_small))
    csv.write_csv_with_bom(spark, daily, scratch_dir, "daily_overview")
    assert os.listdir(scratch_dir) == ["daily_overview.csv"]
    with open(f"{scratch_dir}/daily_overview.csv", "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = csv.load_mart_csv(spark, f"{scratch_dir}/daily_overview.csv", "daily_overview")
    assert sorted(rows(back)) == sorted(rows(daily))


def test_mart_read_fails_on_wrong_header_or_type(spark, scratch_dir):
    with open(f"{scratch_dir}/bad_header.csv", "w") as fh:
        fh.write("cohort,days_after,retained_users,cohort_users,retention_rate\n2024-01-01,0,1,1,1.0\n")
    with pytest.raises(ValueError):
        csv.load_mart_csv(spark, f"{scratch_dir}/bad_header.csv", "retention")
    with open(f"{scratch_dir}/bad_value.csv", "w") as fh:
        fh.write("cohort_date,days_after,retained_users,cohort_users,retention_rate\n2024-01-01,zero,1,1,1.0\n")
    with pytest.raises(Exception):
        csv.load_mart_csv(spark, f"{scratch_dir}/bad_value.csv", "retention").collect()


def test_etl_rerun_gives_identical_marts(spark, sf_small, scratch_dir):
    first = rows(jobs.run_etl(spark, sf_small, scratch_dir))
    snap = {m: sorted(rows(jobs.read_stored_mart(spark, scratch_dir, m)), key=repr) for m, _ in first}
    second = rows(jobs.run_etl(spark, sf_small, scratch_dir))
    assert first == second
    for m, n in first:
        again = sorted(rows(jobs.read_stored_mart(spark, scratch_dir, m)), key=repr)
        assert again == snap[m] and len(again) == n


def test_etl_writes_nothing_without_event_times(spark, scratch_dir):
    events, items, users = frames(spark)
    from pyspark.sql import functions as F
    broken = events.withColumn("event_time", F.when(F.col("event_id") == "e000000003", None)
                               .otherwise(F.col("event_time")))
    with pytest.raises(ValueError):
        jobs.write_marts_parquet(spark, jobs.build_stored_marts(broken, items), scratch_dir)
    assert os.listdir(scratch_dir) == []


def test_catalog_tables_replace_and_match(spark, sf_small):
    events, items = raw.load_events(spark, sf_small), raw.load_items(spark, sf_small)
    built = marts.build_marts(events, items)
    catalog.publish_to_catalog(spark, built, "shoplens_test")
    catalog.publish_to_catalog(spark, built, "shoplens_test")
    for name, df in built.items():
        table = spark.table(f"shoplens_test.{name}")
        assert table.schema == df.schema or [f.dataType for f in table.schema] == [f.dataType for f in df.schema]
        assert sorted(rows(table), key=repr) == sorted(rows(df), key=repr)


def test_jdbc_publication_holds_back_rows_that_break_a_key(spark):
    from decimal import Decimal as D

    from shoplens.schemas import TOP_ITEMS
    from shoplens.sources import jdbc
    long = "n" * 200
    made = [("b", "B", "y", 1, 1, 1, D("5.00"), D("5.00")), ("a", long, "x", 1, 1, 1, D("7.00"), D("7.00")), ("a", "A2", "x", 2, 1, 1, D("7.00"), D("7.00")),
            ("a", "A3", None, 1, 1, 1, D("9.00"), D("9.00")), (None, "N", "x", 1, 1, 1, D("1.00"), D("1.00")), (None, "N", "x", 1, 1, 1, D("1.00"), D("1.00")), ("c", long, "z", 1, 1, 1, D("1.00"), D("1.00"))]
    checked = jdbc.keep_keys(spark.createDataFrame(made, TOP_ITEMS), "top_items", marts.mart_order("top_items"))
    assert sorted(rows(checked.where("NOT held_back").select("item_id", "item_name"))) == [("a", "A3"), ("b", "B"), ("c", "n" * 128)]
    assert jdbc.count_rows(checked, "top_items") == jdbc.PublishResult("top_items", 3, 4)
    with pytest.raises(ValueError):
        jdbc.publish_to_jdbc({"top_items": checked}, {}, "", "user", "made-up password")


def test_merge_touches_only_moved_dates(spark, sf_small, scratch_dir):
    stored = f"{scratch_dir}/daily"
    first = raw.load_events(spark, sf_small)
    jobs.write_daily_partitioned(marts.daily_overview(first), stored)
    before = {p: os.path.getmtime(f"{stored}/{p}") for p in os.listdir(stored) if p.startswith("event_date=")}
    changes = jobs.merge_daily_overview(spark, stored, raw.load_full_log(spark, sf_small))
    actions = {r["event_date"].isoformat(): r["action"] for r in changes.collect()}
    for part, mtime in before.items():
        day = part.split("=", 1)[1]
        if actions.get(day) == "same":
            assert os.path.getmtime(f"{stored}/{part}") == mtime
    after = jobs.read_daily_partitioned(spark, stored)
    expected = marts.daily_overview(raw.load_full_log(spark, sf_small))
    assert sorted(rows(after), key=repr) == sorted(rows(expected), key=repr)
    assert "insert" in actions.values() or "update" in actions.values()
    assert isinstance(next(iter(changes.collect()))["event_date"], dt.date)


def test_single_file_marts_are_sorted(spark, sf_small, scratch_dir):
    jobs.export_marts_csv_bom(spark, sf_small, scratch_dir)
    back = csv.load_mart_csv(spark, f"{scratch_dir}/category_sales.csv", "category_sales").collect()
    keys = [(r["event_date"], -r["gmv"]) for r in back]
    assert keys == sorted(keys)
    assert sorted(os.listdir(scratch_dir)) == [f"{m}.csv" for m in
                                               ("category_sales", "daily_overview", "retention", "top_items")]


def test_etl_from_csv_equals_etl_from_parquet(spark, sf_small, scratch_dir):
    jobs.export_raw_csv(spark, sf_small, f"{scratch_dir}/csv")
    from_csv = rows(jobs.run_etl(spark, f"{scratch_dir}/csv", f"{scratch_dir}/a", fmt="csv"))
    from_parquet = rows(jobs.run_etl(spark, sf_small, f"{scratch_dir}/b"))
    assert from_csv == from_parquet
    for mart, _ in from_csv:
        a = sorted(rows(jobs.read_stored_mart(spark, f"{scratch_dir}/a", mart)), key=repr)
        b = sorted(rows(jobs.read_stored_mart(spark, f"{scratch_dir}/b", mart)), key=repr)
        assert a == b


def test_etl_from_csv_fails_on_malformed_time_and_writes_nothing(spark, scratch_dir):
    events, items, users = frames(spark)
    for name, df in (("events", events), ("items", items), ("users", users)):
        csv.write_csv(df, f"{scratch_dir}/raw/{name}")
    edited = 0
    for part in os.listdir(f"{scratch_dir}/raw/events"):
        if not (part.startswith("part-") and part.endswith(".csv")):
            continue
        path = f"{scratch_dir}/raw/events/{part}"
        with open(path, encoding="utf-8") as fh:
            text = fh.read()
        if "2024-01-02 10:00:00" in text:
            # A deliberately malformed time, made up for this test.
            with open(path, "w", encoding="utf-8") as fh:
                fh.write(text.replace("2024-01-02 10:00:00", "2024-01-02 10h00"))
            crc = f"{scratch_dir}/raw/events/.{part}.crc"
            if os.path.exists(crc):
                os.remove(crc)
            edited += 1
    assert edited == 1
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|malformed"):
        jobs.run_etl(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out", fmt="csv")
    assert not os.path.exists(f"{scratch_dir}/out")


def test_refresh_appends_once_and_rebuilds_over_the_full_log(spark, sf_small, scratch_dir):
    store, out = f"{scratch_dir}/store", f"{scratch_dir}/marts"
    jobs.store_raw_events(spark, raw.load_events(spark, sf_small), store, "first_load")
    late, items = raw.load_late_events(spark, sf_small), raw.load_items(spark, sf_small)
    first = rows(jobs.refresh_after_late_delivery(spark, store, late, items, out))
    again = rows(jobs.refresh_after_late_delivery(spark, store, late, items, out))
    assert first == again
    full = raw.load_full_log(spark, sf_small)
    assert jobs.read_raw_event_store(spark, store).count() == full.count()
    expected = sorted(rows(marts.retention(full)), key=repr)
    assert sorted(rows(jobs.read_stored_mart(spark, out, "retention")), key=repr) == expected


def test_stored_marts_look_for_missing_times_without_reading_the_log_again(spark, sf_small, monkeypatch):
    tested, require = [], jobs.require_event_times
    monkeypatch.setattr(jobs, "require_event_times", lambda events, *text: tested.append(events) or require(events, *text))
    events, items = raw.load_events(spark, sf_small), raw.load_items(spark, sf_small)
    built = jobs.build_stored_marts(events, items)
    assert [df._jdf.queryExecution().executedPlan().toString().count("FileScan") for df in tested] == [0]
    assert sorted(rows(built["category_sales"]), key=repr) == sorted(rows(marts.category_sales(events, items)), key=repr)
    # An event of any type or none stops the job if it lacks a time.
    for kind in ("purchase", "click", None):
        untimed = events.limit(1).withColumns({"event_time": F.lit(None).cast("timestamp_ntz"), "event_type": F.lit(kind).cast("string")})
        with pytest.raises(ValueError, match="without event_time"):
            jobs.build_stored_marts(events.unionByName(untimed), items)


def test_inferred_csv_scan_gives_declared_types(spark, sf_small, scratch_dir):
    jobs.export_raw_csv(spark, sf_small, scratch_dir)
    typed = csv.scan_raw_csv(spark, scratch_dir, "events")
    inferred = csv.scan_raw_csv(spark, scratch_dir, "events", infer=True)
    assert inferred.schema == typed.schema
    assert inferred.exceptAll(typed).count() == 0 and typed.count() == inferred.count()


def test_bom_file_is_replaced_on_rerun(spark, sf_small, scratch_dir):
    daily = marts.daily_overview(raw.load_events(spark, sf_small))
    csv.write_csv_with_bom(spark, daily.limit(1), scratch_dir, "daily_overview")
    csv.write_csv_with_bom(spark, daily, scratch_dir, "daily_overview")
    assert os.listdir(scratch_dir) == ["daily_overview.csv"]
    back = csv.load_mart_csv(spark, f"{scratch_dir}/daily_overview.csv", "daily_overview")
    assert back.count() == daily.count()


def test_part_files_with_another_column_order_fail(spark, tmp_path):
    # Made-up mart folder: the second part file has two columns swapped.
    header = "cohort_date,days_after,retained_users,cohort_users,retention_rate"
    (tmp_path / "part-0.csv").write_text(f"{header}\n2024-01-01,0,5,5,1.0000\n")
    (tmp_path / "part-1.csv").write_text(f"{header.replace('retained_users,cohort_users', 'cohort_users,retained_users')}\n2024-01-02,1,7,3,0.4286\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv.load_mart_csv(spark, str(tmp_path), "retention").collect()


def test_jdbc_targets_that_would_lose_their_definition_are_refused(spark):
    from shoplens.sources import jdbc

    assert jdbc.keeps_definition(spark, "jdbc:mysql://host/db")
    marts = {"retention": spark.createDataFrame([], "cohort_date date")}
    with pytest.raises(ValueError, match="recreate"):
        jdbc.publish_to_jdbc(marts, {}, "jdbc:sqlite:/x", "user", "secret")


def test_one_task_writes_files_of_bounded_size(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 4)
    rows = spark.range(10).coalesce(1)
    csv.write_csv(rows, f"{scratch_dir}/parts")
    csv.write_csv(rows, f"{scratch_dir}/single", single_file=True)
    assert [len([f for f in storage.list_files(spark, f"{scratch_dir}/{name}") if f.endswith(".csv")]) for name in ("parts", "single")] == [3, 1]
    assert sorted(r.id for r in csv.read_csv(spark, f"{scratch_dir}/parts", rows.schema).collect()) == list(range(10))
