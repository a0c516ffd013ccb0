"""Physical plans: one scan, pushed-down filters, top-k, no Python in the hot path."""

import re

from pyspark.sql import functions as F

from shoplens.operators import quality
from shoplens.operators.prepare import purchases
from shoplens.plans import clean_log, marts, recommend, visits
from shoplens.sources import raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_overview_scans_the_log_once(spark, sf_small):
    text = plan(marts.daily_overview(raw.load_events(spark, sf_small)))
    assert text.count("FileScan parquet") == 1 or text.count("Scan parquet") == 1


def test_purchase_filter_and_columns_reach_the_scan(spark, sf_small):
    df = purchases(raw.load_events(spark, sf_small)).select("event_id", "gmv")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in text
    assert "session_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_top_items_is_a_distributed_top_k(spark, sf_small):
    df = marts.top_items(raw.load_events(spark, sf_small), raw.load_items(spark, sf_small))
    assert "TakeOrderedAndProject" in plan(df)


def test_no_python_udfs_in_marts(spark, sf_small):
    events, items = raw.load_events(spark, sf_small), raw.load_items(spark, sf_small)
    for df in marts.build_marts(events, items).values():
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_retention_needs_no_join(spark, sf_small):
    text = plan(marts.retention(raw.load_events(spark, sf_small)))
    assert "Join" not in text


def test_sales_marts_scan_the_log_once(spark, sf_small):
    events, items = raw.load_events(spark, sf_small), raw.load_items(spark, sf_small)
    for df in (marts.category_sales(events, items), marts.item_sales(events, items)):
        assert plan(df).count("shop_events.parquet") == 1


def test_a_busy_item_is_split_when_the_catalogue_is_not_broadcast(spark, tmp_path):
    # Made-up log: one item has nine of ten events, dealt over several files.
    from shoplens.operators.prepare import events_with_items
    from shoplens.schemas import RAW_EVENTS, RAW_ITEMS

    item = F.when(F.col("id") % 10 > 0, F.lit("busy")).otherwise(F.col("id").cast("string"))
    columns = {"event_id": F.uuid(), "event_time": F.lit("2024-01-01 10:00:00"), "item_id": item, "event_type": F.lit("purchase"), "quantity": F.lit(1), "price": F.lit(1)}
    rows = spark.range(200_000, numPartitions=16).select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_EVENTS])
    rows.write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events").repartition(16)
    items = spark.createDataFrame([("busy", "name", "category", None)], RAW_ITEMS)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for df in (marts.category_sales(events, items), events_with_items(events, items)):
            df.collect()
            assert "skew=true" in plan(df)
    finally:
        for key in settings:
            spark.conf.unset(key)


def combined_before_shuffle(df, pattern: str) -> bool:
    """Whether a shuffle's rows are combined first by an aggregate that matches, which then holds a whole file's rows in memory."""
    return bool(re.search(r"Exchange hashpartitioning.*\n[^\n]*HashAggregate\(" + pattern, plan(df)))


def test_the_profile_holds_no_whole_file_in_memory(spark, sf_small):
    profile = quality.raw_event_profile(raw.load_events(spark, sf_small), raw.load_items(spark, sf_small), raw.load_users(spark, sf_small))
    assert not combined_before_shuffle(profile, r"keys=\[[^\]]*price#")


def test_the_clean_log_shuffles_events_once_and_holds_no_whole_file_in_memory(spark, sf_small):
    clean = clean_log.clean_events(raw.load_full_log(spark, sf_small))
    assert not combined_before_shuffle(clean, r"keys=\[[^\]]*price#")
    assert plan(clean).count("Exchange hashpartitioning") == 1


def test_visits_shuffle_whole_events_before_they_are_compared(spark, sf_small):
    assert not combined_before_shuffle(visits.rebuild_sessions(raw.load_full_log(spark, sf_small)), r"keys=\[[^\]]*price#")


def test_visits_are_summed_up_where_their_events_are(spark, sf_small):
    text = plan(visits.rebuild_sessions(raw.load_full_log(spark, sf_small)))
    assert "Exchange" not in re.split(r"\w+Join", text)[0]


def test_ordered_funnels_shuffle_steps_once(spark, sf_small):
    funnel = plan(visits.ordered_funnel(raw.load_full_log(spark, sf_small)))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", funnel)) == 1


def test_candidates_to_recommend_are_combined_after_the_shuffle(spark, sf_small):
    found = recommend.recommend_items(raw.load_events(spark, sf_small), raw.load_items(spark, sf_small))
    assert not combined_before_shuffle(found, r"keys=\[user_id#\d+, item_id#\d+\], functions=\[partial_max")
