"""Stream-maintained marts: restart after a stop, replayed batches, late rows."""

import os
import shutil

import pytest

from shoplens.plans import marts
from shoplens.sources import raw
from shoplens.streaming import marts as smarts
from shoplens.streaming import reminders, source
from tests.fixtures import EVENTS, ev, frames, rows


def _stage(raw_dir: str, folder: str, table: str) -> None:
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(f"{raw_dir}/{table}.parquet", f"{folder}/{table}.parquet")


MARTS = ["daily_overview", "category_sales", "item_sales", "retention"]


def _run(spark, incoming, mart, work, checkpoint):
    query = smarts.start_stream_mart(spark, source.event_stream(spark, incoming), mart, work, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("name", MARTS)
def test_restart_late_rows_and_replay_match_batch(spark, sf_small, scratch_dir, name):
    incoming, work, checkpoint = f"{scratch_dir}/incoming", f"{scratch_dir}/work", f"{scratch_dir}/checkpoint"
    items = raw.load_items(spark, sf_small)
    mart = smarts.stream_marts(items)[name]
    _stage(sf_small, incoming, raw.EVENTS_TABLE)
    _run(spark, incoming, mart, work, checkpoint)
    # The late delivery arrives while the job is stopped; the restart resumes.
    shutil.copytree(checkpoint, f"{scratch_dir}/checkpoint-before")
    _stage(sf_small, incoming, raw.LATE_EVENTS_TABLE)
    _run(spark, incoming, mart, work, checkpoint)

    full = raw.load_full_log(spark, sf_small)
    expected = sorted(rows({
        "daily_overview": lambda: marts.daily_overview(full),
        "category_sales": lambda: marts.category_sales(full, items),
        "item_sales": lambda: marts.item_sales(full, items),
        "retention": lambda: marts.retention(full),
    }[name]()), key=repr)
    assert sorted(rows(smarts.read_stream_mart(spark, mart, work)), key=repr) == expected
    # With the progress from before the late delivery, its batch runs again.
    _run(spark, incoming, mart, work, f"{scratch_dir}/checkpoint-before")
    assert sorted(rows(smarts.read_stream_mart(spark, mart, work)), key=repr) == expected


@pytest.mark.parametrize("name", ["daily_overview", "category_sales"])
def test_settled_dates_are_read_without_their_totals(spark, scratch_dir, name):
    _, items, _ = frames(spark)
    mart = smarts.stream_marts(items)[name]
    incoming, work, checkpoint = f"{scratch_dir}/incoming", f"{scratch_dir}/work", f"{scratch_dir}/checkpoint"

    def arrive(events):
        frames(spark, events=events)[0].coalesce(1).write.mode("append").parquet(incoming)
        _run(spark, incoming, mart, work, checkpoint)

    def expected(events):
        log = frames(spark, events=events)[0]
        return sorted(rows(marts.daily_overview(log) if name == "daily_overview" else marts.category_sales(log, items)), key=repr)

    def totals_read():
        return smarts._settled_and_open(spark, mart, work)[1].select("event_date").distinct().count()

    arrive(EVENTS)
    dates = totals_read()
    assert smarts.settle_stream_mart(spark, mart, work) == dates and totals_read() == 0
    assert sorted(rows(smarts.read_stream_mart(spark, mart, work)), key=repr) == expected(EVENTS)
    # A late purchase opens its date again, and only that one.
    late = ev(20, "2024-01-02 09:00:00", "s00000009", "u000004", "sku00001", "purchase", 1, "90.00")
    arrive([late])
    assert totals_read() == 1
    assert sorted(rows(smarts.read_stream_mart(spark, mart, work)), key=repr) == expected([*EVENTS, late])
    assert smarts.settle_stream_mart(spark, mart, work) == 1 and smarts.settle_stream_mart(spark, mart, work) == 0
    assert sorted(rows(smarts.read_stream_mart(spark, mart, work)), key=repr) == expected([*EVENTS, late])


def test_equal_batches_write_equally_many_rows(spark, sf_small, scratch_dir):
    incoming, work = f"{scratch_dir}/incoming", f"{scratch_dir}/work"
    mart = smarts.stream_marts()["daily_overview"]
    for n in range(3):
        _stage(sf_small, f"{scratch_dir}/one", raw.LATE_EVENTS_TABLE)
        os.makedirs(incoming, exist_ok=True)
        shutil.copyfile(f"{scratch_dir}/one/{raw.LATE_EVENTS_TABLE}.parquet", f"{incoming}/{n}.parquet")
        _run(spark, incoming, mart, work, f"{scratch_dir}/checkpoint")
    written = [n for _, n in rows(spark.read.parquet(f"{work}/totals").groupBy("batch_id").count())]
    assert len(written) == 3 and len(set(written)) == 1


def test_keys_of_several_batches_count_once_and_no_state_is_kept(spark, scratch_dir):
    _, items, _ = frames(spark)
    carted = [ev(30, "2024-01-01 09:00:00", "s00000030", "u000004", "sku00001", "add_cart", 1, "90.00"), ev(31, "2024-01-09 09:00:00", "s00000031", "u000004", "sku00001", "click", 1, "90.00")]
    log = frames(spark, events=[*EVENTS, *carted] * 2)[0]
    expected = {
        "daily_overview": marts.daily_overview(log), "category_sales": marts.category_sales(log, items), "item_sales": marts.item_sales(log, items),
        "retention": marts.retention(log), "reminders": reminders.due_reminders(reminders.cart_steps(log))}
    # The same events are delivered twice, in two batches.
    for _ in range(2):
        frames(spark, events=[*EVENTS, *carted])[0].coalesce(1).write.mode("append").parquet(f"{scratch_dir}/incoming")
    for name, mart in (smarts.stream_marts(items) | {"reminders": reminders.CART_REMINDERS}).items():
        work = f"{scratch_dir}/{name}"
        got = smarts.run_stream_mart(spark, source.event_stream(spark, f"{scratch_dir}/incoming", files_per_batch=1), mart, work)
        assert rows(expected[name]) and sorted(rows(got), key=repr) == sorted(rows(expected[name]), key=repr)
        assert len(os.listdir(f"{work}/checkpoint/commits")) >= 2 and not os.path.exists(f"{work}/checkpoint/state")


def test_ingest_is_exactly_once_across_restarts(spark, sf_small, scratch_dir):
    incoming, table, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/events", f"{scratch_dir}/cp"
    _stage(sf_small, incoming, raw.EVENTS_TABLE)
    source.ingest_events(source.event_stream(spark, incoming), table, checkpoint).awaitTermination()
    _stage(sf_small, incoming, raw.LATE_EVENTS_TABLE)
    source.ingest_events(source.event_stream(spark, incoming), table, checkpoint).awaitTermination()
    source.ingest_events(source.event_stream(spark, incoming), table, checkpoint).awaitTermination()
    got = source.read_event_table(spark, table)
    assert got.count() == raw.load_full_log(spark, sf_small).count()
    assert got.exceptAll(marts.ensure_prepared(raw.load_full_log(spark, sf_small))).count() == 0


def test_null_event_time_stops_the_stream(spark, scratch_dir):
    from shoplens.schemas import RAW_EVENTS
    from tests.fixtures import EVENTS
    incoming = f"{scratch_dir}/in"
    rows_ = [EVENTS[0], EVENTS[1][:1] + (None,) + EVENTS[1][2:]]
    spark.createDataFrame(rows_, RAW_EVENTS).coalesce(1).write.parquet(f"{incoming}/part")
    query = source.ingest_events(source.event_stream(spark, f"{incoming}/part"), f"{scratch_dir}/t", f"{scratch_dir}/cp")
    with pytest.raises(Exception, match="event_time"):
        query.awaitTermination()
