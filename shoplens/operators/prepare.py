"""Typed, cleaned events: the shared input of every mart.

`prepare_events` derives the calendar date from `event_time` (the logged
`event_date` is only a hint written by the logger and can be off by a day or
missing) and the per-event revenue `gmv`. Rows are never dropped or
deduplicated here: a re-sent event counts again, as the marts define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.functions.expressions import PURCHASE, calendar_date, is_type, purchase_value
from shoplens.schemas import PREPARED_EVENTS, RAW_EVENTS, conform

EVENT_COLUMNS = tuple(f.name for f in RAW_EVENTS.fields)


def prepare_events(events: DataFrame, date_source: str = "time") -> DataFrame:
    """Add `gmv` and set `event_date` to the date of `event_time`.

    date_source="time" (the default) fails the query on a NULL `event_time`;
    date_source="column" keeps the logged `event_date` as it is.
    """
    if date_source not in ("time", "column"):
        raise ValueError(f"date_source must be 'time' or 'column', not {date_source!r}")
    out = events
    if date_source == "time":
        out = out.withColumn("event_date", calendar_date("event_time"))
    out = out.withColumn("gmv", purchase_value())
    return conform(out, PREPARED_EVENTS)


def filter_purchases(events: DataFrame) -> DataFrame:
    """Events whose type is exactly 'purchase' ('Purchase' is not one)."""
    return events.where(is_type("event_type", PURCHASE))


def project_item_attributes(items: DataFrame) -> DataFrame:
    """The catalogue columns a sales mart needs."""
    return items.select("item_id", "item_name", "category")


def events_with_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Each event widened with item name and category, orphans kept.

    A left equi-join on the exact `item_id` string: NULL ids never match, an
    event matching k catalogue rows appears k times, an unknown item keeps
    NULL name and category. Spark broadcasts the catalogue while it is under
    `spark.sql.autoBroadcastJoinThreshold`; beyond that it sorts and merges,
    and adaptive execution splits the partition of an item with many events.
    """
    prepared = events if "gmv" in events.columns else prepare_events(events)
    joined = prepared.join(project_item_attributes(items), "item_id", "left")
    return joined.select(*EVENT_COLUMNS, "item_name", "category")


def purchases(events: DataFrame) -> DataFrame:
    """Prepared purchase rows: exact 'purchase' type, derived date and revenue."""
    return filter_purchases(prepare_events(events))


def with_calendar_date(events: DataFrame) -> DataFrame:
    """Only replace `event_date` with the date of `event_time`."""
    return events.withColumn("event_date", calendar_date("event_time"))


__all__ = [
    "EVENT_COLUMNS",
    "events_with_items",
    "filter_purchases",
    "prepare_events",
    "project_item_attributes",
    "purchases",
    "with_calendar_date",
]
