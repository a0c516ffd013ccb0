"""Customer and item queries on small made-up logs, with the expected rows written out."""

import datetime as dt
from decimal import Decimal as D

from shoplens.plans import clean_log, customers, recommend
from shoplens.schemas import RAW_EVENTS, RAW_ITEMS, RAW_USERS
from tests.fixtures import rows, t


def log(spark, *events):
    """Events given as id, time, session, user, item, type, quantity, price."""
    made = [(i, t(f"2024-01-{time}"), None, s, u, item, kind, n, None if price is None else D(price)) for i, time, s, u, item, kind, n, price in events]
    return spark.createDataFrame(made, RAW_EVENTS)


def test_clean_log_keeps_each_event_once_and_says_what_is_wrong(spark):
    events = log(
        spark,
        (" e1", "01 10:00:00", "s1", "u1", "a ", " Purchase", 2, "3.00"),
        ("e1", "01 10:00:00", "s1 ", "u1", "a", "purchase", 2, "3.00"),
        ("e2", "01 10:00:00", "", "u1", "a", "share", 0, "1.00"),
        ("e3", "01 10:00:00", "s1", "  ", "a", "share", 0, "1.00"),
        ("e4", "01 10:00:00", "s1", "u1", "a", "purchase", None, "1.00"),
        ("e5", "01 10:00:00", "s1", "u1", "a", "click", 0, None),
        ("e5", "01 10:00:01", "s1", "u1", "a", "click", 0, None),
        (None, "01 10:00:00", "s1", "u1", "a", "click", 0, None),
        (None, "01 10:00:00", "s1", "u1", "a", "click", 0, None),
    )
    found = clean_log.clean_events(events).select("event_id", "session_id", "event_type", "gmv", "reason")
    assert sorted(rows(found), key=str) == sorted([
        ("e1", "s1", "purchase", D("6.00"), None),
        ("e2", None, "share", D("0.00"), "unknown_type"),
        ("e3", "s1", "share", D("0.00"), "missing_id"),
        ("e4", "s1", "purchase", D("0.00"), "missing_value"),
        ("e5", "s1", "click", D("0.00"), "conflicting_id"),
        ("e5", "s1", "click", D("0.00"), "conflicting_id"),
        (None, "s1", "click", D("0.00"), "missing_id"),
    ], key=str)


def test_publishing_the_clean_log_again_replaces_both_tables(spark, scratch_dir):
    events = log(spark, ("e1", "01 10:00:00", "s1", "u1", "a", "click", 0, "3.00"), ("e2", "01 10:00:00", "s1", None, "a", "click", 0, "3.00"))
    for _ in range(2):
        assert clean_log.publish_clean_log(spark, events.unionAll(events), "clean_log_test", scratch_dir).count() == 2
    assert rows(spark.table("clean_log_test.clean_events").select("event_id")) == [("e1",)]
    assert rows(spark.table("clean_log_test.quarantined_events").select("event_id", "reason")) == [("e2", "missing_id")]


def test_scores_count_buyers_with_worse_values(spark):
    buys = [(f"e{i}", f"0{day} 10:00:00", "s", user, "a", "purchase", 1, price) for i, (day, user, price) in enumerate(
        [(1, "u1", "1.00"), (2, "u2", "5.00"), (2, "u3", "5.00"), (3, "u4", None), (4, "u5", "9.00"), (5, "u5", "1.00")])]
    events = log(spark, *buys, buys[0], ("e9", "07 00:00:00", "s", "u9", "a", "click", 0, "1.00"))
    assert sorted(rows(customers.score_customers(events))) == [
        ("u1", dt.date(2024, 1, 1), 6, 1, D("1.00"), 1, 1, 2),
        ("u2", dt.date(2024, 1, 2), 5, 1, D("5.00"), 2, 1, 3),
        ("u3", dt.date(2024, 1, 2), 5, 1, D("5.00"), 2, 1, 3),
        ("u4", dt.date(2024, 1, 3), 4, 1, D("0.00"), 4, 1, 1),
        ("u5", dt.date(2024, 1, 5), 2, 2, D("10.00"), 5, 5, 5),
    ]


def test_a_purchase_goes_to_the_last_click_at_or_before_it(spark):
    events = log(
        spark,
        ("c1", "01 23:59:50", "s1", "u1", "a", "click", 0, None),
        ("c2", "02 00:00:10", "s1", "u1", "a", "click", 0, None),
        ("c3", "02 00:00:10", None, "u1", "a", "click", 0, None),
        (None, "02 00:00:10", "s9", "u1", "a", "click", 0, None),
        ("c4", "02 00:00:30", "s1", "u1", "a", "click", 0, None),
        ("p1", "02 00:00:00", "s2", "u1", "a", "purchase", 2, "1.50"),
        ("p2", "02 00:00:10", "s2", "u1", "a", "purchase", 1, None),
        ("p3", "02 00:00:10", "s2", "u2", "a", "purchase", 1, "1.00"),
        ("p4", "02 00:00:10", "s2", None, "a", "purchase", 1, "1.00"),
        ("p4", "02 00:00:10", "s2", None, "a", "purchase", 1, "1.00"),
    )
    found = customers.purchase_attribution(events).select("event_id", "gmv", "click_id", "click_session_id", "seconds_to_purchase")
    assert sorted(rows(found)) == [
        ("p1", D("3.00"), "c1", "s1", 10),
        ("p2", D("0.00"), "c3", None, 0),
        ("p3", D("1.00"), None, None, None),
        ("p4", D("1.00"), None, None, None),
    ]


def test_audiences_add_up_at_every_level(spark):
    users = spark.createDataFrame([("u1", "B", "iOS ", None), ("u1", "A", "web", None), ("u1", None, "android", None), ("u2", "A", None, None)], RAW_USERS)
    events = log(
        spark,
        ("e1", "01 10:00:00", "s", "u1", "a", "purchase", 1, "2.00"),
        ("e1", "01 10:00:00", "s", "u1", "a", "purchase", 1, "2.00"),
        ("e2", "01 10:00:00", "s", "u2", "a", "click", 0, "2.00"),
        (None, "01 10:00:00", "s", None, "a", "purchase", 1, "3.00"),
    )
    assert sorted(rows(customers.sales_by_audience(events, users)), key=str) == sorted([
        ("province_device", "A", "web", 1, 1, 2, D("4.00")),
        ("province_device", "A", None, 1, 0, 0, D("0.00")),
        ("province_device", None, None, 0, 0, 0, D("3.00")),
        ("province", "A", None, 2, 1, 2, D("4.00")),
        ("province", None, None, 0, 0, 0, D("3.00")),
        ("device", None, "web", 1, 1, 2, D("4.00")),
        ("device", None, None, 1, 0, 0, D("3.00")),
        ("all", None, None, 2, 1, 2, D("7.00")),
    ], key=str)


def test_a_cart_is_open_until_a_purchase_as_late_as_the_last_addition(spark):
    events = log(
        spark,
        ("e1", "01 10:00:00", "s", "u1", "a", "purchase", 1, "2.00"),
        ("e2", "01 23:00:00", "s", "u1", "a", "add_cart", 0, "2.00"),
        ("e3", "01 10:00:00", "s", "u1", "b", "add_cart", 0, "2.00"),
        ("e4", "01 10:00:00", "s", "u1", "b", "purchase", 1, "2.00"),
        ("e5", "01 10:00:00", "s", None, "b", "add_cart", 0, "2.00"),
        ("e6", "03 01:00:00", "s", "u2", "b", "share", 0, "2.00"),
    )
    assert rows(customers.abandoned_carts(events)) == [("u1", "a", t("2024-01-01 23:00:00"), 2)]


def _visits(spark, *baskets):
    """A click on each item of each basket, every basket by a new user or session."""
    return log(spark, *[("e", "01 10:00:00", f"s{i}", f"u{i}", item, "click", 0, None) for i, basket in enumerate(baskets) for item in basket])


def test_related_items_share_sessions(spark):
    found = recommend.related_items(_visits(spark, "ab", "abc", "acc", "d"), most=1)
    assert sorted(rows(found)) == [("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 2, 2 / 3), ("c", 1, "a", 2, 2 / 3)]


def test_users_get_new_items_of_the_catalogue(spark):
    items = spark.createDataFrame([(i, i, None, None) for i in "abcdd"], RAW_ITEMS)
    found = rows(recommend.recommend_items(_visits(spark, "ab", "abc", "ad", "bx", "abcd"), items, most=2))
    assert sorted(r[:3] for r in found) == [
        ("u0", 1, "c"), ("u0", 2, "d"), ("u1", 1, "d"), ("u2", 1, "b"), ("u2", 2, "c"), ("u3", 1, "a"), ("u3", 2, "c")]


def test_sessions_paired_in_blocks_give_the_same_pairs(spark):
    seen = _visits(spark, "abcdefghij", "abz", "cdz", "b").select("session_id", "item_id").distinct()
    whole = sorted(rows(recommend.shared_sessions(seen)))
    assert len(whole) == 49 and ("a", "b", 2) in whole
    assert sorted(rows(recommend.shared_sessions(seen, block_items=3))) == whole


def test_users_get_items_of_their_taste_before_bestsellers(spark):
    # Made-up log: 1,200 users of four tastes with 12 items each, which half of their users click on.
    # A quarter of all users click on each of 12 bestsellers, which are twice as popular.
    clicks = spark.range(1200 * 60).selectExpr("id div 60 AS u", "id % 60 AS i", "pmod(xxhash64(id), 4) AS draw").where(
        "(i div 12 = 4 AND draw = 0) OR (i div 12 = u % 4 AND draw < 2)")
    events = clicks.selectExpr("string(u) AS user_id", "string(u) AS session_id", "string(i) AS item_id", "'click' AS event_type")
    found = recommend.recommend_items(events, events.select("item_id"), most=3)
    shares = found.selectExpr("avg(int(int(item_id) div 12 = int(user_id) % 4)) AS own", "count(*) AS n").first()
    assert shares.n == 3600 and shares.own > 0.9


def test_items_past_the_most_popular_are_found_by_a_join(spark):
    baskets = ["abcdef", "abcde", "abcd", "abc", "ab", "a", "g", "hi"]
    events = _visits(spark, *baskets)
    items = events.select("item_id")
    assert sorted(rows(recommend.recommend_items(events, items, 3, head_items=2))) == sorted(rows(recommend.recommend_items(events, items, 3)))
    places = {item: place for item, _, place in rows(recommend.by_popularity(events.select("user_id", "item_id")))}
    assert [places[i] for i in "abcde"] == [1, 2, 3, 4, 5] and sorted(places.values()) == list(range(1, 10))


def test_an_empty_log_gives_no_rows(spark):
    events, users, items = spark.createDataFrame([], RAW_EVENTS), spark.createDataFrame([], RAW_USERS), spark.createDataFrame([], RAW_ITEMS)
    for found in (customers.score_customers(events), customers.purchase_attribution(events), customers.sales_by_audience(events, users),
                  customers.abandoned_carts(events), recommend.related_items(events), recommend.recommend_items(events, items), clean_log.clean_events(events)):
        assert rows(found) == []
