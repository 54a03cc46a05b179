"""Dimension history, audit, order life cycles and sku queries on rows made up for the test."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from dimflow.operators import history, orders, skus, traffic

CLEAN = "seq bigint, source_table string, change_type string, event_ts bigint, payload map<string,string>"
CONFIG = "source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string"


def clean(spark, rows):
    """Rows of seq, source table, change type and payload; the event time is the seq in seconds."""
    return spark.createDataFrame([(seq, table, kind, seq, payload) for seq, table, kind, payload in rows], CLEAN)


def test_versions_follow_changes_and_deletes(spark):
    current = spark.createDataFrame([("user", "dim_user", "name,level,", "info", "id")], CONFIG)
    rows = clean(spark, [
        (1, "user", "delete", {"id": "1"}), (2, "user", "insert", {"id": "1", "name": "a", "level": None, "other": "x"}),
        (3, "user", "update", {"level": None, "name": "a", "id": "1", "other": "y"}), (4, "user", "update", {"id": "1", "name": "A"}),
        (900, "user", "delete", {"id": "1", "name": "A"}), (901, "user", "delete", {"id": "1"}), (902, "user", "insert", {"id": "1", "name": "A"}),
        (5, "user", "insert", {"id": None, "name": "no key"}), (6, "user", "insert", {"id": "2", "other": "z"}), (7, "cart", "insert", {"id": "1"})])
    timed = rows.withColumn("msg_time", F.timestamp_seconds("seq"))
    found = history.dim_history(history.source_rows(timed, current), blocks=50).collect()
    assert sorted((r.row_key, r.from_seq, r.to_seq, r.cells) for r in found) == [
        ("1", 2, 4, {"name": "a"}), ("1", 4, 900, {"name": "A"}), ("1", 902, None, {"name": "A"}), ("2", 6, None, {})]
    first = next(r for r in found if r.from_seq == 2)
    assert (first.valid_to - first.valid_from).total_seconds() == 2 and isinstance(first.valid_from, datetime)


def test_audit_names_missing_stale_and_different_cells(spark):
    current = spark.createDataFrame([("user", "dim_user", "name,level", "info", "id")], CONFIG)
    rows = clean(spark, [(1, "user", "insert", {"id": "1", "name": "a", "level": "1"}), (2, "user", "update", {"id": "1", "name": "b"}),
                         (3, "user", "insert", {"id": "2", "name": "c"}), (4, "user", "delete", {"id": "2"}), (5, "user", "insert", {"id": "3", "name": ""})])
    image = spark.createDataFrame([("dim_user", "1", "name", "a"), ("dim_user", "1", "level", "1"), ("dim_user", "2", "name", "c")],
                                  "sink_table string, row_key string, column string, value string")
    found = history.differing_cells(history.source_cells(history.source_rows(rows, current)), image)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("1", "level", "stale", None, "1"), ("1", "name", "different", "b", "a"), ("2", "name", "stale", None, "c"), ("3", "name", "missing", "", None)]


def test_partial_updates_of_an_order(spark):
    rows = [(1, "order_detail", "insert", {"id": "7", "order_id": "1", "sku_num": "2"}),
            (2, "order_info", "insert", {"id": "1", "user_id": "5", "order_status": "1001", "total_amount": "9.90", "create_time": "t0"}),
            (3, "order_info", "update", {"id": "1", "order_status": "1002", "operate_time": "t2"}),
            (4, "order_info", "update", {"id": "1", "order_status": "1002", "operate_time": "t1", "user_id": None}),
            (5, "order_detail", "update", {"id": "7", "order_id": "1", "sku_num": "3"}), (6, "order_detail", "insert", {"id": "8", "order_id": "1"}),
            (7, "payment_info", "insert", {"id": "1", "order_id": "1", "total_amount": "9.90"}), (8, "payment_info", "insert", {"id": "2", "order_id": "99"}),
            (9, "order_info", "delete", {"id": "1", "order_status": "1004"}), (10, "order_info", "insert", {"id": "2"}), (11, "order_info", "insert", {"id": None})]
    expected = [(1, 5, None, "t0", Decimal("9.90"), "1002", "t1", None, None, None, 2, 3, 1, Decimal("9.90")),
                (2, None, None, None, None, None, None, None, None, None, 0, 0, 0, Decimal(0))]
    for again in ([], [(12, *rows[6][1:])]):  # the newest payment is delivered again
        found = orders.order_lifecycle(orders.order_changes(clean(spark, rows + again)))
        assert sorted(map(tuple, found.collect())) == expected


DETAILS = "id bigint, order_id bigint, user_id bigint, sku_id bigint, sku_num int, split_total_amount decimal(16,2), ts_ms bigint"


def sold(id_, order, user, sku, ts_ms, num=1):
    return (id_, order, user, sku, num, Decimal(num), ts_ms)


def test_sales_fall_into_price_periods(spark):
    prices = clean(spark, [(10, "sku_info", "insert", {"id": "7", "price": "5"}), (11, "sku_info", "update", {"id": "7", "price": "5"}),
                           (20, "sku_info", "update", {"id": "7", "price": "5.0"}), (30, "sku_info", "delete", {"id": "7", "price": "9"}), (5000, "sku_info", "update", {"id": "7", "price": "6"})])
    details = spark.createDataFrame([sold(1, 1, 1, 7, 9_999), sold(2, 1, 1, 7, 10_000), sold(2, 1, 1, 7, 20_000, 3), sold(3, 1, 1, 8, 1),
                                     sold(4, 1, 1, None, 1), sold(5, 1, 1, 7, 19_999, 2)], DETAILS)
    assert sorted((tuple(r)[:6] for r in skus.price_effect(prices, details).collect()), key=str) == [
        ("7", 10, 20, "5", 1, 2), ("7", 20, 5000, "5.0", 1, 3), ("7", 5000, None, "6", 0, 0), ("7", None, None, None, 1, 1), ("8", None, None, None, 1, 1)]


def test_looks_carts_and_orders_of_a_sku(spark):
    log = spark.createDataFrame([(1, "good_detail", "sku_id", "7", 100), (1, "good_detail", "sku_id", "7", 50), (2, "good_detail", "sku_id", "7", 100),
                                 (None, "good_detail", "sku_id", "7", 1), (3, "cart", "sku_id", "7", 1)],
                                "user_id bigint, page_id string, item_type string, item string, ts bigint")
    carts = clean(spark, [(1, "cart_info", "insert", {"sku_id": "7", "user_id": "1"}), (2, "cart_info", "update", {"sku_id": "7", "user_id": "2"})])
    details = spark.createDataFrame([sold(1, 1, 1, 7, 60), sold(2, 2, 2, 7, 99), sold(3, 3, 4, 8, 1)], DETAILS)
    assert sorted(map(tuple, skus.conversion(log, carts, details).collect())) == [("7", 2, 1, 2, 1), ("8", 0, 0, 1, 0)]


def test_pairs_of_skus(spark):
    details = spark.createDataFrame([sold(i, order, 1, sku, 0) for i, (order, sku) in enumerate(
        [(1, 7), (1, 8), (1, 8), (2, 7), (2, 8), (2, 9), (3, 7), (4, None)])], DETAILS)
    assert sorted(map(tuple, skus.bought_together(details).collect())) == [(7, 8, 2, 3, 2, 1.0), (7, 9, 1, 3, 1, 1.0), (8, 9, 1, 2, 1, 1.5)]


def test_users_who_come_back(spark):
    day = 86_400
    users = clean(spark, [(0, "user_info", "insert", {"id": "1"}), (1, "user_info", "insert", {"id": "2"}), (3 * day, "user_info", "insert", {"id": "2"}),
                          (day, "user_info", "insert", {"id": "3"}), (2, "user_info", "update", {"id": "4"})])
    log = spark.createDataFrame([(1, 2 * day * 1000), (1, 2 * day * 1000 + 5), (2, 2 * day * 1000), (2, 0), (3, 0), (None, 0)], "user_id bigint, ts bigint")
    assert sorted(map(tuple, traffic.user_retention(users, log).collect())) == [
        ("1970-01-01", 0, 2, 1), ("1970-01-01", 2, 2, 2), ("1970-01-02", 0, 1, 0)]
