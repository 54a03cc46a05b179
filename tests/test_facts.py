"""The sku order summary and the fact-table split, checked against plain-Python statements of the
same rules over small rows built here."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import oracles
from pyspark.sql import functions as F

from dimflow.operators import facts

DAY_MS = 86_400_000
SHOP_OFFSET_MS = 8 * 3600 * 1000
# 2024-03-01 00:00:00 at UTC+08:00, in epoch ms.
LOCAL_MIDNIGHT = 1709222400000

DETAIL_SCHEMA = ("id bigint, order_id bigint, sku_id bigint, sku_num int, "
                 "split_original_amount decimal(16,2), split_activity_amount decimal(16,2), "
                 "split_coupon_amount decimal(16,2), split_total_amount decimal(16,2), ts_ms bigint")


def detail(id_, order_id, sku_id, sku_num, total, ts_ms, activity="0.00", coupon="0.00"):
    amount = Decimal(total) if total is not None else None
    return (id_, order_id, sku_id, sku_num, amount, Decimal(activity), Decimal(coupon), amount, ts_ms)


# Order details made up for the test: repeated copies, a null sku, null amounts and rows on both
# sides of local midnight.
DETAILS = [
    detail(1, 10, 100, 2, "20.00", LOCAL_MIDNIGHT - 1),
    detail(1, 10, 100, 5, "50.00", LOCAL_MIDNIGHT + 5000),
    detail(2, 10, 100, 1, "9.99", LOCAL_MIDNIGHT),
    detail(2, 10, 100, 1, "9.99", LOCAL_MIDNIGHT),
    detail(3, 11, 100, 3, "30.00", LOCAL_MIDNIGHT + 3600_000, activity="1.50", coupon="2.00"),
    detail(4, 12, 101, 1, None, LOCAL_MIDNIGHT + 10),
    detail(5, 13, None, 4, "4.00", LOCAL_MIDNIGHT + 20),
    detail(6, 14, 102, 7, "70.00", LOCAL_MIDNIGHT + DAY_MS - 1),
    detail(7, 15, 102, 1, "1.00", LOCAL_MIDNIGHT + DAY_MS),
    detail(8, 16, 999, 1, "1.00", LOCAL_MIDNIGHT + 30),
]

SKU_NAMES = [
    ("100", "phone", "phone spu", "brand a", "phones"),
    ("101", "case", None, "brand b", None),
    ("102", "cable", "cable spu", None, "cables"),
]


def _window(ts_ms):
    day = (ts_ms + SHOP_OFFSET_MS) // DAY_MS
    start = dt.datetime(1970, 1, 1) + dt.timedelta(days=day)
    fmt = "%Y-%m-%d %H:%M:%S"
    return start.strftime(fmt), (start + dt.timedelta(days=1)).strftime(fmt)


def _sum(values):
    kept = [v for v in values if v is not None]
    return sum(kept, Decimal("0")) if kept else None


def expected_summary(rows):
    first = {}
    for r in rows:
        if r[0] not in first or r[8] < first[r[0]][8]:
            first[r[0]] = r
    groups = defaultdict(list)
    for r in first.values():
        groups[(_window(r[8]), r[2])].append(r)
    names = {k: rest for k, *rest in SKU_NAMES}
    out = set()
    for ((start, end), sku), rs in groups.items():
        sku_name, spu, tm, cat = names.get(str(sku) if sku is not None else None, (None,) * 4)
        out.add((start, end, sku, len({r[1] for r in rs}), sum(r[3] for r in rs),
                 _sum(r[4] for r in rs), _sum(r[5] for r in rs), _sum(r[6] for r in rs),
                 _sum(r[7] for r in rs), sku_name, spu, tm, cat))
    return out


def _summary_rows(spark):
    df = spark.createDataFrame(DETAILS, DETAIL_SCHEMA)
    names = spark.createDataFrame(
        SKU_NAMES, "row_key string, sku_name string, spu_name string, tm_name string, category3_name string")
    return {tuple(r) for r in facts.sku_order_summary(df, names).collect()}


def test_sku_order_summary_matches_plain_grouping(spark):
    assert _summary_rows(spark) == expected_summary(DETAILS)


def test_sku_order_summary_windows_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _summary_rows(spark) == expected_summary(DETAILS)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def change(table, type_, data, old=None, database="shopdb"):
    doc = {"database": database, "table": table, "type": type_, "ts": 1709251200, "data": data}
    if old is not None:
        doc["old"] = old
    return json.dumps(doc)


# Fact-table change records made up for the test, including unusable ones.
CHANGES = [
    change("cart_info", "insert", {"id": 1, "sku_num": 2}),
    change("cart_info", "update", {"id": 1, "sku_num": 5}, old={"sku_num": 2}),
    change("cart_info", "update", {"id": 1, "sku_num": 1}, old={"sku_num": 5}),
    change("cart_info", "update", {"id": 1, "sku_num": 3}, old={"is_checked": 1}),
    change("cart_info", "update", {"id": 1, "sku_num": "many"}, old={"sku_num": 1}),
    change("cart_info", "delete", {"id": 1, "sku_num": 3}),
    change("order_detail", "insert", {"id": 7, "order_id": 3, "sku_id": 9}),
    change("order_detail", "update", {"id": 7, "order_id": 3}, old={"sku_num": 1}),
    change("order_info", "update", {"id": 3, "order_status": "1003"}, old={"order_status": "1001"}),
    change("order_info", "update", {"id": 3, "order_status": "1003"}, old={"operate_time": None}),
    change("order_info", "update", {"id": 3, "order_status": "1004"}, old={"order_status": "1003"}),
    change("order_info", "insert", {"id": 4, "order_status": "1003"}),
    change("payment_info", "insert", {"id": 5, "callback_time": None}),
    change("payment_info", "update", {"id": 5, "callback_time": "2024-03-01 10:00:00"},
           old={"callback_time": None}),
    change("payment_info", "update", {"id": 5, "callback_time": None}, old={"payment_status": "1"}),
    change("payment_info", "update", {"id": 5, "callback_time": "2024-03-01 10:00:00"}, old={"payment_status": "1"}),
    change("payment_info", "insert", {"id": 6, "callback_time": "2024-03-01 10:00:00"}),
    change("user_info", "insert", {"id": 8}),
    change("cart_info", "insert", {"id": 2}, database="otherdb"),
    change("cart_info", "bootstrap-insert", {"id": 2, "sku_num": 1}),
    '{"database":"shopdb","table":"cart_info","type":"insert","data":{"id":3}',
    change("order_detail", "insert", {"order_id": 3}),
]


def _as_long(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def expected_topic(value):
    status, _, fields = oracles.classify(value)
    if status != "clean":
        return None
    table, type_, ts, data = fields
    doc = json.loads(value)
    old = doc.get("old") if isinstance(doc.get("old"), dict) else None
    old_text = {k: oracles.as_text(v) for k, v in old.items()} if old is not None else None
    if table == "cart_info":
        new_num = _as_long(data.get("sku_num"))
        old_num = _as_long(old_text.get("sku_num")) if old_text else None
        if type_ == "insert" or (type_ == "update" and new_num is not None and old_num is not None
                                 and new_num > old_num):
            return facts.TOPIC_CART_ADD
    if table == "order_detail" and type_ == "insert":
        return facts.TOPIC_ORDER_DETAIL
    if (table == "order_info" and type_ == "update" and old_text is not None and "order_status" in old_text
            and data.get("order_status") == facts.ORDER_STATUS_CANCELLED):
        return facts.TOPIC_ORDER_CANCEL
    if table == "payment_info" and data.get("callback_time") is not None and (
            type_ == "insert" or (type_ == "update" and (old or {}).get("callback_time", "unchanged") is None)):
        return facts.TOPIC_PAYMENT_SUCCESS
    return None


def test_fact_table_split_matches_plain_rules(spark):
    df = spark.createDataFrame(list(enumerate(CHANGES)), "seq bigint, value string")
    got = {r.seq: r for r in facts.fact_table_split(df).collect()}
    for seq, value in enumerate(CHANGES):
        topic = expected_topic(value)
        if topic is None:
            assert seq not in got, value
            continue
        row = got[seq]
        _, _, (table, type_, ts, data) = oracles.classify(value)
        assert (row.topic, row.key, row.source_table, row.change_type, row.event_ts) == (
            topic, data.get("id"), table, type_, ts), value
        assert {k: oracles.as_text(v) for k, v in json.loads(row.value).items()} == data, value


def test_a_payment_succeeds_once(spark):
    """Payment 5 is called back after its insert, payment 6 comes with its callback time."""
    df = spark.createDataFrame(list(enumerate(CHANGES)), "seq bigint, value string")
    paid = facts.fact_table_split(df).filter(F.col("topic") == facts.TOPIC_PAYMENT_SUCCESS)
    assert sorted((r["key"], r["change_type"]) for r in paid.collect()) == [("5", "update"), ("6", "insert")]
