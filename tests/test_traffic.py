"""Searches, visits and the orders behind searches, on rows made up for the test."""

import random

from pyspark.sql import functions as F

from dimflow.operators import traffic
from dimflow.operators.ordered import last_known
from dimflow.operators.traffic import keyword_page_views


def test_only_searches_count(spark):
    start = 1709251200000  # 2024-03-01 08:00 at +08:00
    rows = [("keyword", "search", " Phone ", start), ("keyword", "search", "phone", start + 599_999), ("keyword", "search", "phone", start + 600_000),
            ("keyword", "good_detail", "phone", start), ("keyword", "search", " ", start), ("keyword", "search", None, start),
            ("sku_id", "search", "7", start), ("keyword", "search", "phone", None)]
    log = spark.createDataFrame(rows, "item_type string, last_page_id string, item string, ts long")
    assert sorted(map(tuple, keyword_page_views(log).collect())) == [
        ("2024-03-01 08:00:00", "2024-03-01 08:10:00", "phone", 2), ("2024-03-01 08:10:00", "2024-03-01 08:20:00", "phone", 1)]


PAGE_LOG = ("mid bigint, ts bigint, seq bigint, user_id bigint, page_id string, last_page_id string, item_type string, item string, "
            "during_time bigint")


def page(mid, ts, seq, page_id, led_by=None, user=None, item=None, stay=10):
    return (mid, ts, seq, user, page_id, led_by, item and "keyword", item, stay)


def test_visits_of_a_device(spark):
    hour = 3_600_000
    rows = [page(1, 5, 1, "good_list", "search", item="pen"), page(1, 7, 3, "cart", "good_list", stay=None), page(1, 6, 4, "good_detail", "good_list"),
            page(1, hour, 5, "home"), page(1, hour, 6, "search", "home", user=8), page(1, 3 * hour, 7, "payment", "trade", user=9),
            page(1, 3 * hour + 1, 8, "mine", "payment"), page(1, 3 * hour + 2, 9, "home"), page(2, -1, 2, "home", "mine")]
    found = traffic.page_visits(spark.createDataFrame(rows, PAGE_LOG))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, None, 5, 7, "good_list", "cart", 3, 20, 1, False),
        (1, 5, 9, hour, 3 * hour + 1, "home", "mine", 4, 40, 0, True),
        (1, 9, None, 3 * hour + 2, 3 * hour + 2, "home", "home", 1, 10, 0, False),
        (2, 2, None, -1, -1, "home", "home", 1, 10, 0, False)]


def test_orders_are_credited_to_the_latest_search(spark):
    day = 86_400_000
    views = [page(1, 100, 1, "good_list", user=1, item="pen"), page(1, 100, 2, "good_list", user=1, item="Pen "),
             page(2, 200, 3, "good_list", user=2, item="cup"), page(3, 300, 4, "good_list", item="hat"), page(3, 300, 5, "home", user=3)]
    # id, user_id, order_id, ts_ms, split_total_amount
    details = [(1, 1, 10, 100, 5), (2, 1, 10, 100 + day, 6), (3, 1, 11, 101 + day, 7), (4, 2, 12, 199, 8), (4, 2, 12, 201, 9), (5, 3, 13, 400, 1)]
    found = traffic.search_orders(spark.createDataFrame(views, PAGE_LOG), spark.createDataFrame(
        details, "id bigint, user_id bigint, order_id bigint, ts_ms bigint, split_total_amount int")
        .withColumn("split_total_amount", F.col("split_total_amount").cast("decimal(16,2)")))
    assert {r.keyword: (r.views, r.details, r.orders, int(r.amount)) for r in found.collect()} == {
        "pen": (1, 0, 0, 0), "Pen ": (1, 2, 1, 11), "cup": (1, 1, 1, 9), None: (0, 2, 2, 8)}


def test_last_known_looks_back_over_blocks(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), rng.randrange(-50, 300), i, rng.choice([None, None, None, i])) for i in range(600)]
    for before in (False, True):
        found = last_known(spark.createDataFrame(rows, "k string, at bigint, i bigint, v bigint"), ["k"], ["at", "i"], F.col("v"), "last", 20, before)
        known = {}
        for row in sorted(found.collect(), key=lambda r: (r.at, r.i)):
            if not before and row.v is not None:
                known[row.k] = row.v
            assert row["last"] == known.get(row.k)
            if row.v is not None:
                known[row.k] = row.v
