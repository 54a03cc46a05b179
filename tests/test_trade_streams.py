"""Order-detail facts and daily sku sums as streams, over rows made up for the test and cut into
micro-batches in several ways."""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from test_streams import REC, change, write_files

from dimflow.streaming import trade

NOW = {"availableNow": True}


def detail(seq, id_, order, price="9.50", **more):
    return change(seq, "insert", {"id": id_, "order_id": order, "sku_id": 7, "sku_num": 2, "order_price": price,
                                  "create_time": "2024-03-01 10:00:00", **more}, "order_detail")


def order(seq, id_, user):
    return change(seq, "insert", {"id": id_, "user_id": user, "province_id": 3}, "order_info")


MESSAGES = [
    detail(1, 1, 10), order(2, 10, 501), detail(3, 2, 11), detail(4, 2, 10),  # the second copy of detail 2 names a known order
    order(5, 10, 999), detail(6, 3, 12), (7, "{broken"), detail(8, None, 10), detail(9, 4, None),
    detail(10, 4, 10, sku_num="many"), detail(11, 1, 10, "7.00"), order(12, 12, 503), order(13, None, 504),
    change(14, "update", {"id": 5, "order_id": 10}, "order_detail"), detail(15, 6, 99),
]

# Detail 2 belongs to order 11 by its first insert, and order 11 never comes.
FACTS = [(1, 10, 501, 3, 7, 2, Decimal("9.50"), "2024-03-01 10:00:00"), (3, 12, 503, 3, 7, 2, Decimal("9.50"), "2024-03-01 10:00:00"),
         (4, 10, 501, 3, 7, None, Decimal("9.50"), "2024-03-01 10:00:00")]


def finished(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("per_file", [1, 4, 15])
def test_order_facts_do_not_depend_on_the_cut(spark, scratch, per_file):
    write_files(spark, f"{scratch}/all", MESSAGES, REC, per_file)
    os.makedirs(f"{scratch}/inbox")
    files = sorted(os.listdir(f"{scratch}/all"))
    # The stream stops half way and goes on from its checkpoint.
    half = (len(files) + 1) // 2
    for part in (files[:half], files[half:]):
        for name in part:
            os.link(f"{scratch}/all/{name}", f"{scratch}/inbox/{name}")
        records = spark.readStream.schema(REC).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/inbox")
        finished(trade.start_first_inserts(records, f"{scratch}/inserts", f"{scratch}/ck1", NOW))
        inserts = trade.first_insert_stream(spark, f"{scratch}/inserts", max_files=2)
        finished(trade.start_order_facts(inserts, f"{scratch}/topic", f"{scratch}/ck2", NOW))
    assert sorted(map(tuple, trade.read_order_facts(spark, f"{scratch}/topic").collect())) == FACTS


DETAIL = ("id bigint, sku_id bigint, sku_num int, split_original_amount decimal(16,2), split_activity_amount decimal(16,2), "
          "split_coupon_amount decimal(16,2), split_total_amount decimal(16,2), ts_ms bigint")


def sold(id_, sku, num, day, hour, second=0):
    """An order detail at a local time of March 2024."""
    at = datetime(2024, 3, day, hour, 0, second, tzinfo=timezone(timedelta(hours=8)))
    return (id_, sku, num, Decimal(num), Decimal(0), Decimal(0), Decimal(num), int(at.timestamp() * 1000))


@pytest.mark.parametrize("per_file", [2, 9])
def test_every_day_is_summed_up_once(spark, scratch, per_file):
    rows = [sold(1, 7, 1, 1, 0), sold(2, 7, 2, 1, 9), sold(2, 7, 5, 1, 9, 2), sold(3, None, 1, 1, 23), sold(4, 7, 1, 2, 0),
            sold(4, 8, 1, 2, 0), sold(5, 8, 3, 2, 1), sold(2, 7, 5, 2, 2), sold(6, 9, 1, 4, 12)]
    write_files(spark, f"{scratch}/sold", rows, DETAIL, per_file)
    names = spark.createDataFrame([("7", "pen", "pens", "acme", "office")], "row_key string, sku_name string, spu_name string, tm_name string, category3_name string")
    mark = spark.createDataFrame([(sold(0, 0, 0, 6, 0)[-1],)], "ts_ms bigint")
    for marks in (mark.limit(0), mark):  # the first run leaves the last day open
        marks.write.mode("append").parquet(f"{scratch}/marks")
        facts = spark.readStream.schema(DETAIL).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/sold")
        finished(trade.start_sku_summary(facts, spark.readStream.schema("ts_ms bigint").parquet(f"{scratch}/marks"), names,
                                         f"{scratch}/days", f"{scratch}/ck", NOW))
    found = spark.read.parquet(f"{scratch}/days").select("day", "sku_id", "sku_num", "total_amount", "sku_name").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("2024-03-01", 7, 6, Decimal(6), "pen"), ("2024-03-01", None, 1, Decimal(1), None), ("2024-03-02", 7, 5, Decimal(5), "pen"),
        ("2024-03-02", 8, 4, Decimal(4), None), ("2024-03-04", 9, 1, Decimal(1), None)]
