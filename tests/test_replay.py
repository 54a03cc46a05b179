"""One clock for the partitions of a topic and the configuration feed, on rows made up for the test."""

import json

from pyspark.sql import functions as F

from dimflow.operators import changelog, config, replay, routing
from dimflow.sources import tables

KAFKA = "partition int, offset bigint, ms bigint, value string"


def change(id_):
    return json.dumps({"database": "shopdb", "table": "user", "type": "insert", "ts": 1, "data": {"id": id_, "name": "x"}})


def event(op, columns, ts_ms):
    row = {"source_table": "user", "sink_table": "dim_user", "sink_columns": columns, "sink_family": "f", "sink_row_key": "id"}
    return json.dumps({"op": op, "before": None, "after": row, "source": {"ts_ms": ts_ms}})


def topic(spark, rows):
    """Rows of partition, offset, time in ms and value as the Kafka source gives them."""
    return spark.createDataFrame(rows, KAFKA).select(
        "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), F.col("value").cast("binary").alias("value"))


def test_kafka_records_meet_the_configuration_of_their_time(spark):
    start = 1_709_251_200_000
    records = tables.kafka_change_records(topic(spark, [
        (0, 9_000_000_000, start, change(1)), (1, 5, start + 9, change(2)), (0, 9_000_000_001, start + 10, change(3)),
        (1, 6, start + 10, change(4)), (1, 7, start + 10, change(5)), (0, 9_000_000_002, start + 30, change(6))]))
    changes = tables.kafka_config_changes(topic(spark, [(0, 0, start + 50, event("c", "id", start + 5)), (0, 1, start + 50, event("u", "name", start + 10))]))
    none = spark.createDataFrame([], "source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string")
    routed = routing.route_changes(changelog.etl_clean(records), config.config_timeline(none, changes))
    assert {r.data["id"]: r.sink_columns for r in routed.collect()} == {"2": "id", "3": "name", "4": "name", "5": "name", "6": "name"}
    assert records.select("seq").distinct().count() == 6


def test_replay_log_is_one_order_without_gaps(spark):
    messages = [(0, 1, 100, "a"), (0, 2, 90, "b"), (0, 3, 200, None), (1, 1, 100, "c"), (1, 2_000_000, 95, "d"), (1, 1, 100, "B"), (2, 7, 70_000, "")]
    rows = spark.createDataFrame(messages, "msg_partition int, msg_offset bigint, ms bigint, value string").withColumn("msg_time", F.timestamp_millis("ms"))
    events = replay.event_clock(spark.createDataFrame([(8, event("c", "id", 100)), (7, event("c", "id", 100)), (9, "{}"), (10, event("c", "id", "soon"))], "seq bigint, value string"))
    expected = [(1, None, 7), (2, None, 8), (3, 0, "a"), (4, 0, "b"), (5, 1, "B"), (6, 1, "c"), (7, 1, "d"), (8, 0, None), (9, 2, "")]
    for order in ("msg_offset", "value"):
        log = replay.replay_log(rows.orderBy(order), events.where("clock IS NOT NULL")).orderBy("position").collect()
        assert [(r.position, r.msg_partition, r.value if r.config_seq is None else r.config_seq) for r in log] == expected
    assert sorted(r.seq for r in events.where("clock IS NULL").collect()) == [9, 10]
