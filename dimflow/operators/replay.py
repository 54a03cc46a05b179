"""One numbered log from the partitions of the change topic and the configuration feed, so that every
job can replay both in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.ordered import highest_so_far

# Offsets of a partition that one task puts in order.
OFFSET_BLOCK = 1_000_000

MICROS_PER_MINUTE = 60_000_000


def event_clock(changes: DataFrame) -> DataFrame:
    """Configuration events (seq, value) with ``clock``, the time of the change they carry; null if it
    is missing or no whole number."""
    ts_ms = F.get_json_object("value", "$.source.ts_ms")
    return changes.withColumn("clock", F.timestamp_millis(F.when(ts_ms.rlike("^-?[0-9]+$"), ts_ms.try_cast("bigint"))))


def replay_log(messages: DataFrame, events: DataFrame) -> DataFrame:
    """All messages (msg_partition, msg_offset, msg_time, value) and configuration events (seq, value,
    clock) in one order: position, clock, msg_partition, msg_offset, config_seq, value.

    A partition's clock never steps back: it is the highest message time so far. At the same clock,
    events come before messages. Positions count from 1 without gaps. They are worked out from the
    number of rows in each minute, so no task sees more than the rows of one minute."""
    timed = highest_so_far(messages, ["msg_partition"], "msg_offset", F.col("msg_time").cast("timestamp"), "clock", OFFSET_BLOCK)
    rows = (timed.select("clock", "msg_partition", "msg_offset", F.lit(None).cast("bigint").alias("config_seq"), "value")
            .union(events.select("clock", F.lit(None).cast("int"), F.lit(None).cast("bigint"), "seq", "value"))
            .withColumn("_minute", F.expr(f"unix_micros(clock) div {MICROS_PER_MINUTE}")))
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("_minute").agg(F.count("*").alias("n")).select(
        "_minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    # Events have no partition, and nulls come first.
    place = Window.partitionBy("_minute").orderBy("clock", "msg_partition", "config_seq", "msg_offset", "value")
    return rows.join(minutes, "_minute").select(
        (F.col("_before") + F.row_number().over(place)).alias("position"), "clock", "msg_partition", "msg_offset", "config_seq", "value")
