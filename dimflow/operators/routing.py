"""Routing clean change records by the configuration in force at their arrival, extracting row keys
and cutting payloads to the configured columns, down to the cell log sent to the dimension store.

The configuration timeline is tiny (one row per configuration event). It is broadcast after a size
check, so the change topic is never shuffled for routing; the join keeps ``source_table`` as its
equi key and checks the validity interval as a condition. Should the timeline ever be too large to
broadcast, the join is salted: each record gets one of ``salt_buckets`` salts from a hash of its
seq and the timeline is copied once per salt, so a table carrying a third of all records is
spread over that many tasks and every record still meets every event of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.config import kept_columns
from dimflow.operators.lookup import DEFAULT_BROADCAST_ROWS, fits_broadcast

# The change type travels as its own column; a payload key of this name is never a cell.
OP_TYPE = "op_type"

# Salts of the shuffle join used when the timeline is too large to broadcast.
DEFAULT_SALT_BUCKETS = 64

ROUTED_COLUMNS = ["seq", "source_table", "sink_table", "sink_family", "sink_row_key",
                  "sink_columns", "op_type", "data"]


def route_changes(clean: DataFrame, timeline: DataFrame, keep: tuple[str, ...] = (),
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Pair each clean record with the configuration event in force for its table at its arrival:
    the event of the same source table with the greatest valid_from below the record's seq. Records
    without one, or governed by a delete, are dropped. ``kept`` holds the configured columns as a
    list, cut once per event and not once per record."""
    cfg = timeline.select(
        F.col("source_table").alias("cfg_table"), "valid_from", "valid_to", "op",
        "sink_table", "sink_family", "sink_row_key", "sink_columns", kept_columns("sink_columns").alias("kept"))
    cond = ((F.col("source_table") == F.col("cfg_table"))
            & (F.col("valid_from") < F.col("seq"))
            & (F.col("valid_to").isNull() | (F.col("seq") <= F.col("valid_to"))))
    if fits_broadcast(cfg, max_broadcast_rows):
        joined = clean.join(F.broadcast(cfg), cond, "inner")
    else:
        salted = clean.withColumn("_salt", F.pmod(F.xxhash64("seq"), F.lit(salt_buckets)))
        copies = cfg.withColumn("_cfg_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        joined = (salted.join(copies, cond & (F.col("_salt") == F.col("_cfg_salt")), "inner")
                  .drop("_salt", "_cfg_salt"))
    joined = joined.filter(F.col("op") != F.lit("d"))
    return joined.select(
        "seq", *keep, "source_table", "sink_table", "sink_family", "sink_row_key", "sink_columns", "kept",
        F.col("change_type").alias(OP_TYPE), F.col("payload").alias("data"))


def with_row_key(routed: DataFrame) -> DataFrame:
    """Add row_key: the payload value named by sink_row_key, read from the whole payload."""
    return routed.withColumn("row_key", F.try_element_at("data", F.col("sink_row_key")))


def routing_rejects(routed: DataFrame) -> DataFrame:
    """Routed records without a row key. ``routed`` must carry the original ``value``."""
    return (with_row_key(routed).filter(F.col("row_key").isNull())
            .select("seq", "sink_table", "value", F.lit("null_row_key").alias("reason")))


def row_keys(routed: DataFrame) -> DataFrame:
    return (with_row_key(routed).filter(F.col("row_key").isNotNull())
            .select("seq", "sink_table", "row_key", OP_TYPE))


def _projected(routed: DataFrame) -> DataFrame:
    keyed = with_row_key(routed).filter(F.col("row_key").isNotNull())
    cut = F.map_filter("data", lambda k, v: F.array_contains("kept", k) & (k != F.lit(OP_TYPE)))
    return keyed.withColumn("cells", cut)


def projected_cells(routed: DataFrame) -> DataFrame:
    """Payload entries whose key is an item of the configured list: seq, sink_table, row_key,
    column, value (nulls kept)."""
    return _projected(routed).select("seq", "sink_table", "row_key",
                                     F.explode("cells").alias("column", "value"))


def cell_log(routed: DataFrame) -> DataFrame:
    """Puts and deletes for the store: a delete is one row with null column and value; other
    changes give one row per listed non-null value (nulls are not written, so older values stay)."""
    df = _projected(routed)
    puts = F.map_entries(F.map_filter("cells", lambda k, v: v.isNotNull()))
    deletion = F.array(F.struct(F.lit(None).cast("string").alias("key"),
                                F.lit(None).cast("string").alias("value")))
    entries = F.when(F.col(OP_TYPE) == F.lit("delete"), deletion).otherwise(puts)
    return (df.select("seq", "sink_table", "sink_family", "row_key", OP_TYPE,
                      F.explode(entries).alias("e"))
            .select("seq", "sink_table", "sink_family", "row_key", OP_TYPE,
                    F.col("e.key").alias("column"), F.col("e.value").alias("value")))
