"""Readers of the input tables: change topic, configuration table and its change feed, facts, text.

Batch jobs read Parquet tables from a folder (``<dir>/<name>.parquet``); the same readers accept a
Kafka topic through :func:`kafka_options`. Only the columns a job needs are selected, so the scan
prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The five columns of the dimension configuration table, as stored.
CONFIG_COLUMNS = ["source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"]

# Debezium JSON of one configuration change: row image before and after, and the operation.
CONFIG_CHANGE_SCHEMA = (
    "before struct<source_table:string,sink_table:string,sink_columns:string,"
    "sink_family:string,sink_row_key:string>, "
    "after struct<source_table:string,sink_table:string,sink_columns:string,"
    "sink_family:string,sink_row_key:string>, "
    "op string, ts_ms bigint"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


# Change records that one task parses. The cells cut from them take some 2 KB of memory per record.
RECORDS_PER_TASK = 100_000


def spread(df: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """Spread a scan of fewer splits than the cluster has cores over all cores.

    Text that is parsed or split row by row costs far more than moving it; a table stored as one
    large file would otherwise be parsed by one task. Rows are hashed on ``key`` (unique in the
    table), which needs no sort to stay the same when a task is retried. A scan that already has
    enough splits (any table of real size) is left as it is, with no shuffle.

    With ``rows_per_task``, rows are counted and spread over so many tasks that none gets many more
    than that. Compressed text grows manyfold once parsed, so a split of usual size may hold more rows
    than a task has memory for."""
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if rows_per_task:
        tasks = max(tasks, -(-df.count() // rows_per_task))
    if df.rdd.getNumPartitions() < tasks:
        return df.repartition(tasks, key)
    return df


def change_records(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """The shop database change topic: seq (arrival order), broker position and value text."""
    return spread(read_table(spark, tables_dir, "change_records").select(
        "seq", "msg_partition", "msg_offset", "value", *more), "seq", RECORDS_PER_TASK)


def config_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension configuration table as stored, read once at job start."""
    return read_table(spark, tables_dir, "config_rows").select(*CONFIG_COLUMNS)


def config_rows_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The configuration table read over JDBC, for deployments that keep it in a database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*CONFIG_COLUMNS)


def config_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed of the configuration table: seq on the change topic's clock, JSON value."""
    return read_table(spark, tables_dir, "config_changes").select("seq", "value")


def parse_config_change(df: DataFrame) -> DataFrame:
    """Parse the Debezium JSON of configuration changes with a fixed schema."""
    return df.withColumn("change", F.from_json("value", CONFIG_CHANGE_SCHEMA))


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_details")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines").select("seq", "line")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text read from a TCP socket as a stream: seq and line.

    The socket source keeps no offsets across restarts and runs in one task, so it serves trials;
    a deployment reads its text from a topic. ``seq`` is the arrival time in microseconds (lines
    received at the same instant share it). Nothing connects until a query on it starts."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load()
            .select(F.unix_micros("timestamp").alias("seq"), F.col("value").alias("line")))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id")


def kafka_options(bootstrap_servers: str, topic: str, group_id: str | None = None,
                  starting_offsets: str = "earliest") -> dict:
    """Options of a Kafka topic read from its earliest offsets, for ``spark.read`` or
    ``spark.readStream`` with ``format("kafka")``."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        options["kafka.group.id"] = group_id
    return options


# Places on the arrival clock in each millisecond.
PLACES_PER_MS = 1 << 21


def clock_seq(ts_ms: Column) -> Column:
    """An event's place on the arrival clock that Kafka messages share: ahead of all messages of its
    millisecond. Configuration events take it from the time they were made."""
    return ts_ms * F.lit(PLACES_PER_MS)


def kafka_change_records(kafka_df: DataFrame) -> DataFrame:
    """Kafka rows → the change-record columns, with ``seq`` on one clock for all partitions.

    A message's place is its time, then its offset, so a topic should stamp messages as they are
    appended. Producers key by row, which keeps a row's changes in one partition and in order. (Offsets
    count modulo 2,097,151 here: two changes of one row may swap if they share a millisecond and lie on
    both sides of a multiple of it. :func:`dimflow.operators.replay.replay_log` has no such limit.)"""
    return kafka_df.select(
        (clock_seq(F.unix_millis("timestamp")) + 1 + F.col("offset") % (PLACES_PER_MS - 1)).alias("seq"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_config_changes(kafka_df: DataFrame) -> DataFrame:
    """Kafka rows of the configuration's change feed → seq on the clock of the change records, and the
    value. Events count from the time of the change that they carry, or else of their message."""
    value = F.col("value").cast("string")
    changed = F.get_json_object(value, "$.source.ts_ms").try_cast("bigint")
    return kafka_df.select(clock_seq(F.coalesce(changed, F.unix_millis("timestamp"))).alias("seq"), value.alias("value"))
