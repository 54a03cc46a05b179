"""Trade facts and summaries as streams: order details joined with their orders, and daily sums per
sku.

Order details and orders are inserts of two tables on one change topic. Either may come first, by any
distance, so the join keeps both sides in its state for good. Two jobs share the work:

* :func:`start_first_inserts` passes on the first insert of every order and order detail; messages
  that are delivered again stop there;
* :func:`start_order_facts` joins both and writes each fact to a topic.

:func:`start_sku_summary` adds up order details per sku and day, and writes a day once no more of its
details can come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow.functions.timefmt import SHOP_ZONE, day_window, ts_to_date
from dimflow.operators import changelog
from dimflow.operators.lookup import lookup_dim
from dimflow.sinks.store import read_batches, write_batch, write_topic
from dimflow.streaming.jobs import run_stream

# Payload columns read from the inserts of both tables.
INSERT_FIELDS = {"order_id": "bigint", "user_id": "bigint", "province_id": "bigint", "sku_id": "bigint",
                 "sku_num": "int", "order_price": "decimal(16,2)", "create_time": "string"}
FIRST_INSERT_SCHEMA = "source_table string, id bigint, seq bigint, " + ", ".join(f"{c} {t}" for c, t in INSERT_FIELDS.items())
FACT_SCHEMA = ("id bigint, order_id bigint, user_id bigint, province_id bigint, sku_id bigint, sku_num int, "
               "order_price decimal(16,2), create_time string")

SUMMARY_SCHEMA = ("day string, sku_id bigint, sku_num bigint, original_amount decimal(26,2), activity_amount decimal(26,2), "
                  "coupon_amount decimal(26,2), total_amount decimal(26,2), sku_name string, spu_name string, tm_name string, "
                  "category3_name string")

SUMMED = ["sku_num", "split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount"]


def trade_inserts(records: DataFrame, database: str = changelog.DEFAULT_DATABASE) -> DataFrame:
    """Inserts of order_info and order_detail as typed rows. Rows without an id are left out, and
    details without an order_id."""
    clean = changelog.etl_clean(records, database).where(
        "change_type = 'insert' AND source_table IN ('order_info', 'order_detail')")
    field = {c: F.try_element_at("payload", F.lit(c)).try_cast(t) for c, t in {"id": "bigint", **INSERT_FIELDS}.items()}
    rows = clean.select("source_table", "seq", *[column.alias(c) for c, column in field.items()])
    return rows.where("id IS NOT NULL AND (source_table = 'order_info' OR order_id IS NOT NULL)")


def start_first_inserts(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        database: str = changelog.DEFAULT_DATABASE) -> StreamingQuery:
    """Change records (seq, value) in seq order → the insert with the lowest seq of every order and
    order detail, one folder ``<out>/batch_id=N`` per micro-batch.

    The state remembers, per table and id, the first insert and the times of the first and the last
    micro-batch that held the id. Both are the same only when the id is new."""

    def firsts(df: DataFrame) -> DataFrame:
        rows = trade_inserts(df, database).withColumn("arrived", F.current_timestamp())
        known = rows.groupBy("source_table", "id").agg(
            F.min_by(F.struct("seq", *INSERT_FIELDS), "seq").alias("row"),
            F.min("arrived").alias("first"), F.max("arrived").alias("last"))
        return known.where("first = last").select("source_table", "id", "row.*")

    return run_stream(records, lambda batch, batch_id: write_batch(batch, out, batch_id), checkpoint, "first_inserts",
                      transform=firsts, trigger=trigger, output_mode="update")


def first_insert_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """What :func:`start_first_inserts` has written, as a stream."""
    reader = spark.readStream.schema(FIRST_INSERT_SCHEMA + ", batch_id bigint")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).drop("batch_id")


def order_facts(inserts: DataFrame) -> DataFrame:
    """Order details with the buyer and province of their orders. A micro-batch that was written
    again by the job before gives its rows twice; they are dropped here."""
    details = inserts.where("source_table = 'order_detail'").dropDuplicates(["id"]).drop("user_id", "province_id")
    orders = (inserts.where("source_table = 'order_info'").dropDuplicates(["id"])
              .select(F.col("id").alias("known_order"), "user_id", "province_id"))
    joined = details.join(orders, F.col("order_id") == F.col("known_order"))
    return joined.select(*[c.split()[0] for c in FACT_SCHEMA.split(", ")])


def start_order_facts(inserts: DataFrame, topic: str | dict, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """First inserts → one record per order detail whose order is known, keyed by the detail's id, in
    the micro-batch that brings the later of both. ``topic`` is Kafka options or a folder."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(F.col("id").cast("string").alias("key"), F.to_json(F.struct("*")).alias("value"))
        if isinstance(topic, dict):
            write_topic(records, topic)
        else:
            write_batch(records, topic, batch_id)

    return run_stream(inserts, emit, checkpoint, "order_facts", transform=order_facts, trigger=trigger, output_mode="append")


def read_order_facts(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The facts of a topic folder as typed rows."""
    records = read_batches(spark, topic_dir, "key string, value string")
    return records.select(F.from_json("value", FACT_SCHEMA).alias("fact")).select("fact.*")


def sku_days(facts: DataFrame, marks: DataFrame, late: str = "1 hour", zone: str = SHOP_ZONE) -> DataFrame:
    """Sums of order details per local day and sku, each day once it is over.

    ``marks`` (ts_ms) carries no details: it tells the time when no order does, so that the last day
    closes as well. Details may come up to ``late`` behind the newest ``ts_ms`` seen. Within a day, a
    detail's copy with the highest ts_ms counts, and of equal ones the greatest."""
    empty = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in ["id", "sku_id", *SUMMED]]
    events = facts.select("ts_ms", "id", "sku_id", *SUMMED).union(marks.select("ts_ms", *empty))
    timed = events.withColumn("at", F.timestamp_millis("ts_ms")).withWatermark("at", late)
    copy = F.when(F.col("id").isNotNull(), F.struct("ts_ms", "sku_id", *SUMMED))
    # Marks have no copy. They are dropped here and not before, where the watermark would miss them.
    latest = timed.groupBy(day_window("at", zone).alias("span"), "id").agg(F.max(copy).alias("copy")).where("copy IS NOT NULL")
    return latest.groupBy("span", F.col("copy.sku_id").alias("sku_id")).agg(
        *[F.sum(F.col("copy")[c]).alias(c.removeprefix("split_")) for c in SUMMED])


def start_sku_summary(facts: DataFrame, marks: DataFrame, sku_names: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None, late: str = "1 hour", zone: str = SHOP_ZONE) -> StreamingQuery:
    """Order details in ts_ms order → the finished days' sums per sku with the sku's names
    (``sku_names``: row_key, sku_name, spu_name, tm_name, category3_name), one folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumn("day", ts_to_date(F.unix_millis("span.start"), zone))
        named = lookup_dim(days, sku_names, "sku_id", {c: c for c in ["sku_name", "spu_name", "tm_name", "category3_name"]})
        write_batch(named.select(*[c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]), out, batch_id)

    return run_stream(facts, write, checkpoint, "sku_summary", transform=lambda df: sku_days(df, marks, late, zone),
                      trigger=trigger, output_mode="append")
