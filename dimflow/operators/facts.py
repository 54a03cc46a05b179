"""Fact-side jobs: enrichment of order details with dimension rows, local-time columns, the
day-partitioned fact folder, the windowed sku order summary and the split of fact-table change rows
into detail-layer topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.timefmt import date_time_to_ts, date_to_ts, ts_to_date, ts_to_date_time, ts_to_partition
from dimflow.functions.timefmt import SHOP_ZONE, local_timestamp_ntz
from dimflow.operators.changelog import DEFAULT_DATABASE, classify_changes
from dimflow.operators.lookup import lookup_dim

# Fact columns copied into the enriched records.
ENRICHED_FACT_COLUMNS = ["id", "order_id", "user_id", "sku_id", "province_id", "split_total_amount", "ts_ms"]

ENRICHED_COLUMNS = ENRICHED_FACT_COLUMNS + [
    "sku_price", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
    "province_name", "user_level", "gender"]


def enrich_order_details(facts: DataFrame, images: dict[str, DataFrame]) -> DataFrame:
    """Every order detail with its sku, spu, trademark, category, province and user attributes.

    ``images`` maps dim_sku_info, dim_spu_info, dim_base_trademark, dim_base_category3,
    dim_base_province and dim_user_info to wide images (row_key + columns). The spu, trademark and
    category lookups use the ids found in the sku row (lookup chains). One row per fact."""
    df = facts.select(*ENRICHED_FACT_COLUMNS)
    df = lookup_dim(df, images["dim_sku_info"], "sku_id",
                    {"sku_price": "price", "spu_id": "spu_id", "tm_id": "tm_id",
                     "category3_id": "category3_id"})
    df = lookup_dim(df, images["dim_spu_info"], "spu_id", {"spu_name": "spu_name"})
    df = lookup_dim(df, images["dim_base_trademark"], "tm_id", {"tm_name": "tm_name"})
    df = lookup_dim(df, images["dim_base_category3"], "category3_id", {"category3_name": "name"})
    df = lookup_dim(df, images["dim_base_province"], "province_id", {"province_name": "name"})
    df = lookup_dim(df, images["dim_user_info"], "user_id",
                    {"user_level": "user_level", "gender": "gender"})
    return df.select(*ENRICHED_COLUMNS)


def sku_chain(sku: DataFrame, spu: DataFrame, trademark: DataFrame, category3: DataFrame) -> DataFrame:
    """Each sku image row with its spu name, trademark name and category name."""
    df = sku.select(F.col("row_key").alias("sku_key"), "spu_id", "tm_id", "category3_id")
    df = lookup_dim(df, spu, "spu_id", {"spu_name": "spu_name"})
    df = lookup_dim(df, trademark, "tm_id", {"tm_name": "tm_name"})
    df = lookup_dim(df, category3, "category3_id", {"category3_name": "name"})
    return df.select("sku_key", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
                     "category3_name")


def with_create_ts(facts: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    return facts.select("id", "create_time", date_time_to_ts("create_time", zone).alias("create_ts_ms"))


def with_formatted_ts(facts: DataFrame, form: str, zone: str = SHOP_ZONE) -> DataFrame:
    """id, ts_ms and ``out``: the event time as a local 'date', 'date_time' or 'partition' text."""
    fn = {"date": ts_to_date, "date_time": ts_to_date_time, "partition": ts_to_partition}[form]
    return facts.select("id", "ts_ms", fn("ts_ms", zone).alias("out"))


def day_starts(facts: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Distinct day texts (create_time before the first blank) and their local midnight."""
    days = (facts.filter(F.col("create_time").isNotNull())
            .select(F.substring_index("create_time", " ", 1).alias("day")).distinct())
    return days.select("day", date_to_ts("day", zone).alias("day_start_ms"))


def with_day_partition(facts: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """The facts with ``dt``, their local event day as 'yyyyMMdd'."""
    return facts.withColumn("dt", ts_to_partition("ts_ms", zone))


def first_copies(facts: DataFrame) -> DataFrame:
    """One row per order-detail id: the copy with the earliest ts_ms (redelivered facts are exact
    copies or the same row a little later)."""
    cols = facts.columns
    first = facts.groupBy("id").agg(F.min_by(F.struct(*cols), "ts_ms").alias("r"))
    return first.select("r.*")


def sku_order_summary(facts: DataFrame, sku_images: DataFrame, window: str = "1 day",
                      zone: str = SHOP_ZONE) -> DataFrame:
    """Order details per sku and tumbling window of local event time, after dropping repeated
    copies of a detail: distinct orders, units and amounts, with the sku's name, spu, trademark and
    category names from ``sku_images`` (the output of :func:`sku_chain` joined with the sku image).

    Windows are taken over the zone-free wall-clock time, so a day window starts at local midnight
    of ``zone`` whatever the session's zone."""
    df = first_copies(facts).withColumn("_local", local_timestamp_ntz("ts_ms", zone))
    agg = (df.groupBy(F.window("_local", window).alias("w"), "sku_id")
           .agg(F.countDistinct("order_id").alias("order_count"),
                F.sum("sku_num").cast("long").alias("sku_num"),
                F.sum("split_original_amount").alias("original_amount"),
                F.sum("split_activity_amount").alias("activity_amount"),
                F.sum("split_coupon_amount").alias("coupon_amount"),
                F.sum("split_total_amount").alias("total_amount")))
    agg = agg.select(F.date_format("w.start", "yyyy-MM-dd HH:mm:ss").alias("window_start"),
                     F.date_format("w.end", "yyyy-MM-dd HH:mm:ss").alias("window_end"),
                     "sku_id", "order_count", "sku_num", "original_amount", "activity_amount",
                     "coupon_amount", "total_amount")
    named = lookup_dim(agg, sku_images, "sku_id",
                       {"sku_name": "sku_name", "spu_name": "spu_name", "tm_name": "tm_name",
                        "category3_name": "category3_name"})
    return named


# Detail-layer topics fed from fact-table change rows.
TOPIC_CART_ADD = "dwd_trade_cart_add"
TOPIC_ORDER_DETAIL = "dwd_trade_order_detail"
TOPIC_ORDER_CANCEL = "dwd_trade_order_cancel"
TOPIC_PAYMENT_SUCCESS = "dwd_trade_order_payment_success"

# Order status of a cancelled order.
ORDER_STATUS_CANCELLED = "1003"


def fact_table_split(records: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Route clean fact-table change rows to detail-layer topics, one output row per routed
    record: topic, key (row id), seq, source_table, change_type, event_ts, value (payload JSON).

    cart_info insert, or update raising sku_num → cart add; order_detail insert → order detail;
    order_info update to the cancelled status → order cancel; payment_info insert with a callback
    time, or update that sets one → payment success, once per payment. Other rows go nowhere."""
    df = classify_changes(records, database).filter(F.col("status") == "clean")
    old = F.expr("try_variant_get(_doc, '$.old', 'map<string,string>')")
    df = df.withColumn("old", old)
    data = F.col("payload")
    t, ty = F.col("source_table"), F.col("change_type")
    new_num = F.try_element_at(data, F.lit("sku_num")).try_cast("long")
    old_num = F.try_element_at(F.col("old"), F.lit("sku_num")).try_cast("long")
    status_changed = F.coalesce(F.array_contains(F.map_keys("old"), "order_status"), F.lit(False))
    callback_was_null = (F.coalesce(F.array_contains(F.map_keys("old"), "callback_time"), F.lit(False))
                         & F.try_element_at(F.col("old"), F.lit("callback_time")).isNull())
    topic = (F.when((t == "cart_info") & ((ty == "insert") | ((ty == "update") & (new_num > old_num))),
                    F.lit(TOPIC_CART_ADD))
             .when((t == "order_detail") & (ty == "insert"), F.lit(TOPIC_ORDER_DETAIL))
             .when((t == "order_info") & (ty == "update") & status_changed
                   & (F.try_element_at(data, F.lit("order_status")) == F.lit(ORDER_STATUS_CANCELLED)),
                   F.lit(TOPIC_ORDER_CANCEL))
             .when((t == "payment_info") & F.try_element_at(data, F.lit("callback_time")).isNotNull()
                   & ((ty == "insert") | ((ty == "update") & callback_was_null)),
                 F.lit(TOPIC_PAYMENT_SUCCESS)))
    return (df.withColumn("topic", topic).filter(F.col("topic").isNotNull())
            .select("topic", F.try_element_at(data, F.lit("id")).alias("key"), "seq", "source_table",
                    "change_type", "event_ts", F.to_json(data).alias("value")))
