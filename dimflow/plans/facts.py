"""Fact-side queries: dimension lookups of order details, the full enrichment, the sku lookup
chain, hit counts, local-time conversions, the day-partitioned fact folder, the sku order summary
and the detail-layer split of fact-table changes.

The images are computed once per query (one fold of the change topic) and kept in the shared
checkpoint folder; every lookup then reads that small stored result instead of folding again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import facts as ops
from dimflow.operators import fold
from dimflow.operators.lookup import lookup_dim, lookup_hits
from dimflow.plans import sync
from dimflow.sinks.store import stored, write_day_partitions
from dimflow.sources import tables

# Columns of the dimension images the fact jobs read, per sink table.
IMAGE_COLUMNS = {
    "dim_user_info": ["id", "login_name", "name", "phone_num", "email", "user_level", "birthday",
                      "gender", "create_time", "operate_time"],
    "dim_user": ["id", "login_name", "name", "phone_num", "email", "user_level", "birthday",
                 "gender", "create_time", "operate_time"],
    "dim_sku_info": ["id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "is_sale"],
    "dim_spu_info": ["id", "spu_name", "description", "category3_id", "tm_id", "spu_tag"],
    "dim_base_trademark": ["id", "tm_name"],
    "dim_base_category3": ["id", "name", "category2_id"],
    "dim_base_province": ["id", "name", "region_id", "iso_code"],
    "dim_base_dic": ["dic_name", "parent_code"],
    "dim_coupon_info": ["id", "coupon_name", "coupon_type", "condition_amount", "benefit_amount"],
    "dim_activity_info": ["id", "activity_name", "activity_type", "start_time"],
}


def image(spark: SparkSession, tables_dir: str, sink_table: str) -> DataFrame:
    """One sink table's final image, wide: row_key and its configured columns."""
    return fold.wide_image(sync.final_images(spark, tables_dir), sink_table, IMAGE_COLUMNS[sink_table])


def stored_images(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """Wide images of ``names`` from one stored fold."""
    cells = stored(sync.final_images(spark, tables_dir)
                   .filter(F.col("sink_table").isin(*names)))
    return {n: fold.wide_image(cells, n, IMAGE_COLUMNS[n]) for n in names}


def image_query(sink_table: str):
    """The query returning the final image of ``sink_table``."""
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return image(spark, tables_dir, sink_table)
    run.__name__ = f"{sink_table}_image"
    run.__doc__ = f"Final image of {sink_table}: row_key and its configured columns."
    return run


dim_user_info_image = image_query("dim_user_info")
dim_user_image = image_query("dim_user")
dim_sku_info_image = image_query("dim_sku_info")
dim_spu_info_image = image_query("dim_spu_info")
dim_base_trademark_image = image_query("dim_base_trademark")
dim_base_category3_image = image_query("dim_base_category3")
dim_base_province_image = image_query("dim_base_province")
dim_base_dic_image = image_query("dim_base_dic")
dim_coupon_info_image = image_query("dim_coupon_info")
dim_activity_info_image = image_query("dim_activity_info")


# Per lookup: sink table, fact key, output column → image column.
LOOKUPS = {
    "sku": ("dim_sku_info", "sku_id", {"dim_sku_name": "sku_name", "dim_price": "price",
                                       "dim_spu_id": "spu_id", "dim_tm_id": "tm_id",
                                       "dim_category3_id": "category3_id"}),
    "user": ("dim_user_info", "user_id", {"user_name": "name", "user_level": "user_level",
                                          "gender": "gender", "birthday": "birthday"}),
    "province": ("dim_base_province", "province_id", {"province_name": "name", "region_id": "region_id",
                                                      "iso_code": "iso_code"}),
    "activity": ("dim_activity_info", "activity_id", {"activity_name": "activity_name",
                                                      "activity_type": "activity_type"}),
    "coupon": ("dim_coupon_info", "coupon_id", {"coupon_name": "coupon_name",
                                                "benefit_amount": "benefit_amount"}),
}


def lookup_query(name: str):
    sink_table, key, fields = LOOKUPS[name]

    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        facts = tables.order_details(spark, tables_dir).select("id", key)
        return lookup_dim(facts, image(spark, tables_dir, sink_table), key, fields)
    run.__name__ = f"lookup_order_{name}"
    run.__doc__ = f"Each order detail with its {sink_table} row looked up by {key}; every fact kept."
    return run


lookup_order_sku = lookup_query("sku")
lookup_order_user = lookup_query("user")
lookup_order_province = lookup_query("province")
lookup_order_activity = lookup_query("activity")
lookup_order_coupon = lookup_query("coupon")


def lookup_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = [LOOKUPS[n][0] for n in LOOKUPS]
    imgs = stored_images(spark, tables_dir, names)
    facts = tables.order_details(spark, tables_dir)
    parts = [lookup_hits(facts, imgs[sink], key, sink) for sink, key, _ in LOOKUPS.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_sku_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    imgs = stored_images(spark, tables_dir,
                         ["dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category3"])
    return ops.sku_chain(imgs["dim_sku_info"], imgs["dim_spu_info"], imgs["dim_base_trademark"],
                         imgs["dim_base_category3"])


def order_detail_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category3",
             "dim_base_province", "dim_user_info"]
    return ops.enrich_order_details(tables.order_details(spark, tables_dir),
                                    stored_images(spark, tables_dir, names))


def order_create_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_create_ts(tables.order_details(spark, tables_dir))


def ts_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_formatted_ts(tables.order_details(spark, tables_dir), "date")


def ts_to_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_formatted_ts(tables.order_details(spark, tables_dir), "date_time")


def ts_to_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.with_formatted_ts(tables.order_details(spark, tables_dir), "partition")


def date_to_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.day_starts(tables.order_details(spark, tables_dir))


def order_details_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the facts partitioned by local event day and read the folder back."""
    from dimflow.session import new_work_dir

    path = out_dir or new_work_dir(spark, "order-details-by-day")
    dated = ops.with_day_partition(tables.order_details(spark, tables_dir))
    write_day_partitions(dated, path)
    # Read with the written schema: partition values would otherwise be inferred as numbers.
    return spark.read.schema(dated.schema).parquet(path).select(*dated.columns)


def sku_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sku of the final images with its name and those of its spu, trademark and category."""
    imgs = stored_images(spark, tables_dir,
                         ["dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category3"])
    sku = imgs["dim_sku_info"]
    chain = ops.sku_chain(sku, imgs["dim_spu_info"], imgs["dim_base_trademark"], imgs["dim_base_category3"])
    return chain.join(sku.select(F.col("row_key").alias("sku_key"), "sku_name"), "sku_key").withColumnRenamed(
        "sku_key", "row_key")


def sku_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sku_order_summary(tables.order_details(spark, tables_dir), sku_names(spark, tables_dir))


def fact_table_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fact_table_split(tables.change_records(spark, tables_dir))


# The time queries stated in SQL over the same tables (DuckDB dialect).

ORDER_CREATE_TS_SQL = """
SELECT id, create_time,
       epoch_ms(try_strptime(create_time || ' +08:00', '%Y-%m-%d %H:%M:%S %z')) AS create_ts_ms
FROM order_details
"""

_LOCAL_TS = "make_timestamp((ts_ms // 1000 + 8 * 3600) * 1000000)"

TS_TO_DATE_SQL = f"SELECT id, ts_ms, strftime({_LOCAL_TS}, '%Y-%m-%d') AS out FROM order_details"

TS_TO_DATE_TIME_SQL = f"SELECT id, ts_ms, strftime({_LOCAL_TS}, '%Y-%m-%d %H:%M:%S') AS out FROM order_details"

TS_TO_PARTITION_SQL = f"SELECT id, ts_ms, strftime({_LOCAL_TS}, '%Y%m%d') AS out FROM order_details"

DATE_TO_TS_SQL = """
SELECT day, epoch_ms(try_strptime(day || ' +08:00', '%Y-%m-%d %z')) AS day_start_ms
FROM (SELECT DISTINCT split_part(create_time, ' ', 1) AS day FROM order_details WHERE create_time IS NOT NULL)
"""


# The image and lookup queries stated in SQL over the same tables (DuckDB dialect), on top of the
# fold of the dimension sync.


def wide_image_sql(sink_table: str) -> str:
    """One sink table's final image as a wide table, in SQL."""
    picks = ", ".join(f"max(value) FILTER (WHERE \"column\" = '{c}') AS \"{c}\""
                      for c in IMAGE_COLUMNS[sink_table])
    return (f"SELECT row_key, {picks} FROM ({sync.DIM_SYNC_BATCH_SQL}) "
            f"WHERE sink_table = '{sink_table}' GROUP BY row_key")


def lookup_sql(name: str) -> str:
    """A lookup query in SQL: every fact with the looked-up image columns."""
    sink_table, key, fields = LOOKUPS[name]
    cols = ", ".join(f'i."{src}" AS {out}' for out, src in fields.items())
    return (f"SELECT f.id, f.{key}, {cols} FROM order_details f "
            f"LEFT JOIN ({wide_image_sql(sink_table)}) i ON CAST(f.{key} AS VARCHAR) = i.row_key")


IMAGE_SQL = {name: wide_image_sql(name) for name in IMAGE_COLUMNS}

LOOKUP_SQL = {name: lookup_sql(name) for name in LOOKUPS}

LOOKUP_HIT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{sink}' AS dimension, CAST(count(*) AS BIGINT) AS facts, "
    f"CAST(count(*) FILTER (WHERE f.{key} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST(count(i.row_key) AS BIGINT) AS hits, "
    f"CAST(count(*) - count(*) FILTER (WHERE f.{key} IS NULL) - count(i.row_key) AS BIGINT) AS misses "
    f"FROM order_details f LEFT JOIN (SELECT DISTINCT row_key FROM ({sync.DIM_SYNC_BATCH_SQL}) "
    f"WHERE sink_table = '{sink}') i ON CAST(f.{key} AS VARCHAR) = i.row_key"
    for sink, key, _ in LOOKUPS.values())

LOOKUP_SKU_CHAIN_SQL = f"""
SELECT s.row_key AS sku_key, s.spu_id, s.tm_id, s.category3_id, p.spu_name, t.tm_name, c.name AS category3_name
FROM ({wide_image_sql('dim_sku_info')}) s
LEFT JOIN ({wide_image_sql('dim_spu_info')}) p ON s.spu_id = p.row_key
LEFT JOIN ({wide_image_sql('dim_base_trademark')}) t ON s.tm_id = t.row_key
LEFT JOIN ({wide_image_sql('dim_base_category3')}) c ON s.category3_id = c.row_key
"""

ORDER_DETAIL_ENRICHMENT_SQL = f"""
SELECT f.id, f.order_id, f.user_id, f.sku_id, f.province_id, f.split_total_amount, f.ts_ms,
       s.price AS sku_price, s.spu_id, s.tm_id, s.category3_id, p.spu_name, t.tm_name,
       c.name AS category3_name, v.name AS province_name, u.user_level, u.gender
FROM order_details f
LEFT JOIN ({wide_image_sql('dim_sku_info')}) s ON CAST(f.sku_id AS VARCHAR) = s.row_key
LEFT JOIN ({wide_image_sql('dim_spu_info')}) p ON s.spu_id = p.row_key
LEFT JOIN ({wide_image_sql('dim_base_trademark')}) t ON s.tm_id = t.row_key
LEFT JOIN ({wide_image_sql('dim_base_category3')}) c ON s.category3_id = c.row_key
LEFT JOIN ({wide_image_sql('dim_base_province')}) v ON CAST(f.province_id AS VARCHAR) = v.row_key
LEFT JOIN ({wide_image_sql('dim_user_info')}) u ON CAST(f.user_id AS VARCHAR) = u.row_key
"""

ORDER_DETAILS_BY_DAY_SQL = f"SELECT *, strftime({_LOCAL_TS}, '%Y%m%d') AS dt FROM order_details"

SKU_ORDER_SUMMARY_SQL = f"""
WITH firsts AS (
    SELECT * FROM order_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms) = 1
), days AS (
    SELECT *, CAST(floor((ts_ms + 8 * 3600 * 1000) / 86400000) AS BIGINT) AS day_no FROM firsts
), agg AS (
    SELECT day_no, sku_id, count(DISTINCT order_id) AS order_count, CAST(sum(sku_num) AS BIGINT) AS sku_num,
           sum(split_original_amount) AS original_amount, sum(split_activity_amount) AS activity_amount,
           sum(split_coupon_amount) AS coupon_amount, sum(split_total_amount) AS total_amount
    FROM days GROUP BY day_no, sku_id
)
SELECT strftime(make_timestamp(a.day_no * 86400 * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((a.day_no + 1) * 86400 * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       a.sku_id, a.order_count, a.sku_num, a.original_amount, a.activity_amount, a.coupon_amount,
       a.total_amount, n.sku_name, n.spu_name, n.tm_name, n.category3_name
FROM agg a
LEFT JOIN (SELECT c.sku_key, s.sku_name, c.spu_name, c.tm_name, c.category3_name
           FROM ({LOOKUP_SKU_CHAIN_SQL}) c JOIN ({wide_image_sql('dim_sku_info')}) s ON c.sku_key = s.row_key) n
  ON CAST(a.sku_id AS VARCHAR) = n.sku_key
"""
