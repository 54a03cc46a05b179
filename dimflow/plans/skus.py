"""Queries over what people do with skus: prices and sales, conversion, and common orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import skus
from dimflow.plans import sync
from dimflow.sources import tables


def sku_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was sold of each sku in each period with one price."""
    return skus.price_effect(sync.etl_clean(spark, tables_dir), tables.order_details(spark, tables_dir))


def sku_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who looked at, put into the cart and bought each sku."""
    return skus.conversion(tables.read_table(spark, tables_dir, "page_log"), sync.etl_clean(spark, tables_dir),
                           tables.order_details(spark, tables_dir))


def sku_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of skus that share orders."""
    return skus.bought_together(tables.order_details(spark, tables_dir))


# The same in SQL (DuckDB dialect).

SKU_PRICE_EFFECT_SQL = f"""
WITH clean AS MATERIALIZED ({sync.ETL_CLEAN_SQL}),
prices AS (
  SELECT map_extract_value(payload, 'id') AS sku_id, event_ts, map_extract_value(payload, 'price') AS price FROM clean
  WHERE source_table = 'sku_info' AND change_type <> 'delete' AND event_ts IS NOT NULL
    AND map_extract_value(payload, 'id') IS NOT NULL AND map_extract_value(payload, 'price') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY map_extract_value(payload, 'id'), event_ts ORDER BY seq DESC) = 1
), starts AS (
  SELECT * FROM prices QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY sku_id ORDER BY event_ts)
), periods AS (SELECT sku_id, event_ts AS from_ts, lead(event_ts) OVER (PARTITION BY sku_id ORDER BY event_ts) AS to_ts, price FROM starts),
details AS (
  SELECT CAST(sku_id AS VARCHAR) AS sku_id, ts_ms, sku_num, split_total_amount AS amount FROM (
    SELECT * FROM order_details QUALIFY row_number() OVER
      (PARTITION BY id ORDER BY ts_ms DESC, sku_id DESC NULLS LAST, sku_num DESC, split_total_amount DESC) = 1)
  WHERE sku_id IS NOT NULL
), lines AS (
  SELECT sku_id, from_ts, to_ts, price, 0 AS details, 0 AS sku_num, 0 AS amount FROM periods
  UNION ALL
  SELECT d.sku_id, p.from_ts, p.to_ts, p.price, 1, d.sku_num, d.amount
  FROM details d ASOF LEFT JOIN periods p ON d.sku_id = p.sku_id AND d.ts_ms >= p.from_ts * 1000
)
SELECT sku_id, from_ts, to_ts, price, CAST(sum(details) AS BIGINT) AS details, CAST(sum(sku_num) AS BIGINT) AS sku_num,
       CAST(sum(amount) AS DECIMAL(26,2)) AS total_amount
FROM lines GROUP BY sku_id, from_ts, to_ts, price
"""

SKU_CONVERSION_SQL = f"""
WITH clean AS MATERIALIZED ({sync.ETL_CLEAN_SQL}),
people AS (
  SELECT item AS sku_id, CAST(user_id AS VARCHAR) AS person, ts AS viewed, false AS carted, NULL AS bought FROM page_log
  WHERE page_id = 'good_detail' AND item_type = 'sku_id'
  UNION ALL
  SELECT map_extract_value(payload, 'sku_id'), map_extract_value(payload, 'user_id'), NULL, true, NULL FROM clean
  WHERE source_table = 'cart_info' AND change_type = 'insert'
  UNION ALL
  SELECT CAST(sku_id AS VARCHAR), CAST(user_id AS VARCHAR), NULL, false, ts_ms FROM order_details
), steps AS (
  SELECT sku_id, person, min(viewed) AS viewed, bool_or(carted) AS carted, max(bought) AS bought
  FROM people WHERE sku_id IS NOT NULL AND person IS NOT NULL GROUP BY sku_id, person
)
SELECT sku_id, count(viewed) AS viewers, count(*) FILTER (carted) AS carters, count(bought) AS buyers,
       count(*) FILTER (bought >= viewed) AS converted
FROM steps GROUP BY sku_id
"""

SKU_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, sku_id FROM order_details WHERE sku_id IS NOT NULL),
alone AS (SELECT sku_id, count(*) AS orders FROM held GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY a.sku_id, b.sku_id
)
SELECT sku_a, sku_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p JOIN alone a ON a.sku_id = sku_a JOIN alone b ON b.sku_id = sku_b
"""
