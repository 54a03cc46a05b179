"""Queries over the page log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import traffic
from dimflow.plans import sync
from dimflow.sources.tables import read_table


def keyword_page_view_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each keyword was searched for in every ten minutes."""
    return traffic.keyword_page_views(read_table(spark, tables_dir, "page_log"))


def page_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit of the app, from the page log."""
    return traffic.page_visits(read_table(spark, tables_dir, "page_log"))


def search_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders that follow a search within a day, per keyword."""
    return traffic.search_orders(read_table(spark, tables_dir, "page_log"), read_table(spark, tables_dir, "order_details"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new users come back on each later day."""
    return traffic.user_retention(sync.etl_clean(spark, tables_dir), read_table(spark, tables_dir, "page_log"))


# The same in SQL (DuckDB dialect).
KEYWORD_PAGE_VIEW_WINDOW_SQL = """
SELECT strftime(make_timestamp((w * 600 + 8 * 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp(((w + 1) * 600 + 8 * 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       keyword, count(*) AS page_views
FROM (SELECT ts // 600000 AS w, lower(trim(item)) AS keyword FROM page_log
      WHERE item_type = 'keyword' AND last_page_id = 'search' AND ts IS NOT NULL)
WHERE keyword <> '' GROUP BY w, keyword
"""

PAGE_VISITS_SQL = """
WITH marked AS (
  SELECT *, CAST(last_page_id IS NULL OR row_number() OVER line = 1 AS INTEGER) AS starts
  FROM page_log WINDOW line AS (PARTITION BY mid ORDER BY ts, seq)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit FROM marked
)
SELECT mid, arg_min(seq, (ts, seq)) AS start_seq, arg_max(user_id, (ts, seq)) FILTER (user_id IS NOT NULL) AS user_id,
       min(ts) AS start_ts, max(ts) AS end_ts, arg_min(page_id, (ts, seq)) AS entry_page,
       arg_max(page_id, (ts, seq)) AS exit_page, count(*) AS pages,
       CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS stay_ms,
       count(*) FILTER (last_page_id = 'search' AND item_type = 'keyword') AS searches,
       bool_or(page_id = 'payment') AS reached_payment
FROM numbered GROUP BY mid, visit
"""

SEARCH_ORDER_ATTRIBUTION_SQL = """
WITH searches AS (
  SELECT user_id, ts, seq, item AS keyword FROM page_log
  WHERE item_type = 'keyword' AND item IS NOT NULL AND user_id IS NOT NULL
), latest AS (
  SELECT * FROM searches QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY seq DESC) = 1
), details AS (
  SELECT * FROM order_details QUALIFY row_number() OVER
    (PARTITION BY id ORDER BY ts_ms DESC, user_id DESC, order_id DESC, split_total_amount DESC) = 1
), credited AS (
  SELECT d.order_id, d.split_total_amount, CASE WHEN d.ts_ms - s.ts <= 86400000 THEN keyword END AS keyword
  FROM details d ASOF LEFT JOIN latest s ON d.user_id = s.user_id AND d.ts_ms >= s.ts
), rows_of_both AS (
  SELECT keyword, 1 AS views, 0 AS details, NULL AS order_id, 0 AS amount FROM searches
  UNION ALL SELECT keyword, 0, 1, order_id, split_total_amount FROM credited
)
SELECT keyword, CAST(sum(views) AS BIGINT) AS views, CAST(sum(details) AS BIGINT) AS details,
       count(DISTINCT order_id) AS orders, CAST(sum(amount) AS DECIMAL(26,2)) AS amount
FROM rows_of_both GROUP BY keyword
"""

USER_RETENTION_SQL = f"""
WITH clean AS MATERIALIZED ({sync.ETL_CLEAN_SQL}),
users AS (
  SELECT map_extract_value(payload, 'id') AS person, (min(event_ts) + 8 * 3600) // 86400 AS registered FROM clean
  WHERE source_table = 'user_info' AND change_type = 'insert' AND event_ts IS NOT NULL AND map_extract_value(payload, 'id') IS NOT NULL
  GROUP BY 1
), active AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS person, (ts // 1000 + 8 * 3600) // 86400 AS day FROM page_log),
lines AS (
  SELECT registered, 0 AS days_later, 0 AS active FROM users
  UNION ALL SELECT registered, day - registered, 1 FROM users JOIN active USING (person) WHERE day >= registered
)
SELECT strftime(make_timestamp(registered * 86400 * 1000000), '%Y-%m-%d') AS register_day, CAST(days_later AS INTEGER) AS days_later,
       (SELECT count(*) FROM users u WHERE u.registered = l.registered) AS new_users, CAST(sum(active) AS BIGINT) AS active_users
FROM lines l GROUP BY registered, days_later
"""
