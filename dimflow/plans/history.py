"""Queries over the history of dimensions and orders, read from the change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators import changelog, config, fold, history, orders, routing
from dimflow.operators.lookup import broadcast_if_small
from dimflow.plans import configuration as config_sql
from dimflow.plans import sync
from dimflow.sinks.store import stored
from dimflow.sources import tables


def dimension_changes(spark: SparkSession, tables_dir: str, timeline: DataFrame) -> DataFrame:
    """The clean changes of all source tables that were ever configured, parsed once and stored. They
    are a small part of the topic, most of which is facts."""
    clean = changelog.etl_clean(tables.change_records(spark, tables_dir, "msg_time"), extra_columns=("msg_time",))
    return stored(clean.join(broadcast_if_small(timeline.select("source_table").distinct()), "source_table", "left_semi"))


def dim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every row of the configured dimensions, with the span in which it held."""
    inp = sync.inputs(spark, tables_dir)
    current = config.config_current(inp.rows, inp.changes)
    return history.dim_history(stored(history.source_rows(dimension_changes(spark, tables_dir, current), current)))


def dim_sync_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells in which the dimension images differ from the current state of their source tables."""
    inp = sync.inputs(spark, tables_dir)
    timeline, current = config.config_timeline(inp.rows, inp.changes), config.config_current(inp.rows, inp.changes)
    clean = dimension_changes(spark, tables_dir, timeline)
    image = fold.image_cells(routing.cell_log(routing.route_changes(clean, timeline)), config.sink_table_resets(inp.changes))
    compared = image.join(broadcast_if_small(current.select("sink_table").distinct()), "sink_table", "left_semi")
    return history.differing_cells(history.source_cells(history.source_rows(clean, current)), compared)


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its current state, the times of its statuses, its details and payments."""
    return orders.order_lifecycle(stored(orders.order_changes(changelog.etl_clean(tables.change_records(spark, tables_dir)))))


# The same in SQL (DuckDB dialect).

_SOURCE_ROWS_SQL = f"""
clean AS MATERIALIZED ({sync.ETL_CLEAN_SQL}),
source AS (
  SELECT c.seq, r.msg_time AT TIME ZONE 'UTC' AS msg_time, c.source_table, f.sink_table, map_extract_value(payload, f.sink_row_key) AS row_key,
         CASE WHEN change_type <> 'delete' THEN
           list_sort(list_filter(map_entries(payload), lambda e: e.value IS NOT NULL AND e.key <> ''
                                 AND list_contains(string_split(f.sink_columns, ','), e.key))) END AS cells
  FROM clean c JOIN ({config_sql.CONFIG_CURRENT_SQL}) f USING (source_table) JOIN change_records r ON r.seq = c.seq
  WHERE map_extract_value(payload, f.sink_row_key) IS NOT NULL
)"""

DIM_HISTORY_SQL = f"""
WITH {_SOURCE_ROWS_SQL},
compared AS (
  SELECT *, lag(cells) OVER line AS earlier, row_number() OVER line AS place FROM source
  WINDOW line AS (PARTITION BY source_table, row_key ORDER BY seq)
), changes AS (
  SELECT *, lead(seq) OVER line AS to_seq, lead(msg_time) OVER line AS valid_to
  FROM compared WHERE place = 1 OR cells IS DISTINCT FROM earlier
  WINDOW line AS (PARTITION BY source_table, row_key ORDER BY seq)
)
SELECT source_table, row_key, seq AS from_seq, to_seq, msg_time AS valid_from, valid_to, map_from_entries(cells) AS cells
FROM changes WHERE cells IS NOT NULL
"""

DIM_SYNC_AUDIT_SQL = f"""
WITH {_SOURCE_ROWS_SQL},
latest AS (SELECT * FROM source QUALIFY row_number() OVER (PARTITION BY sink_table, row_key ORDER BY seq DESC) = 1),
wanted AS (SELECT sink_table, row_key, e.key AS "column", e.value AS value FROM (SELECT *, unnest(cells) AS e FROM latest)),
image AS (SELECT * FROM ({sync.DIM_SYNC_BATCH_SQL}) WHERE sink_table IN (SELECT sink_table FROM ({config_sql.CONFIG_CURRENT_SQL})))
SELECT sink_table, row_key, "column",
       CASE WHEN i.value IS NULL THEN 'missing' WHEN w.value IS NULL THEN 'stale' ELSE 'different' END AS kind,
       w.value AS source_value, i.value AS image_value
FROM wanted w FULL JOIN image i USING (sink_table, row_key, "column") WHERE w.value IS DISTINCT FROM i.value
"""

ORDER_LIFECYCLE_SQL = f"""
WITH clean AS MATERIALIZED ({sync.ETL_CLEAN_SQL}),
changes AS (
  SELECT source_table, seq, payload AS p, TRY_CAST(map_extract_value(payload, 'id') AS BIGINT) AS id,
         map_extract_value(payload, 'order_status') AS status, map_extract_value(payload, 'operate_time') AS reached
  FROM clean WHERE change_type <> 'delete' AND TRY_CAST(map_extract_value(payload, 'id') AS BIGINT) IS NOT NULL
), latest AS (
  SELECT source_table, id, TRY_CAST(map_extract_value(p, 'order_id') AS BIGINT) AS order_id,
         TRY_CAST(map_extract_value(p, 'sku_num') AS BIGINT) AS sku_num, TRY_CAST(map_extract_value(p, 'total_amount') AS DECIMAL(16,2)) AS amount
  FROM changes WHERE source_table <> 'order_info' QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC) = 1
), details AS (SELECT order_id, count(*) AS n, sum(sku_num) AS sku_num FROM latest WHERE source_table = 'order_detail' GROUP BY order_id),
payments AS (SELECT order_id, count(*) AS n, sum(amount) AS amount FROM latest WHERE source_table = 'payment_info' GROUP BY order_id),
orders AS (
  SELECT id AS order_id, {", ".join(f"arg_max(map_extract_value(p, '{c}'), seq) AS {c}"
                                    for c in ["user_id", "province_id", "create_time", "total_amount", "order_status"])},
         {", ".join(f"min(reached) FILTER (status = '{code}') AS {name}" for code, name in orders.STATUS_TIMES.items())}
  FROM changes WHERE source_table = 'order_info' GROUP BY id
)
SELECT o.order_id, TRY_CAST(user_id AS BIGINT) AS user_id, TRY_CAST(province_id AS BIGINT) AS province_id, create_time,
       TRY_CAST(total_amount AS DECIMAL(16,2)) AS total_amount, order_status, {", ".join(orders.STATUS_TIMES.values())},
       coalesce(d.n, 0) AS details, CAST(coalesce(d.sku_num, 0) AS BIGINT) AS sku_num, coalesce(y.n, 0) AS payments,
       CAST(coalesce(y.amount, 0) AS DECIMAL(26,2)) AS payment_amount
FROM orders o LEFT JOIN details d USING (order_id) LEFT JOIN payments y USING (order_id)
"""
