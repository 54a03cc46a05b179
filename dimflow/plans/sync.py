"""The dimension sync as one batch plan, and the queries over its stages.

Every function takes the session and the folder holding the input tables and returns a DataFrame.
:func:`run_dim_sync_batch` is the job that also writes everything: quarantine, cell log, table
actions and the dimension store.

Plan shape: the change topic is scanned once with only ``seq`` and ``value`` read; the JSON is
parsed once per row; routing is a broadcast join with the configuration timeline (a few rows per
configuration event); the fold shuffles once on (sink_table, row_key, column) after a map-side
partial aggregate, and once more on the reduced cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import changelog, config, fold, replay, routing
from dimflow.plans import configuration as config_sql
from dimflow.sinks import dimensions
from dimflow.sinks.store import stored, write_batch
from dimflow.sources import tables


@dataclass
class SyncInputs:
    records: DataFrame
    rows: DataFrame
    changes: DataFrame


def inputs(spark: SparkSession, tables_dir: str, before_seq: int | None = None) -> SyncInputs:
    """Change records, stored configuration and configuration changes; with ``before_seq``, only
    change records and configuration events below that point of the arrival clock."""
    records = tables.change_records(spark, tables_dir)
    changes = tables.config_changes(spark, tables_dir)
    if before_seq is not None:
        records = records.filter(F.col("seq") < F.lit(before_seq))
        changes = changes.filter(F.col("seq") < F.lit(before_seq))
    return SyncInputs(records, tables.config_rows(spark, tables_dir), changes)


def routed(inp: SyncInputs, database: str = changelog.DEFAULT_DATABASE,
           classified: DataFrame | None = None) -> DataFrame:
    if classified is None:
        classified = changelog.classify_changes(inp.records, database)
    clean = changelog.clean_rows(classified, extra_columns=("value",))
    return routing.route_changes(clean, config.config_timeline(inp.rows, inp.changes), keep=("value",))


def cells(inp: SyncInputs, database: str = changelog.DEFAULT_DATABASE) -> DataFrame:
    return routing.cell_log(routed(inp, database))


def images(inp: SyncInputs, database: str = changelog.DEFAULT_DATABASE) -> DataFrame:
    """Final images: sink_table, row_key, column, value."""
    return fold.image_cells(cells(inp, database), config.sink_table_resets(inp.changes))


def etl_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.etl_clean(tables.change_records(spark, tables_dir))


def etl_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.etl_rejects(tables.change_records(spark, tables_dir))


def etl_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.etl_drop_counts(tables.change_records(spark, tables_dir))


def change_envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.change_envelope_parse(tables.change_records(spark, tables_dir))


def payload_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changelog.payload_entries(etl_clean(spark, tables_dir))


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routed(inputs(spark, tables_dir)).select(*routing.ROUTED_COLUMNS)


def routing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.routing_rejects(routed(inputs(spark, tables_dir)))


def row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.row_keys(routed(inputs(spark, tables_dir)))


def projected_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.projected_cells(routed(inputs(spark, tables_dir)))


def dim_cell_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log of puts and deletes as one batch, partitioned by sink table, and read it back."""
    from dimflow.session import new_work_dir

    out = out_dir or new_work_dir(spark, "cell-log")
    log = cells(inputs(spark, tables_dir))
    write_batch(log, out, 0, partition_by=("sink_table",))
    return spark.read.schema(CELL_LOG_SCHEMA).option("basePath", out).parquet(f"{out}/batch_id=*").select(*log.columns)


def final_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final images of the whole change topic, computed without writing: sink_table, row_key,
    column, value."""
    return images(inputs(spark, tables_dir))


def dim_sync_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole batch job with all its outputs (see :func:`run_dim_sync_batch`) under
    ``out_dir`` (a new folder of the shared checkpoint folder by default) and return the image
    tables it wrote."""
    from dimflow.session import new_work_dir

    paths = run_dim_sync_batch(spark, tables_dir, out_dir or new_work_dir(spark, "dim-sync"))
    return dimensions.read_images(spark, paths["store"])


def dim_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = inputs(spark, tables_dir)
    return fold.tombstones(cells(inp), config.sink_table_resets(inp.changes),
                           config.dim_tables_existing(inp.changes))


def dim_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = inputs(spark, tables_dir)
    return fold.row_counts(images(inp), config.dim_tables_existing(inp.changes))


def as_of_seq(spark: SparkSession, tables_dir: str, utc_time: str) -> int | None:
    """Seq of the first change record received at or after ``utc_time``."""
    recs = tables.read_table(spark, tables_dir, "change_records")
    instant = F.to_timestamp(F.lit(utc_time + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")
    row = recs.filter(F.col("msg_time") >= instant).agg(F.min("seq")).first()
    return row[0]


def dim_image_as_of(spark: SparkSession, tables_dir: str, utc_time: str = "2024-03-20 00:00:00") -> DataFrame:
    """The images as they stood just before the first record received at ``utc_time``."""
    s = as_of_seq(spark, tables_dir, utc_time)
    return images(inputs(spark, tables_dir, before_seq=s))


def median_seq(spark: SparkSession, tables_dir: str, ranges: int = 4096) -> int | None:
    """The median seq of the change topic, the lower of two; null for an empty topic.

    Records are counted per range of seq, and the range that holds the median is cut again, until
    it is a single number. Only the counts of one pass reach the driver, and all is in integers."""
    recs = tables.read_table(spark, tables_dir, "change_records").select("seq")
    low, high, n = recs.agg(F.min("seq"), F.max("seq"), F.count("seq")).first()
    left = (n + 1) // 2
    while n and low < high:
        width = (high - low) // ranges + 1
        counts = (recs.filter(F.col("seq").between(low, high)).groupBy(F.expr(f"(seq - {low}) div {width}").alias("part"))
                  .agg(F.count("seq").alias("n")).collect())
        for part, count in sorted(counts):
            if left <= count:
                break
            left -= count
        low = low + part * width
        high = min(high, low + width - 1)
    return low


def dim_image_incremental_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Build the images from records up to the median seq, store them, merge the rest into them in
    their place, and return the merged images. The topic is parsed once for both."""
    from dimflow.session import new_work_dir

    store = store_dir or new_work_dir(spark, "dim-images")
    split = median_seq(spark, tables_dir)
    inp = inputs(spark, tables_dir)
    log = stored(cells(inp))
    for slice_ in (log.filter(F.col("seq") <= F.lit(split)), log.filter(F.col("seq") > F.lit(split))):
        dimensions.merge_cells(spark, store, slice_)
    dimensions.apply_actions(spark, store, config.sink_ddl_actions(inp.changes))
    return dimensions.read_images(spark, store)


def topic_replay_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the change topic and the configuration feed as one numbered log, events without a time to
    a quarantine beside it, and return the log."""
    from dimflow.session import new_work_dir

    out = out_dir or new_work_dir(spark, "replay-log")
    messages = tables.read_table(spark, tables_dir, "change_records").select("msg_partition", "msg_offset", "msg_time", "value")
    events = replay.event_clock(tables.config_changes(spark, tables_dir))
    write_batch(events.where("clock IS NULL").select("seq", "value", F.lit("no_time").alias("reason")), f"{out}/quarantine", 0)
    write_batch(replay.replay_log(messages, events.where("clock IS NOT NULL")), f"{out}/log", 0)
    return spark.read.parquet(f"{out}/log/batch_id=0")


def run_dim_sync_batch(spark: SparkSession, tables_dir: str, out_dir: str, batch_id: int = 0,
                       database: str = changelog.DEFAULT_DATABASE) -> dict[str, str]:
    """The whole batch job with its outputs: quarantine (parse rejects and rows without a row
    key), the cell log of this batch partitioned by sink table, the table actions, and the dimension
    store with these actions applied and the images of all logged cells. Returns the output folders."""
    inp = inputs(spark, tables_dir)
    out = out_dir.rstrip("/")
    paths = {"quarantine": f"{out}/quarantine", "cell_log": f"{out}/cell_log",
             "table_actions": f"{out}/table_actions", "store": f"{out}/store"}
    # Parsed once for both outputs; kept on the executors between the two writes.
    classified = changelog.without_dropped(changelog.classify_changes(inp.records, database)).persist()
    try:
        rejects = changelog.reject_rows(classified).select(
            "seq", F.lit(None).cast("string").alias("sink_table"), "value", "reason")
        route = routed(inp, database, classified)
        write_batch(rejects.unionByName(routing.routing_rejects(route)), paths["quarantine"], batch_id)
        write_batch(routing.cell_log(route), paths["cell_log"], batch_id, partition_by=("sink_table",))
    finally:
        classified.unpersist()
    actions = config.sink_ddl_actions(inp.changes)
    write_batch(actions, paths["table_actions"], batch_id)
    dimensions.apply_actions(spark, paths["store"], actions)
    logged = spark.read.schema(CELL_LOG_SCHEMA).option("basePath", paths["cell_log"]).parquet(
        f"{paths['cell_log']}/batch_id=*")
    dimensions.merge_cells(spark, paths["store"], logged, rebuild=True)
    return paths


# Column types of the written cell log (sink_table and batch_id are folder names).
CELL_LOG_SCHEMA = ("seq bigint, sink_family string, row_key string, op_type string, column string, "
                   "value string, sink_table string, batch_id bigint")


# The queries above stated in SQL over the same tables (DuckDB dialect). The envelope is read
# with DuckDB's JSON functions; a key repeated in the envelope, its payload or its old values
# makes the record unreadable, as in the Spark job.

_KEPT = "('insert', 'update', 'delete', 'bootstrap-insert')"

ETL_CLEAN_SQL = f"""
WITH objects AS (
  SELECT seq, value FROM change_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND len(json_keys(value)) = len(list_distinct(json_keys(value)))
    AND (json_type(value, '$.data') IS DISTINCT FROM 'OBJECT'
         OR len(json_keys(value, '$.data')) = len(list_distinct(json_keys(value, '$.data'))))
    AND (json_type(value, '$.old') IS DISTINCT FROM 'OBJECT'
         OR len(json_keys(value, '$.old')) = len(list_distinct(json_keys(value, '$.old'))))
)
SELECT seq,
       CASE WHEN json_type(value, '$.table') = 'VARCHAR' THEN json_extract_string(value, '$.table') END AS source_table,
       json_extract_string(value, '$.type') AS change_type,
       CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS event_ts,
       CAST(json_extract(value, '$.data') AS MAP(VARCHAR, VARCHAR)) AS payload
FROM objects
WHERE json_type(value, '$.database') = 'VARCHAR' AND json_extract_string(value, '$.database') = 'shopdb'
  AND json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') IN {_KEPT}
  AND json_type(value, '$.data') = 'OBJECT' AND len(json_keys(value, '$.data')) > 0
"""

PAYLOAD_ENTRIES_SQL = f"""
SELECT seq, source_table, e.key AS "column", e.value AS value
FROM (SELECT seq, source_table, unnest(map_entries(payload)) AS e FROM ({ETL_CLEAN_SQL}))
"""

_ROUTED_WITH_VALUE_SQL = f"""
SELECT c.seq, c.source_table, t.sink_table, t.sink_family, t.sink_row_key, t.sink_columns,
       c.change_type AS op_type, c.payload AS data, r.value
FROM ({ETL_CLEAN_SQL}) c
JOIN ({config_sql.CONFIG_TIMELINE_SQL}) t
  ON c.source_table = t.source_table AND t.valid_from < c.seq AND (t.valid_to IS NULL OR c.seq <= t.valid_to)
JOIN change_records r ON r.seq = c.seq
WHERE t.op <> 'd'
"""

ROUTE_CHANGES_SQL = f"""
SELECT seq, source_table, sink_table, sink_family, sink_row_key, sink_columns, op_type, data
FROM ({_ROUTED_WITH_VALUE_SQL})
"""

ROUTING_REJECTS_SQL = f"""
SELECT seq, sink_table, value, 'null_row_key' AS reason
FROM ({_ROUTED_WITH_VALUE_SQL}) WHERE map_extract_value(data, sink_row_key) IS NULL
"""

ROW_KEYS_SQL = f"""
SELECT seq, sink_table, map_extract_value(data, sink_row_key) AS row_key, op_type
FROM ({ROUTE_CHANGES_SQL}) WHERE map_extract_value(data, sink_row_key) IS NOT NULL
"""

_KEYED_SQL = f"""
SELECT *, map_extract_value(data, sink_row_key) AS row_key,
       list_filter(string_split(sink_columns, ','), lambda x: x <> '') AS items
FROM ({ROUTE_CHANGES_SQL}) WHERE map_extract_value(data, sink_row_key) IS NOT NULL
"""

PROJECTED_CELLS_SQL = f"""
SELECT seq, sink_table, row_key, e.key AS "column", e.value AS value
FROM (SELECT seq, sink_table, row_key, items, unnest(map_entries(data)) AS e FROM ({_KEYED_SQL}))
WHERE list_contains(items, e.key) AND e.key <> 'op_type'
"""

DIM_CELL_LOG_SQL = f"""
SELECT seq, sink_table, sink_family, row_key, op_type, CAST(NULL AS VARCHAR) AS "column",
       CAST(NULL AS VARCHAR) AS value
FROM ({_KEYED_SQL}) WHERE op_type = 'delete'
UNION ALL
SELECT seq, sink_table, sink_family, row_key, op_type, e.key, e.value
FROM (SELECT seq, sink_table, sink_family, row_key, op_type, items, unnest(map_entries(data)) AS e
      FROM ({_KEYED_SQL}) WHERE op_type <> 'delete')
WHERE list_contains(items, e.key) AND e.key <> 'op_type' AND e.value IS NOT NULL
"""


def images_sql(cell_log_sql: str, resets_sql: str) -> str:
    """The fold of a cell log: per column the newest value after the key's last delete and the
    table's last reset."""
    return f"""
WITH resets AS (SELECT sink_table, max(reset_seq) AS reset_seq FROM ({resets_sql}) GROUP BY sink_table),
live AS (
  SELECT l.* FROM ({cell_log_sql}) l LEFT JOIN resets r ON l.sink_table = r.sink_table
  WHERE r.reset_seq IS NULL OR l.seq > r.reset_seq
),
deletes AS (
  SELECT sink_table, row_key, max(seq) AS deleted_seq FROM live WHERE "column" IS NULL
  GROUP BY sink_table, row_key
)
SELECT l.sink_table, l.row_key, l."column", arg_max(l.value, l.seq) AS value
FROM live l LEFT JOIN deletes d ON l.sink_table = d.sink_table AND l.row_key = d.row_key
WHERE l."column" IS NOT NULL AND (d.deleted_seq IS NULL OR l.seq > d.deleted_seq)
GROUP BY l.sink_table, l.row_key, l."column"
"""


DIM_SYNC_BATCH_SQL = images_sql(DIM_CELL_LOG_SQL, config_sql.SINK_TABLE_RESETS_SQL)

DIM_TOMBSTONES_SQL = f"""
WITH resets AS (
  SELECT sink_table, max(reset_seq) AS reset_seq FROM ({config_sql.SINK_TABLE_RESETS_SQL}) GROUP BY sink_table
),
live AS (
  SELECT l.* FROM ({DIM_CELL_LOG_SQL}) l LEFT JOIN resets r ON l.sink_table = r.sink_table
  WHERE r.reset_seq IS NULL OR l.seq > r.reset_seq
),
per_key AS (
  SELECT sink_table, row_key,
         max(seq) FILTER (WHERE "column" IS NULL) AS deleted_seq,
         max(seq) FILTER (WHERE "column" IS NOT NULL) AS last_cell_seq
  FROM live GROUP BY sink_table, row_key
)
SELECT sink_table, row_key, deleted_seq FROM per_key
WHERE deleted_seq IS NOT NULL AND (last_cell_seq IS NULL OR last_cell_seq < deleted_seq)
  AND sink_table IN (SELECT sink_table FROM ({config_sql.DIM_TABLES_EXISTING_SQL}))
"""

DIM_TABLE_ROW_COUNTS_SQL = f"""
SELECT e.sink_table, CAST(count(DISTINCT i.row_key) AS BIGINT) AS row_count,
       CAST(count(i.row_key) AS BIGINT) AS cell_count
FROM ({config_sql.DIM_TABLES_EXISTING_SQL}) e LEFT JOIN ({DIM_SYNC_BATCH_SQL}) i ON e.sink_table = i.sink_table
GROUP BY e.sink_table
"""

# First seq received at or after the as-of instant of dim_image_as_of.
_AS_OF_SEQ_SQL = ("(SELECT min(seq) FROM change_records "
                  "WHERE msg_time >= TIMESTAMPTZ '2024-03-20 00:00:00+00:00')")

# The same fold over the change records and configuration events before that seq only.
DIM_IMAGE_AS_OF_SQL = (DIM_SYNC_BATCH_SQL
                       .replace("FROM change_records", f"FROM (SELECT * FROM change_records WHERE seq < {_AS_OF_SEQ_SQL})")
                       .replace("FROM config_changes", f"FROM (SELECT * FROM config_changes WHERE seq < {_AS_OF_SEQ_SQL})"))

_READABLE_SQL = """
SELECT seq, value FROM change_records
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND len(json_keys(value)) = len(list_distinct(json_keys(value)))
  AND (json_type(value, '$.data') IS DISTINCT FROM 'OBJECT'
       OR len(json_keys(value, '$.data')) = len(list_distinct(json_keys(value, '$.data'))))
  AND (json_type(value, '$.old') IS DISTINCT FROM 'OBJECT'
       OR len(json_keys(value, '$.old')) = len(list_distinct(json_keys(value, '$.old'))))
"""

ETL_REJECTS_SQL = f"""
SELECT seq, value,
       CASE WHEN value IS NULL OR NOT json_valid(value) THEN 'bad_json'
            WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
            WHEN seq NOT IN (SELECT seq FROM ({_READABLE_SQL})) THEN 'duplicate_key'
            ELSE 'not_object' END AS reason
FROM change_records
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT'
   OR seq NOT IN (SELECT seq FROM ({_READABLE_SQL}))
   OR (json_type(value, '$.database') = 'VARCHAR' AND json_extract_string(value, '$.database') = 'shopdb'
       AND json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') IN {_KEPT}
       AND json_type(value, '$.data') NOT IN ('OBJECT', 'NULL'))
"""

ETL_DROP_COUNTS_SQL = f"""
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN json_type(value, '$.database') IS DISTINCT FROM 'VARCHAR'
                   OR json_extract_string(value, '$.database') <> 'shopdb' THEN 'other_database'
              WHEN json_type(value, '$.type') IS DISTINCT FROM 'VARCHAR'
                   OR json_extract_string(value, '$.type') NOT IN {_KEPT} THEN 'other_type'
              WHEN json_type(value, '$.data') IS NULL OR json_type(value, '$.data') = 'NULL'
                   OR (json_type(value, '$.data') = 'OBJECT' AND len(json_keys(value, '$.data')) = 0)
                   THEN 'empty_payload'
         END AS reason
  FROM ({_READABLE_SQL})
) WHERE reason IS NOT NULL GROUP BY reason
"""

CHANGE_ENVELOPE_PARSE_SQL = f"""
SELECT seq,
       CASE WHEN json_type(value, '$.database') = 'VARCHAR' THEN json_extract_string(value, '$.database') END AS database,
       CASE WHEN json_type(value, '$.table') = 'VARCHAR' THEN json_extract_string(value, '$.table') END AS table_name,
       CASE WHEN json_type(value, '$.type') = 'VARCHAR' THEN json_extract_string(value, '$.type') END AS change_type,
       CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS event_ts,
       CASE WHEN json_type(value, '$.xid') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(value, '$.xid') AS BIGINT) END AS xid,
       coalesce(json_type(value, '$.old') = 'OBJECT', false) AS has_old,
       CASE WHEN json_type(value, '$.data') = 'OBJECT' THEN 'object'
            WHEN json_type(value, '$.data') = 'ARRAY' THEN 'array'
            WHEN json_type(value, '$.data') IS NULL OR json_type(value, '$.data') = 'NULL' THEN 'null'
            ELSE 'other' END AS payload_kind
FROM ({_READABLE_SQL})
"""

CHANGE_TOPIC_INGEST_SQL = f"""
SELECT c.seq, r.msg_partition, r.msg_offset, c.source_table, c.change_type, c.event_ts, c.payload
FROM ({ETL_CLEAN_SQL}) c JOIN change_records r ON r.seq = c.seq
"""

TOPIC_REPLAY_LOG_SQL = """
WITH events AS (
  SELECT seq, value, CASE WHEN json_type(value, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
                          THEN make_timestamp(1000 * CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT)) END AS clock
  FROM config_changes
), log AS (
  SELECT max(msg_time AT TIME ZONE 'UTC') OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS clock, 1 AS kind,
         msg_partition, msg_offset, CAST(NULL AS BIGINT) AS config_seq, value FROM change_records
  UNION ALL SELECT clock, 0, NULL, NULL, seq, value FROM events WHERE clock IS NOT NULL
)
SELECT row_number() OVER (ORDER BY clock, kind, config_seq, msg_partition, msg_offset, value NULLS FIRST) AS position,
       clock, msg_partition, msg_offset, config_seq, value
FROM log
"""
