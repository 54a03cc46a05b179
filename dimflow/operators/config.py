"""The dimension configuration: row images of its change feed, its timeline on the arrival clock,
the configuration in force, and the table actions it asks of the dimension store.

The configuration is small (one row per source table, a handful of edits); every operator here
works on that small table and is broadcast where it meets the change topic.

Semantics kept from the original job:

* configuration is keyed by ``source_table``; the stored table counts as a snapshot at seq -1;
* an update drops and re-creates the table named in its *new* image (also when nothing changed); a
  renamed sink leaves the old table in place; a delete drops the table of its old image;
  a snapshot or create only creates a table that is absent;
* a change record is governed by the latest configuration event of its table with a lower seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.names import rename_to_camel, snake_to_camel
from dimflow.sources.tables import CONFIG_COLUMNS, parse_config_change

PRELOAD_SEQ = -1


def config_image(changes: DataFrame) -> DataFrame:
    """One row per configuration event: seq, op and the row image (``before`` for deletes)."""
    parsed = parse_config_change(changes)
    image = F.when(F.col("change.op") == F.lit("d"), F.col("change.before")).otherwise(F.col("change.after"))
    return parsed.select(
        "seq",
        F.col("change.op").alias("op"),
        *[image[c].alias(c) for c in CONFIG_COLUMNS],
    )


def config_preload(rows: DataFrame) -> DataFrame:
    """The stored configuration table as records with lower-camel field names."""
    return rename_to_camel(rows.select(*CONFIG_COLUMNS))


def events_from_images(rows: DataFrame, images: DataFrame) -> DataFrame:
    """The preload as snapshot events at seq -1, then the given event images."""
    preload = rows.select(F.lit(PRELOAD_SEQ).cast("long").alias("seq"), F.lit("r").alias("op"),
                          *CONFIG_COLUMNS)
    return preload.unionByName(images.select("seq", "op", *CONFIG_COLUMNS))


def config_events(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The preload as snapshot events at seq -1, then every change event."""
    return events_from_images(rows, config_image(changes))


def config_timeline(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity interval (valid_from, valid_to] of every configuration event per source table."""
    return timeline_from_events(config_events(rows, changes))


def timeline_from_events(events: DataFrame) -> DataFrame:
    """Validity intervals of configuration events (preload included)."""
    by_table = Window.partitionBy("source_table").orderBy("seq")
    return events.select(
        "source_table",
        F.col("seq").alias("valid_from"),
        F.lead("seq").over(by_table).alias("valid_to"),
        "op", "sink_table", "sink_columns", "sink_family", "sink_row_key",
    )


def config_current(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The configuration in force after all events: one row per source table not deleted."""
    return current_from_events(config_events(rows, changes))


def current_from_events(events: DataFrame) -> DataFrame:
    """The last event per source table, unless it is a delete."""
    last = events.groupBy("source_table").agg(
        F.max_by(F.struct("op", *[c for c in CONFIG_COLUMNS if c != "source_table"]), "seq").alias("e"))
    return (last.filter(F.col("e.op") != F.lit("d"))
            .select("source_table", *[F.col("e")[c].alias(c) for c in CONFIG_COLUMNS if c != "source_table"]))


def sink_ddl_actions(changes: DataFrame) -> DataFrame:
    """Table actions per configuration event: r/c create, d drop, u drop then create."""
    return ddl_actions_from_images(config_image(changes))


def ddl_actions_from_images(images: DataFrame) -> DataFrame:
    """Table actions of configuration event images (seq, op, sink_table, sink_family)."""
    create1 = F.struct(F.lit(1).alias("step"), F.lit("create").alias("action"))
    drop1 = F.struct(F.lit(1).alias("step"), F.lit("drop").alias("action"))
    create2 = F.struct(F.lit(2).alias("step"), F.lit("create").alias("action"))
    steps = (F.when(F.col("op").isin("r", "c"), F.array(create1))
             .when(F.col("op") == F.lit("d"), F.array(drop1))
             .when(F.col("op") == F.lit("u"), F.array(drop1, create2))
             .otherwise(F.array().cast("array<struct<step:int,action:string>>")))
    return (images.select("seq", "sink_table", "sink_family", F.explode(steps).alias("s"))
            .select("seq", F.col("s.step").cast("int").alias("step"), "sink_table", "sink_family",
                    F.col("s.action").alias("action")))


def sink_table_resets(changes: DataFrame) -> DataFrame:
    """Points where a sink table loses its earlier contents: every drop action."""
    return resets_from_actions(sink_ddl_actions(changes))


def resets_from_actions(actions: DataFrame) -> DataFrame:
    """The drop actions as (sink_table, reset_seq)."""
    return (actions.filter(F.col("action") == F.lit("drop"))
            .select("sink_table", F.col("seq").alias("reset_seq")))


def last_resets(changes: DataFrame) -> DataFrame:
    """The latest reset per sink table."""
    return sink_table_resets(changes).groupBy("sink_table").agg(F.max("reset_seq").alias("reset_seq"))


def dim_tables_existing(changes: DataFrame) -> DataFrame:
    """Tables present after applying every action in (seq, step) order to an empty store."""
    actions = sink_ddl_actions(changes).withColumn("pos", F.struct("seq", "step"))
    last_drop = (actions.filter(F.col("action") == F.lit("drop"))
                 .groupBy("sink_table").agg(F.max("pos").alias("drop_pos")))
    creates = actions.filter(F.col("action") == F.lit("create")).join(last_drop, "sink_table", "left")
    live = creates.filter(F.col("drop_pos").isNull() | (F.col("pos") > F.col("drop_pos")))
    first = live.groupBy("sink_table").agg(F.min_by(F.struct("seq", "sink_family"), "pos").alias("c"))
    return first.select("sink_table", F.col("c.sink_family").alias("sink_family"),
                        F.col("c.seq").alias("created_seq"))


def column_list(sink_columns) -> F.Column:
    """A comma list as the column cut reads it: split on ',' without trimming, empty items at the
    end dropped (Java ``String.split`` rules)."""
    col = F.col(sink_columns) if isinstance(sink_columns, str) else sink_columns
    stripped = F.regexp_replace(col, ",+$", "")
    return (F.when(col == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ",", -1)))


def kept_columns(sink_columns) -> F.Column:
    """The items of the list that can match a payload key (empty items match nothing)."""
    return F.filter(column_list(sink_columns), lambda c: c != F.lit(""))


def sink_column_lists(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Items of every current column list with 'op_type' appended: source_table, position, name."""
    current = config_current(rows, changes)
    items = F.array_append(column_list("sink_columns"), F.lit("op_type"))
    return current.select("source_table", F.posexplode(items).alias("position", "column_name")).select(
        "source_table", F.col("position").cast("int"), "column_name")


def snake_to_camel_names(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Every configured column name and the five configuration column names, in lower camel."""
    spark = rows.sparkSession
    fixed = spark.createDataFrame([(c,) for c in CONFIG_COLUMNS], "column_name string")
    names = (sink_column_lists(rows, changes).select("column_name").unionByName(fixed)
             .distinct())
    return names.select(F.col("column_name").alias("name"), snake_to_camel("column_name").alias("camel"))
