"""Folding the cell log into dimension images.

The store keeps, per sink table, row key and column, the newest non-null value written after the
key's last row delete and after the table's last reset (a drop asked for by a configuration event).

The fold is built to stay balanced when one key carries a large share of all rows (a sku with a
price update every few seconds): cells are first reduced per (sink_table, row_key, column) with a
partial aggregate, so each map task sends one row per cell it saw, not one per change. Only then is
the key's last delete compared with its cells, on data the size of the image. Resets, one row per
sink table once grouped, are broadcast into the scan after a size check.

This order is exact: if the newest cell of a column is older than the key's last delete, so is
every other cell of that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.lookup import broadcast_if_small

IMAGE_COLUMNS = ["sink_table", "row_key", "column", "value"]


def after_resets(cells: DataFrame, resets: DataFrame) -> DataFrame:
    """Cells and deletes newer than their sink table's last reset. ``resets`` holds
    (sink_table, reset_seq) rows, one or more per table."""
    last = resets.groupBy("sink_table").agg(F.max("reset_seq").alias("_reset_seq"))
    joined = cells.join(broadcast_if_small(last), "sink_table", "left")
    return (joined.filter(F.col("_reset_seq").isNull() | (F.col("seq") > F.col("_reset_seq")))
            .drop("_reset_seq"))


def cell_states(cells: DataFrame, resets: DataFrame) -> DataFrame:
    """Per (sink_table, row_key, column): the newest value and its seq; deletes appear as the row
    with a null column and the seq of the key's last delete. Adds, per key, ``deleted_seq`` (last
    delete) and ``last_cell_seq`` (newest written cell)."""
    return _states(after_resets(cells.select("seq", "sink_table", "row_key", "column", "value"), resets))


def _states(live: DataFrame) -> DataFrame:
    newest = live.groupBy("sink_table", "row_key", "column").agg(
        F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))
    by_key = Window.partitionBy("sink_table", "row_key")
    return (newest
            .withColumn("deleted_seq", F.max(F.when(F.col("column").isNull(), F.col("seq"))).over(by_key))
            .withColumn("last_cell_seq", F.max(F.when(F.col("column").isNotNull(), F.col("seq"))).over(by_key)))


def newest_cells(cells: DataFrame) -> DataFrame:
    """What a store must keep of a cell log to fold later cells into it: per key, the newest value of
    each column after the key's last delete, and that delete as a row with a null column."""
    held = F.col("column").isNull() | F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq"))
    return _states(cells).where(held).select("seq", *IMAGE_COLUMNS)


def image_cells(cells: DataFrame, resets: DataFrame) -> DataFrame:
    """The final images, one row per (sink_table, row_key, column) with its value."""
    states = cell_states(cells, resets)
    kept = states.filter(F.col("column").isNotNull()
                         & (F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq"))))
    return kept.select(*IMAGE_COLUMNS)


def tombstones(cells: DataFrame, resets: DataFrame, existing: DataFrame) -> DataFrame:
    """Keys of existing tables whose last delete is newer than the table's last reset and than
    every cell of the key: sink_table, row_key, deleted_seq."""
    states = cell_states(cells, resets)
    dead = states.filter(F.col("column").isNull()
                         & (F.col("last_cell_seq").isNull() | (F.col("last_cell_seq") < F.col("seq"))))
    tables = broadcast_if_small(existing.select("sink_table").distinct())
    return dead.join(tables, "sink_table", "left_semi").select(
        "sink_table", "row_key", F.col("seq").alias("deleted_seq"))


def wide_image(images: DataFrame, sink_table: str, columns: list[str]) -> DataFrame:
    """One sink table's image as a wide table: row_key and one STRING column per name (null where
    the key has no cell). The grouping keeps sink_table as a key, so the filter is pushed below it
    and the partitioning of the fold is reused."""
    picks = [F.max(F.when(F.col("column") == F.lit(c), F.col("value"))).alias(c) for c in columns]
    return (images.groupBy("sink_table", "row_key").agg(*picks)
            .filter(F.col("sink_table") == F.lit(sink_table))
            .select("row_key", *columns))


def row_counts(images: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows and cells of every existing table's image; 0 and 0 for an empty one."""
    counts = images.groupBy("sink_table").agg(
        F.countDistinct("row_key").alias("row_count"), F.count(F.lit(1)).alias("cell_count"))
    return (existing.select("sink_table").join(counts, "sink_table", "left")
            .select("sink_table",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce("cell_count", F.lit(0)).cast("long").alias("cell_count")))
