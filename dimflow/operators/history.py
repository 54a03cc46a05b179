"""Versions of dimension rows over time, and the comparison of dimension images with their sources.

Both read the clean change records of every configured source table, whatever configuration was in
force when they arrived: the source's own state does not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.config import kept_columns
from dimflow.operators.lookup import broadcast_if_small
from dimflow.operators.ordered import last_known


def source_rows(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Change records of the configured source tables, cut to the configured columns: source_table,
    sink_table, row_key, the clean rows' other columns but the payload, and ``cells``, the non-null
    values as a map (null for a delete). Rows without a row key are left out."""
    listed = current.select("source_table", "sink_table", "sink_row_key", kept_columns("sink_columns").alias("_kept"))
    rows = clean.join(broadcast_if_small(listed), "source_table").withColumn("row_key", F.try_element_at("payload", F.col("sink_row_key")))
    cells = F.map_filter("payload", lambda name, value: value.isNotNull() & F.array_contains("_kept", name))
    return (rows.where(F.col("row_key").isNotNull())
            .withColumn("cells", F.when(F.col("change_type") != "delete", cells))
            .drop("payload", "_kept", "sink_row_key"))


def dim_history(rows: DataFrame, blocks: int = 1000) -> DataFrame:
    """Each version of each row with the span in which it held.

    ``rows`` is what :func:`source_rows` returns, with seq and msg_time, stored. A version starts where a row
    appears or its cells change, and ends at the next change or delete; ``to_seq`` and ``valid_to``
    of the current one are null. The span of seq is cut into ``blocks``, in which a key's changes are
    compared, so that a row changed every few seconds does not end up in one task."""
    first, last = rows.agg(F.min("seq"), F.max("seq")).first()
    block = ((last or 0) - (first or 0)) // blocks + 1
    key = ["source_table", "row_key"]
    # Maps cannot be compared; their sorted entries can. A delete compares as null.
    state = F.struct(F.array_sort(F.map_entries("cells")).alias("cells"))
    compared = last_known(rows.withColumn("state", state), key, ["seq"], F.col("state"), "earlier", block, before=True)
    changed = compared.where(~F.col("state").eqNullSafe(F.col("earlier")))
    # Looking back along negative seq finds the next change.
    turned = changed.select(*key, (-F.col("seq")).alias("back"), "seq", "msg_time", "cells")
    ended = last_known(turned, key, ["back"], F.struct("seq", "msg_time"), "end", block, before=True)
    return ended.where(F.col("cells").isNotNull()).select(
        *key, F.col("seq").alias("from_seq"), F.col("end.seq").alias("to_seq"), F.col("msg_time").alias("valid_from"),
        F.col("end.msg_time").alias("valid_to"), "cells")


def source_cells(rows: DataFrame) -> DataFrame:
    """The current state of the source tables as cells of their sink tables: sink_table, row_key,
    column, value. The last row of each key holds as a whole; a deleted key has no cells."""
    last = rows.groupBy("sink_table", "row_key").agg(F.max_by(F.struct("cells"), "seq").alias("last"))
    return last.select("sink_table", "row_key", F.explode("last.cells").alias("column", "value"))


def differing_cells(source: DataFrame, image: DataFrame) -> DataFrame:
    """Cells that a dimension image lacks, should not have, or holds with another value.

    Both sides have sink_table, row_key, column and value. They are added up per cell instead of
    joined, which combines equal cells' rows before they are shuffled."""
    both = (source.select("sink_table", "row_key", "column", F.col("value").alias("source_value"), F.lit(None).cast("string").alias("image_value"))
            .union(image.select("sink_table", "row_key", "column", F.lit(None).cast("string"), "value")))
    cells = both.groupBy("sink_table", "row_key", "column").agg(F.max("source_value").alias("source_value"),
                                                                F.max("image_value").alias("image_value"))
    kind = (F.when(F.col("image_value").isNull(), "missing").when(F.col("source_value").isNull(), "stale")
            .when(F.col("source_value") != F.col("image_value"), "different"))
    return cells.withColumn("kind", kind).where("kind IS NOT NULL").select(
        "sink_table", "row_key", "column", "kind", "source_value", "image_value")
