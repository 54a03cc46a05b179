"""The last known value along an ordered log, with hot keys spread over many tasks.

A plain window over a key puts all its rows into one task. Here each key's line is cut into blocks:
within a block, rows look back among themselves; what a block inherits is a single value, worked out
from one row per block. A key with very many rows thus becomes as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dimflow.functions.timefmt import MS_PER_DAY

MS_PER_HOUR = MS_PER_DAY // 24


def _along_blocks(df: DataFrame, key: list[str], order: list[str], value: Column, name: str, block: int, frame: WindowSpec,
                  of_block: Callable[[str], Column], along: Callable[[str], Column], join: Callable[..., Column]) -> DataFrame:
    place = F.col(order[0])
    rows = df.withColumn("_value", value).withColumn("_block", place - F.pmod(place, F.lit(block)))
    blocks = rows.groupBy(*key, "_block").agg(of_block("_value").alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inherited = blocks.select(*key, "_block", along("_last").over(earlier).alias("_inherited"))
    return (rows.join(inherited, [*key, "_block"])
            .withColumn(name, join(along("_value").over(frame), F.col("_inherited")))
            .select(*df.columns, name))


def last_known(df: DataFrame, key: list[str], order: list[str], value: Column, name: str,
               block: int = MS_PER_HOUR, before: bool = False) -> DataFrame:
    """Adds ``name``: the last value that is not null of the same key, up to this row in ``order``.

    ``order`` begins with a whole number, of which ``block`` units make a block, and leaves no ties
    within a key. With ``before``, a row's own value does not count. The key columns are not null."""
    within = Window.partitionBy(*key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    return _along_blocks(df, key, order, value, name, block, within,
                         lambda v: F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))),
                         lambda v: F.last(v, ignorenulls=True), F.coalesce)


def highest_so_far(df: DataFrame, key: list[str], order: str, value: Column, name: str, block: int) -> DataFrame:
    """Adds ``name``: the highest ``value`` of the same key up to this row's ``order``, a whole number;
    rows with the same number count for each other."""
    within = Window.partitionBy(*key, "_block").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return _along_blocks(df, key, [order], value, name, block, within, F.max, F.max, F.greatest)
