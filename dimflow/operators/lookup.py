"""Dimension lookups: attach dimension rows to facts by key, keeping every fact.

A lookup is a left outer join of the facts with a dimension image on the image's text row key.
Fact keys are numbers; they are compared as their decimal text, so ``7`` finds row key ``'7'``.

Joins are left to the planner: with adaptive execution on, a small image is broadcast once its
real size is known, and a large one is joined by sort-merge with skewed fact keys (one hot sku, Zipf
users) split across tasks. :func:`broadcast_if_small` forces a broadcast only after counting the
side, for sides whose size is bounded by design (the configuration).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side that broadcast_if_small broadcasts: rows, and bytes of the rows as JSON text.
DEFAULT_BROADCAST_ROWS = 200_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows taking at most ``max_bytes`` as JSON text. One
    job measures both over at most ``max_rows + 1`` rows; use it on sides that are small by
    design."""
    size = F.octet_length(F.to_json(F.struct(*[df[c] for c in df.columns])))
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"),
                                       F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return probe["rows"] <= max_rows and probe["bytes"] <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when :func:`fits_broadcast`, else ``df`` unchanged (the planner then
    picks a shuffle join)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def key_text(col) -> Column:
    """A numeric fact key as decimal text, the form row keys are stored in."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def lookup_dim(facts: DataFrame, image: DataFrame, key: str, fields: dict[str, str],
               broadcast: bool = False) -> DataFrame:
    """Left join ``facts`` with ``image`` where ``str(facts[key]) == image.row_key``.

    ``fields`` maps output column → image column. Every fact row is kept once (row keys are
    unique in an image); a null key or a missing row gives nulls. With ``broadcast``, the image is
    sent to all tasks if it is small enough when it is counted.
    """
    alias = f"_dim_{key}"
    dim = image.select(F.col("row_key").alias(alias),
                       *[F.col(src).alias(out) for out, src in fields.items()])
    if broadcast:
        dim = broadcast_if_small(dim)
    joined = facts.join(dim, key_text(facts[key]) == dim[alias], "left")
    return joined.drop(alias)


def lookup_hits(facts: DataFrame, image: DataFrame, key: str, dimension: str) -> DataFrame:
    """One row: dimension, facts, null_keys, hits, misses of looking ``key`` up in ``image``."""
    probe = lookup_dim(facts.select(key), image.select("row_key", F.lit(True).alias("_hit")),
                       key, {"_hit": "_hit"})
    return probe.agg(
        F.lit(dimension).alias("dimension"),
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("_hit"), 1)).alias("hits"),
    ).withColumn("misses", F.col("facts") - F.col("null_keys") - F.col("hits"))
