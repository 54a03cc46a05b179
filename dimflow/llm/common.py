"""Shared helpers of the training-data jobs: stored intermediate tables and Arrow batch slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dimflow.session import new_work_dir

# White space of the word rules: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    The lineage ends at the files, which every executor can read, so a lost executor costs only
    the tasks it was running."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of up to some 60 bytes that are sent to every executor instead of moving the other side.
BROADCAST_ROWS = 1_000_000


def small_side(rows: DataFrame, entries: Column | str | None = None) -> DataFrame:
    """Marks stored, narrow rows for a broadcast join if they are few; else Spark joins by shuffle.

    ``entries`` is a column of lists, each entry of which counts as a row."""
    size = F.lit(1) if entries is None else 1 + F.greatest(F.size(entries), F.lit(0))
    return F.broadcast(rows) if (rows.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_ROWS else rows


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that what a task builds from them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def held_out(key: str = "doc_id", divisor: int = 5, remainder: int = 0) -> Column:
    """Rows kept away from training: by default, CRC-32 of the id's decimal text divisible by five."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def labelled_ids(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Ids and labels of the documents that have a text and a label, without their texts."""
    return stored(docs.where("text IS NOT NULL").select("doc_id")
                  .join(labels.select("doc_id", label).where(F.col(label).isNotNull()), "doc_id").distinct(), "labelled")


def first_by_hash(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, the first by a hash of their doc_id: the same ones in every run."""
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def sample_texts(docs: DataFrame, chosen: DataFrame) -> list[Row]:
    """The whole texts of a bounded number of chosen ids, with the other columns of ``chosen``.

    Only the ids travel to the documents; no text is moved but those that are returned."""
    chosen = stored(chosen, "chosen")
    return (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect())
