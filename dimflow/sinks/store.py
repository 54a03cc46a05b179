"""Retry-safe writers: the per-batch cell log and quarantine, topic records, day-partitioned fact
folders, and lineage cuts in the shared checkpoint folder.

Each micro-batch or batch run writes its own folder ``batch_id=<id>`` as a whole, with overwrite;
a retried batch therefore replaces exactly its own earlier output, whatever configuration it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.session import checkpoint_root


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the whole output of one batch, replacing an earlier attempt of it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written under ``root`` (an empty frame of ``schema`` when none yet)."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")
    except Exception as exc:  # a folder with no batch yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_day_partitions(df: DataFrame, path: str, partition_col: str = "dt") -> None:
    """Write ``df`` partitioned by day; only the days present in ``df`` are replaced, so one
    day can be rewritten alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def write_topic(records: DataFrame, target: str | dict) -> None:
    """Write (key, value) text records to a Kafka topic (``target`` = Kafka options with
    ``topic``) or, where no broker is used, append them to a folder of Parquet files."""
    if isinstance(target, dict):
        writer = records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write
        writer.format("kafka").options(**target).save()
    else:
        records.write.mode("append").parquet(target)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and read it from there:
    later uses do not recompute it, and a lost executor does not send the work back to the
    sources."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
