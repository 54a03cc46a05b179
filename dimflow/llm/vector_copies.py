"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of concatenated random hashes (on which side of random planes
it lies), sorts all vectors by label and key, and compares each with the neighbours that follow it
in a window of fixed size. Pairs that pass in any pass unite their groups. Passes use different
planes, so a pair that one order separates stands together in another. Links are then counted
exactly within each group, in blocks, so groups larger than a window are complete, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import slices, stored
from dimflow.llm.components import connected_components
from dimflow.llm.vectors import matrix, usable

PASSES, PLANES = 10, 48
WINDOW = 256
BLOCK = 1024


def _keyed(vectors: DataFrame) -> DataFrame:
    """Unit vectors and their sort key in each pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            rows = [np.array(v, np.float64) for v in batch.column(2).to_pylist()]
            units = matrix([(v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max())).tobytes() for v in rows])
            # Drawn component by component, so that vectors of any length meet the same planes.
            planes = np.random.default_rng(11).normal(size=(units.shape[1], PASSES * PLANES))
            sides = (units @ planes > 0).reshape(len(rows), PASSES, PLANES)
            keys = sides @ (1 << np.arange(PLANES - 1, -1, -1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([u.tobytes() for u in units], pa.binary()),
                 pa.array(list(keys), pa.list_(pa.int64()))], ["vec_id", "label", "unit", "keys"])

    return vectors.mapInArrow(run, "vec_id long, label string, unit binary, keys array<long>")


def _window_links(ordered: DataFrame, least: float) -> DataFrame:
    """Links that join each vector to its group within a sliding window: at most one per vector
    and step, however many pairs pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for part in slices(batches, WINDOW):
            part = pa.Table.from_batches([part])
            rows = pa.concat_tables([kept, part]) if kept is not None else part
            old = len(rows) - len(part)
            kept = rows.slice(max(0, len(rows) - WINDOW))
            ids, units = rows["vec_id"].to_numpy(), matrix(rows["unit"].to_pylist())
            passes, labels = rows["pass"].to_numpy(), rows["label"].to_numpy()
            group = np.cumsum(np.r_[False, (passes[1:] != passes[:-1]) | (labels[1:] != labels[:-1])])
            # Rows of the step before were compared with each other then.
            new = (units[old:] @ units.T >= least) & (group[old:, None] == group)
            new[np.arange(len(part)), np.arange(old, len(rows))] = False
            if not new.any():
                continue
            linked = np.eye(len(rows), dtype=bool)
            linked[old:] |= new
            linked[:, old:] |= new.T
            first = np.arange(len(ids))
            while True:
                lower = np.where(linked, first, len(ids)).min(1)
                if (lower == first).all():
                    break
                first = lower
            moved = first != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], ["a", "b"])

    return ordered.mapInArrow(run, "a long, b long")


def _link_counts(members: DataFrame, least: float) -> DataFrame:
    """For each vector of a group, how many others of the group it is linked with."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks").cast("long")).cast("int")
    pairs = (members.join(stored(sizes, "group-sizes"), "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "vec_id", "unit"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        a, b = rows[rows["own"] == low], rows[rows["own"] == high]
        if not len(a) or not len(b):
            return pd.DataFrame({"vec_id": [], "links": []})
        width = max(map(len, rows["unit"])) // 8
        linked = matrix(a["unit"], width) @ matrix(b["unit"], width).T >= least
        if low == high:
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"vec_id": a["vec_id"], "links": linked.sum(1)})
        return pd.DataFrame({"vec_id": np.concatenate([a["vec_id"], b["vec_id"]]),
                             "links": np.concatenate([linked.sum(1), linked.sum(0)])})

    return (pairs.groupBy("component", "low", "high").applyInPandas(count, "vec_id long, links long")
            .groupBy("vec_id").agg(F.sum("links").alias("links")))


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Groups of vectors (vec_id, label, embedding) of one label linked by a cosine of at least
    ``least``, in double precision.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id
    reachable) and kept, a row per input row. Vectors without label, null or zero vectors, and
    vectors with null, NaN or infinite components link with nothing, and neither do rows without a
    vec_id. Rows that share a vec_id count as one, by the smallest label and vector, and get the same
    result. Of vectors of different lengths, the shorter is taken to end in zeros."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    sound = vectors.where(usable() & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    single = sound.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")
    keyed = stored(_keyed(single), "unit-vectors", "lz4")
    passes = keyed.select("vec_id", "label", "unit", F.posexplode("keys").alias("pass", "key"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (passes.repartitionByRange(parts, "pass", "label", "key")
               .sortWithinPartitions("pass", "label", "key", "vec_id"))
    groups = stored(connected_components(stored(_window_links(ordered, least), "window-links")).toDF("vec_id", "component"), "groups")
    counts = _link_counts(keyed.select("vec_id", "unit").join(groups, "vec_id"), least)
    found = groups.join(counts, "vec_id", "left")
    return (vectors.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
