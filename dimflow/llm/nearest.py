"""Exact top-k search by inner product as a k-nearest-neighbour join over Voronoi cells.

With one more component, the inner product becomes a distance: data vectors are filled up to the
largest norm, queries get zero, and the larger the product, the smaller the distance. Pivots
divide queries and data into cells. The distances of a few data vectors per cell to their pivot
bound how far the k-th neighbour of any query of a cell can be, so each cell of queries receives
only the data vectors that this bound does not exclude, and solves its part locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import slices, stored
from dimflow.llm.vectors import matrix, usable

PIVOTS = 24
QUERY_BLOCK, DATA_BLOCK = 1024, 4096


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """Usable vectors with components floor(scale * x), packed, and their squared norms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            rows = [np.floor(scale * np.array(v, np.float64)) for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in rows], pa.binary()),
                 pa.array([float(v @ v) for v in rows], pa.float64())], ["vec_id", "vector", "norm"])

    return (vectors.where(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(run, "vec_id long, vector binary, norm double"))


def _distances(rows: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each row, with its additional component, to each pivot."""
    width = max(rows.shape[1], pivots.shape[1] - 1)
    rows = np.hstack([rows, np.zeros((len(rows), width - rows.shape[1])), last[:, None]])
    pivots = np.hstack([pivots[:, :-1], np.zeros((len(pivots), width + 1 - pivots.shape[1])), pivots[:, -1:]])
    squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, on components
    floor(scale * x).

    ``queries`` (vec_id) names the query vectors among ``vectors`` (vec_id, embedding); a query is
    no answer to itself. Returns query_id, rank from 1, vec_id and score; equal scores go to the
    smaller vec_id, and with fewer than ``k`` other vectors all are returned. Null vectors and
    vectors with null, NaN or infinite components neither ask nor answer."""
    data = stored(whole_numbers(vectors, scale), "whole-vectors", "lz4")
    asked = stored(data.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"), "query-vectors", "lz4")
    longest = data.agg(F.max("norm")).first()[0] or 0.0
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    chosen = matrix([bytes(r["vector"]) for r in sample])
    pivots = np.hstack([chosen, np.sqrt(longest - np.array([[r["norm"]] for r in sample]))])

    def celled(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 2048):
                norms = batch.column(2).to_numpy()
                last = np.zeros(len(norms)) if query else np.sqrt(np.maximum(longest - norms, 0))
                far = _distances(matrix(batch.column(1).to_pylist()), last, pivots)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(far.argmin(1), pa.int32()), pa.array(far.min(1), pa.float64())],
                    ["vec_id", "cell", "distance"])
        return run

    kind = "vec_id long, cell int, distance double"
    query_cells = stored(asked.mapInArrow(celled(True), kind), "query-cells")
    reach = {r["cell"]: r for r in query_cells.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()}
    # One more than k, since a query may be among the vectors that the bound rests on.
    nearest = Window.partitionBy("cell").orderBy("distance", "vec_id")
    close = (data.mapInArrow(celled(False), kind).withColumn("place", F.row_number().over(nearest))
             .where(F.col("place") <= k + 1).select("cell", "distance").collect())
    limit = np.full(len(pivots), -1.0)
    blocks = np.ones(len(pivots), np.int64)
    for cell, found in reach.items():
        bounds = sorted(found["radius"] + float(np.linalg.norm(pivots[cell] - pivots[r["cell"]])) + r["distance"] for r in close)
        furthest = bounds[k] if len(bounds) > k else np.inf
        limit[cell] = (furthest + found["radius"]) * (1 + 1e-9) + 1e-6
        blocks[cell] = -(-found["n"] // QUERY_BLOCK)

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            last = np.sqrt(np.maximum(longest - batch.column(2).to_numpy(), 0))
            row, cell = np.nonzero(_distances(matrix(batch.column(1).to_pylist()), last, pivots) <= limit)
            times = blocks[cell]
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(block, pa.int32()), batch.column(0).take(pa.array(row)),
                 batch.column(1).take(pa.array(row))], ["cell", "block", "vec_id", "vector"])

    parts = max(1, -(-data.count() // DATA_BLOCK))
    block_count = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("cell") + 1)
    sent = (data.mapInArrow(needed, "cell int, block int, vec_id long, vector binary")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("query", F.lit(False)))
    asking = (asked.join(query_cells, "vec_id")
              .select("cell", F.pmod(F.xxhash64("vec_id"), block_count).cast("int").alias("block"), "vec_id", "vector",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(True).alias("query")))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        asks, answers = rows[rows["query"]], rows[~rows["query"]].sort_values("vec_id")
        if not len(asks) or not len(answers):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        width = max(map(len, rows["vector"])) // 8
        scores = matrix(asks["vector"], width) @ matrix(answers["vector"], width).T
        ids, names, out = answers["vec_id"].to_numpy(), asks["vec_id"].to_numpy(), []
        scores[names[:, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(names), -np.inf)
        for name, row, low in zip(names, scores, least):
            at = np.nonzero((row >= low) & (row > -np.inf))[0]
            at = at[np.argsort(-row[at], kind="stable")][:k]
            out.append(pd.DataFrame({"query_id": name, "vec_id": ids[at], "score": row[at].astype(np.int64)}))
        return pd.concat(out)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (sent.unionByName(asking).groupBy("cell", "block", "part")
            .applyInPandas(solve, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
