"""Mix sources to target weights, to the word where the lengths of their documents allow it.

Each source gets a budget of words. As many full rounds of the source as fit are taken first. The
rest is a subset-sum problem: documents are counted by exact length, every length gives its share,
and bounded-knapsack dynamic programming over the lengths left fills what remains. Which documents
of a length are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import WORD_PATTERN, small_side, stored, text_or_empty

BINS = 4096
EXACT_FROM = 1 << 16


def source_targets(sizes: list[int], weights: list[float], total: int, most: float) -> list[float]:
    """Share ``total`` by weight. No source gets more than ``most`` times its size; what it cannot
    take is shared again among the others."""
    targets, free, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, so that their words come closest to ``budget``
    from below. Sizes are positive and distinct."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    # Exact integers: counts and budgets may be large.
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((sizes * taken).sum())
    order = np.argsort(-sizes)
    for i in order:
        more = min(int(counts[i] - taken[i]), max(0, left - EXACT_FROM) // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    # For every sum up to what is left: the size and number of documents that first reached it.
    by, times = np.full(left + 1, -1, np.int32), np.zeros(left + 1, np.int32)
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    for i in order:
        rest, chunk, size = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1, int(sizes[i])
        while rest > 0 and not reached[left]:
            n = min(chunk, rest)
            new = np.zeros(left + 1, bool)
            new[n * size:] = reached[:left + 1 - n * size]
            new &= ~reached
            by[new], times[new] = i, n
            reached |= new
            rest, chunk = rest - n, chunk * 2
        if reached[left]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = by[at], int(times[at])
        taken[i] += n
        at -= n * int(sizes[i])
    return taken


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document: doc_id, size, source_size, target, taken.

    Sources in code point order, null last, weigh ``weights``, repeating, and share as many words
    as all documents have; none gives more than ``most`` times its own. ``taken`` is a multiple of
    the document's size. Null and empty texts have no words and are taken zero times. Repeated
    rows count as documents of their own. The sources are a list on the driver, one row each; per
    source and length, one row goes to the task that fills the source's budget."""
    return _taken(docs.withColumn("_row", F.monotonically_increasing_id()), weights, most, seed).drop("_row")


def _taken(docs: DataFrame, weights: tuple[float, ...], most: int, seed: int) -> DataFrame:
    """What ``mixed`` returns, with the ``_row`` of each document."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sized = stored(docs.select("_row", F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               size.alias("size"), F.xxhash64(F.lit(seed), F.coalesce("doc_id", "_row")).alias("draw")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), most)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], i, n, t, min(most, int(t // n)) if n else 0) for i, (r, n, t) in enumerate(zip(sources, sizes, targets))],
        "name string, place int, source_size long, target double, rounds int")
    sized = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    binned = sized.where("size > 0").withColumn("bin", F.shiftrightunsigned("draw", 52))
    bins = stored(binned.groupBy("place", "size", "bin").agg(F.count("*").alias("n")), "bins")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        place = int(rows["place"].iat[0])
        lengths, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
        budget = 0 if targets[place] >= most * sizes[place] else round(targets[place]) - int(targets[place] // sizes[place]) * sizes[place]
        return pd.DataFrame({"place": place, "size": lengths, "wanted": fill(lengths, counts, max(0, budget))})

    wanted = (bins.groupBy("place", "size").agg(F.sum("n").alias("n")).groupBy("place")
              .applyInPandas(choose, "place int, size long, wanted long").where("wanted > 0"))
    # Of the bins of hashes, the first are taken whole; only the last one's documents are ranked.
    before = F.coalesce(F.sum("n").over(Window.partitionBy("place", "size").orderBy("bin")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_bins = stored(bins.join(wanted, ["place", "size"]).withColumn("missing", F.col("wanted") - before)
                       .where("missing > 0").select("place", "size", "bin", "missing", (F.col("missing") >= F.col("n")).alias("whole")), "open-bins")
    drawn = binned.join(open_bins, ["place", "size", "bin"])
    rank = F.row_number().over(Window.partitionBy("place", "size", "bin").orderBy("draw", "doc_id", "_row"))
    picked = (drawn.where("whole").select("_row")
              .union(drawn.where("not whole").withColumn("rank", rank).where("rank <= missing").select("_row"))
              .withColumn("picks", F.lit(1)))
    return (sized.join(picked, "_row", "left")
            .select("_row", "doc_id", "size", "source_size", "target",
                    (F.col("size") * (F.col("rounds") + F.coalesce("picks", F.lit(0)))).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, all columns, each as often as it is taken."""
    # The documents' columns are kept in one, so that names of theirs cannot clash with those used here.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row")), "rows")
    taken = _taken(rows.select("_row", "doc.doc_id", "doc.source", "doc.text"), weights, most, seed).where("taken > 0")
    times = stored(taken.select("_row", (F.col("taken") / F.col("size")).cast("int").alias("times")), "times")
    return (rows.join(small_side(times), "_row")
            .select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*"))
