"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Every text becomes a set of hashed word shingles and a signature of minima under many universal
hash functions. Texts with equal sets are one node from the start. Signatures are cut into bands;
texts that agree in a band are candidates. Candidates are compared by signature, those that may
pass by their full sets, and the links are joined to components.

A band's bucket can be large, so its texts are first compared with one of them only. Afterwards
most belong to one component. Only texts of a bucket that are still apart are then compared with
each other, in large buckets block by block, so every candidate pair is either compared or already
in one component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import slices, small_side, stored, text_or_empty
from dimflow.llm.components import connected_components

BANDS, ROWS = 26, 5
HASHES = BANDS * ROWS
CACHED_WORDS = 400_000
# Buckets up to this size give pairs; larger ones are compared in blocks that return links only.
PAIRED = 24
BLOCK = 512

_draw = np.random.default_rng(20240301)
MULTIPLIERS = (_draw.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
SHIFTS = _draw.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]
PLACES = _draw.integers(0, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_words: dict[bytes, int] = {}


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``width`` words.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer words is one
    shingle; without words the set is empty."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    try:
        hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    except KeyError:
        if len(_words) > CACHED_WORDS:
            _words.clear()
        for word in set(words):
            if word not in _words:
                _words[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    size = min(width, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for place in range(size):
        found += hashes[place:len(words) - size + 1 + place] * PLACES[place]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(32)
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a shingle set."""
    low, least = found.astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[None, start:start + 2048] * MULTIPLIERS + SHIFTS).min(1), out=least)
    return least


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, size of the shingle set, a digest of the set, and the signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, signature binary")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingles(t.as_py(), width).tobytes() for t in batch.column(1)], pa.binary())],
                ["id", "shingles"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, "id long, shingles binary")


def _compared(pairs: DataFrame, values: DataFrame, passes) -> DataFrame:
    """The pairs (a, b) whose values, joined to either side by id, pass a test of two byte strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [passes(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b").select("a", "b", "x", "y"))
    return both.mapInArrow(run, "a long, b long")


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted shingle sets have at least ``percent`` of their union in common."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    merged = np.concatenate([x, y])
    merged.sort()
    common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * common >= percent * (len(merged) - common)


def least_agreement(percent: int) -> float:
    """Equal minima below which a pair is not compared further: five standard deviations under
    what a pair at the limit has on average."""
    share = percent / 100
    return HASHES * (share - 5 * (share * (1 - share) / HASHES) ** 0.5)


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose shingle sets have at least ``percent`` of their union in common.

    Signatures sort out pairs that are at least five standard deviations below; the others are
    decided on full sets, which are built again from the texts of the documents concerned."""
    least = least_agreement(percent)

    def alike(x, y) -> bool:
        return np.count_nonzero(np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)) >= least

    def close(x, y) -> bool:
        return linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)

    pairs = stored(_compared(pairs, nodes.select("node", "signature"), alike), "alike")
    wanted = stored(pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"), "wanted")
    sets = stored(shingle_sets(docs.join(small_side(wanted), "doc_id", "left_semi"), width), "sets", "lz4")
    return stored(_compared(pairs, sets, close), "confirmed")


def _large_buckets(apart: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts of large buckets (bucket, band, n, node, component) that are still apart.

    A bucket is cut into blocks, and each pair of blocks is a task of bounded size. It compares
    signatures, then full sets, and returns only links that join components that were apart."""
    ids = stored(apart.select(F.col("node").alias("doc_id")).distinct(), "large-ids")
    sets = stored(shingle_sets(docs.join(small_side(ids), "doc_id", "left_semi"), width).withColumnRenamed("id", "node")
                  .join(nodes.select("node", "signature"), "node"), "large-sets", "lz4")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks.cast("long")).cast("int")
    sent = (apart.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).join(sets, "node")
            .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "band", "own", "node", "component", "signature", "shingles"))
    least = least_agreement(percent)

    def compare(rows: pa.Table) -> pa.Table:
        side = rows["own"].to_numpy()
        a, b = np.flatnonzero(side == rows["low"][0].as_py()), np.flatnonzero(side == rows["high"][0].as_py())
        minima = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        ids, parts = rows["node"].to_numpy(), rows["component"].to_numpy()
        equal, met = np.zeros((len(a), len(b)), np.int16), np.zeros((len(a), len(b)), bool)
        for band in range(BANDS):
            whole = np.ones_like(met)
            for i in range(band * ROWS, band * ROWS + ROWS):
                same = minima[a, i][:, None] == minima[b, i]
                equal += same
                whole &= same
            if band < rows["band"][0].as_py():  # a pair that met in an earlier band was compared there
                met |= whole
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        merged, links = {}, []

        def root(part: int) -> int:
            while part in merged:
                part = merged[part]
            return part

        for i, j in zip(*np.nonzero((equal >= least) & ~met & (parts[a][:, None] != parts[b]))):
            x, y = a[i], b[j]
            one, two = root(parts[x]), root(parts[y])
            if one != two and linked(sets[x], sets[y], percent):
                merged[max(one, two)] = min(one, two)
                links.append((ids[x], ids[y]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return sent.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept (whether
    the document is that one), a row per input row. Texts without words, null or empty, have no
    shingles and stand alone. At a similarity of 0.8 the bands miss a pair with a chance of 1 in
    30,000; what they propose is decided exactly."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(signatures(docs, width), "signatures")
    nodes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("node"), F.any_value("signature").alias("signature")), "nodes")
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * (4 * ROWS) + 1, F.lit(4 * ROWS))))
    banded = nodes.select("node", F.posexplode(band).alias("band", "bucket"))
    hubs = stored(banded.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), "hubs")
    members = stored(banded.join(hubs, "bucket"), "members")

    first = confirmed(members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(),
                      nodes, docs, width, percent)
    parts = stored(connected_components(first), "components")
    apart = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = apart.groupBy("bucket").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 != c2")
    apart = stored(apart.where("node != hub").join(mixed.select("bucket"), "bucket", "left_semi"), "apart")
    sizes = stored(apart.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED), "large-buckets")
    large = _large_buckets(apart.join(sizes, "bucket"), nodes, docs, width, percent)
    apart = apart.join(sizes, "bucket", "left_anti")
    left = apart.select("bucket", F.col("node").alias("a"), F.col("component").alias("ca"))
    right = apart.select("bucket", F.col("node").alias("b"), F.col("component").alias("cb"))
    rest = left.join(right, "bucket").where("ca < cb").select("a", "b").distinct()
    second = confirmed(rest, nodes, docs, width, percent)
    parts = connected_components(parts.toDF("a", "b").union(second).union(large))

    component = stored(nodes.select("digest", "node").join(parts, "node", "left")
                       .select("digest", F.coalesce("component", "node").alias("found")), "by-digest")
    return (signed.drop("signature").join(component, "digest", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without near-duplicates: of each group, one row with the
    smallest doc_id stays. Rows are told apart even if they share a doc_id or have none."""
    # The documents' columns are kept in one, so that names of theirs cannot clash with those used here.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), width, percent)
    groups = stored(groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row"), "row-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.groupBy("component_id").agg(first.alias("row"))
    copies = stored(groups.select("row").join(kept, "row", "left_anti"), "copies")
    return rows.join(small_side(copies), "row", "left_anti").select("doc.*")
