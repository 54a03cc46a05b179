"""Token ids in compressed files: a static range asymmetric numeral system (rANS).

All blocks share one frequency table, counted over all tokens. A block holds whole documents, and
its tokens are dealt over many lanes that are coded side by side. Every so many steps it keeps the
state of its lanes as a checkpoint, and the checksum of the tokens up to the next one, so segments
can be decoded independently and damage is found. Blocks are rows of Parquet files, written through Spark
in ascending document order; every storage that Spark writes can hold them, and the output of a lost
task is replaced as a whole.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.bpe import printable_bytes
from dimflow.llm.common import slices, stored, text_or_empty
from dimflow.session import new_work_dir

BITS = 19
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES, STEPS = 2048, 128
BLOCK_TOKENS = 1 << 20
CACHED_PIECES = 1_000_000

BLOCK_TYPE = ("part int, first_start long, doc_ids array<long>, lengths array<long>, lanes int, "
              "words binary, states binary, offsets array<long>, checksums array<long>")


class FrequencyTable:
    """Frequencies scaled to a power of two; every symbol of the vocabulary keeps at least one."""

    def __init__(self, counts: np.ndarray):
        size, total = len(counts), 1 << BITS
        if size > total // 2:
            raise ValueError(f"a vocabulary of {size} is too large for {BITS} bits")
        share = np.asarray(counts, np.float64) / max(1, counts.sum())
        scaled = 1 + np.floor(share * (total - size)).astype(np.int64)
        scaled[np.argmax(scaled)] += total - scaled.sum()
        self.width = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.symbol = np.repeat(np.arange(size, dtype=np.uint32), scaled)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Code tokens from the last step to the first, so that decoding runs forward."""
    lanes = max(1, min(LANES, len(ids)))
    steps = -(-len(ids) // lanes)
    width, start = table.width[ids], table.start[ids]
    state, words, states, ends, written = np.full(lanes, LOW), [], [], [], 0
    shift, bits = np.uint64(63 - BITS), np.uint64(BITS)
    for step in range(steps - 1, -1, -1):
        f, s = width[step * lanes:(step + 1) * lanes], start[step * lanes:(step + 1) * lanes]
        x = state[:len(f)]
        full = x >= f << shift
        if full.any():
            words.append(x[full].astype(np.uint32))
            written += len(words[-1])
            x = np.where(full, x >> WORD, x)
        whole = x // f
        state[:len(f)] = (whole << bits) + (x - whole * f) + s
        if step % STEPS == 0:
            states.append(state.copy())
            ends.append(written)
    checks = [zlib.crc32(ids[at:at + STEPS * lanes].astype("<u4").tobytes()) for at in range(0, len(ids), STEPS * lanes)]
    return {"lanes": lanes, "words": b"".join(w.tobytes() for w in reversed(words)),
            "states": b"".join(s.tobytes() for s in reversed(states)),
            "offsets": [written - end for end in reversed(ends)], "checksums": checks}


def decode_segment(block: dict, segment: int, count: int, table: FrequencyTable) -> np.ndarray:
    """Decode ``count`` tokens from a checkpoint and compare their checksum."""
    lanes, words = block["lanes"], np.frombuffer(block["words"], np.uint32)
    state = np.frombuffer(block["states"], np.uint64, lanes, 8 * lanes * segment).copy()
    at, out = block["offsets"][segment], np.empty(count, np.uint32)
    mask, bits = np.uint64((1 << BITS) - 1), np.uint64(BITS)
    for first in range(0, count, lanes):
        x = state[:min(lanes, count - first)]
        slot = x & mask
        ids = table.symbol[slot]
        out[first:first + len(x)] = ids
        x = table.width[ids] * (x >> bits) + slot - table.start[ids]
        low = np.flatnonzero(x < LOW)
        if at + len(low) > len(words):
            raise ValueError(f"segment {segment} of a token block is damaged")
        if len(low):
            x[low] = (x[low] << WORD) | words[at:at + len(low)]
            at += len(low)
        state[:len(x)] = x
    if zlib.crc32(out.astype("<u4").tobytes()) != block["checksums"][segment]:
        raise ValueError(f"segment {segment} of a token block is damaged")
    return out


# Printable ASCII but for the apostrophe, which may begin a token of its own, and accented Latin
# letters: the normalizer only lower-cases them, and the splitter cuts them into these parts.
PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]*")
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
BYTE_NAMES = {byte: name for name, byte in printable_bytes().items()}
LETTER_NAMES = {letter: "".join(BYTE_NAMES[b] for b in chr(letter).encode()) for letter in range(0xDF, 0x100)}


class PieceTokenizer(dict):
    """A tokenizer of the ``tokenizers`` library that lower-cases and whose tokens span no blanks,
    with a memory from blank-separated pieces to their ids as 16-bit integers.

    The library's model encodes the parts of plain new pieces directly; other new pieces, and those that
    may hold a special token, go through the whole tokenizer."""

    def __init__(self, definition: str, end: int):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(definition), array("H", [end]).tobytes()
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if PLAIN.fullmatch(piece) and "<|" not in piece:
            parts = PARTS.findall(piece.lower())
            if parts == [piece]:
                ids = array("H", [t.id for t in self.model.tokenize(piece.translate(LETTER_NAMES))]).tobytes()
            else:
                ids = b"".join([self[part] for part in parts])
        else:
            ids = array("H", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) + self.end


def tokenized(docs: DataFrame, tokenizer_file: str, end: int) -> DataFrame:
    """doc_id and the ids of each whole text, ``end`` last, as 16-bit integers."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(definition, end)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(coder.encode, batch.column(1).to_pylist()), pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, ids binary")


_tokenizers: dict[tuple, PieceTokenizer] = {}


def _tokenizer(definition, end: int) -> PieceTokenizer:
    """One tokenizer per worker process, kept with its pieces from task to task."""
    key = (zlib.crc32(definition.value.encode()), end)
    if key not in _tokenizers:
        _tokenizers[key] = PieceTokenizer(definition.value, end)
    return _tokenizers[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end: int) -> None:
    """Encode every document and write blocks and frequency table below ``path``, a new folder.

    Null texts are read as empty and hold the end token only. Documents are dealt by ranges of
    doc_id; a null doc_id comes first. Only the counts per token and per range, both bounded, reach the driver."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [1.0]
    cuts = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 100 * parts)).first()[0]
    bounds = sorted(set(cuts or [0]))
    below = F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda bound: bound < F.col("doc_id"))
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(below)).cast("int")
    ordered = (tokenized(docs, tokenizer_file, end).withColumn("part", part)
               .repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "doc_id"))
    ids = stored(_with_starts(ordered), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in slices(batches):
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16)
            counts += np.bincount(ids, minlength=1 << 16)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], ["id", "n"])

    ids.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[tuple]) -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(r[3] for r in rows), np.uint16)
            row = {"part": rows[0][0], "first_start": rows[0][1], "doc_ids": [r[2] for r in rows],
                   "lengths": [len(r[3]) // 2 for r in rows]} | encode_block(joined, table.value)
            return pa.RecordBatch.from_pylist([row], block_schema)

        block_schema = pa.schema([("part", pa.int32()), ("first_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                  ("lengths", pa.list_(pa.int64())), ("lanes", pa.int32()), ("words", pa.binary()),
                                  ("states", pa.binary()), ("offsets", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64()))])
        rows, tokens = [], 0
        for batch in slices(batches):
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                # A scan may hold the ends of two ranges; blocks don't mix them.
                if rows and (tokens >= BLOCK_TOKENS or row[0] != rows[-1][0] or row[1] != rows[-1][1] + len(rows[-1][3]) // 2):
                    yield block(rows)
                    rows, tokens = [], 0
                rows.append(row)
                tokens += len(row[3]) // 2
        if rows:
            yield block(rows)

    ids.select("part", "start", "doc_id", "ids").mapInArrow(pack, BLOCK_TYPE).write.option("compression", "none").parquet(f"{path}/blocks")


def _with_starts(ordered: DataFrame) -> DataFrame:
    """Adds the number of ids before each document in its range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, 0
        for batch in batches:
            starts = []
            for own, ids in zip(batch.column(2).to_pylist(), batch.column(1)):
                if own != part:
                    part, total = own, 0
                starts.append(total)
                total += len(ids.as_buffer()) // 2
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(starts, pa.int64())],
                                             ["doc_id", "ids", "part", "start"])

    return ordered.mapInArrow(run, "doc_id long, ids binary, part int, start long")


def read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    """The shared table: one row per token that occurs."""
    counts = np.zeros(1 << 16, np.int64)
    for row in spark.read.parquet(f"{path}/frequencies").collect():
        counts[row["id"]] = row["n"]
    return FrequencyTable(counts)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files below ``path``: doc_id, start (ids of all documents before it) and ids,
    as little-endian unsigned 32-bit integers."""
    table = spark.sparkContext.broadcast(read_frequencies(spark, path))
    blocks = spark.read.schema(BLOCK_TYPE).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).collect()
    before, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["part"]):
        before[row["part"]] = total
        total += row["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            block = batch.to_pylist()[0]
            size, length = sum(block["lengths"]), STEPS * block["lanes"]
            ids = np.concatenate([decode_segment(block, k, min(length, size - k * length), table.value)
                                  for k in range(len(block["offsets"]))]).astype("<u4").tobytes()
            ends = np.cumsum([0, *block["lengths"]])
            starts = before[block["part"]] + block["first_start"] + ends[:-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, ids binary")


def written_and_read(docs: DataFrame, tokenizer_file: str, end: int) -> DataFrame:
    """Write the token files to a new shared work folder and read them back."""
    path = new_work_dir(docs.sparkSession, "token-files")
    write_tokens(docs, path, tokenizer_file, end)
    return read_tokens(docs.sparkSession, path)
