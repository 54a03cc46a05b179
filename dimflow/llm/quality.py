"""Text quality by a vote of the most similar labelled texts.

A text is described by its words, by the kinds of characters that follow each other or stand two
apart (which tells sentences from shuffled words), and by what it repeats. These terms are weighted as
those of a search index are, and brought to a few latent dimensions by a singular value decomposition
of the labelled texts. Each document is compared with every labelled vector, in blocks, and the
nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import first_by_hash, labelled_ids, sample_texts, slices, text_or_empty


def character_kinds() -> np.ndarray:
    """For each byte its kind: control, line feed, blank, each ASCII symbol by itself, digit,
    capital, small letter, or part of another character."""
    kinds, symbols = np.zeros(256, np.int64), 8
    for byte in range(256):
        char = chr(byte)
        if byte >= 128:
            kinds[byte] = 1
        elif char.isdigit():
            kinds[byte] = 2
        elif char.isupper():
            kinds[byte] = 3
        elif char.islower():
            kinds[byte] = 4
        elif char == " ":
            kinds[byte] = 5
        elif char == "\n":
            kinds[byte] = 6
        elif char.isprintable():
            kinds[byte], symbols = symbols, symbols + 1
    return kinds


KINDS = character_kinds()
N_KINDS = int(KINDS.max()) + 1
N_WORDS = 512
N_TERMS = 2 * N_KINDS**2 + N_WORDS + 2


@lru_cache(maxsize=200_000)
def word_place(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) % N_WORDS


def terms(text: str) -> np.ndarray:
    """Damped shares of each pair of character kinds, next to each other and two apart, of hashed
    words, of words said twice in a row, and of characters in lines that came before."""
    kinds = KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    words, lines = text.split(), text.split("\n")
    found = np.zeros(N_TERMS, np.float32)
    for apart in (1, 2):
        if len(kinds) > apart:
            pairs = np.bincount(kinds[:-apart] * N_KINDS + kinds[apart:], minlength=N_KINDS**2)
            found[(apart - 1) * N_KINDS**2:apart * N_KINDS**2] = pairs / (len(kinds) - apart)
    if words:
        found[2 * N_KINDS**2:-2] = np.bincount([word_place(w) for w in words], minlength=N_WORDS) / len(words)
        found[-2] = sum(map(eq, words, words[1:])) / len(words)
    if len(lines) > 1:
        found[-1] = 1 - sum(map(len, set(lines))) / max(1, sum(map(len, lines)))
    return np.log1p(1000 * found)


@dataclass
class QualityModel:
    """Weights of the terms, latent directions, and unit vectors of labelled texts with labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 25

    def embed(self, texts: list[str]) -> np.ndarray:
        latent = np.stack([terms(t) for t in texts]) * self.rarity @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The neighbours' labels, averaged with weights that fall steeply with the distance.
        Without labelled texts every score is one half."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosine = self.embed(texts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        close = np.take_along_axis(cosine, near, 1)
        weight = np.exp(40 * (close - close.max(1, keepdims=True)))
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)


def directions(table: np.ndarray, dims: int, passes: int = 12) -> np.ndarray:
    """The leading right singular vectors of ``table``, by repeated multiplication of a few columns."""
    basis = np.random.default_rng(3).normal(size=(table.shape[1], min(dims + 8, *table.shape))).astype(np.float32)
    for _ in range(passes):
        basis = np.linalg.qr(table.T @ (table @ basis))[0]
    _, _, turned = np.linalg.svd(table @ basis, full_matrices=False)
    return (basis @ turned.T)[:, :dims]


def train(texts: list[str], quality: list[int], dims: int = 48) -> QualityModel:
    if not texts:
        return QualityModel(np.ones(N_TERMS), np.zeros((N_TERMS, 1)), np.zeros((0, 1)), np.zeros(0))
    table = np.stack([terms(t) for t in texts])
    rarity = (np.log((1 + len(texts)) / (1 + (table > 0).sum(0))) + 1).astype(np.float32)
    table *= rarity
    model = QualityModel(rarity, directions(table, dims), np.zeros((0, 1)), np.array(quality, np.float64))
    latent = table @ model.directions
    model.vectors = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Let the texts of ``docs`` (doc_id, text) vote that ``labels`` (doc_id, quality) marks: at
    most ``rows`` ids, the first by a hash. Rows without text or label do not vote."""
    ids = labelled_ids(docs, labels.where(F.col("quality").isin(0, 1)), "quality")
    sample = sample_texts(docs, first_by_hash(ids, rows))
    return train([r["text"] for r in sample], [r["quality"] for r in sample])


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: doc_id and score from 0 to 1, one row per input row. Null texts
    are read as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.scores(batch.column(1).to_pylist()), pa.float64())],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, score double")
