"""Toxicity scores from subword vectors averaged into a linear softmax.

Each word is a bag of character n-grams, each n-gram has a vector, and a text is the average of
its words. N-gram vectors and the softmax on top are trained together. A misspelt insult shares
most n-grams with its known spellings, so it scores like them without having been seen.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import first_by_hash, labelled_ids, sample_texts, slices, text_or_empty

CACHED_WORDS = 400_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def subwords(word: str) -> list[str]:
    """The word's character n-grams of three to five, edges marked, and the word itself."""
    word = f"<{EDGES.sub('', word.lower())}>"
    if len(word) == 2:
        return []
    return [word] + [word[i:i + n] for n in (3, 4, 5) for i in range(len(word) - n + 1)]


@dataclass
class ToxicityModel:
    """What the vector of each telling n-gram adds to the logit, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def __post_init__(self):
        self.words: dict[str, float] = {}

    def word_weight(self, word: str) -> float:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            weight, grams = self.weights.get, subwords(word)
            found = self.words[word] = sum([weight(g, 0.0) for g in grams]) / max(1, len(grams))
        return found

    def score(self, text: str) -> float:
        words = text.split()
        try:
            total = sum(map(self.words.__getitem__, words))
        except KeyError:
            total = sum(map(self.word_weight, words))
        return float(1 / (1 + np.exp(-np.clip(self.intercept + total / max(1, len(words)), -60, 60))))


def _without_copies(texts: list[str]) -> list[int]:
    """Positions of texts whose smallest three-word hash is new, so that groups of copies do not
    pass for evidence."""
    seen, kept = set(), []
    for at, text in enumerate(texts):
        words = text.split()
        least = min((zlib.crc32(" ".join(words[i:i + 3]).encode("utf-8", "replace"))
                     for i in range(max(1, len(words) - 2))), default=0)
        if least not in seen:
            seen.add(least)
            kept.append(at)
    return kept


def train(texts: list[str], toxic: list[int], prior: float, dims: int = 4, steps: int = 150,
          rate: float = 0.05, gain: float = 50.0,
          decay: float = 1e-4, telling_from: float = 4.0) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by full-batch Adam.

    ``prior`` is the share of toxic texts where the model is used; training texts may be balanced.
    N-grams that occur as often in either class keep a zero vector. With one class only, or no
    texts, every text scores the prior."""
    kept = _without_copies(texts)
    label = np.array([toxic[i] for i in kept], np.float64)
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    base = float(np.log(prior / (1 - prior)))
    if len(set(label)) < 2:
        return ToxicityModel({}, base)
    # The first reading counts in how many documents of each class an n-gram occurs, which tells
    # whether it carries a signal at all. Only those that do are weighted in the second.
    number: dict[str, int] = {}
    grams_of: dict[str, np.ndarray] = {}
    counts = np.zeros((2, 1 << 16))
    for i, toxic_text in zip(kept, label):
        words = dict.fromkeys(texts[i].split())
        for word in words:
            if word not in grams_of:
                grams_of[word] = np.array([number.setdefault(g, len(number)) for g in subwords(word)], np.int32)
        while len(number) > counts.shape[1]:
            counts = np.pad(counts, ((0, 0), (0, counts.shape[1])))
        if words:
            counts[int(toxic_text), np.unique(np.concatenate([grams_of[word] for word in words]))] += 1
    n1, n0 = label.sum(), len(label) - label.sum()
    f0, f1 = counts[:, :len(number)]
    share = (f1 + f0) / (n1 + n0)
    spread = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-9
    telling = (np.abs(f1 / n1 - f0 / n0) / spread > telling_from) & (f1 + f0 >= 2)
    names = [name for name, told in zip(number, telling) if told]
    if not names:
        return ToxicityModel({}, base)
    place = np.cumsum(telling) - 1
    told_by = {word: (place[grams[telling[grams]]].tolist(), gain / len(grams)) for word, grams in grams_of.items() if telling[grams].any()}
    del number, grams_of, counts
    rows, columns, values = [], [], []
    for row, i in enumerate(kept):
        words = texts[i].split()
        bag: dict[int, float] = defaultdict(float)
        for word, count in Counter(words).items():
            if word in told_by:
                grams, weight = told_by[word]
                for gram in grams:
                    bag[gram] += weight * count / len(words)
        rows.append(np.full(len(bag), row))
        columns.append(np.fromiter(bag, np.int64, len(bag)))
        values.append(np.fromiter(bag.values(), np.float64, len(bag)))
    row, column, value = map(np.concatenate, (rows, columns, values))
    by_column = np.argsort(column, kind="stable")
    starts = np.searchsorted(column[by_column], np.arange(len(names)))

    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (len(names), dims))
    softmax = rng.normal(0, 0.5, (dims, 2))
    bias = np.zeros(2)
    params = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    target = np.stack([1 - label, label], 1)
    balance = np.where(label == 1, 0.5 / n1, 0.5 / n0)[:, None]
    for step in range(1, steps + 1):
        part = vectors[column] * value[:, None]
        mean = np.stack([np.bincount(row, part[:, k], len(label)) for k in range(dims)], 1)
        logits = mean @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - target) * balance
        back = (error @ softmax.T)[row[by_column]] * value[by_column, None]
        slopes = [np.add.reduceat(back, starts) + decay * vectors / len(names) ** 0.5, mean.T @ error, error.sum(0)]
        for p, slope, (first, second) in zip(params, slopes, moments):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            p -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-10)
    weights = gain * (vectors @ (softmax[:, 1] - softmax[:, 0]))
    return ToxicityModel(dict(zip(names, map(float, weights))), float(bias[1] - bias[0]) + base)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks: at most
    ``per_class`` ids of each class, the first by a hash. Rows without text or label teach nothing."""
    ids = labelled_ids(docs, labels.where(F.col("toxic").isin(0, 1)), "toxic")
    counts = {r["toxic"]: r["n"] for r in ids.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = first_by_hash(ids.where("toxic = 0"), per_class).union(first_by_hash(ids.where("toxic = 1"), per_class))
    sample = sorted(sample_texts(docs, chosen), key=lambda r: r["toxic"])
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return train([r["text"] for r in sample], [r["toxic"] for r in sample], prior)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id and score from 0 to 1, one row per input row. Empty and
    null texts get the score of the intercept alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below the threshold."""
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.score
        for batch in slices(batches):
            yield batch.filter(pa.array([score(t.as_py() or "") < threshold for t in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
