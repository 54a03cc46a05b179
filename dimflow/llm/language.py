"""Language of a text by families first, then by the languages within one.

Texts become shares of hashed letter n-grams. A first set of linear support vector machines tells
language families apart; within the winning family, one machine for each pair of languages votes.
Close relatives are thus separated by machines that have seen nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import first_by_hash, sample_texts, slices, stored, text_or_empty

#: Families of closely related languages by their two-letter codes. A code not listed here is a
#: family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

UNDETERMINED = "und"
N_TERMS = 1 << 13

#: ASCII bytes that are no letters, all read as a blank.
BLANKS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def terms(text: str) -> np.ndarray:
    """Damped shares of the text's hashed runs of two and three bytes, letter case ignored."""
    codes = np.frombuffer(b" ".join(text.lower().encode("utf-8", "replace").translate(BLANKS).split()).join((b" ", b" ")),
                          np.uint8).astype(np.uint32)
    pairs = codes[:-1] << 8 | codes[1:]
    triples = pairs[:-1] << 8 | codes[2:]
    hashed = np.concatenate([pairs + 1, triples + (1 << 24)]) * np.uint32(2654435761) >> np.uint32(19)
    found = np.sqrt(np.bincount(hashed, minlength=N_TERMS)[:N_TERMS].astype(np.float32))
    return found / max(1e-9, float(np.linalg.norm(found)))


def machine(rows: np.ndarray, first: np.ndarray, steps: int = 120, decay: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; positive on rows where ``first``
    holds. Both sides weigh the same however many rows they have. The last weight is the intercept."""
    sign = np.where(first, 1.0, -1.0).astype(np.float32)
    share = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(np.float32)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):  # Nesterov's accelerated descent; 2 * 2 bounds the curvature of unit rows with an intercept
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        slope = decay * ahead - 2 * (share * short * sign) @ rows
        latest = ahead - slope / (4 + decay)
        ahead = latest + step / (step + 3) * (latest - weights)
        weights = latest
    return weights


@dataclass
class Ballot:
    """One machine for each pair of classes; each gives its sign's class a vote."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, N_TERMS + 1), np.float32))

    @classmethod
    def of(cls, rows: np.ndarray, names: np.ndarray) -> Ballot:
        classes = sorted(set(names))
        learnt = [machine(rows[np.isin(names, pair)], names[np.isin(names, pair)] == pair[0])
                  for pair in combinations(classes, 2)]
        return cls(classes, np.stack(learnt)) if learnt else cls(classes)

    def winner(self, row: np.ndarray) -> tuple[str, float]:
        """The class with most votes, and how sure the machines are of it: the mean of its chances
        against each other class. Ties go to the surer class, then to the first by name."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        chance = 1 / (1 + np.exp(-4.0 * (self.weights[:, :-1] @ row + self.weights[:, -1])))
        votes, sure = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (a, b), p in zip(combinations(range(len(self.classes)), 2), chance):
            votes[a if p >= 0.5 else b] += 1
            sure[a] += p
            sure[b] += 1 - p
        best = max(range(len(self.classes)), key=lambda c: (votes[c], sure[c], -c))
        return self.classes[best], float(sure[best] / (len(self.classes) - 1))


@dataclass
class LanguageModel:
    families: Ballot | None
    languages: dict[str, Ballot]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 for texts without a letter."""
        if self.families is None or not has_letter(text):
            return UNDETERMINED, 0.0
        row = terms(text)
        family, sure = self.families.winner(row)
        language, surer = self.languages[family].winner(row)
        return language, sure * surer


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    kept = [i for i, text in enumerate(texts) if has_letter(text)]
    if not kept:
        return LanguageModel(None, {})
    rows = np.stack([terms(texts[i]) for i in kept])
    names = np.array([languages[i] for i in kept], object)
    family = np.array([FAMILY_OF.get(name, name) for name in names], object)
    return LanguageModel(Ballot.of(rows, family), {f: Ballot.of(rows[family == f], names[family == f]) for f in sorted(set(family))})


def fit(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from documents (doc_id, text, lang): at most ``per_language`` ids of each language,
    the first by a hash. Rows without text or language teach nothing."""
    ids = stored(docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang").distinct(), "languages")
    chosen = None
    for row in ids.select("lang").distinct().orderBy("lang").collect():
        first = first_by_hash(ids.where(F.col("lang") == row["lang"]), per_language)
        chosen = first if chosen is None else chosen.union(first)
    sample = sample_texts(docs, chosen) if chosen is not None else []
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score, one row per input row. Null
    texts, empty ones and texts without any letter get ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = shared.value.predict
        for batch in slices(batches):
            found = [predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
