"""Byte-pair encoding and decoding with a deterministic automaton over tokens.

A merge list decides which token sequences are encodings: exactly those in which no merge was
left undone. :class:`MergeAutomaton` accepts these sequences. It starts as one state with an arc
for every byte, and each merge ``left + right -> joined`` adds one gadget:

* ``joined`` may stand wherever ``left`` may, and leads where ``right`` led so far;
* ``left`` from now on leads to a copy of its state that has no ``right`` arc.

States are stored as what each gadget changed, so the automaton takes a few numbers per merge;
arcs that texts use are kept in a transition table. A word is encoded by walking the automaton
along the word's bytes, and the single accepted path is its encoding. Decoding emits the label
(the bytes) of each arc.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import slices, text_or_empty

# Unicode white space, as the split pattern of byte-level vocabularies reads it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Contractions, then letters, digits or symbols with one blank before them, then white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

CACHED_WORDS = 500_000
CACHED_ARCS = 1_000_000


def printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files: printable Latin-1 bytes
    stand for themselves, the others take the code points from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """Which token may follow which, from a merge list in order of priority."""

    def __init__(self, parts: dict[int, tuple[int, int]]):
        """``parts``: for each joined token, in merge order, the two tokens it is made of."""
        self.parts = parts
        self.born = {token: step for step, token in enumerate(parts, 1)}
        self.joined = {pair: self.born[token] for token, pair in parts.items()}
        self.arcs: dict[tuple[int, int], bool] = {}
        # A merge whose parts never meet, since earlier merges take them, makes no token.
        self.unused = {token for token, (left, right) in parts.items()
                       if not self._arc(left, right, self.born[token])}

    def _arc(self, last: int, token: int, before: int) -> bool:
        """Whether the state after ``last`` had an arc for ``token`` before the given merge."""
        born, joined = self.born, self.joined
        while True:
            if joined.get((last, token), before) < before:
                return False
            step, last_step = born.get(token, 0), born.get(last, 0)
            if not step and not last_step:
                return True
            if step >= last_step:  # the state that this merge had just made counts, too
                before, token = step + 1, self.parts[token][0]
            else:
                before, last = last_step, self.parts[last][1]

    def follows(self, last: int, token: int) -> bool:
        found = self.arcs.get((last, token))
        if found is None:
            if len(self.arcs) >= CACHED_ARCS:
                self.arcs.clear()
            found = self.arcs[last, token] = self._arc(last, token, len(self.born) + 1)
        return found


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file of the ``tokenizers`` library."""

    def __init__(self, labels: dict[int, bytes], parts: dict[int, tuple[int, int]],
                 special: dict[str, int]):
        self.labels, self.parts, self.special = labels, parts, special
        self._build()

    def _build(self) -> None:
        self.automaton = MergeAutomaton(self.parts)
        names = set(self.special.values())
        self.tokens = {label: token for token, label in self.labels.items()
                       if token not in self.automaton.unused and token not in names}
        self.longest: dict[bytes, int] = {}
        for label in self.tokens:
            start = label[:3]
            self.longest[start] = max(self.longest.get(start, 2), len(label))
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(WORDS)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __getstate__(self):
        return self.labels, self.parts, self.special

    def __setstate__(self, state):
        self.labels, self.parts, self.special = state
        self._build()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocab, byte_of = stored["model"]["vocab"], printable_bytes()
        parts: dict[int, tuple[int, int]] = {}
        for merge in stored["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = vocab[left + right]
            if token in parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            parts[token] = (vocab[left], vocab[right])
        special = {t["content"]: t["id"] for t in stored.get("added_tokens", ())}
        labels = {token: bytes(byte_of[c] for c in name) for name, token in vocab.items() if name not in special}
        labels |= {token: name.encode() for name, token in special.items()}
        return cls(labels, parts, special)

    def encode_word(self, word: bytes) -> list[int]:
        """The automaton's only path along the word's bytes.

        Longer arcs are tried first. At most one path leads to each position, so a position left
        once because nothing led on from it is never entered again."""
        tokens, longest = self.tokens, self.longest.get
        arcs, follows = self.automaton.arcs, self.automaton.follows
        if word in tokens:
            return [tokens[word]]
        size, path, ends, closed = len(word), [], [0], set()
        at, length = 0, len(word)
        while at < size:
            length = min(length, size - at, longest(word[at:at + 3], 2))
            while length:
                token = tokens.get(word[at:at + length])
                if (token is not None and at + length not in closed
                        and (not path or arcs.get((path[-1], token)) or follows(path[-1], token))):
                    break
                length -= 1
            if length:
                path.append(token)
                at += length
                ends.append(at)
                length = size
            else:
                if not path:
                    raise ValueError(f"the vocabulary has no tokens for {word[:50]!r}")
                closed.add(at)
                path.pop()
                ends.pop()
                length, at = at - ends[-1] - 1, ends[-1]
        return path

    def _plain(self, text: str) -> bytes:
        words, pieces = self.words, self.split.findall(text)
        try:
            return b"".join(map(words.__getitem__, pieces))
        except KeyError:
            pass
        if len(words) > CACHED_WORDS:
            words.clear()
        for piece in set(pieces):
            if piece not in words:
                words[piece] = np.array(self.encode_word(piece.encode()), np.int32).tobytes()
        return b"".join(map(words.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Token ids. The strings of special tokens become these tokens."""
        if not self.marks or not any(mark in text for mark in self.special):
            return np.frombuffer(self._plain(text), np.int32)
        return np.concatenate([
            np.array([self.special[part]], np.int32) if part in self.special
            else np.frombuffer(self._plain(part), np.int32) for part in self.marks.split(text)])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode every whole text and decode the tokens again: doc_id, token_ids, decoded.

    Every input row gives one row, repeated rows too. A null text is read as empty and has no
    tokens. Other columns are not needed and left out. The vocabulary is sent to the executors;
    texts stay in their partitions."""
    model = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = model.value
        for batch in slices(batches):
            ids = [coder.encode(text) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                 pa.array(map(coder.decode, ids), pa.string())], ["doc_id", "token_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded string")
