"""Stretches of text that repeat themselves at a fixed distance of words.

A run is a stretch of words with period q, at least twice as long as q, that no neighbouring word
extends. Runs are found with a suffix automaton over the words. Its suffix links form a tree in
which each node stands for words seen earlier. As words are read in turn, the path from the root
to the newest prefix takes the colour of that prefix; a segment of the path that still had the
colour of an earlier prefix says how many last words both share. If they lie no further apart than
they share, the words form a square, and the square extends to a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import slices, text_or_empty

RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix."""
    follow: list[dict[int, int]] = [{}]
    link, length, ends = [-1], [0], []
    last = 0
    for word in words:
        new = len(link)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            known = follow[at][word]
            if length[known] == length[at] + 1:
                link[new] = known
            else:
                copy = len(link)
                follow.append(follow[known].copy())
                link.append(link[known])
                length.append(length[at] + 1)
                link[known] = link[new] = copy
                while at >= 0 and follow[at].get(word) == known:
                    follow[at][word] = copy
                    at = link[at]
        ends.append(new)
        last = new
    return link, length, ends


def chains(link: list[int], length: list[int]) -> tuple[list[int], list[int]]:
    """Cut the link tree into chains, each going on to the child with most nodes below it: the
    top of each state's chain. A path to the root meets few chains, as in a link-cut tree whose
    preferred children are fixed, which they can be since the tree is complete."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size = [1] * len(link)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    heavy = [-1] * len(link)
    for state in order[1:]:
        above = link[state]
        if heavy[above] < 0 or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """All runs of a list of words: start, length and smallest period, in order."""
    link, length, ends = suffix_automaton(words)
    top = chains(link, length)
    # The coloured segments of each chain, the highest last: the length of the segment's lowest
    # state, and the position of the prefix that coloured it.
    segments: dict[int, list[tuple[int, int]]] = {}
    found, known_until = [], {}
    for position, state in enumerate(ends):
        while state > 0:
            reach, stack = length[state], segments.setdefault(top[state], [])
            while stack:
                low, earlier = stack[-1]
                shared, period = min(low, reach), position - earlier
                if period <= shared and known_until.get(period, -1) < position:
                    end = position + 1
                    while end < len(words) and words[end] == words[end - period]:
                        end += 1
                    start = position - period - shared + 1
                    found.append((start, end - start, period))
                    known_until[period] = end - 1
                if low <= reach:
                    stack.pop()
                if low >= reach:
                    break
            stack.append((reach, position))
            state = link[top[state]]
    return sorted(found)


def repeating_stretches(words: list[bytes], least: int) -> Iterator[tuple[int, int]]:
    """Start and end of stretches outside of which no run of at least ``least`` words can lie.

    In a run, each gram of k words occurs again one period on or back, but for at most k - 1 grams
    in its middle. Where k grams in a row occur only once in the text, no run passes."""
    k = max(1, min(4, least // 2))
    if len(words) < max(2, least):
        return
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    grams = np.zeros(len(words) - k + 1, np.int64)
    for i in range(k):
        grams = grams * 1_000_003 + codes[i:len(words) - k + 1 + i]
    order = np.argsort(grams)
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    repeated = np.unique(np.concatenate([order[again], order[again + 1]]))
    if len(repeated):
        cuts = np.flatnonzero(np.diff(repeated) > k)
        for first, last in zip(repeated[np.append(0, cuts + 1)].tolist(), repeated[np.append(cuts, -1)].tolist()):
            if last + k - first >= least:
                yield first, last + k


def analysed(text: bytes, least: int) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text and the text without their repetitions, its words joined by one blank."""
    words = text.split()
    runs = [(first + start, length, period) for first, end in repeating_stretches(words, least)
            for start, length, period in runs_of(words[first:end]) if length >= least]
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words)


def with_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The runs of every whole text (doc_id, text) that have at least ``least`` words: doc_id, runs
    (start counted in words from 0, length, period) by start and period, and ``collapsed``, the text
    in which every run keeps its first period only.

    Words are what ASCII white space separates. Null and empty texts have no runs and an empty
    collapsed text. One row per input row; other columns are left out. Memory grows with the longest
    stretch that repeats itself, some 1 kB a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in slices(batches, 64):
            found = [analysed(text.as_py(), least) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([runs for runs, _ in found], runs_type),
                 pa.array([collapsed for _, collapsed in found], pa.binary())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().cast("binary").alias("text"))
    return (rows.mapInArrow(run, f"doc_id long, runs {RUN_TYPE}, collapsed binary")
            .withColumn("collapsed", F.decode("collapsed", "utf-8")))
