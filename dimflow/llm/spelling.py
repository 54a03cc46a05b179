"""Spelling variants of frequent words: pairs one edit apart, and the form each variant stands for.

Every word is cut by two pivots, bigrams that do not overlap and are rare among all words. One edit
leaves at least one pivot whole, and with it all of the word on its far side. So a word's pivots
are looked up among the rarest bigrams of the other words, each along with the text that must be
equal around it, at a place that the edit can have moved by one at most.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import stored, text_or_empty

#: Words are runs of the letters A to Z and of the accented Latin ones, the signs among them included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")

#: Rarest bigrams of a word that another word's pivots are compared with: two for the one edit
#: that may destroy as many, and one more.
PREFIX = 3

COUNTED_WORDS = 200_000


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs in the whole texts, A to Z read
    as small letters: word, n. Each task adds up its own words before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # On bytes, lower() changes the letters A to Z alone.
                counts.update([w for w in WORD.findall(text.as_py().lower().decode()) if len(w) >= shortest])
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(text_or_empty().cast("binary").alias("text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """Every bigram's place by the number of words it is in, the rarest first. There are at most
    8,100, since words are made of 90 letters."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    return {r["gram"]: i for i, r in enumerate(grams.groupBy("gram").count().orderBy("count", "gram").collect())}


def cheapest_apart(places: list[int], cost: dict[int, int], number: int = 2) -> tuple[int, ...]:
    """The ``number`` bigrams of least total cost that do not overlap, by their places.

    Row k of the table holds, for the first j places, the cheapest choice of k bigrams among them."""
    table = [[(0, ())] * (len(places) + 1)] + [[(float("inf"), ())] for _ in range(number)]
    for place in places:
        before = bisect_right(places, place - 2)
        for k in range(1, number + 1):
            total, chosen = table[k - 1][before] if before < len(table[k - 1]) else (float("inf"), ())
            table[k].append(min(table[k][-1], (total + cost[place], chosen + (place,))))
    return table[number][-1][1]


def rare_places(word: str, ranks: dict[str, int]) -> tuple[list[int], dict[int, int], int]:
    """Places of the word's rarest bigrams, the rank at each, and the highest of these ranks."""
    rank = {i: ranks[word[i:i + 2]] for i in range(len(word) - 1)}
    highest = sorted(rank.values())[PREFIX - 1]
    return [i for i in rank if rank[i] <= highest], rank, highest


def pivot_keys(word: str, ranks: dict[str, int]) -> tuple[int, list[str]]:
    """The highest of the word's rare ranks, and what a word one edit away has in common with it:
    all before the second pivot, all behind the first, or both outer parts with the pivots."""
    places, rank, highest = rare_places(word, ranks)
    a, b = cheapest_apart(places, rank)
    between = [f"{word[:a + 2]}*{word[b:]}"] if b > a + 2 else []
    return highest, [f"{word[:b]}*", f"*{word[a + 2:]}", *between]


def index_keys(word: str, ranks: dict[str, int]) -> tuple[int, list[str]]:
    """The same for each way in which another word's pivots can meet this word's rare bigrams."""
    places, _, highest = rare_places(word, ranks)
    heads = [f"{word[:i]}*" for i in range(places[0] + 2, len(word))]
    tails = [f"*{word[i:]}" for i in range(1, places[-1] + 1)]
    both = {f"{word[:a + 2]}*{word[b:]}" for a in places for b in places if b >= a + 2}
    return highest, heads + tails + sorted(both)


def keyed(words: DataFrame, ranks: dict[str, int], keys) -> DataFrame:
    """One row per key of each word, with the highest of its rare ranks and a bit per letter."""
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [keys(word.as_py(), shared.value) for word in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.string()))],
                ["word", "n", "letters", "highest", "keys"])

    letters = F.expr("aggregate(split(word, ''), 0L, (bits, c) -> bits | shiftleft(1L, pmod(ascii(c), 64)))")
    return (words.select("word", "n", letters.alias("letters"))
            .mapInArrow(run, "word string, n long, letters long, highest int, keys array<string>")
            .select("word", "n", "letters", "highest", F.explode("keys").alias("key")))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of different words (word, n) one inserted, deleted or replaced letter apart, in both
    directions: word, near, near_n. Words have at least four letters.

    The sides are joined by sorting. Spark judges their size by the stored words, not by the many keys of
    each word, and would gather the keys in the driver's memory to broadcast them."""
    ranks = bigram_ranks(words)
    left = keyed(words, ranks, pivot_keys).alias("l")
    right = keyed(words, ranks, index_keys).alias("r")
    # A pivot that survives the edit is among the other word's rarest only if these go as far.
    meet = F.expr("l.key = r.key AND l.highest <= r.highest AND abs(length(l.word) - length(r.word)) <= 1 "
                  "AND bit_count(l.letters ^ r.letters) <= 2 AND l.word != r.word AND levenshtein(l.word, r.word, 1) = 1")
    pairs = left.join(right.hint("merge"), meet).select(F.col("l.word").alias("word"), F.col("l.n").alias("n"),
                                          F.col("r.word").alias("near"), F.col("r.n").alias("near_n"))
    return pairs.union(pairs.select("near", "near_n", "word", "n")).drop("n").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """Where each word ends that follows its form, the form's own form, and so on: word, root. Each
    pass doubles the steps taken; counts grow along the way, so there are no circles."""
    while True:
        ahead = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        further = stored(forms.join(ahead.hint("merge"), "form", "left").select("word", F.coalesce("next", "form").alias("form"), "next"), "roots")
        forms = further.select("word", "form")
        if further.where("next IS NOT NULL").isEmpty():
            return forms.withColumnRenamed("form", "root")


def variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The frequent words of all whole texts and the form that each is a variant of.

    Words count from ``shortest`` letters and ``least`` occurrences on. A word's form is the most
    frequent word one edit away (of equal ones the first in code-point order) if that occurs at
    least ``times`` as often; its root is found by following forms to the end, and is the word
    itself if it has no form. Returns word, form, root, n, n_near (words one edit away) and form_n.
    Null texts hold no words."""
    words = stored(word_counts(docs, shortest).where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    found = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    judged = stored(words.join(found.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")), "variants")
    ends = roots(judged.where("form IS NOT NULL").select("word", "form"))
    return judged.join(ends.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
