"""Languages, periodic runs and spelling variants, against brute force on small made-up texts."""

import random

from pyspark.sql import functions as F

from dimflow.llm import language, periodic, spelling
from dimflow.llm.common import stored


def brute_runs(words, least):
    """Every stretch with a smallest period that repeats and that no neighbour extends."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smallest = next(p for p in range(1, period + 1) if all(words[i] == words[i - p] for i in range(start + p, end)))
            if end - start >= max(least, 2 * period) and smallest == period:
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = rng.choices("abc"[:rng.randrange(1, 4)], k=rng.randrange(0, 40))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choices("abcdefgh", k=rng.randrange(1, 9)) * rng.randrange(2, 5)
        least = rng.choice([2, 5, 8, 12])
        runs, collapsed = periodic.analysed(" ".join(words).encode(), least)
        assert sorted(runs) == brute_runs(words, least)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_of_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, "one two three " * 5), (3, "one two three " * 5), (None, "a b\n" * 12), (4, f"{long} {long}")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic.with_runs(docs).collect()}
    assert found[1].runs == found[2].runs == [] and found[1].collapsed == ""
    assert [tuple(r) for r in found[3].runs] == [(0, 15, 3)] and found[3].collapsed == "one two three"
    assert [tuple(r) for r in found[None].runs] == [(0, 12, 1)] and found[None].collapsed == "a b"
    assert [tuple(r) for r in found[4].runs] == [(0, 60_000, 30_000)] and found[4].collapsed == long
    assert periodic.with_runs(docs.limit(0)).count() == 0


def one_edit(a, b):
    """Whether a and b differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_variants(counts, times):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = (best if best and counts[best] >= times * n else None, len(near))
    return out


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(700):
        word = "".join(rng.choices("abéÿ", k=rng.randrange(5, 9)))
        texts += [word if rng.random() < 0.5 else word.upper().replace("É", "é").replace("Ÿ", "ÿ")] * rng.choice([1, 2, 5, 30, 150])
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, "-".join(texts[i::50]), None) for i in range(50)] + [(50, None, None), (51, "", None)],
                                 "doc_id long, text string, word string")
    counts = {}
    for t in texts:
        word = t.replace("A", "a").replace("B", "b")
        counts[word] = counts.get(word, 0) + 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = brute_variants(counts, 5)
    found = {r.word: r for r in spelling.variants(docs).collect()}
    assert {w: (r.form, r.n_near) for w, r in found.items()} == expected and len(found) > 100
    assert sum(r.form is not None for r in found.values()) > 20
    for word, r in found.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert (r.root, r.n, r.form_n) == (root, counts[word], counts.get(r.form))
    assert spelling.variants(docs.where("doc_id >= 50")).count() == 0


def test_word_pairs_are_not_broadcast(spark, capsys):
    words = stored(spark.range(100_000, 102_000).select(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("word"), "id")
                   .withColumnRenamed("id", "n"), "words")
    spelling.near_pairs(words).explain()
    docs = words.select(F.col("n").alias("doc_id"), F.repeat(F.concat("word", F.lit(" ")), 5).alias("text"))
    spelling.variants(docs).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 3 and "Broadcast" not in plans


SYLLABLES = {"en": "the and ing tion was ly er of", "de": "der und sch ung ein keit lich ö", "fr": "les des eau ou é que ai è",
             "es": "los ción que ar ñ el mente ó"}


def spoken(code, rng, words):
    """Made-up words of a language's typical syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[code].split(), k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    taught = [(i, spoken(code, rng, rng.randrange(3, 80)), code) for i, code in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(taught + [(900, None, "en"), (901, "12 %", "de"), (None, "text", None)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert sorted(model.families.classes) == ["germanic", "romance"]
    unseen = [(i, spoken(code, rng, rng.randrange(4, 60)), code) for i, code in enumerate(list(SYLLABLES) * 50)]
    odd = [(1000, None, None), (1001, "", None), (1002, "42 !", None), (1003, "der und " * 100_000, None)]
    found = {r.doc_id: r for r in language.predicted(spark.createDataFrame(unseen + odd, "doc_id long, text string, score string"), model).collect()}
    assert sum(found[i].lang_pred == code for i, _, code in unseen) >= 0.97 * len(unseen)
    assert [found[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_with_little_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "hello there", "en"), (2, "good day", "en"), (3, "hm", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.predicted(docs, language.fit(docs)).collect()} == {"en"}
    assert {r.lang_pred for r in language.predicted(docs, language.fit(docs.limit(0))).collect()} == {"und"}
