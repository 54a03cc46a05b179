"""Word splitting and counts against a plain-Python count; time helpers against fixed examples
in a session whose zone is not the shop's."""

import random
from collections import Counter

import oracles
import pytest

from dimflow.functions import timefmt
from dimflow.operators import words

# Lines made up for the test: blanks, tabs, CR, punctuation, Unicode.
ODD_LINES = ["a  b  ", " x", "", "   ", "Word word word.", "tab\there\r", "张三 李四 张三",
             "emoji 😀 😀", "ｆｕｌｌ width", "end ", "a,b (c)", "a" + " a" * 50]


def test_split_matches_java_rules(spark):
    df = spark.createDataFrame(list(enumerate(ODD_LINES)), "seq bigint, line string")
    got = {}
    for r in words.words(df).collect():
        got.setdefault(r.seq, []).append((r.position, r.word))
    for seq, line in enumerate(ODD_LINES):
        expect = list(enumerate(oracles.split_words(line)))
        assert sorted(got.get(seq, [])) == expect, line


def test_counts_and_running_counts(spark):
    rnd = random.Random(11)
    vocab = ["the"] * 30 + ["a", "b", "", "C", "c."]
    lines = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 8))) for _ in range(300)]
    lines += ODD_LINES
    df = spark.createDataFrame(list(enumerate(lines)), "seq bigint, line string").repartition(4)
    occurrences = [(s, p, w) for s, line in enumerate(lines) for p, w in enumerate(oracles.split_words(line))]
    totals = Counter(w for _, _, w in occurrences)
    w = words.words(df)
    assert {r.word: r.cnt for r in words.word_count(w).collect()} == dict(totals)
    seen = Counter()
    expect = {}
    for s, p, word in sorted(occurrences):
        seen[word] += 1
        expect[(s, p)] = (word, seen[word])
    for blocks in (1, 3, 64):
        got = {(r.seq, r.position): (r.word, r.cnt) for r in words.word_count_running(w, blocks).collect()}
        assert got == expect
    recs = {r.key: r.value for r in words.topic_records(words.word_count(w)).collect()}
    assert recs["the"] == f"(the,{totals['the']})" and recs[""] == f"(,{totals['']})"


def test_document_lines(spark):
    docs = spark.createDataFrame([(1, "a b\n\nc "), (2, ""), (3, None), (4, "x\n")], "doc_id int, text string")
    lines = sorted((r.doc_id, r.line_no, r.line) for r in words.document_lines(docs).collect())
    assert lines == [(1, 0, "a b"), (1, 1, ""), (1, 2, "c "), (2, 0, ""), (4, 0, "x"), (4, 1, "")]


@pytest.fixture()
def other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_time_helpers_ignore_session_zone(spark, other_zone):
    df = spark.createDataFrame([("2023-07-05 01:01:01", "2023-07-05", 1688490061000),
                                ("2024-02-30 00:00:00", "2024-02-30", 1688490061999),
                                ("2024-03-05", "bad", -1),
                                (None, None, None)],
                               "t string, d string, ms bigint")
    rows = df.select(timefmt.date_time_to_ts("t").alias("a"), timefmt.date_to_ts("d").alias("b"),
                     timefmt.ts_to_date("ms").alias("c"), timefmt.ts_to_date_time("ms").alias("e"),
                     timefmt.ts_to_partition("ms").alias("f")).collect()
    assert tuple(rows[0]) == (1688490061000, 1688486400000, "2023-07-05", "2023-07-05 01:01:01", "20230705")
    assert tuple(rows[1]) == (None, None, "2023-07-05", "2023-07-05 01:01:01", "20230705")
    assert tuple(rows[2]) == (None, None, "1970-01-01", "1970-01-01 07:59:59", "19700101")
    assert tuple(rows[3]) == (None, None, None, None, None)
