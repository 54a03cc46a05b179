"""Near-duplicates of texts and vectors and the top-k search against all pairs."""

import random

import numpy as np
import pytest

from dimflow.llm import minhash, nearest, vector_copies
from dimflow.llm.components import connected_components


def components(ids, linked):
    """The smallest id reachable from each position over a matrix of links."""
    found = list(ids)
    for _ in ids:
        found = [min(found[j] for j in range(len(ids)) if i == j or linked[i][j]) for i in range(len(ids))]
    return found


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("paired", [24, 2])
def test_text_groups_equal_those_of_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(minhash, "PAIRED", paired)  # with 2, buckets are compared in blocks
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "ONE", "two words", "a b c d e", "a b c d e", "x " * 5000]
    for _ in range(12):  # made-up texts with near copies that differ in more and more words
        words = [str(rng.randrange(10**6)) for _ in range(120)]
        for changes in range(0, 8):
            copy = list(words)
            for at in rng.sample(range(120), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int")

    def shingled(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingled(t) for t in texts]
    linked = [[bool(a and b) and 100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets]
    rows = sorted(minhash.near_duplicates(docs).collect())
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == components(range(len(texts)), linked)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    kept = minhash.without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}


def test_no_texts_make_no_groups(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def vectors(spark):
    """Made-up vectors: tight groups, one large group, equal ones, and rows that take no part."""
    rng = np.random.default_rng(5)
    rows = [(0, None, [1.0] * 8), (1, "a", None), (2, "a", [0.0] * 8), (3, "a", [float("nan")] * 8), (4, "a", [None] + [1.0] * 7),
            (5, "a", [float("inf")] + [1.0] * 7)]
    for group in range(30):
        centre = rng.normal(size=8)
        for _ in range(40 if group == 0 else rng.integers(1, 5)):
            rows.append((len(rows), "ab"[len(rows) % 2], (centre + rng.normal(size=8) * 0.05).tolist()))
    rows += [(len(rows) + i, "a", rows[-1][2]) for i in range(3)]
    return rows, spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")


def test_vector_groups_equal_those_of_all_pairs(spark):
    rows, table = vectors(spark)
    sound = [i >= 6 for i in range(len(rows))]
    unit = np.array([np.array(r[2]) / np.linalg.norm(r[2]) if ok else np.zeros(8) for r, ok in zip(rows, sound)])
    label = np.array([r[1] or "" for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = sorted(vector_copies.near_duplicates(table, least=0.98).collect())
    assert [r.n_links for r in found] == linked.sum(1).tolist()
    assert [r.component_id for r in found] == components(range(len(rows)), linked)


def test_vectors_without_an_id_and_repeated_rows(spark):
    rows = [(1, "a", [1.0, 0.0]), (1, "a", [1.0, 0.0]), (2, "a", [2.0, 0.0]), (None, "a", [1.0, 0.0]), (None, "a", None), (3, "b", [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    found = vector_copies.near_duplicates(table)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (None, 0, None, None), (None, 0, None, None)]
    assert vector_copies.near_duplicates(table.where("false")).count() == 0


def test_search_equals_all_products(spark):
    rows, table = vectors(spark)
    whole = {r[0]: np.floor(256 * np.array(r[2])) for r in rows if r[0] == 0 or r[0] == 2 or r[0] >= 6}
    found = {}
    for row in nearest.top_products(table, table.where("vec_id % 3 = 0"), k=5).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    assert set(found) == {i for i in whole if i % 3 == 0}
    for query, answers in found.items():
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:5]
        assert sorted(answers) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_search_without_or_with_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (50, [2.0]), (51, None)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest.top_products(table, table).collect())) == [(0, 1, 50, 131072), (50, 1, 0, 131072)]
    assert nearest.top_products(table.where("false"), table.where("false")).count() == 0


def test_copies_are_dropped_by_row(spark):
    text, other, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("a", "b", "c"))
    rows = [(5, text), (3, text), (5, other), (7, third), (7, third), (None, third), (None, "d e f"), (None, "d e f"), (8, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = minhash.without_copies(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, text), (5, other), (7, third), (None, "d e f"), (8, None), (8, "")], key=str)
