"""Classifiers, mixing, personal data, page texts and the whole pipeline on small made-up rows."""

import os
import random
import re

import pytest

import corpus_pipeline
from dimflow.llm import html_text, minhash, mixing, personal_data, quality, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def labelled_texts(seed, n=400):
    """Made-up texts of invented words; the toxic ones hold made-up insults, some misspelt."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abdeilmnorst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(10, 60))]
        toxic = int(i % 4 == 0)
        if toxic:
            for _ in range(3):
                insult = rng.choice(["grobzakk", "fluchwurz", "zwickhupf"])
                at = rng.randrange(len(insult))
                words.insert(rng.randrange(len(words)), insult[:at] + rng.choice("xqk") + insult[at + 1:])
        rows.append((i, " ".join(words), toxic))
    return rows


def test_toxicity_finds_unseen_misspellings(spark):
    taught = spark.createDataFrame(labelled_texts(1), "doc_id long, text string, toxic int")
    model = toxicity.fit(taught, taught)
    unseen = labelled_texts(2)
    docs = spark.createDataFrame(unseen + [(1000, None, None), (1001, "", None)], "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == toxic for i, _, toxic in unseen) >= 0.95 * len(unseen)
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    empty = toxicity.fit(taught.limit(0), taught)
    assert toxicity.scored(docs, empty).where("score < 0.5").count() == docs.count()


def test_quality_follows_its_neighbours(spark):
    rng = random.Random(4)

    def rows(n):  # made-up prose, and made-up junk of symbols and repeated words
        good = [" ".join(rng.choices(["The", "old", "mill", "stood", "by,", "a", "river."], k=40)) for _ in range(n)]
        junk = [" ".join(rng.choices(["$$", "x1", "BUY!!", "%%%"], k=40)) for _ in range(n)]
        return [(i, text, int(i < n)) for i, text in enumerate(good + junk)]

    taught = spark.createDataFrame(rows(60), "doc_id long, text string, quality int")
    model = quality.fit(taught, taught)
    unseen = rows(40)
    scores = {r.doc_id: r.score for r in quality.scored(spark.createDataFrame(unseen + [(999, None, 0)], "doc_id long, text string, q int"), model).collect()}
    assert all((scores[i] >= 0.5) == good for i, _, good in unseen) and 0 <= scores[999] <= 1


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([0, 1, 3, 7, 20, 300]), None, rng.choice(["a", "b", "b", "b", "c", None]), 0) for i in range(600)]
    rows.append((600, None, None, "z", 0))
    docs = spark.createDataFrame(rows, COLUMNS)
    found = mixing.mixed(docs).collect()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(order, mixing.source_targets([sizes[s] for s in order], [1, 2, 3, 1, 2], sum(sizes.values()), 3)))
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        source = rows[row.doc_id][3]
        assert row["size"] == len((rows[row.doc_id][1] or "").split()) and row.source_size == sizes[source]
        assert row.target == pytest.approx(targets[source]) and row.taken <= 3 * row["size"]
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes) and len(found) == len(rows)
    assert sorted(found) == sorted(mixing.mixed(docs.repartition(5)).collect())
    assert mixing.mix(docs).count() == sum(r.taken // r["size"] for r in found if r["size"])
    assert mixing.mixed(docs.where("false")).count() == 0


def test_mix_takes_documents_without_id(spark):
    rows = [(None if i % 2 else i, f"t{i}" + " w" * (i % 7), None, "ab"[i % 3 == 0], 0) for i in range(200)]
    docs = spark.createDataFrame(rows, COLUMNS)
    found, taken = mixing.mixed(docs).collect(), mixing.mix(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    for source in "ab":
        words = sum(len(r[1].split()) for r in rows if r[3] == source)
        target = next(r.target for r in found if r.source_size == words)
        assert abs(sum(r.taken for r in found if r.source_size == words) - target) <= 1
        assert abs(sum(len(r.text.split()) for r in taken if r.source == source) - target) <= 1
    assert any(r.doc_id is None for r in taken)


# The strict patterns stated plainly; every hit below is made up for the test.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def strict_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), place, match.end(), kind))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_personal_data_equals_plain_patterns_and_learns_contexts(spark):
    texts = ["1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004", "x@y@z.com a@b..c a.b@c-d.e.f-g@h.i", "+1 (234) 567-890-1234 +12345678", None, "",
             "4111 1111 1111 1111 4111-1111-1111-1111 41111111111111111", "é\U0001F600 me@x.org", "٣٤ 1.1.1.1 +1 2 3 4 5 6 7 8 9",
             "5 " * 3000, "7" * 5000, "a@b" + ".c" * 3000]
    texts += [f"call mobile +1 555 01{i:02d} 777 now" for i in range(40)] + ["call mobile +1 555 7777 7777 77777 now"]
    docs = spark.createDataFrame([(i, t, "e") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    found = personal_data.located(docs).select("doc_id", personal_data.span_text("base").alias("base"),
                                               personal_data.span_text("spans").alias("spans")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.base == strict_spans(texts[row.doc_id] or "")
        assert set(row.base.split(",")) <= set(row.spans.split(",")) or not row.base
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[6] == "é\U0001F600 [email]" and masked[4] == "" and masked[3] is None


def test_personal_data_is_found_by_its_contexts(spark):
    # Numbers and addresses are made up for the test.
    texts = [f"Please call +1 (415) 555-{i:04d} today" for i in range(30)] + [f"server 10.0.{i}.7 is up" for i in range(30)]
    texts += [f"invoice {4000000 + 37 * i} was paid" for i in range(30)] + ["invoice +1 415 555 0000 was paid"]
    unseen = {"Please call (415) 555-2671 today": "phone:12:26", "They call: 0415/5552672.": "phone:11:23", "call:(415) 555 2673": "phone:5:19",
              "call (415) 555-2674 a@b.org": "phone:5:19,email:20:27", "server 2001:db8::7 is up": "ip:7:18",
              "server fdab:cafe:1::2 is up": "ip:7:21",
              "invoice 4155552671 was paid": "", "call 12 times": "", "in 2024 (415) 555-2675": ""}
    docs = spark.createDataFrame(list(enumerate([*texts, *unseen])), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.located(docs).select("doc_id", personal_data.span_text("spans").alias("spans")).collect()}
    assert {text: found[len(texts) + i] for i, text in enumerate(unseen)} == unseen
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[len(texts)] == "Please call [phone] today"


def test_personal_data_in_very_long_texts(spark):
    # Addresses and numbers are made up for the test.
    lines = [f"{i}.25, {i * 7} {i % 90}.5;" + (f" mail a{i}@x.org or 10.0.{i % 300}.7" if i % 50 == 0 else "") for i in range(40000)]
    texts = ["\n".join(lines), " ".join(f"{i}.5" for i in range(40000)) + " +1 415 555 2671", "4111 1111 1111 1111, " * 5000, "é" * 5000 + " a@b.org " + "é" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.located(docs).select("doc_id", "base", personal_data.span_text("base").alias("spans")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.spans == strict_spans(texts[row.doc_id])
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[2] == "[card], " * 5000 and masked[3] == "é" * 5000 + " [email] " + "é" * 5000
    assert "@" not in masked[0] and masked[0].count("[email]") == 800 and masked[0].endswith("\n" + lines[-1])


def test_columns_of_any_name_pass_the_filters(spark):
    names = ["row", "_row", "doc", "spans", "piece", "text_hash", "times", "_times", "_copy", "size", "component_id", "Col.1"]
    docs = spark.createDataFrame([(i, f"call a{i}@b.org {i} now", "s", *names) for i in range(4)], ["doc_id", "text", "source", *names])
    for step in (minhash.without_copies, personal_data.without_personal_data, mixing.mix):
        kept = step(docs)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len(rows) == 4 and all(list(r)[3:] == names for r in rows)


PAGE = """<html><head><title>No</title><script>var t = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>First
 line of the <b>text</b>.<p>Second &#233;<!-- <p>no</p> --></article><section class="comments"><p>I liked it a lot, says a reader.</p></section>
<footer>&copy; someone</footer></body></html>"""


def test_page_texts(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "<p>" * 5000, "x"), (4, "u", "<div" * 5000, "x")],
                                  "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in html_text.extracted(pages).collect()}
    assert found[1] == "A & B\nFirst line of the text.\nSecond é"
    assert found[2] == "" and found[3] == "" and len(found) == 4


@pytest.mark.parametrize("start", [
    "<head><title>No</title><body>", "<head><title>No</title><script>'<p>'</script><meta charset=utf-8>", "<head><title>No</title></head><body><button>",
    "<body><select>", '<body><svg class="x"/>', "<body><svg /><svg><text>No</text></svg>", "<body><svg><svg><text>No</text></svg><text>No</text></svg>",
    "<body><button><button>No</button>", "<body><script>'</button>'</script><iframe>", "<title-bar></title-bar><style-guide>"])
def test_page_text_follows_unclosed_elements(start):
    page = f"<html>{start}<article><p>First line.</p><button>No</button><svg><text>No</text></svg><p>Second line.</p></article></html>"
    assert html_text.main_text(page) == "First line.\nSecond line."


PROSE = "The old mill stood by the river, and it was not the only one that the people of the town had built."


@pytest.mark.parametrize("page, text", [
    ('<article><header class="entry-header"><h1>Title</h1></header><p>{0}</p></article>', "Title\n{0}"),
    ('<article><p>{0}</p><h2 id="related-work">Related work</h2><p>{0}</p></article>', "{0}\nRelated work\n{0}"),
    ('<article><section id="search-algorithms"><h2>Search</h2><p>{0}</p></section></article>', "Search\n{0}"),
    ("<body><form action=/><nav><a href=/>Home</a></nav><h1>Title</h1><p>{0}</p><p>{0}</p></form></body>", "Title\n{0}\n{0}"),
    ("<form><article><p>{0}</p></article></form>", "{0}"),
    ("<article><p>{0}</p><p><a href=/s>Source of the figures</a></p></article><footer>Imprint</footer>", "{0}\nSource of the figures"),
    ("<article><p>{0}</p><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul></article>", "{0}"),
    ('<article><p>{0}</p><div class="comments-area"><p>{0}</p></div><div class="ad-box">{0}</div><form><p>Your mail</p></form><p>End.</p></article>', "{0}\nEnd."),
])
def test_names_and_forms_within_an_article(page, text):
    assert html_text.main_text(page.format(PROSE)) == text.format(PROSE)


def test_page_text_without_tags_behind_its_head():
    text = "The rest of the page is plain text, and it is long enough to be the main text of the page."
    assert html_text.main_text(f"<head><title>No</title>{text}") == text
    assert html_text.main_text(f"<p>{text}</p><script>var t = '<p>{text}") == text


def test_pipeline_keeps_the_columns_of_documents_up_to_the_tokens(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0
        assert stage(spark, docs.where("false"), tables).count() == 0
    assert corpus_pipeline.run(spark, tables).where("n_tokens > 0").count() > 0
