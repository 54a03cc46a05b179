"""The main text of web pages by two passes of rules over their blocks.

A page is cut into blocks at the tags that end a line. The first pass judges each block by where
it stands, its length, the share of its words inside links and the share of stop words. Short
blocks are often left open. In the second pass they take the label of the nearest decided
neighbours; those within an article look at its other blocks only.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import slices

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that it for was on are as with his they at be this from have or by one had not but what all were
der die und das den von zu ist mit des sich auf für nicht ein eine als auch es an werden aus er hat dass sie nach
le la les et des en un une du que est pour dans qui sur pas au par il plus avec ce se ne sont
el los las de y que en un una por con no para su al lo como más pero sus le ya o este
""".split())

# Elements whose content is never text. In the first, tags are no tags, so that without an end tag
# they last up to the end of the page.
RAW = "script|style|textarea"
HIDDEN = frozenset("noscript template svg math iframe object select button canvas audio video".split())
# Elements that can stand in a head. Its end tag is optional; any other element ends it, too.
IN_HEAD = frozenset("html head title meta link base basefont bgsound noframes noscript template".split())
# Elements that hold what surrounds an article.
AROUND = frozenset("nav header footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
HOLDERS = AROUND | MAIN | frozenset("body div section ul ol dl table figure fieldset details".split())
BREAKS = HOLDERS | frozenset("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption figcaption blockquote
pre address hr legend summary center hgroup search html""".split())
# Words of class, id and role that mark menus, notices, adverts, forms and reader comments.
MARKS = r"""(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|
modal|overlay|newsletter|subscri\w*|signup|login|share|sharing|social|related|recommend\w*|sidebar|widget|menu|nav|navbar|
navigation|breadcrumbs?|pagination|pager|footer|header|masthead|toolbar|comments?|disqus|replies|search|contentinfo|
complementary|alert|skip|tags?|toc)""".replace("\n", "")
MARKED = re.compile(rf"(?:^|[\s_-]){MARKS}(?=$|[\s_-])", re.I)
# Within an article, names also tell sections by their subject ("related-work"). There, only names made
# of nothing but marks and words for parts of a page count.
PARTS = r"(?:area|articles|bar|block|body|bottom|box|buttons?|container|content|form|inline|inner|items?|links?|list|outer|posts|row|section|slot|top|unit|wrap|wrapper)"
MARKED_INSIDE = re.compile(rf"(?:^|\s)(?:{PARTS}[_-]+)*{MARKS}(?:[_-]+(?:{MARKS}|{PARTS}|\d+))*(?=$|\s)", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
UNSEEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# What a tag matched is not given back, so that pages of unclosed tags take no longer than others.
TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])(?:[^<>"']|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|"""
                 r"""<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>""", re.S | re.I)


@dataclass
class Block:
    """The text of a block, how much of it is linked, and where it stands."""

    around: bool
    main: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def hidden_ends(tags: list[re.Match[str]]) -> dict[int, int]:
    """The places of the start tags of hidden elements, each with the place of its end tag. Without
    one, only the tag itself is no text."""
    open_tags: dict[str, list[int]] = {}
    ends = {}
    for i, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if name not in HIDDEN:
            continue
        if not tag[2]:
            if not (name in ("svg", "math") and tag[4].endswith("/")):
                open_tags.setdefault(name, []).append(i)
        elif open_tags.get(name):
            ends[open_tags[name].pop()] = i
    return ends


def page_forms(tags: list[re.Match[str]]) -> set[int]:
    """The start tags of forms that hold an article, a title or several paragraphs. Some sites wrap
    whole pages in one form."""
    weight, starts, found = 0, [], set()
    for i, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if name == "form" and not tag[2]:
            starts.append((i, weight))
        elif name == "form" and starts:
            start, before = starts.pop()
            found |= {start} if weight - before >= 3 else set()
        elif not tag[2]:
            weight += 3 if name in MAIN or name == "h1" else name == "p"
    return found | {start for start, before in starts if weight - before >= 3}


def blocks(page: str) -> Iterator[Block]:
    """Cut a page at its block tags. Line breaks within a block are white space; unclosed and
    misnested tags end with the element around them."""
    open_elements: list[tuple[str, bool, bool]] = []
    in_link, heading, at = False, False, 0
    in_head, in_title, hidden_to = False, False, -1
    block = Block(False, False, False)
    tags = list(TAG.finditer(page))
    ends, wrappers = hidden_ends(tags), page_forms(tags)
    for i, tag in enumerate(tags):
        piece = page[at:tag.start()]
        at = tag.end()
        if i <= hidden_to:
            continue
        hidden_to = ends.get(i, -1)
        if in_head and not in_title and piece.strip():
            in_head = False
        if piece and not in_title:
            block.parts.append(piece)
            block.linked += len(piece.strip()) if in_link else 0
        name = (tag[3] or "").lower()
        if name == "head":
            in_head, in_title = not tag[2], False
        elif in_head and name == "title":
            in_title = not tag[2]
        elif in_head and name and not tag[2] and name not in IN_HEAD:
            in_head = in_title = False
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            block.parts.append(" ")
        elif name in BREAKS:
            yield block
            in_link = False
            if name in HOLDERS:
                if not tag[2]:
                    around, main = open_elements[-1][1:] if open_elements else (False, False)
                    names = " ".join("".join(n) for n in NAMED.findall(tag[4]))
                    # An article's own header holds its title.
                    title = main and name == "header"
                    marked = name not in MAIN and name != "body" and not title and (MARKED_INSIDE if main else MARKED).search(names)
                    around = around or bool(UNSEEN.search(tag[4]) or marked or name in AROUND and not title and i not in wrappers)
                    open_elements.append((name, around, main or name in MAIN))
                elif any(name == element[0] for element in open_elements):
                    while open_elements.pop()[0] != name:
                        pass
            heading = not tag[2] and name in ("h1", "h2", "h3", "h4", "h5", "h6")
            around, main = open_elements[-1][1:] if open_elements else (False, False)
            if name not in HOLDERS and not tag[2] and tag[4]:
                names = " ".join("".join(n) for n in NAMED.findall(tag[4]))
                around = around or bool(UNSEEN.search(tag[4]) or not heading and (MARKED_INSIDE if main else MARKED).search(names))
            block = Block(around, main, heading)
    if not in_title:
        block.parts.append(page[at:])
    yield block


def first_label(block: Block, text: str) -> bool | None:
    """True for main text, False for what surrounds it, None for short blocks left open."""
    if block.around:
        return False
    links = block.linked / len(text)
    if links > 0.5:
        return (True if len(text) > 200 else None) if block.main else False
    words = text.lower().split()
    stops = sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words)
    if block.main:
        return True if stops >= 0.15 or len(text) >= 70 else None
    if len(text) >= 70 and links <= 0.2:
        return True if stops >= 0.15 or len(text) >= 200 else None
    return None


def decided_before(found: list[tuple[Block, str]], labels: list[bool | None]) -> list[bool | None]:
    """For each block the label of the nearest decided one before it; for one in an article, of the
    nearest in an article."""
    near, last = [], {True: None, False: None}
    for (block, _), label in zip(found, labels):
        near.append(last[block.main])
        if label is not None:
            last[False] = label
            last[True] = label if block.main and not block.around else last[True]
    return near


def main_text(page: str) -> str:
    """Text blocks of the article, one per line; empty if there is none."""
    found = [(block, text) for block in blocks(page) if (text := block.text())]
    labels = [first_label(block, text) for block, text in found]
    # One linked line can belong to an article. Several in a row are a menu.
    linked = [block.main and block.linked > 0.5 * len(text) and label is None for (block, text), label in zip(found, labels)]
    labels = [False if here and (before or after) else label
              for label, before, here, after in zip(labels, [False, *linked], linked, [*linked[1:], False])]
    has_main = any(block.main and not block.around and label is not False for (block, _), label in zip(found, labels))
    behind, ahead = decided_before(found, labels), decided_before(found[::-1], labels[::-1])[::-1]
    lines = []
    for (block, text), label, before, after in zip(found, labels, behind, ahead):
        good = label
        if label is None and block.main:
            good = before is not False or after is not False
        elif label is None:
            # Between text and surroundings, only a heading goes with the text that follows it.
            good = bool(after) if block.heading else before is not False and after is not False and bool(before or after)
        if good and (block.main or not has_main):
            lines.append(text)
    return "\n".join(lines)


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text, a row per input row.
    Null and empty pages have an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([main_text(p.as_py()) for p in batch.column(2)], pa.string())],
                ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).mapInArrow(
        run, "page_id long, url string, text string")
