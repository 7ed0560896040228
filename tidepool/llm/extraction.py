"""Main text of web pages: each host's pages are compared slot by slot, and frame slots are left out.

A page is cut into blocks of text.  A slot is the path of container elements around a
block, each with its classes and its number among equal siblings; paragraphs, headings and
list items belong to the slot of their container, so one that recurs never counts alone.
Over all different pages of a host, a slot that most of them have belongs to the frame if

* it holds the same text on all of them,
* most of its text stands in links, or
* it is one short field, such as a date or an author, without a sentence or heading.

The slot with the most text on most of its pages is never frame.  Copies of a page count once.

Elements that are named as frame parts, and forms, are left out on each page by themselves:
adverts, notices and reader comments always, others (a sidebar, a form) unless they hold the
slot with the most text.  A part named as a header keeps its headings.  Where a page marks
its article, only what stands inside is looked at.  Slots are summed up by ordinary aggregates, whatever the size
of a host.  Null and empty pages have an empty text.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.runtime import cut_lineage

PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A tag; quotes enclose a value only right after its equals sign.  One that never ends takes the rest of the page.
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)"
    r"|<[!?][^>]*>|[^<]+|<", re.I | re.S)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second kind.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split())
SKIPPED = frozenset("head nav footer aside button dialog iframe object menu".split())
# Names of classes, ids and roles: parts that never hold the article, parts that may, and those whose headings may be its own.
FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus newsletter notice notices "
    "popup promo promotion respond sponsor sponsored subscribe".split())
FRAME_NAMES = frozenset(
    "breadcrumb breadcrumbs footer menu modal nav navbar navigation related share sharing sidebar social toolbar widget".split())
HEADER_NAMES = frozenset("banner header masthead".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text belongs to the slot of the container around them.
FLOWING = HEADINGS | frozenset("p li dt dd blockquote pre figure figcaption address tr th".split())
MAIN = frozenset(("article", "main"))
SENTENCE = re.compile(r"[.!?…](?:[\"'”’»)]*)(?:\s|$)|[。！？]")
MOST_PAGES = 0.5
FEWEST_PAGES = 3
PAGE = 0


class Part(NamedTuple):
    """The outermost element around a text that is named as a part of the frame."""

    slot: str = ""
    foreign: bool = False  # never holds the article
    header: bool = False


class Element(NamedTuple):
    """An open element: ``part`` is its place in an element named as a part of the frame."""

    tag: str
    slot: str
    hidden: bool
    article: int  # 0 inside a marked article, 1 if that stands in a skipped element, 2 outside of any
    part: Part
    children: Counter


class Block(NamedTuple):
    slot: str
    article: int
    part: Part
    text: str
    linked: int  # characters in links
    heading: bool


def inner(around: Element, tag: str, attributes: str) -> Element:
    """The element that a start tag opens inside another one."""
    _, slot, hidden, article, part, children = around
    names = set() if tag in MAIN or tag in ("html", "body") or not attributes else {
        name for found in NAMED.findall(attributes) for name in "".join(found).lower().split()}
    foreign = not FOREIGN_NAMES.isdisjoint(names)
    header = not HEADER_NAMES.isdisjoint(names) or tag == "header" and article == 2
    framed = foreign or header or tag == "form" or not FRAME_NAMES.isdisjoint(names)
    if tag in FLOWING and not framed:
        return Element(tag, slot, hidden, article, part, children)
    step = ".".join([tag, *(name for name in sorted(names) if not any(c.isdigit() for c in name))])
    children[step] += 1
    slot = f"{slot}/{step}[{children[step]}]"
    if tag in MAIN and article == 2:
        return Element(tag, slot, False, int(hidden), Part(), Counter())
    if foreign and not part.foreign or framed and not part.slot:
        part = Part(slot + "/", foreign, header)
    return Element(tag, slot, hidden or tag in SKIPPED, article, part, Counter())


def blocks(page: str | None) -> list[Block]:
    """Blocks of a page in page order, without parts named as frame: those of its marked article, or else of the whole page."""
    found, text, linked, in_link = [], [], 0, False
    stack = [Element("", "", False, 2, Part(), Counter())]

    def close_block() -> None:
        nonlocal linked
        joined, top = " ".join("".join(text).split()), stack[-1]
        if joined and not top.hidden:
            found.append(Block(top.slot, top.article, top.part, joined, linked, any(e.tag in HEADINGS for e in stack[-2:])))
        text.clear()
        linked = 0

    def close(names: frozenset | set, within: frozenset = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in names:
                close_block()
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    for part in PART.finditer(page or ""):
        tag = part[3]
        if tag is None:
            piece = part[0]
            if piece[0] != "<" or piece == "<":
                text.append(entities.unescape(piece))
                linked += len(piece.strip()) if in_link else 0
            continue
        tag = tag.lower()
        if tag in INLINE:
            in_link = not part[2] if tag == "a" else in_link
        elif tag in VOID:
            text.append("\n")
        elif part[2]:
            close({tag})
        else:
            close_block()
            if tag in ENDS_PARAGRAPH:
                close({"p"}, frozenset(("article", "main", "td", "div", "section", "body")))
            if tag in ENDED_BY:
                close(ENDED_BY[tag], frozenset(("ul", "ol", "dl", "table", "select")))
            stack.append(inner(stack[-1], tag, part[4]))
    close_block()
    nearest = min((b.article for b in found), default=2)
    found = [b for b in found if b.article == nearest]
    fullest = f"{fullest_slot(b for b in found if not b.part.foreign)}/"
    return [b for b in found if not b.part.slot or not b.part.foreign and (
        fullest.startswith(b.part.slot) or b.part.header and b.heading)]


def fullest_slot(found: Iterable[Block]) -> str:
    """The slot with the most text outside of links; the first of equal ones."""
    plain = Counter()
    for block in found:
        plain[block.slot] += len(block.text) - block.linked
    return max(plain, key=plain.get, default="")


def code(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def page_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page: what each slot holds, and a row of slot ``PAGE`` for the page itself."""
    for batch in batches:
        rows = []
        for host, page in batch.itertuples(index=False):
            found = blocks(page)
            slots: dict[str, list[Block]] = {}
            for block in found:
                slots.setdefault(block.slot, []).append(block)
            content = code("\n".join(b.text for b in found))
            rows.append((host, content, PAGE, 0, 0, 0, False, False))
            fullest = fullest_slot(found)
            for slot, held in slots.items():
                prose = any(b.heading or SENTENCE.search(b.text) for b in held)
                rows.append((
                    host, content, code(slot), code("\n".join(b.text for b in held)), sum(len(b.text) for b in held),
                    sum(b.linked for b in held), slot == fullest, len(held) == 1 and not prose))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in PAGE_SLOTS.split(", ")])


PAGE_SLOTS = "host string, content long, slot long, text long, chars long, linked long, fullest boolean, field boolean"


def frame_slots(pages: DataFrame) -> DataFrame:
    """``host, frame``: the slots of each host that hold no main text, judged over its different pages."""
    held = pages.select("host", "html").mapInPandas(page_slots, PAGE_SLOTS).dropDuplicates(["host", "content", "slot"])
    share = {name: F.avg(F.col(name).cast("int")).alias(name) for name in ("fullest", "field")}
    slots = cut_lineage(held.groupBy("host", "slot").agg(
        F.count("*").alias("pages"), (F.min("text") == F.max("text")).alias("same"),
        F.try_divide(F.sum("linked"), F.sum("chars")).alias("linked"), *share.values()), "page-slots")
    sizes = slots.where(F.col("slot") == PAGE).select("host", F.col("pages").alias("all_pages"))
    compared = F.col("pages") >= FEWEST_PAGES
    return slots.where(F.col("slot") != PAGE).join(sizes, "host").where(
        (F.col("pages") > MOST_PAGES * F.col("all_pages")) & (F.col("fullest") <= 0.5)
        & (compared & (F.col("same") | (F.col("field") > 0.5)) | (F.col("linked") > 0.5))
    ).groupBy("host").agg(F.collect_list("slot").alias("frame"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    # More than half of a host's different pages have each of these slots, so a host has few of them.
    frames = cut_lineage(frame_slots(hosted), "page-frames")

    @F.pandas_udf("string")
    def extract(html: pd.Series, frame: pd.Series) -> pd.Series:
        texts = []
        for page, slots in zip(html, frame):
            left_out = set() if slots is None else set(slots)
            texts.append(" ".join(b.text for b in blocks(page) if not left_out or code(b.slot) not in left_out))
        return pd.Series(texts, dtype=object)

    joined = hosted.join(frames, "host", "left")
    return joined.select("page_id", "url", extract("html", "frame").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
