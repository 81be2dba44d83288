"""The main text of web pages, by rules over blocks.

A page is cut into blocks at its block-level tags.  The first pass judges each block by
its length, its share of linked text and, in languages whose stop words are known, its
share of these.  Short blocks stay
undecided; the second pass gives them the label of the nearest decided block, first in
the same part of the page.

Tags and names mark parts around the article, but layouts also put such marks on elements that
enclose it.  So a mark counts only on parts that hold neither the article nor most of its prose.
Adverts and the like inside a sentence are left out of its block.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fieldcount.llm.frames import without

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their text is never shown, or never prose.
HIDDEN = frozenset("head script style template noscript iframe object svg math canvas audio video select textarea "
                   "button".split())
FURNITURE = frozenset("nav footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
# Words in class, id and role attributes that mark parts around the article.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disclaimer footer header masthead menu modal nav navbar navigation newsletter notice popup "
                  "promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored "
                  "subscribe toolbar widget".split())
# Marks that layouts also give to elements around all of the text.  Others, such as comments, can
# hold more prose than the article, so its amount says nothing about them.
LAYOUT = frozenset("form header masthead menu nav navbar navigation share sharing sidebar social toolbar widget".split())
# Parts with articles of their own, which are not the page's if there is prose elsewhere.
COMPANIONS = frozenset("aside comment comments promo promotion related replies reply respond sponsored".split())
# The marks that count on a piece of a sentence.  Others also name highlighted code or headings.
INSERTED = frozenset("ad ads advert adverts advertisement consent cookie cookies newsletter promo promotion share sharing "
                     "sponsor sponsored subscribe".split())
# "has-sidebar" and "no-comments" describe a page, not a part of it.
DESCRIBING = frozenset("has no with without".split())
# The commonest words of English, French, German and Spanish.
STOP_WORDS = frozenset("a an and are as at be by for from he in is it of on or that the this to was were will with "
                       "au aux ce dans de des du elle en est et il la le les mais ne pas par pour que qui sur un une "
                       "auf aus das dem den der die ein eine er es für ist mit nicht sich sie und von zu "
                       "al como con del el las lo los más no por se su y".split())

LONG_WORDS = 12
LEAST_STOP_WORDS = 0.1
MOST_LINKED = 0.4

_MARK = re.compile(r"[^a-z]+")
_EDGES = re.compile(r"^\W+|\W+$")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words, which have about two letters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")


class _Part(NamedTuple):
    """An element that is hidden, marked or an article, with all that belongs to no part inside it."""
    parent: int
    tag: str
    marks: frozenset[str]


def _marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The marks in the attributes of a tag."""
    found = set()
    for name in {n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()}:
        words = _MARK.split(name)
        found |= {w for before, w in zip(["", *words], words) if w in MARKS and before not in DESCRIBING}
    return found


class _Insert(NamedTuple):
    """A marked piece of a sentence: its tag, how many of these are open, and what the block had before."""
    tag: str
    depth: int
    pieces: int
    linked: int


class _Blocks(HTMLParser):
    """Collects (text, linked characters, part of the page) per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.open_tags: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = self.in_link = self.part = 0
        self.paragraph: int | None = None
        self.insert: _Insert | None = None
        self.parts = [_Part(0, "", frozenset())]
        self.hidden = False

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, self.part if self.paragraph is None else self.paragraph))
        self.text, self.linked, self.insert = [], 0, None

    def new_part(self, tag: str, marks: set[str]) -> int:
        self.parts.append(_Part(self.part, tag, frozenset(marks)))
        return len(self.parts) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        self.in_link += tag == "a" and not self.in_link
        if tag in INLINE:
            if self.insert:
                self.insert = self.insert._replace(depth=self.insert.depth + (tag == self.insert.tag))
            elif attrs and tag not in VOID and _marks(attrs) & INSERTED:
                self.insert = _Insert(tag, 1, len(self.text), self.linked)
            return
        self.end_block()
        # A paragraph ends where another block begins, but can have scripts.
        if tag not in HIDDEN:
            self.paragraph = None
        if tag == "p" and not self.hidden and (marks := _marks(attrs)):
            self.paragraph = self.new_part(tag, marks)
        if tag in VOID or tag == "p":
            return
        self.open.append((tag, self.part, self.hidden))
        self.open_tags[tag] += 1
        self.hidden = self.hidden or tag in HIDDEN
        if self.hidden:
            return
        marks = {tag} if tag in FURNITURE else set()
        if tag not in ("html", "body"):
            marks |= _marks(attrs)
        if marks or tag in MAIN or tag == "header":
            self.part = self.new_part(tag, marks)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = 0
        if tag in INLINE:
            if self.insert and tag == self.insert.tag:
                self.insert = self.insert._replace(depth=self.insert.depth - 1)
                if not self.insert.depth:
                    del self.text[self.insert.pieces:]
                    self.linked, self.insert = self.insert.linked, None
            return
        self.end_block()
        if tag not in HIDDEN:
            self.paragraph = None
        closed = "" if self.open_tags[tag] else tag
        while closed != tag:
            closed, self.part, self.hidden = self.open.pop()
            self.open_tags[closed] -= 1
            self.in_link = 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def _look(text: str, linked: int) -> tuple[str, int, int]:
    """What a block looks like, wherever it stands: linked, short, prose or other.  For the last
    two also the numbers of words and of stop words."""
    if linked > MOST_LINKED * len(text):
        return "linked", 0, 0
    words = text.split()
    n = len(words) if text.isascii() else len(words) + len(_UNSPACED.findall(text)) // 2
    if n < LONG_WORDS:
        return "short", 0, 0
    stops = sum(_EDGES.sub("", w).lower() in STOP_WORDS for w in words)
    return "prose" if stops >= LEAST_STOP_WORDS * n else "other", n, stops


def _by_language(looks: list[tuple[str, int, int]], counted: list[bool]) -> list[str]:
    """The looks of all blocks, where any long block is prose if the counted ones have too few
    stop words as a whole: their language is not among those of STOP_WORDS then.  Single blocks
    can reach the share by chance or with a quotation."""
    words = sum(n for (_, n, _), c in zip(looks, counted) if c)
    stops = sum(n for (_, _, n), c in zip(looks, counted) if c)
    known = stops >= LEAST_STOP_WORDS * words
    return ["prose" if look == "other" and not known else look for look, _, _ in looks]


def _enclosing(parts: list[_Part], blocks: list[tuple[str, int, int]], looks: list[str]) -> set[int]:
    """The parts whose marks do not count, as they hold the article or most of its prose."""
    marked = [bool(p.marks) or p.tag == "header" for p in parts]
    if not any(marked):
        return set()
    # Outer parts come before inner ones.  ``apart`` counts the marks on and around a part that
    # layouts do not use.
    apart = [0] * len(parts)
    for i, p in enumerate(parts[1:], 1):
        apart[i] = apart[p.parent] + (p.tag in FURNITURE and p.tag != "form" or not p.marks <= LAYOUT)
    prose, size = [0] * len(parts), [0] * len(parts)
    for (text, _, part), look in zip(blocks, looks):
        size[part] += len(text)
        prose[part] += len(text) * (look == "prose")
    for i in range(len(parts) - 1, 0, -1):
        outer = parts[i].parent
        if apart[i] == apart[outer]:
            size[outer] += size[i]
            prose[outer] += prose[i]

    articles = [i for i, p in enumerate(parts) if p.tag in MAIN and size[i]]
    article = min(articles, key=lambda i: (apart[i], -prose[i], -size[i]), default=0)
    found, outer = {article}, article
    while outer:
        outer = parts[outer].parent
        found.add(outer)
    if prose[0] and parts[article].tag != "main" and any(parts[i].marks & COMPANIONS for i in found):
        article, found = 0, {0}
    held = prose if prose[article] else size
    # The parts in the article, by the next marked part around them.
    within, around = defaultdict(list), {article: article}
    for i in range(article + 1, len(parts)):
        outer = around.get(parts[i].parent)
        if outer is not None and apart[i] == apart[article]:
            within[outer].append(i)
            around[i] = i if marked[i] else outer
    todo = [article]
    while todo:
        outer = todo.pop()
        inner = within[outer]
        # What is marked beside an article is not part of it.
        if any(parts[i].tag in MAIN and not marked[i] and held[i] for i in inner):
            continue
        inner = [i for i in inner if marked[i] and held[i]]
        most = [i for i in inner if 2 * held[i] > held[outer]]
        # Where several parts share all of the prose, their marks say as little.
        if not most and sum(held[i] for i in inner) == held[outer]:
            most = inner
        found.update(most)
        todo += most
    return found


def _kinds(parts: list[_Part], enclosing: set[int]) -> list[tuple[int, str]]:
    """(part, kind) for each part; one without a kind of its own belongs to the part around it."""
    kinds = [(0, "")]
    for i, p in enumerate(parts[1:], 1):
        outer = kind = kinds[p.parent][1]
        if outer != "around":
            if i not in enclosing and (p.marks or p.tag == "header" and outer != "main"):
                kind = "around"
            elif p.tag in MAIN:
                kind = "main"
        kinds.append(kinds[p.parent] if kind == outer else (i, kind))
    return kinds


def _first_label(look: str, kind: str) -> bool | None:
    """True for prose, False for other text, None if too little is known."""
    if kind == "around" or look == "linked":
        return False
    # Lists, code and shouting inside an article are still part of it.
    return {"prose": True, "short": None, "other": None if kind == "main" else False}[look]


def extract_main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by single blanks."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    looks = [_look(text, linked) for text, linked, _ in parser.blocks]
    enclosing = _enclosing(parser.parts, parser.blocks, _by_language(looks, [True] * len(looks)))
    kinds = _kinds(parser.parts, enclosing)
    blocks = [(text, *kinds[part]) for text, _, part in parser.blocks]
    looks = _by_language(looks, [kind != "around" for _, _, kind in blocks])
    labels = [_first_label(look, kind) for look, (_, _, kind) in zip(looks, blocks)]
    decided = {}
    for i, label in enumerate(labels):
        if label is not None:
            decided.setdefault(blocks[i][1], []).append(i)
    everywhere = [i for i, label in enumerate(labels) if label is not None]
    kept = []
    for i, (text, part, kind) in enumerate(blocks):
        label = labels[i]
        if label is None:
            near = decided.get(part, [] if kind == "main" else everywhere)
            label = labels[_nearest(near, i)] if near else kind == "main" or not everywhere
        if label:
            kept.append(text)
    return " ".join(kept)


def _nearest(places: list[int], i: int) -> int:
    """The one of some ascending places that is nearest to i.  On a tie the later one, as headings
    belong to what follows."""
    at = bisect_left(places, i)
    around = places[max(at - 1, 0):at + 1]
    return min(around, key=lambda j: (abs(j - i), -j))


def with_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the article text in place of the html.

    A missing or empty page gives an empty text.  Unclosed tags and cut-off pages are read
    as far as they go.  An input column with the result's name is replaced.
    """
    rest = without(pages, html_col, name)
    schema = StructType(list(rest.schema.fields)).add(name, StringType())
    ordered = rest.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract_main_text(x.as_py()) for x in batch[html_col]], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in ordered], texts], names=[*ordered, name])

    return pages.select(*[F.col(f"`{c}`") for c in {**dict.fromkeys(ordered), html_col: None}]).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each row of ``pages``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
