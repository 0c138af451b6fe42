"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as one sequence of words and tags.  Words score above zero and tags below,
except for tags that labelled pages use mainly inside articles.  Where a page marks its
article, words beside it score below zero; where it doesn't, words of links do, as menus and
lists of other stories consist of them.  Menus, notices and other furniture that is marked as
such scores nothing, as it is left out of the text wherever it stands.  One linear scan finds
the contiguous stretch with the highest sum.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hhreach.llm import words
from hhreach.llm.selection import sample_rows

#: Labelled pages that the weights are learned from, at most.
TRAINING_PAGES = 500
#: Characters of a page that is learned from, at most, as the sample passes through the driver.
TRAINING_CHARS = 200_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|title|svg|iframe|object)\b[^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
#: Attributes and end of a tag.  A quoted value may hold anything, but something must separate it from what follows.
_ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>]))*+>""")
#: After this many tags with broken quotes, a page's tags are read up to the next ">" whatever the quotes say.
_BROKEN_TAGS = 20
#: What starts here is no text, but a tag or comment.
_TAG_START = re.compile(r"<[a-z/!?]", re.IGNORECASE)
#: End tags of skipped elements.  Without one, browsers take the rest of the page for the
#: content of these elements, but read on after the start tag of the others.
_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
        for name in "script style noscript template textarea select title svg iframe object".split()}
_TO_THE_END = frozenset("script style noscript template textarea title iframe".split())
#: Elements that can stand in a head; any other one ends it, as text does.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes".split())
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements that never hold main text.
_FURNITURE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
#: Names in class, id or role that mark an element as furniture.
_FURNITURE_ROLES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr header login menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split())
_COMMENTS = frozenset(("comment", "comments", "disqus"))
#: Words that such a name may also have, as in "sidebar-left" or "comments-area".  Any other word
#: changes what the name says: "has-sidebar" and "no-comments" stand on whole pages.
_NEUTRAL = frozenset(
    "area bar block body bottom box buttons container content div global inner items left links list main outer page panel posts "
    "primary right secondary section site slot text top unit wrap wrapper".split())
#: Elements whose text runs on within a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
#: An open element of the key ends where one of its values starts.
_CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "nav ol p pre section table ul".split()),
              "li": frozenset(("li",))}


@dataclass(frozen=True)
class RegionWeights:
    """Scores of a word and of tags by name, in ordinary markup."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other_tag: float = -0.5


@dataclass(frozen=True)
class Piece:
    """A run of text or a tag: its text or tag name, and where it stands.

    ``main`` tells whether it stands in the page's main element, or is None on pages without one.
    """

    text: str
    is_tag: bool
    block: int
    furniture: bool
    main: bool | None
    link: bool


def _role_marks(attributes: str, in_main: bool) -> frozenset[str]:
    """Words by which a class, id or role names furniture; inside an article a header is part of the text."""
    found: frozenset[str] = frozenset()
    for value in _ROLE.findall(attributes):
        for name in "".join(value).lower().split():
            parts = frozenset(_NAME_PART.findall(name))
            marks = parts & _FURNITURE_ROLES
            if parts <= _FURNITURE_ROLES | _NEUTRAL and not (in_main and marks == {"header"}):
                found |= marks
    return found


@dataclass
class _Element:
    """An element of a page: where it stands, what marks it as furniture, and the characters of text in it."""

    name: str
    parent: int
    by_tag: bool = False
    by_role: frozenset[str] = frozenset()
    chars: int = 0


def _regions(elements: list[_Element]) -> tuple[list[bool], list[bool | None]]:
    """For each element, whether it is or stands in furniture, and in the main element, if there is one.

    The main element is the longest article that is no comment, or a ``main`` with more than
    twice its text.  Roles never mark it, a ``main``, or what holds them.  Other articles can
    be furniture, as comments and teasers are often marked up so.
    """
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
    longest = lambda found: max(found, key=lambda i: (elements[i].chars, -i), default=None)
    article = longest([i for i, element in enumerate(elements) if element.name == "article" and _COMMENTS.isdisjoint(element.by_role)])
    mains = [i for i, element in enumerate(elements) if element.name == "main"]
    target = longest(mains)
    if target is None or article is not None and elements[target].chars <= 2 * elements[article].chars:
        target = article
    kept = {*mains, *([] if article is None else [article])}
    for i in range(len(elements) - 1, 0, -1):
        if i in kept:
            kept.add(elements[i].parent)
    furniture, main = [False], [None if target is None else False]
    for i, element in enumerate(elements[1:], 1):
        furniture.append(furniture[element.parent] or element.by_tag or bool(element.by_role) and i not in kept)
        main.append(i == target or main[element.parent] if target is not None else None)
    return furniture, main


def read_pieces(page: str) -> list[Piece]:
    """Text runs and tags of a page in order; scripts, styles, head and comments are skipped."""
    # As in browsers, a tag or comment that nothing closes takes the rest of the page.
    if rest := _TAG_START.search(page, page.rfind(">") + 1):
        page = page[:rest.start()]
    # Text or tag name, whether it is a tag, block, innermost element, and whether it stands in a link.
    read: list[tuple[str, bool, int, int, bool]] = []
    elements = [_Element("", 0)]
    open_tags = [0]
    main = block = at = broken = 0
    in_head = in_link = False
    unclosed: set[str] = set()

    def close(upto: int) -> None:
        nonlocal main
        while len(open_tags) > upto:
            main -= elements[open_tags.pop()].name in _MAIN

    def add_text(end: int) -> None:
        if end > at:
            read.append((page[at:end], False, block, open_tags[-1], in_link))
            elements[open_tags[-1]].chars += end - at

    while m := _MARKUP.search(page, at):
        in_head = in_head and not page[at:m.start()].strip()
        if not in_head:
            add_text(m.start())
        at = m.end()
        if m[1]:
            name = m[1].lower()
            end = None if name in unclosed or name == "svg" and m[0].endswith("/>") else _END[name].search(page, at)
            if end:
                at = end.end()
            elif name in _TO_THE_END:
                at = len(page)
            elif not m[0].endswith("/>"):
                unclosed.add(name)
        if not m[3]:
            continue
        name = m[3].lower()
        tag = _ATTRIBUTES.match(page, at) if broken < _BROKEN_TAGS else None
        broken += tag is None
        attributes = page[at:tag.end() if tag else page.index(">", at) + 1]
        at += len(attributes)
        if name == "a":
            in_link = not m[2]
        if name == "head":
            in_head = not m[2]
            continue
        in_head = in_head and name in _IN_HEAD
        if in_head:
            continue
        if name not in _INLINE:
            block += 1
        # The tags around an element belong to it.
        owner = open_tags[-1]
        if m[2]:
            same = next((i for i in range(len(open_tags) - 1, 0, -1) if elements[open_tags[i]].name == name), None)
            if same is not None:
                owner = open_tags[same]
                close(same)
        else:
            if name in _CLOSED_BY.get(elements[owner].name, ()):
                close(len(open_tags) - 1)
                owner = open_tags[-1]
            if name not in _EMPTY and name not in _INLINE:
                elements.append(_Element(name, owner, name in _FURNITURE_TAGS and not (name == "header" and main),
                                         _role_marks(attributes, main > 0) if name not in ("body", "html") else frozenset()))
                owner = len(elements) - 1
                open_tags.append(owner)
                main += name in _MAIN
        read.append((name, True, block, owner, in_link))
    add_text(len(page))
    furniture, main_parts = _regions(elements)
    return [Piece(text, is_tag, in_block, furniture[element], main_parts[element], link) for text, is_tag, in_block, element, link in read]


def fit_weights(pages: list[str]) -> RegionWeights:
    """Learn from pages that mark their main text with an article or main element.

    A weight is the log ratio of how common words, or a tag, are inside and outside it.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        pieces = read_pieces(page)
        if any(p.main for p in pieces):
            for p in pieces:
                held = inside if p.main and not p.furniture else outside
                if p.is_tag:
                    held[p.text] += 1
                else:
                    held[""] += len(p.text.split())
    total_in, total_out = sum(inside.values()), sum(outside.values())
    if not total_in or not total_out:
        return RegionWeights()
    kinds = len(inside.keys() | outside.keys())

    def ratio(name: str) -> float:
        return math.log((inside[name] + 1) / (total_in + kinds)) - math.log((outside[name] + 1) / (total_out + kinds))

    # Words keep a positive score, whatever a small sample says, and no single tag outweighs
    # a word, as pages laid out differently use it elsewhere.
    word = max(0.5, ratio(""))
    tags = {name: max(-word, min(word, ratio(name))) for name in inside.keys() | outside.keys()
            if name and name not in _MAIN and name not in _INLINE}
    return RegionWeights(word, tags)


def score(piece: Piece, weights: RegionWeights) -> float:
    """What a piece adds to a stretch that holds it."""
    if piece.furniture:
        return 0.0
    if piece.is_tag:
        return 0.0 if piece.text in _INLINE else weights.tags.get(piece.text, weights.other_tag)
    beside = piece.link if piece.main is None else not piece.main
    return len(piece.text.split()) * (-weights.word if beside else weights.word)


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the stretch with the highest sum, or (0, 0) if none is above zero."""
    total = best = 0.0
    start, found = 0, (0, 0)
    for i, value in enumerate(scores):
        total += value
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(page: str, weights: RegionWeights) -> str:
    """Blocks of the best stretch of a page, one to a line."""
    pieces = read_pieces(page)
    region = best_stretch([score(piece, weights) for piece in pieces])
    blocks: list[tuple[int, list[str]]] = []
    for piece in pieces[slice(*region)]:
        if piece.furniture:
            continue
        if not blocks or blocks[-1][0] != piece.block:
            blocks.append((piece.block, []))
        blocks[-1][1].append(" " if piece.is_tag and piece.text == "br" else "" if piece.is_tag else piece.text)
    lines = (_SPACE.sub(" ", html.unescape("".join(parts))).strip() for _, parts in blocks)
    return "\n".join(line for line in lines if line)


def learn_weights(pages: DataFrame, max_pages: int = TRAINING_PAGES, max_chars: int = TRAINING_CHARS) -> RegionWeights:
    """:func:`fit_weights` on about ``max_pages`` of ``pages`` (page_id, html) of up to ``max_chars``, chosen by page_id."""
    labelled = pages.where((F.length("html") <= max_chars) & F.col("html").rlike("(?i)<(article|main)[ >]"))
    return fit_weights([row["html"] for row in sample_rows(labelled, "page_id", max_pages).select("html").collect()])


def extract_text(pages: DataFrame, weights: RegionWeights) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.  White space in a
    block becomes one space and blocks are joined by line ends.  Null and empty pages, and
    pages without main text, give an empty text; repeated rows each get a row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in words.slices(whole, "html"):
                texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
