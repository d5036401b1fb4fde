"""Main text of web pages by comparing each page with the one whose URL is nearest.

Pages of a host are sorted by path and dealt out in ranges, so a host of any
size is spread over tasks and each page lies beside the pages with the most
similar URLs. The text blocks of a page and of its nearest neighbour are
aligned by their longest common subsequence; blocks that both have belong to
the site, not to the page, and are deleted.

The markup has a say too. Blocks in elements that are labelled as something
else (navigation, footers, adverts, forms, comments and the like) are never
main text, although they may be unlike those of the neighbour. Where a page
marks articles, those with a line that the neighbour lacks are its main text, and
the others are the site's, such as teasers. A passage that two articles share
stays in both, and so does an article that the neighbour repeats as a whole if the
page has no other. A null page has no text; a page without a URL has no neighbour.
Neighbours are compared with, not copies of the page itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import text_slices
from courtline.sources.tables import read_table

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that are never main text.
FURNITURE = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select",
             "style", "svg", "template", "textarea", "title"}
MAIN = {"article", "main"}
#: Words in a class, id or role that label an element as something else than main text.
LABEL = re.compile(r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|navigation|newsletter|notices?|"
                   r"popup|promos?|promoted|promotions?|related|share|sharing|sidebar|social|sponsor|sponsored|sponsors|subscribe)(?:$|[_-])", re.IGNORECASE)
#: Names that begin so say what a page or an article has or lacks, not what it is.
SAYS_ABOUT = re.compile(r"(?:has|hide|is|no|not|show|with|without)[_-]", re.IGNORECASE)
#: Where the search for an open element of the same kind ends, whose end tag was left out.
HOLDS_ITEMS = {"ul", "ol", "menu"}


def is_labelled(names: str) -> bool:
    """Whether one of the ``names`` in a class, id or role is a label."""
    return any(LABEL.search(name) and not SAYS_ABOUT.match(name) for name in names.split())


class Block(NamedTuple):
    """A line of text: whether an element around it is labelled as something else, the number of the element that marks it
    as main text (0: none), and whether such a label stands inside that element."""
    text: str
    labelled: bool
    main: int
    labelled_inside: bool


class _Blocks(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        #: Open elements: tag, and what holds for a block inside.
        self.open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
        self.marked = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, *self.open[-1][1:]))
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in ("p", "li") and self.left_open(tag):
            self.handle_endtag(tag)
        _, labelled, main, inside = self.open[-1]
        own = tag in FURNITURE or tag == "header" and not main or tag not in ("html", "body") and is_labelled(
            " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        if tag in MAIN and not main:
            self.marked += 1
            self.open.append((tag, labelled or own, self.marked, own))
        else:
            self.open.append((tag, labelled or own, main, inside or own))

    def left_open(self, tag: str) -> bool:
        """Whether an element of this kind is open that the new one ends: its end tag may be left out."""
        for other, *_ in reversed(self.open):
            if other == tag:
                return True
            if other in HOLDS_ITEMS or tag == "p" and other not in INLINE:
                return False
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in page order, character references decoded and white space made single."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """The places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    # Lines that both begin or end with need no table.
    if head := _common(a, b):
        return {*range(head), *(head + i for i in shared_lines(a[head:], b[head:]))}
    if tail := _common(a[::-1], b[::-1]):
        return {*range(len(a) - tail, len(a)), *shared_lines(a[:-tail], b[:-tail])}
    common = set(a) & set(b)
    places = [i for i, x in enumerate(a) if x in common]
    other = [x for x in b if x in common]
    at: dict[str, int] = {}
    for k, i in enumerate(places):
        at[a[i]] = at.get(a[i], 0) | 1 << k
    # One row of the usual table is one whole number: a zero bit marks where the length grows.
    ones = (1 << len(places)) - 1
    rows = [ones]
    for x in other:
        v = rows[-1]
        u = v & at[x]
        rows.append((v + u | v - u) & ones)
    found, k = set(), len(places)
    for j in range(len(other), 0, -1):
        # Back from the end: leave line j out where the length up to k is the same without it.
        length = lambda row, k=k: k - (row & (1 << k) - 1).bit_count()
        while k and length(rows[j], k) == length(rows[j], k - 1):
            k -= 1
        if k and length(rows[j - 1], k) < length(rows[j], k):
            found.add(places[k - 1])
            k -= 1
    return found


def main_text(blocks: list[Block], neighbour: list[Block]) -> str:
    """The main text of a page, given the blocks of the page next to it."""
    shared = shared_lines([b.text for b in blocks], [b.text for b in neighbour])
    if marked := [b for b in blocks if b.main]:
        # A marked element that the neighbour has too is the site's, if another one has lines of the page's own.
        own = {b.main for i, b in enumerate(blocks) if b.main and i not in shared and not b.labelled}
        marked = [b for b in marked if b.main in own] or marked
        # Labels around the article count as long as they leave some of it, as they do for teasers in a sidebar.
        return " ".join(b.text for b in marked if not b.labelled) or " ".join(b.text for b in marked if not b.labelled_inside)
    return " ".join(b.text for i, b in enumerate(blocks) if not b.labelled and i not in shared)


def _common(a: str | list[str], b: str | list[str]) -> int:
    """How many characters or lines both begin with."""
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main texts of pages that come sorted by host and path."""
    parts = chain.from_iterable(text_slices(b, "html") for b in batches)
    pages = chain.from_iterable(zip(*(p.column(c).to_pylist() for c in ("page_id", "url", "host", "path", "html")), strict=True) for p in parts)
    read = ((host, path, page_blocks(html), (page_id, url)) for page_id, url, host, path, html in pages)
    # Copies of a page are no neighbours to each other: all their lines are shared.
    runs = ((*key, [page[3] for page in run]) for key, run in groupby(read, key=lambda page: page[:3]))
    before, now, out = None, next(runs, None), []
    while now:
        after = next(runs, None)
        host, path, blocks, copies = now
        near = [p for p in (before, after) if p and host is not None and p[0] == host and p[2] != blocks]
        best = max(near, key=lambda p: _common(p[1] or "", path or ""), default=None)
        text = main_text(blocks, best[2] if best else [])
        for copy in copies:
            out.append((*copy, text))
            if len(out) == 500:
                yield _batch(out)
                out = []
        # The same page under another path leaves the neighbour before it in place.
        before, now = before if after and after[:1] == now[:1] and after[2] == blocks else now, after
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))],
                                      names=["page_id", "url", "text"])


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    address = r"^\w+://([^/?#]*)([^?#]*)"
    placed = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", F.regexp_extract("url", address, 1).alias("host"),
                          F.regexp_extract("url", address, 2).alias("path"), "html")
    order = ["host", "path", "page_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_texts, "page_id long, url string, text string")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = extract_texts(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
