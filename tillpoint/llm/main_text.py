"""The main text of web pages by two passes over their blocks.

The first pass labels blocks by length, share of stop words and share of linked
text; a block in an article needs fewer stop words. Blocks that this leaves open
then take the label of the nearest decided blocks around them, on their side of
an article's edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.storage import small_batches

#: Elements that start a new block.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6"
    " header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Tags that end a paragraph whose own end tag is left out.
ENDS_P = BLOCKS | {"center", "dialog", "dir", "form", "hgroup", "menu", "search"}
#: Elements that never hold main text. The head is none: its end tag may be left out, and its parts are here.
AWAY = frozenset("aside button datalist footer form iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in class names and ids that mark menus, adverts, notices, comments and the like.
AWAY_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice popup promo recommended related replies share sharing sidebar"
    " signup social sponsor sponsored subscribe widget".split())
NAMED = frozenset("div section ul ol dl span p table header".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

STOP_WORDS = frozenset(
    # English
    "the of and to a in is it that for was on are with as be at by this from or an not have but they you which"
    # German
    " der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus"
    # French
    " le la les de des et en un une du que est pour dans par sur pas plus qui au avec ce il sont"
    # Spanish
    " el los las y del se por con una para no su al lo como más pero sus o este".split())

_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[^a-z0-9]+")
GOOD, BAD, OPEN = 1, 0, -1


@dataclass
class Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    inside: bool = False
    heading: bool = False


class _Reader(HTMLParser):
    """Collects the blocks of a page, without those of elements in AWAY."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self.skipped: str | None = None
        self.by_name = False
        self.depth = self.articles = self.links = 0

    def _cut(self, tag: str = "") -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block())
        self.blocks[-1].inside, self.blocks[-1].heading = self.articles > 0, tag in ("h1", "h2", "h3", "h4", "h5", "h6")

    def _is_away(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in AWAY or tag == "header" and not self.articles:
            return True
        if tag not in NAMED:
            return False
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
        parts = [_NAME.split(n) for n in names]
        self.by_name = any(p[0] not in ("no", "has", "with") and not AWAY_NAMES.isdisjoint(p) for p in parts)
        return self.by_name

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped == "p" and tag in ENDS_P:
            self.skipped = None
        if self.skipped:
            if tag in ("article", "main") and self.by_name:
                self.skipped = None  # a wrapper of the whole page, whatever its name
            else:
                self.depth += tag == self.skipped and tag not in VOID
                return
        self.by_name = False
        if tag not in VOID and self._is_away(tag, attrs):
            self._cut()
            self.skipped, self.depth = tag, 1
            return
        self.articles += tag in ("article", "main")
        self.links += tag == "a"
        if tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS:
            self.links = 0
            self._cut(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped == "p" and tag != "p" and tag in ENDS_P:
            self.skipped = None  # the end of an element around the paragraph
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = None
            return
        if tag in ("article", "main"):
            self.articles = max(0, self.articles - 1)
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCKS:
            self._cut()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or self.skipped in (None, "p"):
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if not self.skipped and data:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) if self.links else 0


def _label(text: str, block: Block, short: int, max_links: float, stop_high: float, stop_low: float) -> int:
    """First pass. Long text in an article is good with few stop words, and open without them."""
    if block.linked > max_links * len(text):
        return BAD
    if len(text) < short:
        return OPEN
    words = text.lower().split()
    share = sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)
    if share >= stop_high or share >= stop_low and (block.inside or len(text) >= 3 * short):
        return GOOD
    return OPEN if block.inside else BAD


def _by_place(found: list[tuple[str, Block]], max_links: float) -> list[int]:
    """Labels for text that stop words say nothing about: all that is not
    linked, or only what is in articles if that is most of it."""
    plain = [b.linked <= max_links * len(t) for t, b in found]
    inside = sum(len(t) for (t, b), x in zip(found, plain, strict=True) if x and b.inside)
    mostly = 2 * inside > sum(len(t) for (t, _), x in zip(found, plain, strict=True) if x)
    return [GOOD if x and (b.inside or not mostly) else BAD for (_, b), x in zip(found, plain, strict=True)]


def _settled(labels: Sequence[int], headings: list[bool]) -> list[int]:
    """Second pass: open blocks take the label of the nearest decided block; of
    two equally near ones, headings follow the next and others need both."""
    before, after = [], []
    for order, out in ((range(len(labels)), before), (reversed(range(len(labels))), after)):
        near, away = BAD, len(labels)
        for i in order:
            near, away = (labels[i], 0) if labels[i] != OPEN else (near, away + 1)
            out.append((away, near))
    after.reverse()
    settled = []
    for label, heading, (i, left), (j, right) in zip(labels, headings, before, after, strict=True):
        if label == OPEN:
            label = right if heading or j < i else left if i < j else min(left, right)
        settled.append(label)
    return settled


def main_text(html: str | None, short: int = 70, max_links: float = 0.5, stop_high: float = 0.3, stop_low: float = 0.15) -> str:
    """The main text of one page, blocks joined by line feeds."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    found = [(t, b) for b in reader.blocks if (t := _SPACE.sub(" ", "".join(b.parts)).strip())]
    labels = [_label(t, b, short, max_links, stop_high, stop_low) for t, b in found]
    good = sum(len(t) for (t, _), x in zip(found, labels, strict=True) if x == GOOD)
    long = sum(len(t) for t, b in found if len(t) >= short and b.linked <= max_links * len(t))
    if not good or 4 * good < long:  # another language, or short lines only
        labels = _by_place(found, max_links)
    kept = []
    for _, side in groupby(zip(found, labels, strict=True), lambda x: x[0][1].inside):
        blocks, first = zip(*side, strict=True)
        kept += [t for (t, _), x in zip(blocks, _settled(first, [b.heading for _, b in blocks]), strict=True) if x == GOOD]
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` with ``text``, the main text of each page; empty for NULL pages
    and pages without any. Repeated rows are extracted each."""
    chosen = small_batches(pages).select(*keep, F.col(html_column).cast("string").alias("html_to_read"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1000):
                batch = whole.slice(lo, 1000)
                texts = [main_text(x.as_py()) for x in batch.column(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*batch.schema.names[:-1], "text"])

    return chosen.mapInArrow(run, T.StructType([*chosen.schema.fields[:-1], T.StructField("text", T.StringType())]))
