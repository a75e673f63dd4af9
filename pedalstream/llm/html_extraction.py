"""Main text of web pages.

The standard library's streaming parser reports a page's tags and characters;
they are gathered into blocks, the "lines" of the page.  Blocks with much text
per tag mark content: the ratio is smoothed along the page with a Gaussian and
split in two by the threshold that separates the blocks best.  The region of the
article is the ``article`` or ``main`` element around the text so selected or, if
there is none, the smallest element around all of it, all headings and all text
outside links.  Everything in the region belongs to the result except menus,
forms, adverts, comments and the like.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstream.llm.text import slices

# Elements whose text never belongs to an article.
NEVER = frozenset(
    "head title script style noscript template iframe object svg canvas audio video select textarea button "
    "nav footer aside form dialog menu".split()
)
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run inside a block of text; every other tag ends the block.
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that can hold an article or page furniture.
HOLDERS = frozenset("html body main article section div header td ul ol dl table center figure".split()) | NEVER
# Elements that leave an open head open; any other one, or text, starts the body.
HEAD = frozenset("html head title script style noscript template base basefont bgsound link meta".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in a class, id or role that name page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion recommended related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Words that go along with those above in longer names, such as site-footer or related-posts.
GENERAL = frozenset(
    "area articles bar block bottom box container content desktop group header inline inner item items left link links list "
    "message mobile outer page panel policy posts primary right secondary section site slot stories top unit wrap wrapper".split()
)
NAME = re.compile(r"[a-z]+")


def names_furniture(value: str) -> bool:
    """Whether one of the names in a class, id or role stands for page furniture; ``with-sidebar`` does not."""
    names = [set(NAME.findall(name)) for name in value.lower().split()]
    return any(words & FURNITURE and words <= FURNITURE | GENERAL for words in names)


class Block(NamedTuple):
    """``holders`` are the numbers of the elements around the text; ``prose`` marks headings and text outside links."""

    text: str
    tags: int
    holders: tuple[int, ...]
    prose: bool


class PageBlocks(HTMLParser):
    """Collects a page's blocks outside its furniture; those in forms are among them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.articles: set[int] = set()
        self.forms: set[int] = set()
        self._open: list[tuple[str, int, bool]] = []
        self._parts: list[str] = []
        self._tags = 0
        self._holders = 0
        self._in_heading = False
        self._in_link = False
        self._unlinked = False
        # Whether the current block's own tag names it as furniture.
        self._named = False

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            if not self._named and not any(out for _, _, out in self._open):
                prose = self._in_heading or self._unlinked
                self.blocks.append(Block(text, self._tags, tuple(number for _, number, _ in self._open), prose))
            self._tags = 0
        self._parts.clear()
        self._unlinked = self._named = False

    def _end_head(self) -> None:
        for depth, (name, _, _) in enumerate(self._open):
            if name == "head":
                self._end_block()
                del self._open[depth:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD and self._open and self._open[-1][0] == "head":
            self._end_head()
        if tag == "br":
            self._parts.append(" ")
        elif tag not in INLINE:
            self._end_block()
            self._in_heading = tag in HEADINGS
        self._in_link = tag == "a" or self._in_link and tag in INLINE
        self._tags += 1
        named = any(value and key in ("class", "id", "role") and names_furniture(value) for key, value in attrs)
        if tag not in HOLDERS:
            self._named = self._named or named and tag not in INLINE
            return
        if tag in ("article", "main"):
            # What holds the article is no furniture, whatever its name.
            self._open = [(name, number, out and name in NEVER) for name, number, out in self._open]
        inside = any(name in ("article", "main") for name, _, _ in self._open)
        out = tag in NEVER and tag != "form" or tag == "header" and not inside
        out = out or named or any(key == "hidden" for key, _ in attrs)
        out = out and tag not in ("html", "body", "main", "article")
        self._holders += 1
        self._open.append((tag, self._holders, out))
        if tag in ("article", "main"):
            self.articles.add(self._holders)
        elif tag == "form":
            self.forms.add(self._holders)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self._end_block()
            self._in_heading = False
        self._in_link = self._in_link and tag != "a"
        if tag in HOLDERS:
            for depth in range(len(self._open) - 1, -1, -1):
                if self._open[depth][0] == tag:
                    del self._open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._end_head()
        self._parts.append(data)
        self._unlinked = self._unlinked or not self._in_link and any(map(str.isalnum, data))

    def close(self) -> None:
        super().close()
        self._end_block()


def smoothed(values: list[float], sigma: float = 1.0) -> list[float]:
    """Gaussian smoothing along the page; the ends reuse what lies inside."""
    reach = math.ceil(2 * sigma)
    kernel = [math.exp(-(d * d) / (2 * sigma * sigma)) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        pairs = [(kernel[d + reach], values[i + d]) for d in range(-reach, reach + 1) if 0 <= i + d < len(values)]
        out.append(sum(k * v for k, v in pairs) / sum(k for k, _ in pairs))
    return out


def best_threshold(values: list[float]) -> float:
    """The cut between two clusters of values with the largest variance between them."""
    ordered = sorted(values)
    total, below, best, cut = sum(ordered), 0.0, -1.0, ordered[0]
    for n, value in enumerate(ordered[:-1], start=1):
        below += value
        rest = len(ordered) - n
        spread = n * rest * (below / n - (total - below) / rest) ** 2
        if spread > best and ordered[n] > value:
            best, cut = spread, ordered[n]
    return cut


def without_forms(page: PageBlocks) -> list[Block]:
    """The blocks outside forms; a form around most of the article's text, or the page's, is no form but a wrapper."""
    if not page.forms:
        return page.blocks
    main = [block for block in page.blocks if not page.articles.isdisjoint(block.holders)] or page.blocks
    held: Counter[int] = Counter()
    for block in main:
        held.update(dict.fromkeys(page.forms.intersection(block.holders), len(block.text)))
    total = sum(len(block.text) for block in main)
    forms = {form for form in page.forms if 2 * held[form] <= total}
    return [block for block in page.blocks if forms.isdisjoint(block.holders)]


def main_text(html: str | None) -> str:
    """The page's article, one line per block; empty if there is none."""
    if not html:
        return ""
    page = PageBlocks()
    page.feed(html)
    page.close()
    blocks = without_forms(page)
    if not blocks:
        return ""
    ratio = smoothed([math.log1p(len(block.text) / max(1, block.tags)) for block in blocks])
    cut = best_threshold(ratio)
    held: Counter[int] = Counter()
    total = 0
    around = None
    for block, value in zip(blocks, ratio):
        if value >= cut:
            total += len(block.text)
            held.update(dict.fromkeys(block.holders, len(block.text)))
        if value >= cut or block.prose:
            around = set(block.holders) if around is None else around.intersection(block.holders)
    # Holders are numbered in page order, so the last one is the innermost.
    articles = [number for number in page.articles if held[number] >= 0.8 * total]
    region = max(articles or around, default=None)
    return "\n".join(block.text for block in blocks if region is None or region in block.holders)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the markup column by ``text`` and ``n_chars`` (code points).

    Null, empty and article-less pages give an empty text.  All other columns
    are kept; a ``text`` or ``n_chars`` column that is already there is replaced.
    """
    keep = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    source = pages.select(*keep, html_col)
    schema = T.StructType(
        [source.schema[c] for c in keep] + [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_col):
            texts = [main_text(html.as_py()) for html in batch.column(html_col)]
            columns = [batch.column(c) for c in keep]
            columns += [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "text", "n_chars"])

    return source.mapInArrow(run, schema)
