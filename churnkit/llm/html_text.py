"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a row of text blocks without nesting. Each block is judged by its number of words
and its share of linked words, by those of two neighbours on either side, by whether it is a
heading, and by the kind of region around it. Pages that name no regions are thus judged by the
shape of their text alone. The tree is trained on small labelled pages of both kinds.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text stays in the block around it.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without readable text.
HIDDEN = set("script style noscript template iframe object svg math canvas audio video select textarea button title".split())
#: Elements that hold no others.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
SIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "fieldset"}
#: Words of class, id and role that name parts around the article.
SIDE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "contentinfo disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promoted related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar topbar widget".split()
)
MAIN_NAMES = {"article", "content", "main", "post", "story", "entry"}
HEADINGS = {f"h{level}" for level in range(1, 7)}
#: Of the block itself, then of the blocks one and two before it and after it.
FEATURES = [
    "words", "link_density", "words_before", "link_density_before", "words_2_before", "link_density_2_before",
    "words_after", "link_density_after", "words_2_after", "link_density_2_after", "heading", "region",
]


def region_names(names: str) -> set[str]:
    """Words of class names and ids, without layout names such as ``has-sidebar``."""
    own = (re.findall("[a-z]+", name) for name in names.lower().split())
    return {word for words in own if words and words[0] not in ("has", "with", "no") for word in words}


@dataclass
class Block:
    text: str
    words: int
    linked: int
    in_main: bool
    in_side: bool
    heading: bool
    label: bool


@dataclass
class Element:
    tag: str
    hidden: bool
    in_main: bool
    in_side: bool
    linked: bool
    heading: bool
    label: bool


@dataclass
class BlockReader(HTMLParser):
    """Splits a page into text blocks; ``data-main`` marks main text in labelled pages."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, False, False, False, False)]
        self.parts: list[tuple[str, bool]] = []

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append((" ", False))
        elif tag not in INLINE:
            self.end_block()
        if tag in EMPTY:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open[-1].tag == tag:
            self.open.pop()  # its end tag may be left out
        around, named = self.open[-1], dict(attributes)
        names = region_names(" ".join(named.get(k) or "" for k in ("class", "id", "role"))) if named else set()
        main = tag in MAIN or bool(names & MAIN_NAMES)
        side = tag in SIDE or bool(names & SIDE_NAMES) and tag not in ("html", "body")
        if around.in_main or main:  # an article's own heading
            side = tag in SIDE - {"header"} or bool(names & SIDE_NAMES - {"header"})
        self.open.append(Element(
            tag,
            around.hidden or tag in HIDDEN or "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", ""),
            around.in_main or main,
            around.in_side or side,
            around.linked or tag == "a",
            around.heading or tag in HEADINGS,
            around.label or "data-main" in named,
        ))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                break
            if self.open[k].tag not in INLINE and tag in INLINE:
                break  # a stray inline end tag closes no block element

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append((data, self.open[-1].linked))

    def end_block(self) -> None:
        text = " ".join("".join(t for t, _ in self.parts).split())
        if text and not self.open[-1].hidden:
            linked = sum(len(t.split()) for t, is_link in self.parts if is_link)
            here = self.open[-1]
            self.blocks.append(Block(text, text.count(" ") + 1, linked, here.in_main, here.in_side, here.heading, here.label))
        self.parts = []


def text_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in order; none for null."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(blocks: list[Block]) -> list[list[float]]:
    """One row of ``FEATURES`` per block; beyond the page's edges lie blocks without words.

    ``region`` is 1 inside the article, -1 around it or in a part such as a menu, and 0 where the
    page doesn't tell.
    """
    edge = [(0.0, 0.0)] * 2
    sizes = [*edge, *((float(b.words), b.linked / b.words) for b in blocks), *edge]
    has_main = any(b.in_main and not b.in_side for b in blocks)
    rows = []
    for k, b in enumerate(blocks, 2):
        region = -1.0 if b.in_side or has_main and not b.in_main else float(b.in_main)
        rows.append([*sizes[k], *sizes[k - 1], *sizes[k - 2], *sizes[k + 1], *sizes[k + 2], float(b.heading), region])
    return rows


_LONG = "The river rose again last night and the old bridge was closed until the engineers had looked at every pillar of it."
_MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport and more</a></ul>"
_LEGAL = "<p>Copyright by the publishers. All rights reserved, also for pictures, and no part of this page may be used again."
_OFFER = "<p>Buy one pair of shoes today and get the second pair for half of the price, only in our shops and only this week."
_REPLY = "<p>I read this twice and I still think that the bridge should have been closed a year ago, as my neighbour said."

#: Small made-up pages with the oddities of real ones; ``data-main`` marks their main text.
LABELLED_PAGES = [
    f"<nav>{_MENU}</nav><article data-main><h1>Bridge closed</h1><p>{_LONG}<p>Ha.<p>{_LONG} {_LONG}</article><footer>{_LEGAL}</footer>",
    f"<header>{_MENU}</header><div class=ad>{_OFFER}</div><main data-main><h2>Bridge</h2><p>{_LONG}<ul><li>one<li><a href=x>two</a></ul></main>",
    f"<div id=menu>{_MENU}</div><div class=post data-main><p>Short.<p>{_LONG}</div><div class=comments>{_REPLY}{_REPLY}</div>",
    f"<article><div data-main><p>{_LONG}<p>See <a href=x>this</a>.<p>{_LONG}</div><aside>{_OFFER}</aside><section id=comments>{_REPLY}</section></article>",
    f"<div>{_MENU}</div><div><p data-main>{_LONG}<p data-main>{_LONG} {_LONG}<p data-main>{_LONG}</div><div>{_MENU}</div>",
    f"<table><tr><td><a href=a>Home</a> <a href=b>News</a><td><p data-main>{_LONG} {_LONG}<p data-main>Then it rained.<p data-main>{_LONG}</table>",
    f"<div>{_MENU}</div><h1 data-main>Bridge closed again</h1><p data-main>{_LONG}</p><p data-main>{_LONG}</p><div><a href=a>About us</a></div>",
    f"<div class=cookie-notice>{_LEGAL}</div><article data-main><p>{_LONG}</article><form><p>Your name and your address, please, so that we can write to you</form>{_OFFER}",
    f"<article data-main><p><a href=x>Only a link</a><p>{_LONG}</article><p>{_OFFER}<p>{_LEGAL}",
]


def shaped_page(draw: random.Random) -> str:
    """A made-up labelled page: menus, notices, an article and a footer of varied lengths.

    Only the shape matters, so all words are the same. Half of the pages name their regions; in
    these, blocks of any shape occur inside and around the article, as the names tell enough.
    """
    named = draw.random() < 0.5

    def words(low: int, high: int) -> str:
        return "word " * draw.randint(low, high)

    def part(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>" if named else f"<div>{content}</div>"

    def links() -> str:
        between = draw.choice(["<li>", " "])
        return part("nav", between + between.join(f"<a href=x>{words(1, 4)}</a>" for _ in range(draw.randint(2, 9))))

    def notices(most: int) -> str:
        link = "<a href=x>word</a>"
        size = 120 if named else 18
        return "".join(part("aside", words(1, size) + draw.choice(["", "", link])) for _ in range(draw.randint(0, most)))

    def paragraph() -> str:
        text = words(1, 14) if draw.random() < (0.5 if named else 0.15) else words(15, 150)
        if named and draw.random() < 0.5:
            text = f"<a href=x>{text}</a>"
        return f"<p data-main>{text}{draw.choice(['', '', '', '<a href=x>word word</a> word'])}</p>"

    heading = f"<h1 data-main>{words(1, 15)}</h1>" if draw.random() < 0.9 else ""
    article = heading + "".join(
        paragraph() + (f"<h2 data-main>{words(1, 8)}</h2>{paragraph()}" if draw.random() < 0.15 else "")
        for _ in range(draw.randint(1, 10)))
    after = notices(3) + (links() if draw.random() < 0.4 else "") + part("footer", words(2, 20))
    return (links() if draw.random() < 0.9 else "") + notices(2) + part("article", article) + after


def training_pages(n: int = 2_000, seed: int = 1) -> list[str]:
    """The labelled pages, each many times so that their oddities count, and ``n`` of varied shapes."""
    draw = random.Random(seed)
    return LABELLED_PAGES * (n // 50) + [shaped_page(draw) for _ in range(n)]


def train_block_tree(spark: SparkSession, pages: list[str] | None = None) -> tuple:
    """A decision tree for blocks, from pages in which ``data-main`` marks the main text.

    Returns nested (feature, threshold, tree if at most, tree if above); leaves are true or false.
    """
    rows = []
    for page in pages or training_pages():
        blocks = text_blocks(page)
        rows += [[*f, float(b.label)] for f, b in zip(block_features(blocks), blocks, strict=True)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*FEATURES, "label"]))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
    model = DecisionTreeClassifier(maxDepth=12, minInstancesPerNode=5, seed=1).fit(vectors)
    lines = iter(model.toDebugString.splitlines()[1:])

    def subtree() -> tuple | bool:
        line = next(lines)
        if "Predict" in line:
            return line.split(":")[1].strip() == "1.0"
        feature, cut = re.search(r"feature (\d+) <= ([^)]+)\)", line).groups()
        low = subtree()
        next(lines)  # Else
        return int(feature), float(cut), low, subtree()

    return subtree()


def is_main(features: list[float], tree: tuple | bool) -> bool:
    while isinstance(tree, tuple):
        feature, cut, low, high = tree
        tree = low if features[feature] <= cut else high
    return tree


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The main blocks of a page, joined by an empty line; an empty string if there are none."""
    blocks = text_blocks(html)
    return "\n\n".join(b.text for b, f in zip(blocks, block_features(blocks), strict=True) if is_main(f, tree))


def extract_main_text(pages: DataFrame, tree: tuple | bool) -> DataFrame:
    """page_id, url and main text of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text, and a repeated row gives its text again. Pages are read
    whole, whatever their length. Where a page names no regions, a very short paragraph at the
    edge of the article may be taken for a notice.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tree) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
