"""Main text of HTML pages by classified text blocks.

Markup cuts a page into flat blocks of text. A block is described by its number
of words and its link density (the share of words inside links), by those of its
neighbours, and by whether the elements around it name it as content or as page
furniture. A decision tree, trained on a small table of labelled blocks, tells
which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.words import pieces

ATTRIBUTE_TEXT = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
# Comments and elements of raw text, which run to the end of the page if nothing
# ends them, then tags. A raw element written as <script/> has no content.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|iframe|textarea)(?=[\s/>])(?!{ATTRIBUTE_TEXT}(?<=/)>).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTE_TEXT})>"
    r"|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
RAW = frozenset("script style title iframe textarea".split())
# Elements with markup inside that is never text of the page.
EMBEDDED = frozenset("noscript template svg math object select button".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
    "small span strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr p li b i".split())
FURNITURE = frozenset("nav header footer aside form menu dialog head".split())
ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer disqus footer form gdpr header login "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo promotion recommended "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Whatever these hold is no article text, even if it calls itself so.
CLOSED = frozenset("nav footer aside menu dialog".split())
CLOSED_NAMES = frozenset("comment comments disqus replies".split())
CONTENT_NAMES = frozenset("article content entry main post story text body".split())

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "place"]
# Labelled blocks: the features in the order above and whether the block is
# article text. Place is 1 within content, -1 within page furniture, else 0.
LABELLED_BLOCKS = [
    (60, 0.0, 45, 0.0, 80, 0.0, 0, 1), (45, 0.02, 5, 0.0, 60, 0.0, 0, 1), (80, 0.05, 60, 0.0, 3, 0.0, 0, 1),
    (25, 0.1, 70, 0.0, 40, 0.1, 0, 1), (18, 0.0, 30, 0.0, 35, 0.0, 0, 1), (30, 0.2, 25, 0.0, 50, 0.0, 0, 1),
    (6, 0.0, 40, 0.0, 55, 0.0, 0, 1), (3, 0.0, 60, 0.0, 25, 0.0, 0, 1), (8, 0.0, 2, 1.0, 70, 0.0, 0, 1),
    (200, 0.01, 4, 0.5, 2, 1.0, 0, 1), (35, 0.0, 1, 1.0, 3, 0.0, 0, 1), (22, 0.05, 3, 1.0, 28, 0.0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 4, 1.0, 0, 0), (12, 0.9, 5, 1.0, 9, 1.0, 0, 0),
    (40, 0.8, 3, 1.0, 30, 0.7, 0, 0), (25, 0.7, 60, 0.0, 4, 1.0, 0, 0), (4, 0.0, 1, 1.0, 2, 1.0, 0, 0),
    (6, 0.0, 3, 0.0, 2, 0.5, 0, 0), (2, 0.0, 4, 0.0, 1, 0.0, 0, 0), (9, 0.5, 2, 0.0, 5, 0.0, 0, 0),
    (5, 0.2, 6, 1.0, 4, 0.0, 0, 0), (15, 0.6, 20, 0.6, 12, 0.9, 0, 0), (5, 0.0, 0, 0.0, 1, 1.0, 0, 0),
    (60, 0.0, 45, 0.0, 80, 0.0, 1, 1), (2, 0.0, 50, 0.0, 30, 0.0, 1, 1), (1, 0.0, 2, 0.0, 1, 0.0, 1, 1),
    (10, 0.0, 5, 0.0, 0, 0.0, 1, 1), (7, 0.0, 1, 1.0, 90, 0.0, 1, 1), (3, 1.0, 30, 0.0, 40, 0.0, 1, 1),
    (20, 0.5, 60, 0.0, 15, 0.1, 1, 1), (5, 0.0, 3, 1.0, 2, 1.0, 1, 1), (12, 1.0, 8, 0.0, 7, 0.0, 1, 1),
    (1, 0.0, 4, 0.0, 1, 1.0, 1, 1), (4, 0.0, 2, 0.0, 2, 1.0, 1, 1), (2, 1.0, 2, 1.0, 3, 1.0, 1, 1),
    (6, 0.3, 1, 1.0, 3, 0.8, 1, 1), (1, 0.0, 1, 0.0, 9, 0.5, 1, 1), (8, 0.0, 8, 1.0, 4, 0.6, 1, 1),
    (15, 0.9, 3, 0.5, 6, 1.0, 1, 1), (3, 0.0, 7, 0.0, 5, 1.0, 1, 1), (5, 0.6, 5, 0.6, 5, 0.6, 1, 1),
    (9, 0.0, 2, 1.0, 1, 0.4, 1, 1), (2, 0.5, 12, 0.0, 8, 0.9, 1, 1), (30, 0.8, 1, 1.0, 2, 1.0, 1, 1),
    (60, 0.0, 45, 0.0, 80, 0.0, -1, 0), (30, 0.0, 20, 0.0, 70, 0.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0),
    (8, 0.0, 1, 1.0, 12, 0.0, -1, 0), (100, 0.1, 60, 0.0, 40, 0.0, -1, 0), (15, 0.0, 90, 0.0, 0, 0.0, -1, 0),
    (4, 0.0, 50, 0.0, 60, 0.0, -1, 0), (25, 0.3, 5, 0.0, 3, 1.0, -1, 0), (2, 0.0, 2, 0.0, 2, 0.0, -1, 0),
    (60, 0.0, 100, 0.0, 0, 0.0, -1, 0), (120, 0.0, 50, 0.0, 1, 0.0, -1, 0), (40, 0.1, 200, 0.0, 5, 1.0, -1, 0),
    (35, 0.0, 2, 0.0, 12, 0.0, -1, 0), (70, 0.0, 3, 0.0, 8, 1.0, -1, 0), (45, 0.0, 9, 0.0, 3, 0.0, -1, 0),
    (90, 0.0, 6, 1.0, 25, 0.0, -1, 0), (28, 0.0, 30, 0.0, 14, 0.0, -1, 0), (33, 0.2, 1, 1.0, 2, 0.0, -1, 0),
]


def train_tree(spark: SparkSession, table: list[tuple] = LABELLED_BLOCKS):
    """Fit a decision tree and return it as nested (feature, threshold, left,
    right) tuples with labels as leaves."""
    rows = spark.createDataFrame([tuple(map(float, x)) for x in table], [*FEATURES, "label"])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(rows)

    def plain(node):
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), plain(node.leftChild()), plain(node.rightChild())

    return plain(model._call_java("rootNode"))


def _place(name: str, attributes: str) -> int:
    """What an element says about its content: 1 article, -1 furniture, -2 furniture
    with all that is inside, 0 nothing. A page's own names describe its layout."""
    if name in ("html", "body"):
        return 0
    if name in FURNITURE:
        return -2 if name in CLOSED else -1
    named = {x.lower() for value in ATTRIBUTES.findall(attributes) for x in NAME_PARTS.findall(value)}
    if named & FURNITURE_NAMES:
        return -2 if named & CLOSED_NAMES else -1
    return 1 if name in ("article", "main") or named & CONTENT_NAMES else 0


def _embedded(tags: list[re.Match]) -> dict[int, int]:
    """Where embedded elements start and end. Those that are never closed are
    left out, so they hide nothing of the page."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in EMBEDDED}
    for tag in tags:
        name = (tag[3] or "").lower()
        if name not in EMBEDDED:
            continue
        if not tag[2]:
            if name not in ("svg", "math") or not tag[4].endswith("/"):
                opened[name].append(tag.start())
        elif opened[name]:
            ends[opened[name].pop()] = tag.end()
    return ends


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """Text, link density and place of each block of a page."""
    blocks: list[tuple[str, float, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    around: list[tuple[str, int]] = []
    spans: list[bool] = []  # for each open span whether it is a block
    in_link, at = False, 0

    def place() -> int:
        if any(x == -2 for _, x in around):
            return -1
        return next((x for _, x in reversed(around) if x), 0)

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            links = len(html.unescape(" ".join(linked)).split()) / len(text.split())
            blocks.append((text, min(links, 1.0), place()))
        parts.clear()
        linked.clear()

    tags = list(MARKUP.finditer(page))
    embedded = _embedded(tags)
    for tag in tags:
        if tag.start() < at:  # inside an embedded element
            continue
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            if in_link:
                linked.append(parts[-1])
        at = embedded.get(tag.start(), tag.end())
        name = (tag[3] or "").lower()
        if name in EMBEDDED or name in RAW:
            continue
        if name == "a":
            in_link = not tag[2]
        if name == "br":
            parts.append(" ")
        block = name not in INLINE
        if name == "span":  # one that names page furniture stands apart from the text around it
            if not tag[2]:
                spans.append(_place(name, tag[4]) < 0)
                block = spans[-1]
            elif spans:
                block = spans.pop()
        if not name or name == "br" or not block:
            continue
        end_block()
        if tag[2]:
            depth = next((i for i in range(len(around) - 1, -1, -1) if around[i][0] == name), None)
            if depth is not None:
                del around[depth:]
        elif name not in VOID and not tag[4].endswith("/"):
            around.append((name, _place(name, tag[4])))
    parts.append(page[at:])
    end_block()
    return blocks


def article_text(page: str | None, tree) -> str:
    """The blocks that ``tree`` takes for article text, in page order."""
    blocks = text_blocks(page or "")
    shape = [(0, 0.0), *((len(text.split()), links) for text, links, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, _, place) in enumerate(blocks, start=1):
        features, node = (*shape[i], *shape[i - 1], *shape[i + 1], place), tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.
    Pages that are null, empty or without article text give an empty text."""
    tree = train_tree(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [article_text(page, tree) for page in piece["html"].to_pylist()]
            columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([piece["page_id"], piece["url"], *columns], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
