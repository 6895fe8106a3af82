"""Main text of web pages, without the parts that a site repeats on its pages.

One scan hashes the subtrees of block elements; Spark counts, per host, on how many different
pages each occurs. A second scan takes the article text, leaving out page furniture (by
element, role or class name) and the subtrees that recur on many pages of the host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, as_bytes, text_blocks
from quarry.session import checkpoint_dir, ship_package

# A subtree is site template from this share of the host's pages on, but from LEAST_PAGES different
# pages at least, and from MANY_PAGES on however large the host is.
LEAST_PAGES = 5
LEAST_SHARE = 0.1
MANY_PAGES = 50

TOKEN = re.compile(
    rb"<!--.*?(?:-->|\Z)"
    rb"|<(?P<raw>script|style|title|textarea|iframe|noframes|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    rb"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    rb"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(rb"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = frozenset(b"area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset(b"aside center details div dl figure ol section table ul".split())
BLOCKS = CONTAINERS | frozenset(
    b"address article blockquote body caption dd dt fieldset figcaption footer form h1 h2 h3 h4 h5 h6 head header "
    b"hr html li main nav p pre summary tbody td tfoot th thead tr".split())
# Subtrees that may be templates. Those of an article may only be containers: versions of one
# article share paragraphs.
COUNTED = BLOCKS - frozenset(b"body head hr html main tbody td tfoot th thead tr".split())
# Elements that a head may hold; any other ends it.
HEAD_PARTS = frozenset(b"base link meta noscript script style template title".split())
# Opening one of these ends an open element of the same group.
ENDED_BY_NEXT = {tag: group for group in (b"p", b"li", b"dt dd", b"td th", b"tr", b"option")
                 for tag in group.split()}

FURNITURE_TAGS = frozenset(b"aside button dialog footer form head menu nav noscript object select svg template".split())
# Words of class names, ids and roles that mark page furniture.
_FURNITURE_WORDS = (
    rb"(?:ads?|advert\w*|alert|banner|breadcrumbs?|byline-share|comments?|complementary|consent|contentinfo|"
    rb"cookies?|disqus|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|"
    rb"popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|skip-link|social|sponsor\w*|subscribe|"
    rb"toolbar)")
FURNITURE_NAMES = re.compile(rb"(?:^|[\s_-])" + _FURNITURE_WORDS + rb"(?:$|[\s_-])", re.IGNORECASE)
WHOLE_FURNITURE_NAMES = re.compile(rb"(?:^|\s)" + _FURNITURE_WORDS + rb"(?:$|\s)", re.IGNORECASE)
# Page builders call any block of theirs a widget, in longer names.
WIDGET = re.compile(rb"(?:^|\s)widget(?:$|\s)", re.IGNORECASE)
# What these words name is furniture however much of the page it fills.
NEVER_ARTICLE = re.compile(rb"(?:^|[\s_-])(?:ads?|advert\w*|alert|comments?|consent|cookies?|disqus|gdpr|newsletter|notices?|"
                           rb"notification|replies)(?:$|[\s_-])", re.IGNORECASE)
HEADINGS = frozenset(b"h1 h2 h3 h4 h5 h6".split())


@dataclass
class Page:
    """Text blocks of a page with their places, and the places of its container elements."""

    blocks: list[tuple[int, bool, str]] = field(default_factory=list)  # start, in an article, text
    subtrees: list[tuple[int, int]] = field(default_factory=list)
    articles: list[int] = field(default_factory=list)  # starts
    wrappers: list[tuple[int, int]] = field(default_factory=list)  # furniture, unless they hold the article

    def settle_wrappers(self) -> None:
        """Drop the text of wrappers, but for those that hold the first article or, on a page
        without articles outside them, most of the text."""
        total = sum(len(text) for _, _, text in self.blocks)
        for a, b in sorted(self.wrappers):
            if self.articles:
                holds = a <= self.articles[0] < b
            else:
                holds = 2 * sum(len(text) for start, _, text in self.blocks if a <= start < b) > total
            if not holds:
                self.blocks = [block for block in self.blocks if not a <= block[0] < b]
                self.articles = [start for start in self.articles if not a <= start < b]


def _furniture(tag: bytes, attributes: bytes, in_article: bool) -> str:
    """``always``, ``wrapper`` (unless it holds the article) or nothing."""
    if tag in FURNITURE_TAGS or tag == b"header" and not in_article:
        return "wrapper" if tag == b"form" else "always"
    if tag in (b"html", b"body", b"main") or not attributes:
        return ""
    for m in NAMES.finditer(attributes):
        name, *value = m.groups(b"")
        # Ids of headings and sections are often made from their titles, which may hold any word.
        from_title = name.lower() == b"id" and (tag in HEADINGS or tag == b"section")
        if from_title and (in_article or tag in HEADINGS):
            continue
        names = WHOLE_FURNITURE_NAMES if in_article or from_title else FURNITURE_NAMES
        value = b"".join(value)
        if names.search(value) or WIDGET.search(value):
            return "always" if in_article or tag not in BLOCKS or NEVER_ARTICLE.search(value) else "wrapper"
    return ""


def read_page(source: bytes) -> Page:
    """Split a page into blocks; furniture and markup are left out. Unclosed elements end with
    their parent, stray end tags are ignored."""
    page = Page()
    # Open elements: tag, start, whether text inside counts, whether inside an article.
    stack: list[tuple[bytes, int, bool, bool]] = [(b"", 0, True, False)]
    wrappers: set[int] = set()
    article_at = -1  # start of the last article or title, which no template may hold
    pieces: list[bytes] = []
    block_start = at = 0

    def flush() -> None:
        text = " ".join(html.unescape(b"".join(pieces).decode("utf-8", "replace")).split())
        if text:
            page.blocks.append((block_start, stack[-1][3], text))
        pieces.clear()

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            tag, start, _, _ = stack.pop()
            if article_at < start and tag in (CONTAINERS if stack[-1][3] else COUNTED):
                page.subtrees.append((start, end))
            if start in wrappers:
                page.wrappers.append((start, end))

    for token in TOKEN.finditer(source):
        if token.start() > at and stack[-1][2]:
            if not pieces:
                block_start = at
            pieces.append(source[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            flush()
        elif tag == b"br":
            pieces.append(b" ")
        if token["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth, at)
            continue
        if tag in VOID:
            continue
        if stack[-1][0] == b"head" and tag not in HEAD_PARTS:
            close(len(stack) - 1, token.start())
        if group := ENDED_BY_NEXT.get(tag):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in CONTAINERS:
                    break
                if stack[i][0] in group.split():
                    close(i, token.start())
                    break
        _, _, counts, in_article = stack[-1]
        if tag in (b"article", b"main", b"h1"):
            article_at = token.start()
        furniture = _furniture(tag, token["attributes"], in_article) if counts else ""
        counts = counts and furniture != "always"
        if furniture == "wrapper":
            wrappers.add(token.start())
        if tag == b"article" and counts:
            in_article = True
            page.articles.append(token.start())
        stack.append((tag, token.start(), counts, in_article))
    if stack[-1][2]:
        pieces.append(source[at:])
    flush()
    close(1, len(source))
    page.settle_wrappers()
    return page


def subtree_hashes(source: bytes) -> np.ndarray:
    """Hashes of the page's different subtrees that hold text to be returned."""
    page = read_page(source)
    starts = np.array([start for start, in_article, _ in page.blocks if in_article >= bool(page.articles)], dtype=np.int64)
    spans = np.array(page.subtrees, dtype=np.int64).reshape(-1, 2)
    filled = np.searchsorted(starts, spans[:, 0]) < np.searchsorted(starts, spans[:, 1])
    found = {xxhash.xxh64_intdigest(source[a:b]) for a, b in spans[filled].tolist()}
    return np.fromiter(found, dtype=np.uint64, count=len(found)).view(np.int64)


def main_text(source: bytes, templates: frozenset[int] = frozenset()) -> str:
    """The page's article, or all text outside furniture if it marks none, without the subtrees
    whose hashes are in ``templates``. One line per block."""
    page = read_page(source)
    gone = []
    if templates:
        gone = [(a, b) for a, b in page.subtrees
                if int(np.uint64(xxhash.xxh64_intdigest(source[a:b])).view(np.int64)) in templates]
    return "\n".join(text for start, in_article, text in page.blocks
                     if in_article >= bool(page.articles) and not any(a <= start < b for a, b in gone))


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE,
                   many_pages: int = MANY_PAGES) -> DataFrame:
    """``host``, ``page`` and ``templates``: the hashes of a page's subtrees that recur on its host.

    ``pages`` has ``host``, ``page`` (a hash of the source, so that copies count once) and
    ``html``. Pages without such subtrees have no row.
    """
    ship_package(pages.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            hashes = [subtree_hashes(s) for s in as_bytes(block.column("html"))]
            yield pa.RecordBatch.from_arrays(
                [block.column("host"), block.column("page"), pa.array(hashes, pa.list_(pa.int64()))], names=["host", "page", "subtrees"])

    # Written once, as both the counts and the pages' own lists come from it.
    checkpoint_dir(pages.sparkSession)
    scanned = pages.where("host is not null").select("host", "page", "html").mapInArrow(
        scan, "host string, page long, subtrees array<long>").checkpoint()
    found = scanned.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
    n_pages = scanned.groupBy("host").agg(F.count_distinct("page").alias("n_pages"))
    counted = found.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    recurring = counted.join(n_pages, "host").where(
        (F.col("n") >= F.col("n_pages") * least_share) | (F.col("n") >= many_pages)).select("host", "subtree")
    return found.join(recurring, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_list("subtree").alias("templates"))


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each in place of its source.

    The text is that of the page's article elements, or of the whole body if there are none,
    without navigation, headers, footers, asides, notices, adverts, forms, scripts, reader
    comments and site templates. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by line breaks. A null or empty page has an empty
    text; a page without a readable host is taken without site templates. Repeated rows are
    kept; a column that is called ``text`` already is replaced.
    """
    host = F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST")))
    keyed = pages.withColumns({"_host": host, "_page": F.xxhash64(html_col)})
    templates = site_templates(keyed.select(F.col("_host").alias("host"), F.col("_page").alias("page"), F.col(html_col).alias("html")))
    templates = templates.select(F.col("host").alias("_host"), F.col("page").alias("_page"), F.col("templates").alias("_templates"))

    def extract(block: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([main_text(source, frozenset(known or ())) for source, known in
                          zip(as_bytes(block.column(html_col)), block.column("_templates").to_pylist())], pa.string())]

    return add_columns(keyed.join(templates, ["_host", "_page"], "left"), html_col, "text string",
                       extract, drop=[html_col, "_host", "_page", "_templates"])
