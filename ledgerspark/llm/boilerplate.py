"""Main text of HTML pages.

A page is cut into blocks of text, each with the kind of element it stands in. The kind is a hint:
menus and footers count as site text, and an article goes before text outside it. Class names and
forms that would make most of a page site text are not believed, as many pages wrap all they hold
in a form or a "widget".

The text that a site repeats tells its boilerplate, on every page. The sentences of all pages of a
host are taken together as one stream of tokens, and its suffixes are grouped by their first token:
one group is an interval of the suffix array, and an interval with suffixes of several different pages
is a repeated run. A run is boilerplate only if its place repeats too, counted in blocks from the start
or from the end of the page, on most pages of the host: a quotation that some articles share stands here in one and there in
another, and stays. Blocks mostly covered by boilerplate go. Marked text that mostly repeats is a copy
of an article and stays whole. Intervals are grouped by host and token, so no task holds the array of a
whole host, and only hashes move.

Defined cases: a null or empty page, or one without text, gives an empty text; copies of a page
count as one page when repeats are counted; repeated rows each get their text. A null or odd URL
belongs to the empty host.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .common import staged, text_or_empty

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
_MARK = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
#: Elements whose text never is page text.
_SILENT = frozenset("script style title template noscript iframe svg math select button textarea object audio video canvas".split())
#: Those of them that browsers read to the end of the page if they are never closed.
_RAW = frozenset("script style title textarea".split())
#: Elements that end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that say what their text is.
_CONTAINERS = frozenset("article aside details div dl fieldset figure footer form header main menu nav ol p section span table ul".split())
_SITE_ELEMENTS = frozenset("aside dialog footer menu nav".split())
#: Words in class names, ids and roles that mark text around the article.
_SITE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice notices notification"
    " pager pagination popup promo promotion recommended related reply search share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription teaser toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry post story".split())
_ALL_WORDS = _SITE_WORDS | {"header", "<form>"}
SITE, OPEN, CONTENT, MAIN, ARTICLE = range(5)
#: Most rows of numbers to send to all executors.
_FEW_ROWS = 500_000


def _kind(name: str, attributes: str, outer: int, doubted: frozenset[str] | set[str] = frozenset()) -> int | frozenset[str]:
    """What the text of an element is, given what it is around the element; the words that make it site text, if words do."""
    if outer == SITE or name in _SITE_ELEMENTS or name == "header" and outer < CONTENT:
        return SITE
    marks: set[str] = set()
    for key, value in _MARK.findall(attributes) if attributes else ():
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and "display:none" in value.replace(" ", ""):
            return SITE
        if key != "style":
            marks.update(re.split(r"[^a-z0-9]+", value))
    words = marks & _SITE_WORDS | ({"header"} & marks if outer < CONTENT else set()) | ({"<form>"} if name == "form" else set())
    if words - doubted:
        return frozenset(words - doubted)
    if name == "article":
        return ARTICLE
    if name == "main" or "main" in marks:
        return max(outer, MAIN)
    return max(outer, CONTENT) if marks & _CONTENT_WORDS else outer


def page_blocks(page: str) -> list[tuple[int, str]]:
    """Blocks of text in page order, each with its kind; white space is one space."""
    doubted: set[str] = set()
    spared: set[int] = set()
    while True:
        blocks, reasons = _cut(page, doubted, spared)
        marked: dict[int, int] = {}
        for (_, text), (element, _) in zip(blocks, reasons, strict=True):
            if element >= 0:
                marked[element] = marked.get(element, 0) + len(text)
        text_size = sum(len(text) for (kind, text), (element, _) in zip(blocks, reasons, strict=True) if kind != SITE or element >= 0)
        if 2 * sum(marked.values()) <= text_size:
            return blocks
        largest = max(marked, key=marked.__getitem__)
        if 2 * marked[largest] > text_size:
            spared.add(largest)  # only this element is no site text
            continue
        by_words: dict[frozenset[str], int] = {}
        for element, words in dict(reasons).items():
            if element >= 0:
                by_words[words] = by_words.get(words, 0) + marked[element]
        doubted |= max(by_words, key=by_words.__getitem__)


def _cut(page: str, doubted: set[str], spared: set[int]) -> tuple[list[tuple[int, str]], list[tuple[int, frozenset[str]]]]:
    """Blocks, and for each the place and words of the element that made it site text, or -1.

    The words in `doubted`, and any words of the elements at the places in `spared`, say nothing.
    """
    blocks: list[tuple[int, str]] = []
    reasons: list[tuple[int, frozenset[str]]] = []
    reason: tuple[int, frozenset[str]] = (-1, frozenset())
    pieces: list[str] = []
    opened: list[tuple[str, int, tuple[int, frozenset[str]]]] = []
    kind, at, size = OPEN, 0, len(page)

    def end_block() -> None:
        if pieces and (text := " ".join("".join(pieces).split())):
            blocks.append((kind, text))
            reasons.append(reason)
        pieces.clear()

    while at < size:
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else size]
        if text:
            pieces.append(html.unescape(text) if "&" in text else text)
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in _SILENT:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else size if name in _RAW else at
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name in _BLOCKS:
            end_block()
        if name not in _CONTAINERS:
            continue
        if not closing:
            while name == "p" and opened and opened[-1][0] == "p":  # a paragraph ends where the next begins
                _, kind, reason = opened.pop()
            inner = _kind(name, attributes, kind, _ALL_WORDS if tag.start() in spared else doubted)
            words, inner = (inner, SITE) if isinstance(inner, frozenset) else (None, inner)
            if inner != kind:
                end_block()
            opened.append((name, kind, reason))
            kind, reason = inner, (tag.start(), words) if words else reason
        elif any(name == o[0] for o in reversed(opened)):
            while True:
                last, outer, outer_reason = opened.pop()
                if outer != kind:
                    end_block()
                kind, reason = outer, outer_reason
                if last == name:
                    break
    end_block()
    return blocks, reasons


@F.arrow_udf(ArrayType(StructType([StructField("kind", IntegerType()), StructField("text", StringType())])))
def _blocks(pages: pa.Array) -> pa.Array:
    rows = [[{"kind": k, "text": t} for k, t in page_blocks(p or "")] for p in pages.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.int32()), ("text", pa.string())])))


def _sent_if_few(rows: DataFrame, name: str) -> DataFrame:
    """A stored table to join with, sent to all executors if it is small, so that the other side need not move."""
    rows = staged(rows, name)
    return F.broadcast(rows) if rows.count() <= _FEW_ROWS else rows


def repeated_blocks(blocks: DataFrame, least_pages: int = 3, covered: float = 0.5) -> DataFrame:
    """Blocks mostly covered by sentences that most pages of their host, and at least `least_pages`, have in the same place.

    What several pages have in marked menus goes from unmarked text as well, wherever it stands.
    `blocks`: host, page, body, block, n_blocks, kind, text. Pages with equal `body` count as one. Returns page and block
    of those that are no menus themselves.
    """
    sentences = F.split(F.lower("text"), r"(?<=[.!?\u3002]) ")
    tokens = F.transform(sentences, lambda s: F.struct(F.xxhash64("host", s).alias("token"), F.length(s).alias("size")))
    from_end = (F.col("n_blocks") - F.col("block")).alias("from_end")
    suffixes = blocks.select("host", "page", "body", "block", "kind", from_end, F.length("text").alias("length"), F.inline(tokens))
    # Nearly all sentences are unique: a count of hashes rules them out before anything else moves.
    often = suffixes.groupBy("token").count().filter(F.col("count") >= least_pages).select("token")
    suffixes = suffixes.join(_sent_if_few(often, "site-tokens"), "token")
    places = ("block", "from_end")
    ends = [f(c).alias(f"{c}_{f.__name__}") for c in places for f in (F.min, F.max)]
    # First by page as well: a token on a third of all pages is then spread over many tasks.
    by_page = suffixes.groupBy("host", "token", "body").agg(F.max((F.col("kind") == SITE).cast("int")).alias("in_menu"), *ends)
    ends = [f(f"{c}_{f.__name__}").alias(f"{c}_{f.__name__}") for c in places for f in (F.min, F.max)]
    intervals = by_page.groupBy("host", "token").agg(F.count("*").alias("n_pages"), F.sum("in_menu").alias("n_menus"), *ends)
    in_place = (F.col("block_min") == F.col("block_max")) | (F.col("from_end_min") == F.col("from_end_max"))
    hosts = blocks.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("n_bodies"))
    common = 2 * F.col("n_pages") > F.col("n_bodies")
    several = intervals.filter(F.col("n_pages") >= least_pages).join(hosts, "host")
    runs = several.select("token", (common & in_place).alias("common"), (F.col("n_menus") >= least_pages).alias("menu")).filter("common OR menu")
    found = suffixes.filter(F.col("kind") > SITE).join(_sent_if_few(runs, "site-runs"), "token").filter(F.col("common") | (F.col("kind") == OPEN))
    reached = found.groupBy("page", "block", "length").agg(F.sum("size").alias("reached"))
    return reached.filter(F.col("reached") >= covered * F.col("length")).select("page", "block")


def _text_kind(blocks: Column) -> Column:
    """The strictest kind that still holds half of the page's text: a small marked article does not stand for a long page."""

    def size(least: int) -> Column:
        return F.aggregate(blocks, F.lit(0), lambda n, b: n + F.when(b["kind"] >= least, F.length(b["text"])).otherwise(0))

    return F.coalesce(*[F.when((size(k) > 0) & (2 * size(k) >= size(OPEN)), k) for k in (ARTICLE, MAIN, CONTENT)], F.lit(OPEN))


def extract_main_text(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """Main text of each page. `pages`: page_id, url, html. Returns page_id, url, text."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    cut = pages.select("page_id", "url", host.alias("host"), F.xxhash64("page_id", "url", "html").alias("page"), _blocks(text_or_empty("html")).alias("blocks"))
    parsed = staged(cut.withColumn("best", _text_kind(F.col("blocks"))), "page-blocks")
    # Copies of one article under different menus count as one page.
    own = F.filter("blocks", lambda b: b["kind"] > SITE)
    body = F.when(F.size(own) > 0, F.xxhash64(own)).otherwise(F.xxhash64("blocks"))
    streams = parsed.select(F.xxhash64("host").alias("host"), "page", body.alias("body"), F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("block", "b"))
    streams = streams.select("host", "page", "body", "block", "n_blocks", "b.*")
    dropped = repeated_blocks(streams, least_pages).groupBy("page").agg(F.collect_set("block").alias("dropped"))
    judged = parsed.join(_sent_if_few(dropped, "site-blocks"), "page", "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    chosen = F.filter("blocks", lambda b: b["kind"] >= F.col("best"))
    unique = F.filter("blocks", lambda b, i: (b["kind"] >= F.col("best")) & ~F.array_contains("dropped", i))

    def text(blocks: Column) -> Column:
        return F.array_join(F.transform(blocks, lambda b: b["text"]), "\n")

    judged = judged.select("page_id", "url", "best", text(chosen).alias("whole"), text(unique).alias("text"))
    copied = (F.col("best") > OPEN) & (2 * F.length("text") < F.length("whole"))
    return judged.select("page_id", "url", F.when(copied, F.col("whole")).otherwise(F.coalesce("text", F.lit(""))).alias("text"))
