"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into blocks of text with the elements around them. A classifier gives
each block a log odds of being content; it becomes the capacity from the source (for)
or to the sink (against). Blocks next to each other, and successive blocks under the
same element, are joined by edges that weaken with their distance in the element tree.
The maximum flow then separates the page where that costs least, so a short line
inside an article stays and a long one inside a menu goes.

The classifier is a logistic model of a block's length, links, punctuation, element and
class names. It is trained on all pages at once: blocks inside ``article`` and ``main``
are examples of content, those inside ``nav``, ``footer`` and the like of boilerplate, and
their features are counted in a table of fixed length. What these elements mean is
added to the odds. Where a corpus has none, the coefficients stay at `PRIOR`.

Names like ``has-sidebar`` on an element around the whole article describe the page's
layout. They say nothing about the text inside and do not count.

Defined results: a null, empty or textless page has an empty text. Broken markup is
read as far as its tags go, and a tag that the page breaks off in is no text. An element
without an end ends with the element around it. Other columns pass through.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.llm.count_tables import gather_counts
from dispatchlake.llm.logistic import fit_logistic

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)([^>]*+)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)|display\s*:\s*none""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark object param q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr"
    # Formulas.
    " annotation annotation-xml maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot"
    " mrow ms msqrt mstyle msub msubsup msup mtable mtext mtr munder munderover none semantics".split()
)
#: Elements that part words, but no blocks.
SPACES = frozenset(["br", "mspace", "mtd"])
#: Elements whose texts are no part of a page's reading text.
UNREAD = frozenset("button iframe noscript select svg template textarea title".split())
#: Elements within more than this many others are not told apart.
DEEPEST = 128
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_ELEMENTS = frozenset(["article", "main"])
BOILERPLATE_ELEMENTS = frozenset("aside dialog footer form head menu nav".split())
#: Words in class names, ids and roles.
CONTENT_NAMES = frozenset("article body content entry main post prose story text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " dialog disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted"
    " related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that a new one of the same kind ends.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: What an element or a name says outweighs what the classifier makes of the text.
ELEMENT_ODDS, MOST_ODDS = 6.0, 4.0
NEIGHBOUR_WEIGHT = 3.0
LENGTHS, LINKS, STOPS, KINDS, NAMED = 6, 4, 3, 4, 3
BINS = LENGTHS * LINKS * STOPS * KINDS * NAMED
#: Coefficients without any examples: constant, length, links, punctuation, heading, list, table, names for and against.
PRIOR = np.array([-1.0, 0.6, -2.0, 0.7, 0.3, -0.7, -0.3, 1.0, -3.0])


@dataclass
class Block:
    """A run of text without element boundaries, with the elements around it."""

    text: str
    linked: int
    #: Number, element and meaning of each: 1 content, -1 boilerplate; by name 2 and -2; -3 hidden; 0 nothing.
    path: tuple[tuple[int, str, int], ...]


def _meaning(tag: str, attributes: str, inside: int) -> tuple[int, int]:
    """What an element says about its text, and what its attributes do."""
    names = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", m.lower())} if "=" in attributes else set()
    against = names & BOILERPLATE_NAMES and tag not in ("html", "body")
    named = -3 if _HIDDEN.search(attributes) else -2 if against else 2 if names & CONTENT_NAMES else 0
    if tag in BOILERPLATE_ELEMENTS or (tag == "header" and inside != 1):
        return -1, named
    return (1 if tag in CONTENT_ELEMENTS else 0), named


def split_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, white space and character references resolved."""
    blocks: list[Block] = []
    stack: list[tuple[int, str, int]] = []
    parts: list[str] = []
    linked = links = number = at = 0
    deeper: Counter[str] = Counter()
    # The unread element that the text is in, and how many elements are around it.
    unread, around, closes = "", 0, True
    last_ends: dict[str, int] = {}

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), tuple(stack)))
        parts.clear()
        linked = 0

    # The added sign ends a tag that the page breaks off in, which else would be looked for again and again.
    for match in _MARKUP.finditer(page + ">"):
        if match.start() > at and not unread:
            parts.append(page[at : match.start()])
            linked += (match.start() - at) * (links > 0)
        at = match.end()
        ending, tag, attributes = (match[2], match[3], match[4]) if match[3] else (match[5], match[6], match[7])
        if not tag:
            continue
        tag = tag.lower()
        if unread:
            inner = [name for _, name, _ in stack[around:]]
            outer = ending and tag != unread and tag not in inner and any(tag == name for _, name, _ in stack[:around])
            if not outer and (closes or tag in INLINE):
                if ending and tag == unread:
                    del stack[around:]
                    unread = ""
                elif ending and tag in inner:
                    del stack[around + inner.index(tag) :]
                elif not ending and tag not in VOID and tag not in INLINE and len(stack) < DEEPEST:
                    stack.append((0, tag, 0))
                continue
            # Without an end of its own it ends with the element around it, or at the next one.
            del stack[around:]
            unread = ""
        elif tag in UNREAD:
            if not ending and not (tag == "svg" and attributes.endswith("/")):
                unread, around = tag, len(stack)
                if tag not in last_ends:
                    last_ends[tag] = page.lower().rfind(f"</{tag}")
                closes = last_ends[tag] >= at
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if ending else 1
            continue
        if tag in SPACES:
            parts.append(" ")
            continue
        close()
        links = 0
        if ending and deeper[tag]:
            deeper[tag] -= 1
        elif ending:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][1] == tag:
                    del stack[depth:]
                    deeper.clear()
                    break
        elif tag not in VOID:
            if stack and stack[-1][1] in _SELF_CLOSING.get(tag, ()):
                stack.pop()
            if len(stack) == DEEPEST:
                deeper[tag] += 1
                continue
            number += 1
            inside = next((s for _, _, s in reversed(stack) if s in (1, -1)), 0)
            says, named = _meaning(tag, attributes, inside)
            stack.append((number, tag, says or named))
    if not unread:
        parts.append(page[at:])
    close()
    return _without_layout_names(blocks)


def _without_layout_names(blocks: list[Block]) -> list[Block]:
    """The blocks, with no boilerplate names on elements that hold the page's longest article."""
    sizes: dict[tuple[tuple[int, str, int], ...], int] = {}
    for block in blocks:
        marks = [at for at, (_, tag, _) in enumerate(block.path) if tag in CONTENT_ELEMENTS]
        if marks:
            # Articles inside an article, such as comments, belong to it; an article inside main stands for itself.
            owner = next((at for at in marks if block.path[at][1] == "article"), marks[-1])
            if all(meaning >= 0 for _, _, meaning in block.path[owner + 1 :]):
                around = block.path[: owner + 1]
                sizes[around] = sizes.get(around, 0) + len(block.text)
    layout = {number for number, _, meaning in max(sizes, key=sizes.get) if meaning == -2} if sizes else set()
    if layout:
        for block in blocks:
            block.path = tuple((n, tag, 0 if n in layout else meaning) for n, tag, meaning in block.path)
    return blocks


def _bin(block: Block) -> int:
    """The cell of a block's features in the table of examples."""
    size = len(block.text)
    length = min(LENGTHS - 1, int(math.log2(size / 10 + 1)))
    links = min(LINKS - 1, block.linked * LINKS // size)
    stops = min(STOPS - 1, sum(block.text.count(c) for c in ".!?;,"))
    tag = block.path[-1][1] if block.path else ""
    kind = 1 if re.fullmatch("h[1-6]", tag) else 2 if tag in ("li", "ul", "ol", "dd", "dt") else 3 if tag in ("td", "th", "tr") else 0
    names = {s for _, _, s in block.path}
    named = 2 if min(names, default=0) < -1 else 1 if 2 in names else 0
    return (((length * LINKS + links) * STOPS + stops) * KINDS + kind) * NAMED + named


def _features() -> np.ndarray:
    """The classifier's view of every cell of that table."""
    length, links, stops, kind, named = (a.ravel() for a in np.indices((LENGTHS, LINKS, STOPS, KINDS, NAMED)))
    columns = [np.ones(BINS), length, links, stops, kind == 1, kind == 2, kind == 3, named == 1, named == 2]
    return np.stack(columns, axis=1).astype(float)


def _element_meaning(block: Block) -> int:
    """1 inside content elements, -1 inside boilerplate elements, whichever is the inner one."""
    return next((s for _, _, s in reversed(block.path) if s in (1, -1)), 0)


def count_examples(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Blocks of known meaning by features: boilerplate first, then content."""
    counts = np.zeros(2 * BINS, np.int64)
    for batch in batches:
        for page in batch.column(0):
            for block in split_blocks(page.as_py() or ""):
                meaning = _element_meaning(block)
                if meaning:
                    counts[_bin(block) + BINS * (meaning == 1)] += 1
    return counts


def block_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of content for every cell of the table."""
    against, agreed = counts[:BINS].astype(float), counts[BINS:].astype(float)
    # Elements of either kind weigh the same, however many blocks they have.
    against, agreed = (100 * side / max(side.sum(), 1) for side in (against, agreed))
    rows = _features()
    odds = rows @ fit_logistic(rows, agreed, against + agreed, PRIOR, penalty=1.0)
    return np.clip(odds, -MOST_ODDS, MOST_ODDS)


def _closeness(a: Block, b: Block) -> float:
    """Weight of an edge: less for each element that opens or closes between two blocks."""
    shared = 0
    for x, y in zip(a.path, b.path, strict=False):
        if x[0] != y[0]:
            break
        shared += 1
    steps = len(a.path) + len(b.path) - 2 * shared
    return NEIGHBOUR_WEIGHT / (1 + max(0, steps - 2) * 2)


def content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The source side of the minimum cut; positive odds are capacities from the source."""
    count, source, sink = len(odds), len(odds), len(odds) + 1
    graph: list[dict[int, float]] = [{} for _ in range(count + 2)]
    for node, value in enumerate(odds):
        start, end = (source, node) if value > 0 else (node, sink)
        graph[start][end] = abs(value)
        graph[end][start] = 0.0
    for a, b, weight in edges:
        graph[a][b] = graph[a].get(b, 0.0) + weight
        graph[b][a] = graph[b].get(a, 0.0) + weight
    while True:
        levels = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for other, room in graph[node].items():
                if room > 1e-9 and other not in levels:
                    levels[other] = levels[node] + 1
                    queue.append(other)
        if sink not in levels:
            return [node in levels for node in range(count)]
        ways, tried, path = [list(neighbours) for neighbours in graph], [0] * (count + 2), [source]
        while path:
            node = path[-1]
            if node == sink:
                room = min(graph[a][b] for a, b in zip(path, path[1:], strict=False))
                for a, b in zip(path, path[1:], strict=False):
                    graph[a][b] -= room
                    graph[b][a] += room
                path = [source]
            elif tried[node] == len(ways[node]):
                path.pop()
                if path:
                    tried[path[-1]] += 1
            else:
                other = ways[node][tried[node]]
                if graph[node][other] > 1e-9 and levels.get(other) == levels[node] + 1:
                    path.append(other)
                else:
                    tried[node] += 1


def extract_text(page: str | None, odds: np.ndarray) -> str:
    """The content blocks of a page, joined by spaces."""
    blocks = split_blocks(page or "")
    if not blocks:
        return ""
    values, edges, latest = [], [], {}
    for number, block in enumerate(blocks):
        named = -ELEMENT_ODDS if any(s < -1 for _, _, s in block.path) else 0.0
        values.append(float(odds[_bin(block)]) + ELEMENT_ODDS * _element_meaning(block) + named * (1 + (_element_meaning(block) == 1)))
        parent = block.path[-2][0] if len(block.path) > 1 else 0
        for other in {number - 1, latest.get(parent, number - 1)}:
            if other >= 0:
                edges.append((other, number, _closeness(blocks[other], block)))
        latest[parent] = number
    kept = content_side(values, edges)
    return " ".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page."""
    counts = gather_counts(pages.select(F.col(page).cast("string")), count_examples, 2 * BINS)
    odds = block_odds(counts)

    @F.arrow_udf("string")
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([extract_text(text.as_py(), odds) for text in texts], pa.string())

    return pages.withColumn(into, extract(F.col(page).cast("string")))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and the text's length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
