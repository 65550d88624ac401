"""Main text of web pages by minimum-cut labelling of text blocks.

A page is cut into blocks at its block-level tags. Each block gets a content score from its words, its links and
the elements around it. The scores become capacities to the two terminals of a flow network, and neighbouring
blocks and blocks of one parent element are tied by smoothness edges; the minimum cut labels all blocks at once,
so a short paragraph stays with the article around it and a wordy advert stays out.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Comments, elements whose content is no text, and single tags with their attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|svg|iframe|noscript|object|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
# An opening tag of the first kind ends an open element of the second: such end tags are often left out.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "body", "blockquote"}

# Content score that an element lends to the blocks in it.
BOILERPLATE_TAGS = {"head", "nav", "footer", "aside", "menu", "dialog", "button", "fieldset"}
CONTENT_TAGS = {"article": 3.0, "main": 3.0}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related", "replies",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
CONTENT_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
REJECTED = -12.0
NEIGHBOURS, SIBLINGS = 0.3, 1.5


@dataclass
class Block:
    """Text of one block, its share of link text, the element that holds it and that element's score.

    ``level`` is 1 to 3 for a heading, else 0. ``doubtful`` has the numbers of the elements around it that may be
    boilerplate or may wrap the whole page.
    """

    text: str
    link_share: float
    parent: int
    score: float
    level: int
    doubtful: tuple[int, ...]


def _element_score(tag: str, attributes: str, in_article: bool) -> tuple[float, bool]:
    """An element's score, and whether what it holds must show if it is boilerplate.

    A class ``sidebar`` names a sidebar, but ``has-sidebar`` may name the page around one, as a form may hold a whole page.
    """
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return REJECTED, False
    score, doubtful = CONTENT_TAGS.get(tag, 0.0), tag == "form"
    if attributes and tag not in ("html", "body"):
        if _HIDDEN.search(attributes):
            return REJECTED, False
        whole = {name for groups in _NAMES.findall(attributes) for name in "".join(groups).lower().split()}
        if whole & BOILERPLATE_NAMES:
            return REJECTED, False
        names = {w for name in whole for w in re.split(r"[^a-z]+", name)}
        doubtful = doubtful or bool(names & BOILERPLATE_NAMES)
        if names & CONTENT_NAMES:
            score += 2.0
    return score, doubtful


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with character references decoded and white space made single spaces."""
    blocks: list[Block] = []
    # Tag, number, total score and doubtful elements from the outermost on, for each open element.
    stack: list[tuple[str, int, float, tuple[int, ...]]] = [("", 0, 0.0, ())]
    pieces: list[str] = []
    elements = links = linked = level = 0

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE and stack[i][0] != "p" and stack[i][0] not in ("h1", "h2", "h3", "h4", "h5", "h6")), 0)
                blocks.append(Block(text, min(1.0, linked / len(text)), stack[at][1], stack[-1][2], level, stack[-1][3]))
            pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if links:
            linked += len(text)

    position = 0
    for token in _MARKUP.finditer(page):
        if token.start() > position:
            add(page[position: token.start()])
        position = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag == "br":
            pieces.append(" ")
            continue
        if tag == "a":
            links = 0 if token[2] else 1
        if tag not in INLINE:
            finish()
            links = 0
            level = int(tag[1]) if not token[2] and tag in ("h1", "h2", "h3") else 0
        if tag in VOID:
            continue
        if token[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES and tag in INLINE:
                    break
            continue
        if tag not in INLINE:
            while len(stack) > 1 and (stack[-1][0] in INLINE or stack[-1][0] in ENDS.get(tag, ()) or stack[-1][0] == "p"):
                stack.pop()
            if tag == "body":
                del stack[1:]
        elements += 1
        total, around = stack[-1][2:]
        if total > REJECTED / 2:
            score, doubtful = _element_score(tag, token[4], total >= 3.0)
            total += score
            if doubtful:
                around += (elements,)
        stack.append((tag, elements, total, around))
    add(page[position:])
    finish()
    _settle_doubtful(blocks)
    return blocks


def _settle_doubtful(blocks: list[Block]) -> None:
    """Rejects the blocks of doubtful elements, unless an element holds most of the page's text and a heading of its top level."""
    open_blocks = [b for b in blocks if b.score > REJECTED / 2]
    top = min((b.level for b in open_blocks if b.level), default=0)
    held: dict[int, float] = {}
    headed, total = set(), 0.0
    for block in open_blocks:
        size = len(block.text) * (1 - block.link_share)
        total += size
        for element in block.doubtful:
            held[element] = held.get(element, 0.0) + size
        if block.level == top:
            headed.update(block.doubtful)
    for block in open_blocks:
        if any(2 * held[element] <= total or element not in headed for element in block.doubtful):
            block.score = REJECTED


def content_score(block: Block) -> float:
    """Positive for likely content, negative for likely boilerplate."""
    words = block.text.count(" ") + 1
    return (block.score - 1.5 + min(3.0, log(words)) - 4.0 * block.link_share + (1.0 if block.level else 0.0)
            + (0.5 if block.text[-1] in ".!?:;\"'»”…" else 0.0))


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that minimise the capacity cut: |score| for each node against its score, each edge between two labels.

    Nodes whose score outweighs all their edges keep its sign in every minimum cut; they are settled first and
    their edges fold into their neighbours' scores. Augmenting paths settle the rest.
    """
    score, label = list(scores), [None] * len(scores)
    near: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        if a != b:
            near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    queue = deque(range(len(scores)))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(score[a]) >= sum(near[a].values()):
            label[a] = score[a] > 0
            for b, weight in near[a].items():
                del near[b][a]
                score[b] += weight if label[a] else -weight
                queue.append(b)
            near[a] = {}
    rest = [a for a in range(len(scores)) if label[a] is None]
    while rest:
        # Push flow from nodes with a surplus (content) to nodes with a deficit along the shortest open path.
        came = {a: a for a in rest if score[a] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            a = queue.popleft()
            for b, open_capacity in near[a].items():
                if open_capacity > 1e-9 and b not in came:
                    came[b] = a
                    if score[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            for a in rest:
                label[a] = a in came
            break
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(score[path[-1]], -score[end], *(near[b][a] for a, b in zip(path, path[1:])))
        score[path[-1]] -= flow
        score[end] += flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """Content blocks of a page joined by line feeds; empty for a null, empty or textless page."""
    blocks = page_blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    labels = minimum_cut([content_score(b) for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_main_text(markup: Column) -> Column:
    """Main text of each page of a column of HTML."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(markup)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every crawled page, and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
