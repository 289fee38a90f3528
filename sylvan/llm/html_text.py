"""Main text of web pages: boosted trees score DOM nodes, and a hierarchical decoding picks subtrees.

The trees learn from pages that mark their parts: what stands in ``<article>`` or
``<main>`` is main text, what stands in ``<nav>``, ``<footer>``, forms or blocks named as
adverts, comments and the like is not. Tag and attribute features are hidden at random
during training, so that density, depth and siblings decide where a page marks nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.boosting import BoostedTrees
from sylvan.llm.common import slices
from sylvan.sources.tables import read_table

PAGES = "pages"
#: A tag ends at the first ``>`` outside a quoted value, and a value is quoted only right after ``=``.
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
CAMEL = re.compile(r"([a-z])([A-Z])")
WORD = re.compile(r"[a-z]+")
#: Their content is never text of the page.
SILENT = frozenset("script style template noscript svg iframe object canvas select textarea title head annotation annotation-xml".split())
RAW = frozenset("script style textarea title".split())
#: All else ends an open head, whose closing tag may be left out.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: They stand inside a line; all other elements bound blocks of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br "
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
PARAGRAPH_ENDERS = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
MAIN_TAGS = frozenset("article main".split())
SIDE_TAGS = frozenset("nav header footer aside form button dialog menu".split())
MAIN_WORDS = frozenset("article articlebody content main post entry story body text".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs byline comment comments consent contentinfo cookie cookies copyright disqus "
    "footer form gdpr header login menu modal nav navbar navigation newsletter notice pagination popup promo promotion recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe tags teaser toolbar widget".split()
)
#: Names that begin so tell what a block comes with, not what it is.
QUALIFIERS = frozenset("has with without no show hide".split())
#: They tell running text from labels.
STOPS = ".!?…"

FEATURES = (
    "main_tag", "main_words", "above_main", "side_tag", "side_words", "above_side", "depth", "chars", "link_share", "chars_per_tag",
    "stops", "share_of_page", "share_of_parent", "place", "siblings", "like_siblings", "mean_block", "paragraphs",
)
MAIN_HINTS, HINTS = 3, 6  # the first features say what a page marks, and are hidden at random in training


class Node:
    __slots__ = ("tag", "parent", "children", "names", "main", "side", "chars", "linked", "tags", "stops", "blocks", "paragraphs")

    def __init__(self, tag: str, parent: Node | None, names: tuple[tuple[str, ...], ...] = ()) -> None:
        self.tag, self.parent, self.names = tag, parent, names  # the words of each name in its attributes
        self.children: list[Node | str] = []
        self.main = self.side = self.chars = self.linked = self.tags = self.stops = self.blocks = self.paragraphs = 0


def parse(page: str) -> Node:
    """A page's elements and texts as a tree; unclosed and stray tags are borne as browsers do, roughly."""
    root = at = Node("html", None)
    position = 0
    while match := TOKEN.search(page, position):
        if match.start() > position:
            text = page[position : match.start()]
            if at.tag == "head" and at.parent and text.strip():
                at = at.parent
            at.children.append(text)
        position = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            found = at
            while found.parent and found.tag != tag:
                if found.tag not in INLINE and tag in INLINE:
                    found = root
                    break
                found = found.parent
            at = found.parent or at
            continue
        if at.tag == "head" and at.parent and tag not in HEAD_TAGS:
            at = at.parent
        if tag in ("html", "body"):
            continue
        if tag not in INLINE:
            while at.tag in INLINE and at.parent:  # an open inline element does not reach into the next block
                at = at.parent
        closes = {"p"} if tag in PARAGRAPH_ENDERS else ENDS.get(tag, ())
        if at.tag in closes:
            at = at.parent or at
        names: tuple[tuple[str, ...], ...] = ()
        if match[3] and tag not in VOID:
            values = " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(match[3]))
            names = tuple(tuple(WORD.findall(CAMEL.sub(r"\1-\2", name).lower())) for name in dict.fromkeys(values.split()))
        node = Node(tag, at, names)
        at.children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif tag not in VOID and not match[3].endswith("/"):
            at = node
    if position < len(page):
        if at.tag == "head" and at.parent and page[position:].strip():
            at = at.parent
        at.children.append(page[position:])
    return root


def elements(root: Node) -> list[Node]:
    """Block elements that may show text, parents first, with their statistics filled in."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and c.tag not in SILENT)
    for node in reversed(order):
        text = "".join([c for c in node.children if isinstance(c, str)]).strip()
        if text:
            node.chars += len(text)
            node.stops += sum(map(text.count, STOPS))
            node.blocks += 1
        node.tags += 1
        if node.tag == "a":
            node.linked = node.chars
        elif node.tag == "p":
            node.paragraphs += 1
        if above := node.parent:
            above.chars += node.chars
            above.linked += node.linked
            above.tags += node.tags
            above.stops += node.stops
            above.blocks += node.blocks
            above.paragraphs += node.paragraphs
    prose = root.chars - root.linked
    for node in order:
        if node.names:
            node.main, node.side = _hints(node.names, 2 * (node.chars - node.linked) > prose)
    return [n for n in order if n.tag not in INLINE]


def _hints(names: tuple[tuple[str, ...], ...], most_prose: bool) -> tuple[int, int]:
    """How many words of an element's names speak for main text, and for side matter.

    A name of one word says what the element is. A word within a longer name may only mention a thing, as in
    ``has-sidebar`` or ``tags-history``, so it does not speak against an element with most of the page's prose.
    """
    main = {w for name in names for w in name if w in MAIN_WORDS}
    side = {
        w for name in names for w in name
        if w in SIDE_WORDS and (len(name) == 1 or not most_prose and name[0] not in QUALIFIERS)
    }
    return len(main), len(side)


def features(nodes: list[Node]) -> np.ndarray:
    """The numbers in ``FEATURES`` for each node of a page; ``nodes`` has parents first."""
    page = max(1, nodes[0].chars)
    rows, known = [], {}
    place: dict[Node, tuple[float, int, int]] = {nodes[0]: (0.0, 1, 1)}
    for node in nodes:
        around = [c for c in node.children if isinstance(c, Node)]
        alike = Counter([c.tag for c in around])
        place.update((c, (i / len(around), len(around), alike[c.tag])) for i, c in enumerate(around))
    for node in nodes:
        above = known.get(node.parent, (0, 0, 0))
        words = node.main, node.side
        own = node.tag in MAIN_TAGS, node.tag in SIDE_TAGS
        known[node] = (above[0] or own[0] or words[0] > 0, above[1] or own[1] or words[1] > 0, above[2] + 1)
        rows.append(
            (
                own[0], words[0], above[0], own[1], words[1], above[1], above[2], node.chars, node.linked / max(1, node.chars), node.chars / node.tags,
                node.stops, node.chars / page, node.chars / max(1, node.parent.chars if node.parent else page), *place.get(node, (0.0, 1, 1)),
                node.chars / max(1, node.blocks), node.paragraphs,
            )
        )
    return np.array(rows, dtype=np.float64).reshape(-1, len(FEATURES))


def marked(nodes: list[Node]) -> np.ndarray:
    """1 for nodes in a part marked as main text, 0 for parts marked otherwise, -1 where nothing is marked."""
    labels: dict[Node | None, int] = {None: -1}
    for node in nodes:
        above = labels.get(node.parent, -1)
        if above == 0 or node.tag in SIDE_TAGS or node.side:
            labels[node] = 0
        else:
            labels[node] = 1 if above == 1 or node.tag in MAIN_TAGS or node.main else -1
    return np.array([labels[n] for n in nodes])


_PROSE = "This sentence stands for the running text of an article, which is long and has several stops. It goes on for a while. "
_SIDE = ("<p>Short note</p>", "Buy this now.", f"<p>{_PROSE * 2}</p><p>{_PROSE}</p>", "<ul><li><a>One story</a></li><li><a>Next story</a></li></ul>")
_SIDE_BLOCKS = [f"<{t}>{x}</{t}>" for t in sorted(SIDE_TAGS) for x in _SIDE]
_SIDE_BLOCKS += [f"<{'section' if i % 2 else 'div'} class='{w}'>{x}</{'section' if i % 2 else 'div'}>" for i, w in enumerate(sorted(SIDE_WORDS)) for x in _SIDE]
#: Small pages of common layouts, with every kind of side block beside and inside the main text; they join the
#: sample so that kinds which are rare in it are always learned.
_LAYOUTS = [
    (f"<div>{side}</div>" if i % 2 else "") + f"<{tag}><h1>Title of it</h1><p>{_PROSE * 3}</p>" + ("" if i % 2 else side)
    + f"<h2>Part</h2><p>Short.</p><ul><li>One point.</li><li>{_PROSE}</li></ul><div><p>{_PROSE}</p></div><table><tr><td>12</td></tr></table></{end}>"
    for i, side in enumerate(_SIDE_BLOCKS)
    for tag, end in (("article", "article"), ("main", "main"), ("div class='content'", "div"))
]


def training_rows(page: str, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a page's marked nodes, once as they are and once without marks of main text.

    Some of the second copies also lack the marks of side matter.
    """
    nodes = elements(parse(page))
    x, y = features(nodes), marked(nodes)
    x, y = x[y >= 0], y[y >= 0]
    bare = x.copy()
    bare[:, :MAIN_HINTS] = 0
    bare[random.random(len(x)) < 0.15, :HINTS] = 0
    return np.concatenate([x, bare]), np.concatenate([y, y])


def learn(pages: DataFrame, most_pages: int = 400, seed: int = 42) -> BoostedTrees:
    """Fit the trees to at most ``most_pages`` different pages, drawn by a hash of their content.

    Only hashes are sorted; the pages drawn are then fetched, and only their features reach the driver.
    """
    drawn = pages.select("html", F.xxhash64(F.lit(seed), "html").alias("draw")).where("html IS NOT NULL")
    last = drawn.select("draw").distinct().orderBy("draw").limit(most_pages).agg(F.max("draw")).first()[0]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for draw, page in zip(f["draw"], f["html"]):
                x, y = training_rows(page, np.random.default_rng(draw % 2**32))
                yield pd.DataFrame({"draw": draw, "x": [r.tobytes() for r in x], "y": y})

    sample = drawn.where(F.col("draw") <= F.lit(last)).groupBy("draw").agg(F.first("html").alias("html"))
    table = sample.mapInPandas(run, "draw long, x binary, y int").toPandas().sort_values("draw", kind="stable")
    random = np.random.default_rng(seed)
    own = [training_rows(p, random) for p in _LAYOUTS]
    x = np.concatenate([np.frombuffer(b"".join(table["x"]), np.float64).reshape(-1, len(FEATURES)), *(a for a, _ in own)])
    return BoostedTrees().fit(x, np.concatenate([table["y"].to_numpy(dtype=np.int64), *(b for _, b in own)]))


def decode(nodes: list[Node], scores: np.ndarray) -> set[Node]:
    """The nodes that hold main text: of all choices without contradictions, that with the largest sum of scores.

    Once a node is chosen, each node below it is chosen too or left out with everything below it, so
    no main text stands inside side matter of an article. ``nodes`` has parents first.
    """
    score, within, without = dict(zip(nodes, scores)), {}, {}
    below = {n: [c for c in n.children if c in score] for n in nodes}
    for node in reversed(nodes):  # the best sums of its subtree with the node chosen, and with nothing chosen above
        within[node] = score[node] + sum(max(within[c], 0.0) for c in below[node])
        without[node] = sum(max(within[c], without[c]) for c in below[node])
    chosen, stack = set(), [(nodes[0], False)]
    while stack:
        node, inside = stack.pop()
        if within[node] > (0.0 if inside else without[node]):
            chosen.add(node)
            stack.extend((c, True) for c in below[node])
        elif not inside:
            stack.extend((c, False) for c in below[node])
    return chosen


def blocks(root: Node, chosen: set[Node]) -> list[str]:
    """The texts of chosen nodes, one for each block, with white space and references resolved."""
    out: list[str] = []
    line: list[str] = []

    def end() -> None:
        if text := SPACE.sub(" ", html.unescape("".join(line))).strip():
            out.append(text)
        line.clear()

    stack: list[tuple[Node | str | None, bool]] = [(root, False)]
    while stack:
        node, within = stack.pop()
        if node is None:
            end()
        elif isinstance(node, str):
            if within:
                line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif node.tag not in SILENT:
            inline = node.tag in INLINE
            if not inline:
                end()
                stack.append((None, False))
            within = within if inline else node in chosen
            stack.extend((c, within) for c in reversed(node.children))
    end()
    return out


def main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``; the text is empty if there is none.

    Text that no element holds counts as the page's own block. A null page is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = [len(p or "") for p in whole.column("html").to_pylist()]
            for a, b in slices(lengths, 2_000_000):
                batch = whole.slice(a, b - a)
                found = [elements(parse(p or "")) for p in batch.column("html").to_pylist()]
                scores = trees.scores(np.concatenate([features(n) for n in found]))
                ends = np.cumsum([len(n) for n in found])
                texts = ["\n".join(blocks(n[0], decode(n, s))) for n, s in zip(found, np.split(scores, ends[:-1]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = read_table(spark, data_dir, PAGES)
    return main_text(pages, learn(pages))
