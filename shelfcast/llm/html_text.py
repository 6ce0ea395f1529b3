"""Extract the main text of web pages with gradient-boosted trees over the nodes of their DOM.

Each block element is a node. The trees judge it by its tag, the words of its class, id and role, its
depth, its place among its siblings and the density of text, links and tags below it. A page is then
decoded from the leaves up: a node stays if what it and its best choice of descendants score is above
zero, and nothing below a dropped node stays, so no choice contradicts another.

Text blocks end where a block element starts or ends. Character references are decoded, white space
inside a block becomes one space, and blocks are joined by a line break. Unclosed and stray tags are
read as browsers do in the common cases: a head ends where something else than its own elements starts,
an unclosed button or list of options ends with the block around it, and a page without a body has one all
the same. A null or empty page has an empty text. Every row is handled
by itself; other columns are ignored.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Made-up pages that the trees are trained on.
TRAINING_PAGES = 600
ROUNDS = 40
DEPTH = 4
RATE = 0.3
_BINS = 32

BLOCKS = (
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
UNSEEN = "button canvas datalist head iframe input noscript object option script select style svg template textarea title".split()
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template".split())
#: Elements that leave a head open.
IN_HEAD = set("base head link meta noscript script style template title".split())
#: A start tag closes these open elements, if they are nearer than a container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "dl", "table", "menu", "body", "html", "div", "section", "article"}

GOOD_NAMES = re.compile(r"(?:^|[\W_])(?:article|body|content|entry|main|post|story|text)(?:$|[\W_])")
BAD_NAMES = re.compile(
    r"(?:^|[\W_])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|discussion|footer|form|header|legal|"
    r"login|masthead|menu|modal|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|repl(?:y|ies)|search|share|"
    r"side\w*|social|sponsor\w*|subscribe|tags|toolbar|widget)(?:$|[\W_])"
)
_KINDS = {name: i + 1 for i, names in enumerate((
    "p blockquote pre figcaption", "h1 h2 h3 h4 h5 h6", "article main", "div section center figure body html", "ul ol dl menu dir",
    "li dt dd", "table tbody thead tfoot tr td th", "nav", "aside", "footer", "header hgroup", "form fieldset",
)) for name in names.split()}
FEATURES = 16

#: Quotes enclose a value only straight after its equals sign.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)?+)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<([a-zA-Z][^\s/>]*)({_ATTRIBUTES})>|</([a-zA-Z][^\s>]*)[^>]*>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_BLOCKS, _UNSEEN = frozenset(BLOCKS), frozenset(UNSEEN)


class Page(NamedTuple):
    """Nodes in page order, each after its parent, and text blocks (node, text) in page order."""

    parents: list[int]
    marks: list[tuple[int, int, int]]  # kind of tag, good name, bad name
    blocks: list[tuple[int, str, int]]  # node, text, characters of links
    names: list[str]


def parse_page(source: str) -> Page:
    """Build the tree of block elements; unseen elements such as scripts are left out with their text."""
    parents, marks, names = [-1], [(0, 0, 0)], [""]
    blocks: list[tuple[int, str, int]] = []
    open_tags: list[tuple[str, int]] = [("", 0)]  # tag, node
    pieces: list[str] = []
    link, links, unseen, at, end = 0, 0, "", 0, len(source)
    hidden: list[str] = []  # open tags within an unseen element

    def flush() -> None:
        nonlocal links
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((open_tags[-1][1], text, links))
            pieces.clear()
        links = 0

    while at < end:
        token = _TOKEN.search(source, at)
        stop = token.start() if token else end
        if unseen == "head" and source[at:stop].strip():
            unseen = ""
        if stop > at and not unseen:
            pieces.append(source[at:stop])
            links += (stop - at) * (link > 0)
        if not token:
            break
        at = token.end()
        start, attributes, close = token.groups()
        if start:
            tag = start.lower()
            if unseen == "head" and tag not in IN_HEAD:
                unseen = ""
            closed = tag in VOID or attributes.endswith("/")
            if unseen and (tag not in RAW or closed):
                if tag in _BLOCKS and tag not in VOID or tag == unseen in ("object", "svg") and not closed:
                    hidden.append(tag)
                continue
            if tag in RAW:
                found = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
                at = found.end() if found else end
            elif tag in _UNSEEN:
                if not closed:
                    unseen = tag
                    hidden.clear()
            elif tag in _BLOCKS:
                flush()
                for depth in range(len(open_tags) - 1, 0, -1):
                    name = open_tags[depth][0]
                    if name == "p" or name in CLOSES.get(tag, ()):
                        del open_tags[depth:]
                    elif name in CONTAINERS:
                        break
                if len(parents) == 1:
                    if tag not in ("html", "body"):
                        parents.append(0)
                        marks.append((_KINDS["body"], False, False))
                        names.append("")
                        open_tags.append(("body", 1))
                    blocks[:] = [(1, text, linked) for _, text, linked in blocks]
                if tag not in VOID:
                    words = " ".join(_NAMES.findall(attributes)).lower() if attributes else ""
                    parents.append(open_tags[-1][1])
                    marks.append((_KINDS.get(tag, 0), bool(words and GOOD_NAMES.search(words)), bool(words and BAD_NAMES.search(words))))
                    names.append(words)
                    open_tags.append((tag, len(parents) - 1))
                    link = 0
            elif tag == "a":
                link = 1
            elif tag == "br":
                pieces.append(" ")
        elif close:
            tag = close.lower()
            if unseen and tag in hidden:
                while hidden.pop() != tag:
                    pass
                continue
            if unseen and tag != "p" and unseen != "head" and any(name == tag for name, _ in open_tags):
                unseen = ""
            if unseen:
                unseen = "" if tag == unseen else unseen
            elif tag == "a":
                link = 0
            elif tag in _BLOCKS:
                flush()
                # What follows the end of the body still belongs to it.
                for depth in range(len(open_tags) - 1, 0, -1):
                    if tag in ("html", "body"):
                        break
                    if open_tags[depth][0] == tag:
                        del open_tags[depth:]
                        break
    flush()
    return Page(parents, marks, blocks, names)


def node_features(page: Page) -> np.ndarray:
    """One row of features for each node."""
    n = len(page.parents)
    text, links, pieces, below, children, depth, place = ([0] * n for _ in range(7))
    good, bad = [0] * n, [0] * n
    for node, words, linked in page.blocks:
        text[node] += len(words)
        links[node] += linked
        pieces[node] += 1
    for i in range(1, n):
        parent = page.parents[i]
        depth[i] = depth[parent] + 1
        place[i] = children[parent]
        children[parent] += 1
        good[i] = good[parent] or page.marks[parent][1]
        bad[i] = bad[parent] or page.marks[parent][2] or page.marks[parent][0] in (8, 9, 10, 12)
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        text[parent] += text[i]
        links[parent] += links[i]
        pieces[parent] += pieces[i]
        below[parent] += below[i] + 1
    rows = []
    for i in range(n):
        up = max(0, page.parents[i])
        kind, is_good, is_bad = page.marks[i]
        rows.append((
            kind, is_good, is_bad, good[i], bad[i], depth[i], place[i], children[up] - place[i], children[i], below[i],
            text[i], 100 * links[i] // (text[i] + 1), text[i] // (pieces[i] + 1), 100 * text[i] // (text[up] + 1), page.marks[up][0], pieces[i],
        ))
    return np.array(rows, np.float32)


class Trees(NamedTuple):
    """Complete trees of equal depth: feature and threshold of each inner node, value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    base: float


def boost(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, depth: int = DEPTH) -> Trees:
    """Gradient boosting on the logistic loss, with splits between quantiles of each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], axis=1)
    inner = 2**depth - 1
    features, thresholds = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf, np.float32)
    values = np.zeros((rounds, inner + 1))
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(labels), base)
    for r in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cell = (node - first) * _BINS
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                g = np.cumsum(np.bincount(cell + binned[:, f], slope, width * _BINS).reshape(width, _BINS), axis=1)
                h = np.cumsum(np.bincount(cell + binned[:, f], curve, width * _BINS).reshape(width, _BINS), axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1))[:, : len(e)]
                cut = gain.argmax(axis=1)
                better = gain[np.arange(width), cut] > best
                best[better] = gain[np.arange(width), cut][better]
                at = first + np.flatnonzero(better)
                features[r, at], thresholds[r, at] = f, e[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[r, node]] > thresholds[r, node])
        leaf = node - inner
        values[r] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        score += values[r, leaf]
    return Trees(features, thresholds, values, base)


def tree_scores(rows: np.ndarray, trees: Trees) -> np.ndarray:
    """Log-odds of each node being main content."""
    score, every, inner = np.full(len(rows), trees.base), np.arange(len(rows)), trees.features.shape[1]
    for features, thresholds, values in zip(trees.features, trees.thresholds, trees.values):
        node = np.zeros(len(rows), np.int64)
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
        score += values[node - inner]
    return score


def main_text(page: Page, scores: list[float]) -> str:
    """Decode the tree and join the text blocks of the nodes that stay."""
    n = len(page.parents)
    best = list(scores)
    best[0] = 0.0
    for i in range(n - 1, 0, -1):
        if best[i] > 0:
            best[page.parents[i]] += best[i]
    stays = [True] * n
    for i in range(1, n):
        stays[i] = stays[page.parents[i]] and best[i] > 0
    return "\n".join(text for node, text, _ in page.blocks if node and stays[node] or not node and n == 1)


def training_pages(n: int = TRAINING_PAGES, seed: int = 12) -> Iterator[str]:
    """Made-up pages of many layouts; elements marked ``role="keep"`` or ``role="drop"`` carry the labels."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["ta", "ri", "no", "sel", "um", "ek", "or"]) for _ in range(draw.randint(1, 4)))
    words = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high)))
    pick = draw.choice

    def tag(name: str, keep: bool, inner: str, names: str = "") -> str:
        shown = f' class="{names}"' if names else ""
        return f'<{name}{shown} role="{"keep" if keep else "drop"}">{inner}</{name}>'

    def items(keep: bool, linked: bool) -> str:
        entry = lambda: f'<a href="/x">{words(1, 4)}</a>' if linked else words(2, 25)
        return tag("ul", keep, "".join(tag("li", keep, entry()) for _ in range(draw.randint(2, 9))))

    def extra() -> str:
        kind = draw.randrange(9)
        if kind == 0:
            return tag(pick(["nav", "div"]), False, items(False, True), pick(["menu", "navbar", "breadcrumb", ""]))
        if kind == 1:
            return tag("div", False, pick([words(2, 40), tag("p", False, words(2, 40))]), pick(["ad", "advert box", "sponsored", "promo"]))
        if kind == 2:
            return tag(pick(["aside", "div"]), False, tag("h3", False, words(1, 4)) + pick([items(False, True), tag("p", False, words(5, 60))]), pick(["sidebar", "related", "widget", "side-box"]))
        if kind == 3:
            return tag("div", False, tag("p", False, words(5, 40)) + "<button>ok</button>", pick(["cookie-notice", "notice", "consent", "banner"]))
        if kind == 4:
            return tag("form", False, tag("p", False, words(2, 15)) + "<input name=q>" + tag("div", False, words(1, 5)), pick(["", "search", "newsletter"]))
        if kind == 5:
            remarks = "".join(tag(pick(["div", "li", "article"]), False, tag("p", False, words(3, 60)), pick(["comment", "reply", ""])) for _ in range(draw.randint(1, 6)))
            return tag(pick(["section", "div"]), False, tag("h2", False, words(1, 3)) + remarks, pick(["comments", "discussion", "comment-list"]))
        if kind == 6:
            return tag("div", False, items(False, True), pick(["share", "social", "tags", ""]))
        if kind == 7:
            return tag("footer", False, pick(["", tag("p", False, words(2, 20))]) + "&copy; " + words(2, 30), pick(["", "footer"]))
        return tag("header", False, tag("div", False, words(1, 4)) + items(False, True), pick(["", "header", "masthead"]))

    def body() -> str:
        def part() -> str:
            kind = draw.randrange(14)
            if kind == 0:
                return items(True, False)
            if kind == 1:
                return tag(pick(["h2", "h3"]), True, words(1, 8))
            if kind == 2:
                return tag("blockquote", True, pick([words(5, 40), tag("p", True, words(5, 40))]))
            if kind == 3:
                return tag("table", True, "".join(tag("tr", True, tag("td", True, words(1, 5)) * 2) for _ in range(3)))
            if kind == 4:
                return extra()
            if kind == 5:
                return tag(pick(["div", "section"]), True, "".join(tag("p", True, words(1, 90)) for _ in range(draw.randint(1, 4))))
            return tag("p", True, words(1, pick([3, 30, 150])) + pick(["", f' <a href="/y">{words(1, 3)}</a> {words(1, 9)}']))

        return tag("h1", True, words(2, 12)) * draw.randint(0, 1) + "".join(part() for _ in range(draw.randint(1, 12)))

    for _ in range(n):
        main = tag(*pick([("article", True), ("main", True), ("div", True), ("section", True)]), body(), pick(["", "", "content", "post", "entry-content", "article-body", "x1"]))
        if draw.random() < 0.3:
            main = tag(pick(["div", "main"]), True, main + extra(), pick(["", "page", "wrap"]))
        yield "<body role=keep>" + "".join(extra() for _ in range(draw.randint(0, 4))) + main + "".join(extra() for _ in range(draw.randint(0, 4)))


def fit_extractor(pages: Iterator[str] | None = None) -> Trees:
    """Train on pages whose elements carry role="keep" or role="drop"."""
    rows, labels = [], []
    for source in pages or training_pages():
        page = parse_page(source)
        rows.append(node_features(page)[1:])
        labels += ["keep" in words for words in page.names[1:]]
    return boost(np.concatenate(rows), np.array(labels, float))


def _extract(batches: Iterator[pa.RecordBatch], trees: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            some = batch.slice(first, 256)
            pages = [parse_page(source or "") for source in some.column("html").to_pylist()]
            rows = [node_features(page) for page in pages]
            scores = np.split(tree_scores(np.concatenate(rows), trees), np.cumsum([len(r) for r in rows])[:-1])
            texts = [main_text(page, own.tolist()) for page, own in zip(pages, scores)]
            yield pa.RecordBatch.from_arrays([some.column("page_id"), some.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """Per page: page_id, url, its main text and n_chars, the text's length."""
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    found = source.mapInArrow(partial(_extract, trees=trees), "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
