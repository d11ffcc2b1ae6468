"""Main text of web pages by a graphical model over the tree of elements.

Every block element is a node with two states, part of the article or not.
Its tag, its class names and the shape of its text speak for one state, and
learned potentials between parent and child pass the decision on: a good
paragraph inside a comment list is still a comment.  Sum-product messages go
up the tree and down again and give each node's exact marginal.  The weights
are trained on labelled pages by maximum likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template head title svg iframe object select option textarea button "
             "annotation annotation-xml".split())
#: Elements that can stand in a head; any other one ends a head that is still open.
IN_HEAD = set("base link meta title style script noscript template".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr input area map math semantics mi mn mo ms mspace mtext mrow mfrac "
             "msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub msup msubsup munder mover munderover "
             "mmultiscripts mprescripts mtable mtr mtd maction annotation annotation-xml".split())
#: Elements that an opening tag ends when they are still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table td th div section article aside main body form blockquote".split())
TAGS = ["article main", "nav menu", "header", "footer", "aside", "form fieldset", "p blockquote pre figcaption",
        "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody tr td th", "body html", "dialog"]
#: Parts of class names, ids and roles that tell what an element is for.
NAMES = ["nav|menu|breadcrumb|pagination|toolbar|skip", "foot|copyright|legal|colophon", "head|masthead|logo|topbar",
         "side|widget|related|recommend|popular|more-|teaser|tags",
         r"(^|\W|_)ads?(\W|_|$)|advert|sponsor|promo|banner|adsense|commercial",
         "cookie|consent|notice|notif|alert|popup|modal|gdpr|warning|message|paywall",
         "comment|repl(y|ies)|disqus|discussion|respond|feedback|review", "share|social|follow|like",
         "form|subscribe|newsletter|signup|login|search|contact",
         "article|content|post|entry|story|main|body|text|prose|chapter"]
TAG_AT = {tag: i for i, tags in enumerate(TAGS) for tag in tags.split()}
NAME_TESTS = [re.compile(n) for n in NAMES]
WIDTH = len(TAGS) + len(NAMES) + 7


class PageTree(HTMLParser):
    """Block elements of a page with their text pieces, in page order.

    ``mark`` names an attribute that labelled pages put on article elements; with
    the value "no" it takes an element inside the article out again.
    """

    def __init__(self, html: str, mark: str | None = None):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marks = [-1], ["html"], [""], [False]
        self.linked, self.pieces = [0], []
        self.open, self.mark, self.hidden, self.link, self.block = [("html", 0)], mark, 0, 0, 0
        self.depths: dict[str, list[int]] = {}  # where each tag stands among the open elements
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end({"head"}, set())
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.block += 1
            return
        if tag == "html":
            return
        if tag not in INLINE and tag not in HIDDEN:
            self._end({"p"}, SCOPES)
        if tag in ENDS:
            self._end(ENDS[tag], {"ul", "ol", "dl", "table"} - ({tag} & SCOPES))
        at = self.open[-1][1]
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.link += 1
        elif tag not in INLINE:
            found = dict(attrs)
            self.parents.append(at)
            self.tags.append(tag)
            self.names.append(" ".join(found.get(k) or "" for k in ("class", "id", "role")).lower())
            self.marks.append(found[self.mark] != "no" if self.mark in found else self.marks[at])
            self.linked.append(0)
            at = len(self.tags) - 1
            self.block += 1
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, at))

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of ``tags``, looking no further than ``within``."""
        nearest = lambda names: max((self.depths[t][-1] for t in names if self.depths.get(t)), default=0)
        depth = nearest(tags)
        if not depth or depth < nearest(within):
            return
        for tag, _ in self.open[depth:]:
            self.depths[tag].pop()
            self.hidden -= tag in HIDDEN
            self.link -= tag == "a"
            self.block += tag not in INLINE and tag not in HIDDEN
        del self.open[depth:]

    def handle_endtag(self, tag):
        self._end({tag}, set() if tag not in INLINE else SCOPES)

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._end({"head"}, set())
        if not self.hidden:
            at = self.open[-1][1]
            self.pieces.append((self.block, at, data))
            if self.link:
                self.linked[at] += len(data)

    def features(self) -> np.ndarray:
        n = len(self.tags)
        x, text = np.zeros((n, WIDTH)), [[] for _ in range(n)]
        for _, at, data in self.pieces:
            text[at].append(data)
        for i in range(n):
            if self.tags[i] in TAG_AT:
                x[i, TAG_AT[self.tags[i]]] = 1
            if self.names[i]:
                for k, test in enumerate(NAME_TESTS):
                    x[i, len(TAGS) + k] = test.search(self.names[i]) is not None
            own = "".join(text[i])
            size = len(own.strip())
            x[i, -7:] = (1, size == 0, size > 0, min(size, 400) / 400, min(self.linked[i] / max(len(own), 1), 1),
                         min(sum(map(own.count, ".,;!?")) / 10, 1), 0 < size < 30)
        return x

    def text(self, chosen: np.ndarray) -> str:
        """Text of the chosen nodes: one line per block, white space as single spaces."""
        blocks: dict[int, list[str]] = {}
        for block, at, data in self.pieces:
            if chosen[at]:
                blocks.setdefault(block, []).append(data)
        return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


def _levels(parents: np.ndarray) -> list[np.ndarray]:
    """Nodes by depth; parents stand before their children."""
    depth = np.zeros(len(parents), np.int64)
    for i, p in enumerate(parents.tolist()):
        depth[i] = depth[p] + 1 if p >= 0 else 0
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


class TreeModel:
    """Two-state nodes with learned node and parent-child potentials."""

    def __init__(self, decay: float = 0.0003, steps: int = 500, rate: float = 0.1):
        self.decay, self.steps, self.rate = decay, steps, rate
        self.node, self.pair = np.zeros(WIDTH), np.zeros((2, 2))

    def marginals(self, x: np.ndarray, parents: np.ndarray, levels=None) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each node is article text, and summed chances of (parent, child) states."""
        levels = levels or _levels(parents)
        own = np.stack([np.zeros(len(x)), x @ self.node], axis=1)
        up, sent = own.copy(), np.zeros_like(own)
        for nodes in levels[:0:-1]:
            sent[nodes] = np.logaddexp(up[nodes, None, 0] + self.pair[None, :, 0], up[nodes, None, 1] + self.pair[None, :, 1])
            np.add.at(up, parents[nodes], sent[nodes])
        belief, pairs = up.copy(), np.zeros((2, 2))
        for nodes in levels[1:]:
            rest = belief[parents[nodes]] - sent[nodes]
            both = rest[:, :, None] + self.pair[None] + up[nodes][:, None, :]
            belief[nodes] = np.logaddexp(both[:, 0], both[:, 1])
            chance = np.exp(both - both.max(axis=(1, 2), keepdims=True))
            pairs += (chance / chance.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), pairs

    def fit(self, x: np.ndarray, parents: np.ndarray, labels: np.ndarray) -> TreeModel:
        levels, child = _levels(parents), parents >= 0
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[parents[child]], labels[child]), 1)
        moment = [[0.0, 0.0], [0.0, 0.0]]
        for step in range(1, self.steps + 1):
            chance, pairs = self.marginals(x, parents, levels)
            slopes = (x.T @ (labels - chance) / len(x) * 10 - self.decay * self.node,
                      (seen - pairs) / len(x) * 10 - self.decay * self.pair)
            for weights, slope, m in zip((self.node, self.pair), slopes, moment):
                m[0] = 0.9 * m[0] + 0.1 * slope
                m[1] = 0.99 * m[1] + 0.01 * slope * slope
                weights += self.rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
        return self


def _forest(trees: list[PageTree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(t.tags) for t in trees])
    starts = np.cumsum(sizes) - sizes
    parents = np.concatenate([np.where(np.array(t.parents) < 0, -1, np.array(t.parents) + s)
                              for t, s in zip(trees, starts)])
    return np.concatenate([t.features() for t in trees]), parents, starts


def train_page_model(pages: list[str], mark: str = "data-main") -> TreeModel:
    """Learn from pages whose article elements carry the attribute ``mark``.

    Everything inside a marked element is article text, but for elements
    where the attribute says "no".
    """
    trees = [PageTree(p, mark) for p in pages]
    x, parents, _ = _forest(trees)
    labels = np.concatenate([np.array(t.marks) for t in trees]).astype(np.int64)
    return TreeModel().fit(x, parents, labels)


def _text_batches(batches, model: TreeModel) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        trees = [PageTree(h or "") for h in part.column("html").to_pylist()]
        x, parents, starts = _forest(trees)
        chosen = model.marginals(x, parents)[0] > 0.5
        texts = [t.text(chosen[s:s + len(t.tags)]) for t, s in zip(trees, starts)]
        yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page.

    NULL, empty and text-free pages give an empty text; repeated rows are each
    extracted, an empty table gives no rows, and other columns are ignored.
    """
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        partial(_text_batches, model=model), f"page_id {kinds['page_id']}, url {kinds['url']}, text string") \
        .withColumn("n_chars", F.length("text").cast("long"))
