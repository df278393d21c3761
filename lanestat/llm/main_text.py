"""Extract the main text of web pages.

Gradient-boosted trees judge every element of a page by its tag, the words in
its class and id, its depth, its place among its siblings, and the density of
text and links below it.  An element is judged on the condition that its parent belongs to
the article, and its chance is multiplied down the tree.  So nothing inside a
dropped element can come back, and every kept one has kept ancestors.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, functions as F

from lanestat.llm.page_layouts import LABEL, NAMES, labelled_pages

TRAINING_PAGES = 900
RESULT = "page_id long, url string, text string"

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
# Elements whose text is never part of what a page says.
SILENT = set("head script style noscript template iframe svg math object canvas audio video select option "
             "textarea button input title".split())
RAW = {"script", "style"}
# An open element of these ends when one of its kind begins beside it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "html"}
TAG_GROUPS = [{"nav"}, {"header"}, {"footer"}, {"aside"}, {"form"}, {"article"}, {"main"}, {"section"}, {"div"}, {"p"},
              {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dd", "dt"}, {"table", "tr", "td", "th", "tbody"},
              {"blockquote", "pre", "figure", "figcaption"}, {"body", "html"}, INLINE]
_TAG_ROW = {tag: [float(tag in group) for group in TAG_GROUPS] for group in TAG_GROUPS for tag in group}
_NO_TAG = [0.0] * len(TAG_GROUPS)
_TOKENS = {kind: {t for name in names for t in (name, *name.split("-"))} for kind, names in NAMES.items()}


class Node:
    __slots__ = ("tag", "parent", "depth", "place", "children", "names", "label", "text", "links", "tags", "last", "silent")

    def __init__(self, tag: str, parent: int, depth: int, place: int, silent: bool):
        self.tag, self.parent, self.depth, self.place, self.silent = tag, parent, depth, place, silent
        self.children, self.names, self.label = 0, "", None
        self.text = self.links = self.tags = self.last = 0


class Page(HTMLParser):
    """The elements of a page in document order, and its blocks of text.

    A block is text without a block-level boundary inside; it belongs to the
    innermost element that holds all of it.  Missing end tags are put in where
    the next tag shows that one is missing.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, 0, 0, False)]
        self.open = [0]
        self.blocks: list[tuple[int, str]] = []
        self.pieces: list[tuple[int, str]] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(piece for _, piece in self.pieces).split())
        if text:
            self.blocks.append((next(i for i, piece in self.pieces if piece.strip()), text))
        self.pieces = []

    def _pop_to(self, depth: int) -> None:
        if any(self.nodes[i].tag not in INLINE and not self.nodes[i].silent for i in self.open[depth:]):
            self._end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and any(n.tag == tag for n in self.nodes[1:]) or tag == "html":
            return
        if tag == "br":
            self.pieces.append((self.open[-1], " "))
            return
        # A silent element may stand in the middle of a sentence, whatever is inside.
        silent = tag in SILENT or self.nodes[self.open[-1]].silent
        if tag not in INLINE:
            if not silent:
                self._end_block()
            for at in range(len(self.open) - 1, 0, -1):
                name = self.nodes[self.open[at]].tag
                if name == "p" and not silent or name in ENDS.get(tag, ()):
                    self._pop_to(at)
                    break
                if name in SCOPES or name not in INLINE and tag not in ENDS:
                    break
        if tag in VOID:
            return
        parent = self.open[-1]
        above = self.nodes[parent]
        node = Node(tag, parent, above.depth + 1, above.children, above.silent or tag in SILENT)
        above.children += 1
        for name, value in attrs:
            if name in ("class", "id", "role", "aria-label"):
                node.names += f" {value or ''}"
            elif name == LABEL:
                node.label = int(value)
        self.open.append(len(self.nodes))
        self.nodes.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[at]].tag == tag:
                self._pop_to(at)
                return

    def handle_data(self, data: str) -> None:
        here = self.open[-1]
        if not self.nodes[here].silent:
            self.pieces.append((here, data))
            self.nodes[here].text += len(data)

    def features(self) -> np.ndarray:
        """One row for each element."""
        nodes = self.nodes
        for node in nodes:
            node.links, node.tags = node.text if node.tag == "a" else 0, 1
        for i in range(len(nodes) - 1, 0, -1):
            node, above = nodes[i], nodes[nodes[i].parent]
            above.text += node.text
            above.links += node.text if node.tag == "a" else node.links
            above.tags += node.tags
        whole = nodes[0].text + 1
        rows = []
        for node in nodes:
            above = nodes[node.parent] if node.parent >= 0 else node
            words = set(re.split(r"[^a-z]+", node.names.lower())) | set(node.names.lower().split()) if node.names else ()
            marks = [float(not tokens.isdisjoint(words)) for tokens in _TOKENS.values()] if words else _NO_MARKS
            rows.append([*_TAG_ROW.get(node.tag, _NO_TAG), *marks, node.depth, node.place, above.children,
                         node.place / max(1, above.children - 1), math.log1p(node.text), node.text / node.tags,
                         node.links / (node.text + 1), node.text / whole, node.text / (above.text + 1), math.log1p(node.tags),
                         node.children])
        return np.array(rows)


_NO_MARKS = [0.0] * len(_TOKENS)


class Trees:
    """Boosted regression trees as arrays; the sum decides."""

    def __init__(self, trees: list[tuple[float, dict[int, tuple]]]):
        self.trees = []
        for weight, nodes in trees:
            number = {key: i for i, key in enumerate(sorted(nodes))}
            column = lambda k, kind: np.array([nodes[key][k] for key in sorted(nodes)], kind)
            step = lambda k: np.array([number.get(nodes[key][k], number[key]) for key in sorted(nodes)])
            self.trees.append((weight, column(0, float), column(1, int), column(2, float), step(3), step(4)))

    def chance(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for weight, value, feature, threshold, left, right in self.trees:
            at = np.zeros(len(x), int)
            while True:
                to = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
                if (to == at).all():
                    break
                at = to
            total += weight * value[at]
        return 1 / (1 + np.exp(-2 * total))


def training_rows(pages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the elements whose parent belongs to the article."""
    rows, labels = [], []
    for html in pages:
        page = Page(html)
        x = page.features()
        for i, node in enumerate(page.nodes):
            above = page.nodes[node.parent] if node.parent > 0 else None
            if node.label is not None and (above is None or above.label):
                rows.append(x[i])
                labels.append(node.label)
    return np.array(rows), np.array(labels)


@functools.lru_cache(maxsize=4)
def _fit(pages: int, trees: int, depth: int) -> Trees:
    spark = SparkSession.active()
    x, y = training_rows(labelled_pages(pages))
    frame = spark.createDataFrame([(float(b), Vectors.dense(a)) for a, b in zip(x, y)], ["label", "features"]).coalesce(2)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1, cacheNodeIds=True).fit(frame)
    return Trees([(weight, _tree_nodes(tree.toDebugString)) for weight, tree in zip(model.treeWeights, model.trees)])


def _tree_nodes(text: str) -> dict[int, tuple]:
    """Value, feature, threshold, left and right of every node of a printed tree."""
    nodes: dict[int, tuple] = {}
    lines = iter([line.strip() for line in text.splitlines()[1:] if line.strip()])

    def read(key: int, line: str) -> None:
        if found := re.match(r"Predict: (\S+)", line):
            nodes[key] = (float(found[1]), 0, 0.0, key, key)
            return
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        nodes[key] = (0.0, int(feature), float(threshold), 2 * key, 2 * key + 1)
        read(2 * key, next(lines))
        next(lines)  # the line of the opposite condition
        read(2 * key + 1, next(lines))

    read(1, next(lines))
    return nodes


def fit_model(pages: int = TRAINING_PAGES, trees: int = 16, depth: int = 5) -> Trees:
    """The model for the active session, fitted once."""
    return _fit(pages, trees, depth)


def main_text(pages: list[str], model: Trees) -> list[str]:
    """Main text of each page: its kept blocks, one a line."""
    parsed = [Page(html) for html in pages]
    rows = [page.features() for page in parsed]
    chances = np.split(model.chance(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    out = []
    for page, chance in zip(parsed, chances):
        kept = [1.0]
        for node, own in zip(page.nodes[1:], chance[1:].tolist()):
            # Inline markup and the page's body share the fate of what holds them.
            own = 1.0 if node.tag in INLINE and node.tag != "ins" or node.tag == "body" else own
            kept.append(0.0 if node.silent else kept[node.parent] * own)
        out.append("\n".join(text for i, text in page.blocks if kept[i] >= 0.5))
    return out


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every page.

    The text has one line for each block of the article, headings included,
    with character references decoded and white space inside a block turned
    into one space.  A null or empty page, or one without an article, has an
    empty text.
    """
    model = fit_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                part = batch.slice(low, 100)
                texts = main_text([html or "" for html in part.column(2).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string")).mapInArrow(run, RESULT)
