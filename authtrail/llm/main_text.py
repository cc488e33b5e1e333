"""Extract the main text of web pages with a tree-structured graphical model.

A page becomes a tree of block elements with its blocks of text as leaves. Every node is
content or not. Features of a node speak for one or the other, and potentials between parent
and child make a node follow its surroundings, so a short paragraph of an article stays and a
long one in a footer goes. Messages passed up and down the tree (sum-product) give each
node's exact probability. The weights are those of greatest likelihood on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.tables import sample_of

#: Pages that the model is trained on, and the longest of them in characters.
LABELLED_PAGES, LONGEST_LABELLED = 400, 100_000
TRAINING_STEPS = 200

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never shown as text, or is a control.
HIDDEN = frozenset("script style title template noscript textarea select button iframe svg object canvas".split())
#: Those of them that hold plain characters, so that nothing but their own closing tag ends them.
RAW = frozenset("script style title textarea iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Elements that end an open paragraph, and elements that end an open one of their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split())
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table article section div body".split())
#: Comments and raw elements, in which tags are no tags; tags of other hidden elements; and tags that end such an element if it is not closed.
_NO_TAGS = rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(RAW))})(?=[\s/>]).*?(?:</\1[^>]*>|\Z)"
_HIDDEN_TAG = re.compile(
    rf"""{_NO_TAGS}|<(/?)({'|'.join(sorted(HIDDEN - RAW))})(?=[\s/>])(?:(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S | re.I)
_BOUNDARY = re.compile(rf"{_NO_TAGS}|</?({'|'.join(sorted(ENDS_PARAGRAPH | SIBLINGS.keys() - {'option'} | {'body'}))})(?=[\s/>])", re.S | re.I)
#: Elements that stand around the main text, and words in names of such elements.
AROUND = frozenset("nav footer header aside form menu dialog".split())
AROUND_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header login "
    "masthead menu meta nav navbar navigation newsletter notice notification pagination popup promo promoted recommended related reply "
    "replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
MAIN = frozenset("article main".split())
MAIN_NAMES = frozenset("article body content entry main post story text".split())

FEATURES = ("always", "main element", "main name", "around element", "around name", "text", "heading", "list", "links", "sentence", "length")
#: Weights before any page is seen, which also hold where labelled pages say nothing.
FIRST_WEIGHTS = np.array([-0.5, 3, 2.5, -4, -4, 0, 0.3, -0.5, -2, 0.5, 0.5])
#: Log-potentials of (parent, child): not content or content.
FIRST_PAIRS = np.array([[1.0, -1.0], [-1.0, 1.0]])


def _hidden_ends(source: str) -> dict[int, int]:
    """Where each hidden element that is closed ends, by where it starts. Raw ones are left out."""
    ends, opened = {}, {}
    for match in _HIDDEN_TAG.finditer(source):
        if match.group(3):
            tag = match.group(3).lower()
            if match.group(2):
                if opened.get(tag):
                    ends[opened[tag].pop()] = match.end()
            elif tag == "svg" and source[match.end() - 2] == "/":
                ends[match.start()] = match.end()
            else:
                opened.setdefault(tag, []).append(match.start())
    return ends


class Page:
    """The tree of one page: for each node its parent, features and, of a leaf, its text."""

    def __init__(self, source: str):
        self.parents, self.features, self.texts, self.tags = [-1], [[0.0] * len(FEATURES)], [None], ["html"]
        self.features[0][0] = 1.0
        self.around = [False]
        self._read(source)

    def _add(self, parent: int, tag: str, names: frozenset, text: str | None = None, links: float = 0.0) -> int:
        sentence = text is not None and text[-1:] in ".!?:\"'”»…"
        self.parents.append(parent)
        self.tags.append(tag)
        self.texts.append(text)
        self.around.append(tag in AROUND or bool(names & AROUND_NAMES))
        self.features.append([
            1.0, float(tag in MAIN), float(bool(names & MAIN_NAMES)), float(tag in AROUND), float(bool(names & AROUND_NAMES)), float(text is not None),
            float(len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()), float(tag in ("li", "ul", "ol")), links, float(sentence),
            math.log1p(len(text)) / 7 if text else 0.0])
        return len(self.parents) - 1

    def _read(self, source: str) -> None:
        stack, parts, linked, in_link, at = [(0, "html")], [], 0, 0, 0
        size, hidden_ends = len(source), None

        def close_block() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
            if text:
                self._add(stack[-1][0], "#text", frozenset(), text, min(1.0, linked / len(text)))
            parts.clear()
            linked = 0

        while at < size:
            match = _TOKEN.search(source, at)
            end = match.start() if match else size
            if end > at:
                parts.append(source[at:end])
                linked += (end - at) * (in_link > 0)
            if not match:
                break
            at = match.end()
            closing, tag, rest = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = 0 if closing else 1
            if tag == "br":
                parts.append(" ")
            if tag in INLINE:
                continue
            if tag in HIDDEN:
                if not closing and tag not in RAW:
                    if hidden_ends is None:
                        hidden_ends = _hidden_ends(source)
                    at = hidden_ends.get(match.start()) or next((x.start() for x in _BOUNDARY.finditer(source, at) if x.group(2)), size)
                elif not closing:
                    close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
                    at = close.end() if close else size
                parts.append(" ")
                continue
            close_block()
            if closing:
                if any(name == tag for _, name in stack[1:]):
                    while stack.pop()[1] != tag:
                        pass
                continue
            if tag in ENDS_PARAGRAPH and stack[-1][1] == "p":
                stack.pop()
            if tag in SIBLINGS:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][1] in SIBLINGS[tag]:
                        del stack[k:]
                        break
                    if stack[k][1] in SCOPES:
                        break
            names = frozenset(re.split(r"[^a-z0-9]+", " ".join("".join(x) for x in _NAMES.findall(rest)).lower())) if "=" in rest else frozenset()
            node = self._add(stack[-1][0], tag, names)
            if tag not in VOID:
                stack.append((node, tag))
        close_block()


class Forest:
    """Many pages side by side, their nodes ordered by depth for message passing."""

    def __init__(self, pages: list[Page]):
        sizes = np.array([len(p.parents) for p in pages])
        self.starts = np.append(0, np.cumsum(sizes))
        self.parents = np.concatenate([np.where(np.array(p.parents) < 0, -1, np.array(p.parents) + s) for p, s in zip(pages, self.starts, strict=False)])
        self.features = np.concatenate([np.array(p.features) for p in pages])
        level = np.flatnonzero(self.parents < 0)
        order = np.argsort(self.parents, kind="stable")
        ranked = self.parents[order]
        self.levels = []
        while len(level):
            self.levels.append(level)
            low, high = np.searchsorted(ranked, level), np.searchsorted(ranked, level, "right")
            length = high - low
            level = order[np.repeat(high - np.cumsum(length), length) + np.arange(length.sum())]

    def marginals(self, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of content, and the expected number of each (parent, child) pair."""
        belief = np.zeros((len(self.parents), 2))
        belief[:, 1] = self.features @ weights
        up = np.zeros_like(belief)
        for level in reversed(self.levels[1:]):
            up[level] = np.logaddexp(belief[level, :1] + pairs[:, 0], belief[level, 1:] + pairs[:, 1])
            np.add.at(belief, self.parents[level], up[level])
        expected = np.zeros((2, 2))
        for level in self.levels[1:]:
            outside = belief[self.parents[level]] - up[level]
            joint = outside[:, :, None] + pairs + belief[level][:, None, :]
            belief[level] += np.logaddexp(outside[:, :1] + pairs[0], outside[:, 1:] + pairs[1])
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), expected


def landmark_labels(page: Page) -> np.ndarray | None:
    """Label a page by its own markup: content is what a main element holds, but for what is around text.

    None for a page without an element that marks its main text.
    """
    label = np.zeros(len(page.parents))
    for node, (parent, tag) in enumerate(zip(page.parents, page.tags, strict=True)):
        label[node] = 0 if page.around[node] else 1 if tag in MAIN else label[parent] if node else 0
    return label if label.any() else None


def train(labelled: list[tuple[Page, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights and pair potentials of greatest likelihood, held to the first ones by a light penalty."""
    weights, pairs = FIRST_WEIGHTS.copy(), FIRST_PAIRS.copy()
    if not labelled:
        return weights, pairs
    forest = Forest([page for page, _ in labelled])
    label = np.concatenate([y for _, y in labelled])
    inner = forest.parents >= 0
    seen = np.bincount((2 * label[forest.parents[inner]] + label[inner]).astype(int), minlength=4).reshape(2, 2)
    squares = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(TRAINING_STEPS):
        probability, expected = forest.marginals(weights, pairs)
        gradients = ((label - probability) @ forest.features / len(labelled) - 0.01 * (weights - FIRST_WEIGHTS),
                     (seen - expected) / len(labelled) - 0.01 * (pairs - FIRST_PAIRS))
        for value, gradient, square in zip((weights, pairs), gradients, squares, strict=True):
            square += gradient ** 2
            value += 0.3 * gradient / np.sqrt(square)
    return weights, pairs


def main_texts(pages: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The main text of every page (page_id, url, html): its content blocks in page order, one per line.

    White space inside a block becomes one space. A null, empty or textless page gives an
    empty text. Columns other than these three are ignored; every row gives one row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for begin in range(0, len(batch), 256):
                read = [Page(source or "") for source in batch.column(2).slice(begin, 256).to_pylist()]
                forest = Forest(read)
                content = forest.marginals(*shared.value)[0] > 0.5
                for page, start in zip(read, forest.starts, strict=False):
                    texts.append("\n".join(text for k, text in enumerate(page.texts) if text and content[start + k]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def trained_on_landmarks(pages: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Train on a sample of pages whose markup names the main text, about LABELLED_PAGES."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") <= LONGEST_LABELLED))
    sample = sample_of(marked, "page_id", LABELLED_PAGES).orderBy("page_id", "html").select("html").collect()
    labelled = [(page, landmark_labels(page)) for page in (Page(row["html"]) for row in sample)]
    return train([(page, label) for page, label in labelled if label is not None])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every row of the table ``pages``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_texts(pages, trained_on_landmarks(pages)).withColumn("n_chars", F.length("text").cast("long"))
