"""Main text of web pages: boosted trees over DOM nodes and a decoding that respects the hierarchy.

Every element gets features of its subtree (text and link density), its tag
and attribute words, its depth and its siblings.  Gradient-boosted trees give the probability
that it belongs to the article.  The page is then cut so that the total
likelihood is highest while nothing below a dropped element is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.llm.page_samples import sample_page

#: Name and value of an attribute.  A quote inside a name or an unquoted value is an ordinary character.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]++))?+"""
_ATTRIBUTES = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(?!["'])([^\s>]++)))?+""")
#: A slash, a name, attributes and a slash before the end.  Nothing in it is tried twice, so the time follows the length.
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:\s++|/(?!>)|{_ATTRIBUTE})*+)(/?)>")
_COMMENT_END = re.compile(r"--!?>")
#: Only their own end tag is markup in these.
_RAW = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in "script style title noscript iframe textarea noembed noframes".split()}
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SILENT = frozenset("template svg".split())
#: No elements of their own.  All that a head may hold is void, raw text or silent, so what else follows is the body's.
_IGNORED = _VOID | _RAW.keys() | {"html", "head"}
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var".split())
#: An opening tag ends an open element of the same group, as their end tags may be left out.
_SIBLING_TAGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: Words in class, id and role that tell what a part of a page is for.
WORD_GROUPS = {
    "article": "article content post entry story main text body hentry",
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs toc tabs pagination pager",
    "advert": "ad ads advert advertisement adverts banner sponsor sponsored promo promoted promotion",
    "comments": "comment comments reply replies respond discussion disqus thread",
    "side": "sidebar side aside related recommended widget more popular trending complementary rail",
    "notice": "cookie cookies notice consent gdpr newsletter subscribe subscription signup popup modal alert overlay",
    "frame": "header footer masthead copyright colophon legal contentinfo topbar bottom",
    "form": "form login search share social sharing button buttons rating",
}
TAG_GROUPS = {
    "article": "article main",
    "prose": "p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption",
    "frame": "nav footer header aside menu dialog",
    "form": "form input button select label fieldset",
    "list": "ul ol li dl dt dd table tr td",
}
_WORDS = {w: i for i, ws in enumerate(WORD_GROUPS.values()) for w in ws.split()}
_TAGS = {t: i for i, ts in enumerate(TAG_GROUPS.values()) for t in ts.split()}


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    depth: int
    words: list[int]
    keep: bool  # only on labelled pages


def _markup(source: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start, end and match of each tag; comments and declarations have no match.

    One pass that never goes back, by the rules of the HTML standard: a tag,
    comment or raw text that does not end takes the rest of the page.
    """
    at, size = source.find("<"), len(source)
    while at >= 0:
        tag, end = _TAG.match(source, at), -1
        following = source[at + 1 : at + 2]
        if tag:
            end = tag.end()
            yield at, end, tag
            raw = not tag[1] and _RAW.get(tag[2].lower())
            if raw:
                close = raw.search(source, end)
                start, end = end, close.start() if close else size
                yield start, end, None
        elif following in ("!", "?", "/") or following.isascii() and following.isalpha():
            if source.startswith("<!--", at):
                close = _COMMENT_END.search(source, at + 2)  # <!--> is a whole comment
                end = close.end() if close else size
            elif following in ("!", "?") or not source[at + 2 : at + 3].isalpha():
                end = source.find(">", at) + 1 or size
            else:
                end = size
            yield at, end, None
        at = source.find("<", max(end, at + 1))


def parse(source: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """The elements in page order, and the texts with the element that holds each; None as text marks a break."""
    elements, stack, texts = [Element("html", -1, 0, [], True)], [0], []
    blocks, open_tags = [0], Counter()  # places in the stack of all but inline elements; open elements by tag
    at, silent, nested = 0, "", 0

    def close(place: int) -> None:
        open_tags.subtract(elements[i].tag for i in stack[place:])
        del stack[place:]
        while blocks[-1] >= place:
            blocks.pop()

    for start, end, m in _markup(source):
        tag = m[2].lower() if m else ""
        if silent:
            if tag == silent and not m[4]:
                nested += -1 if m[1] else 1
                if not nested:
                    silent, at = "", end
            continue
        if start > at:
            texts.append((stack[-1], source[at:start]))
        at = end
        if not m:
            continue
        if tag not in _INLINE:
            texts.append((stack[-1], None))
        if m[1]:
            if open_tags[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag))
        elif tag in _SILENT:
            silent, nested = "" if m[4] else tag, 1
        elif tag not in _IGNORED:
            ended = _SIBLING_TAGS.get(tag) or ({"p"} if tag in _CLOSES_P else ())
            while elements[stack[blocks[-1]]].tag in ended:
                close(blocks[-1])
            parent = elements[stack[-1]]
            words, keep = [], parent.keep
            for name, *values in _ATTRIBUTES.findall(m[3]) if "=" in m[3] else ():
                name, value = name.lower(), "".join(values).lower()
                if name == "data-keep":
                    keep = value == "1"
                elif name in ("class", "id", "role"):
                    words += [_WORDS[w] for w in re.findall(r"[a-z]+", value) if w in _WORDS]
            elements.append(Element(tag, stack[-1], parent.depth + 1, words, keep))
            if tag not in _INLINE:
                blocks.append(len(stack))
            stack.append(len(elements) - 1)
            open_tags[tag] += 1
    if not silent and at < len(source):
        texts.append((stack[-1], source[at:]))
    return elements, texts


def features(elements: list[Element], texts: list[tuple[int, str]]) -> np.ndarray:
    """One row of figures per element."""
    n, groups, kinds = len(elements), len(WORD_GROUPS), len(TAG_GROUPS)
    chars, links, count, first = np.zeros(n), np.zeros(n), np.ones(n), np.full(n, np.inf)
    total = 0
    for owner, text in texts:
        if text is not None:
            size = len(text.strip())
            chars[owner] += size
            if size:
                first[owner] = min(first[owner], total)
            total += size
    own = chars.copy()
    parents = [e.parent for e in elements]
    children = np.bincount(np.array(parents[1:], dtype=np.int64), minlength=n) if n > 1 else np.zeros(n)
    for i in range(n - 1, 0, -1):
        if elements[i].tag == "a":
            links[i] = chars[i]
        p = parents[i]
        chars[p] += chars[i]
        links[p] += links[i]
        count[p] += count[i]
        first[p] = min(first[p], first[i])
    marks, tags, above = np.zeros((n, groups)), np.zeros((n, kinds)), np.zeros((n, groups + kinds))
    order, seen = np.zeros(n), np.zeros(n)
    for i, e in enumerate(elements):
        marks[i, e.words] = 1
        if e.tag in _TAGS:
            tags[i, _TAGS[e.tag]] = 1
        if i:
            above[i] = np.maximum(above[e.parent], np.concatenate((marks[e.parent], tags[e.parent])))
            order[i] = seen[e.parent]
            seen[e.parent] += 1
    siblings = np.concatenate(([1], children[parents[1:]]))
    figures = [
        np.array([e.depth for e in elements]), siblings, order / siblings, np.log1p(chars), np.log1p(own), np.log1p(count),
        chars / count, links / np.maximum(chars, 1), np.minimum(first, total) / max(total, 1), chars / max(total, 1),
    ]
    return np.column_stack([*figures, marks, tags, above])


@dataclass
class Trees:
    """Boosted regression trees as arrays, one row per tree."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray, at_once: int = 20_000) -> np.ndarray:
        if len(rows) > at_once:  # bounds the memory for pages of very many elements
            return np.concatenate([self.log_odds(rows[i : i + at_once]) for i in range(0, len(rows), at_once)])
        tree = np.arange(len(self.weight))[:, None]
        at = np.zeros((len(self.weight), len(rows)), dtype=np.int64)
        line = np.arange(len(rows))[None, :]
        for _ in range(self.depth):
            low = rows[line, self.feature[tree, at]] <= self.limit[tree, at]
            at = np.where(low, self.left[tree, at], self.right[tree, at])
        return 2 * (self.weight[:, None] * self.value[tree, at]).sum(axis=0)


def _as_arrays(model) -> Trees:
    """Read the fitted trees out of the JVM; a leaf leads to itself."""
    trees = []
    for tree in model.trees:
        rows, waiting = [], [(tree._call_java("rootNode"), None, 0)]
        while waiting:
            node, parent, side = waiting.pop()
            number = len(rows)
            if parent is not None:
                rows[parent][2 + side] = number
            if node.subtreeDepth() == 0:
                rows.append([0, 0.0, number, number, node.prediction()])
            else:
                rows.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
                waiting += [(node.leftChild(), number, 0), (node.rightChild(), number, 1)]
        trees.append(rows)
    size = max(map(len, trees))
    packed = np.array([rows + [[0, 0.0, 0, 0, 0.0]] * (size - len(rows)) for rows in trees])
    whole = packed[..., [0, 2, 3]].astype(np.int64)
    return Trees(whole[..., 0], packed[..., 1], whole[..., 1], whole[..., 2], packed[..., 4], np.array(model.treeWeights), model.getMaxDepth())


def train(spark: SparkSession, pages: int = 600, trees: int = 25, depth: int = 5) -> Trees:
    """Fit the trees to ``pages`` labelled sample pages of many layouts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels = [], []
            for seed in batch.column(0).to_pylist():
                elements, texts = parse(sample_page(seed))
                found += features(elements, texts).tolist()
                labels += [float(e.keep) for e in elements]
            yield pa.record_batch([pa.array(found, pa.list_(pa.float64())), pa.array(labels)], names=["row", "label"])

    samples = spark.range(0, pages, 1, 4).mapInArrow(rows, "row array<double>, label double").select(array_to_vector("row").alias("features"), "label").cache()
    try:
        return _as_arrays(GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(samples))
    finally:
        samples.unpersist()


def kept_elements(elements: list[Element], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which every kept element's ancestors are kept."""
    gain = (np.logaddexp(0, log_odds) - np.logaddexp(0, -log_odds)).tolist()  # of keeping over dropping
    for i in range(len(elements) - 1, 0, -1):
        if gain[i] > 0:
            gain[elements[i].parent] += gain[i]
    kept = [True] * len(elements)
    for i in range(1, len(elements)):
        kept[i] = kept[elements[i].parent] and gain[i] > 0
    return kept


def main_text(source: str | None, trees: Trees) -> str:
    """The article's text: references decoded, one space between words and between blocks."""
    if not source:
        return ""
    elements, texts = parse(source)
    kept = kept_elements(elements, trees.log_odds(features(elements, texts)))
    return " ".join("".join([" " if t is None else html.unescape(t) for owner, t in texts if t is None or kept[owner]]).split())


def extract(pages: DataFrame, trees: Trees, source: str = "html") -> DataFrame:
    """Add text and n_chars (code points); columns of these names are replaced.

    NULL or empty HTML, and a page without an article, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(s, shared.value) for s in batch], dtype=object)

    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    return pages.withColumn("_text", run(source)).select(*others, F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))
