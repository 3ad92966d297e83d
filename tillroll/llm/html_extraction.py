"""Main text of web pages by a tree-structured graphical model.

Every element of a page is main text or not.  What an element is called and
what text it holds speak for one or the other, and potentials between parent
and child make neighbours agree.  Sum-product messages, first upward from the
leaves and then downward from the root, give each element's probability.  The
weights are learned from labelled pages by maximum likelihood.

Equal subtrees under one parent (a list's items, a text's paragraphs) are one
node of the model, so that their number does not outweigh everything else, and
pages built alike share one computation.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.corpus import in_slices, read_corpus
from tillroll.llm.labelled_pages import labelled_pages

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|$)|'[^']*+(?:'|$))?+)*+"""
#: Comments and declarations, elements whose content is not markup, and tags; anything else is text.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<[!?][^>]*+(?:>|$)"
    rf"|<(?:script|style|title|textarea|iframe|noframes|noembed|xmp|template|svg|math)(?=[\s/>])(?P<raw>)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|$)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|[\s"'/])(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LABEL = re.compile(r'data-main="(yes|no)"')

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: An open element of the second kind ends where one of the first kind starts, within the nearest of the third kind.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
_SECTIONS = frozenset("article main".split())
#: Elements that structure a text and say little without a class, id or role.
PLAIN = frozenset(
    "html body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre "
    "figure figcaption address center details summary hgroup".split()
)
TEXT_KINDS = frozenset(["links", "long text", "short text", "beside article"])
LONG_TEXT = 60
#: Log odds of the whole page to be main text: what nothing speaks against is kept.
CERTAIN = 50.0


class Page(NamedTuple):
    """Elements in page order with their parents, traits and labels, and the pieces of text with their element."""

    parents: list[int]
    traits: list[tuple[str, ...]]
    labels: list[bool]
    texts: list[tuple[int, str]]


def _traits(tag: str, attributes: str, inside_main: bool) -> tuple[str, ...]:
    """What an element is called: its tag and the words of its class, id and role."""
    found: set[str] = set()
    if "=" in attributes or "hidden" in attributes:
        for name, *value in _NAMES.findall(attributes):
            value = "".join(value)
            if name == "style":
                found.update({"hidden"} if re.search(r"display\s*:\s*none", value) else ())
            elif name in ("hidden", "aria-hidden"):
                found.update({"hidden"} if value != "false" else ())
            else:
                found.update(word.lower() for word in _WORD.findall(value))
    kind = " in article" if inside_main and tag == "header" else " with names" if found else ""
    return (f"<{tag}{kind}", *sorted(found))


def read_page(source: str) -> Page:
    """The elements and texts of a page; scripts, styles and comments are left out.

    Follows the rules of HTML for elements that end without an end tag and for
    end tags that match nothing.  Inline elements without names are part of the
    element around them.
    """
    parents, traits, labels, texts = [-1], [("<html",)], [True], []
    own, linked = [0], [0]
    stack, links, at = [("html", 0)], 0, 0

    def write(text: str) -> None:
        node = stack[-1][1]
        texts.append((node, text))
        if not text.isspace():
            own[node] += len(text)
            linked[node] += len(text) if links else 0

    def close(kinds: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in kinds:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    position = 0
    while found := MARKUP.search(source, position):
        if found.start() > at:
            write(source[at : found.start()])
        position = at = found.end()
        if found["raw"] is not None:
            name = found[0][1:]
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|$)", re.I).search(source, position)
            position = at = end.end() if end else len(source)
            continue
        if found["tag"] is None:
            continue
        tag, attributes = found["tag"].lower(), found["attributes"]
        label = _LABEL.search(attributes) if "data-main" in attributes else None
        if tag == "html":
            continue
        inline = tag in INLINE
        if not inline:
            texts.append((stack[-1][1], " "))
        if tag == "a":
            links = not found["end"]
        if found["end"]:
            close({tag}, {"table", "td"} if inline else set())
            continue
        if tag in VOID:
            continue
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        elif not inline:
            close({"p"}, {"div", "td", "th", "li", "button", "section", "article"})
        node = stack[-1][1]
        names = _traits(tag, attributes, any(t in _SECTIONS for t, _ in stack))
        if not inline or len(names) > 1:
            parents.append(node)
            traits.append(names)
            labels.append(label[1] == "yes" if label else labels[node])
            own.append(0)
            linked.append(0)
            node = len(parents) - 1
        if not (attributes.endswith("/") and tag in ("path", "rect")):
            stack.append((tag, node))
    if at < len(source):
        write(source[at:])
    for node, size in enumerate(own):
        if size:
            kind = "links" if 2 * linked[node] > size else "long text" if size >= LONG_TEXT else "short text"
            traits[node] += (kind,)
    # What stands beside an element made for the article hardly belongs to it.
    inside, around = [False] * len(parents), [False] * len(parents)
    for node, parent in enumerate(parents):
        inside[node] = (node > 0 and inside[parent]) or "<article" in traits[node] or "<main" in traits[node]
    for node in range(len(parents) - 1, 0, -1):
        around[parents[node]] |= around[node] or inside[node]
    if any(inside):
        traits = [t if i or a else (*t, "beside article") for t, i, a in zip(traits, inside, around)]
    return Page(parents, traits, labels, texts)


class Outlines:
    """Pages reduced to their distinct subtrees, which are numbered as they are met."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.subtrees: list[tuple] = []

    def read(self, page: Page) -> list[int]:
        """The number of each element's subtree: what it is called and the set of subtrees below it."""
        below: list[set[int]] = [set() for _ in page.parents]
        found = [0] * len(below)
        for node in range(len(below) - 1, -1, -1):
            subtree = (page.traits[node], page.labels[node], frozenset(below[node]))
            number = self.numbers.get(subtree)
            if number is None:
                number = self.numbers[subtree] = len(self.subtrees)
                self.subtrees.append(subtree)
            found[node] = number
            if node:
                below[page.parents[node]].add(number)
        return found

    def tree(self, root: int) -> tuple[list[int], list[int]]:
        """Subtree numbers and parents of the reduced page, level by level; equal siblings are one node."""
        numbers, parents = [root], [-1]
        for node, number in enumerate(numbers):
            children = sorted(self.subtrees[number][2])
            numbers.extend(children)
            parents.extend([node] * len(children))
        return numbers, parents


def _is_named(traits: tuple[str, ...]) -> bool:
    """Whether an element is more than a plain part of what is around it."""
    return traits[0][1:] not in PLAIN


class Forest:
    """Reduced pages side by side, prepared for messages from level to level."""

    def __init__(self, outlines: Outlines, roots: list[int], weights: dict[str, int]):
        numbers, parents = [], []
        self.first = []
        for root in roots:
            own, above = outlines.tree(root)
            self.first.append(len(numbers))
            parents.extend(p + len(numbers) if p >= 0 else -1 for p in above)
            numbers.extend(own)
        self.numbers, self.parent = numbers, np.array(parents)
        self.named = np.array([_is_named(outlines.subtrees[n][0]) for n in numbers], np.int64)
        self.label = np.array([outlines.subtrees[n][1] for n in numbers], np.int64)
        pairs = [(i, weights[t]) for i, n in enumerate(numbers) for t in outlines.subtrees[n][0] if t in weights]
        self.node, self.trait = np.array(pairs, np.int64).reshape(-1, 2).T
        depth = np.zeros(len(numbers), np.int64)
        for i, p in enumerate(parents):
            depth[i] = depth[p] + 1 if p >= 0 else 0
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])

    def marginals(self, weights: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each state of each node, and of each pair of states of each node's parent and itself."""
        belief, edges = np.zeros((len(self.parent), 2)), edges[self.named]
        belief[:, 1] = np.bincount(self.node, weights[self.trait], len(belief))
        belief[self.levels[0], 1] += CERTAIN
        up = np.zeros_like(belief)
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(belief[level][:, None, :] + edges[level], axis=2)
            for state in (0, 1):
                belief[:, state] += np.bincount(self.parent[level], up[level, state], len(belief))
        joint = np.zeros((len(belief), 2, 2))
        for level in self.levels[1:]:
            above = self.parent[level]
            joint[level] = (belief[above] - up[level])[:, :, None] + edges[level] + belief[level][:, None, :]
            belief[level] = np.logaddexp.reduce(joint[level], axis=1)
        total = np.logaddexp.reduce(belief, axis=1)
        return np.exp(belief - total[:, None]), np.exp(joint - total[:, None, None])


class MainTextModel(NamedTuple):
    """What each trait says for main text, and how parent and child go together.

    ``edges`` is indexed by whether the child is named, the parent's state and the child's state.
    """

    traits: dict[str, int]
    weights: np.ndarray
    edges: np.ndarray


def train(pages: list[str], turns: int = 200, rate: float = 0.2, decay: float = 1e-5) -> MainTextModel:
    """Fit the model to pages whose elements carry ``data-main`` by gradient steps on the labels' likelihood."""
    outlines = Outlines()
    roots = [outlines.read(read_page(page))[0] for page in pages]
    seen = Counter(t for traits, _, _ in outlines.subtrees for t in traits)
    names = sorted(t for t, n in seen.items() if n >= 5)
    traits = {name: i for i, name in enumerate(names)}
    forest = Forest(outlines, roots, traits)
    inner = np.flatnonzero(forest.parent >= 0)
    pairs = np.zeros((2, 2, 2))
    np.add.at(pairs, (forest.named[inner], forest.label[forest.parent[inner]], forest.label[inner]), 1)
    values = np.zeros(len(names) + pairs.size)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, turns + 1):
        state, joint = forest.marginals(values[:-8], values[-8:].reshape(2, 2, 2))
        miss = forest.label - state[:, 1]
        expected = [joint[inner[forest.named[inner] == named]].sum(axis=0) for named in (0, 1)]
        slope = np.append(np.bincount(forest.trait, miss[forest.node], len(names)), pairs - expected)
        slope = slope / len(pages) - decay * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return MainTextModel(traits, values[:-8], values[-8:].reshape(2, 2, 2))


class Extractor:
    """Applies a model to pages; remembers the probabilities of outlines met before."""

    def __init__(self, model: MainTextModel, most: int = 1 << 18):
        self.model, self.most = model, most
        self._forget()

    def _forget(self) -> None:
        self.outlines = Outlines()
        self.main: dict[int, dict[tuple[int, int], tuple[int, bool]]] = {}

    def _learn(self, root: int) -> dict[tuple[int, int], tuple[int, bool]]:
        """For each (parent, subtree number) of a reduced page: the node, and whether it is main text."""
        forest = Forest(self.outlines, [root], self.model.traits)
        state, _ = forest.marginals(self.model.weights, self.model.edges)
        places = zip(forest.parent.tolist(), forest.numbers)
        return {place: (node, bool(p > 0.5)) for node, (place, p) in enumerate(zip(places, state[:, 1]))}

    def text(self, source: str | None) -> str:
        """Main text of a page in one line; empty for NULL."""
        page = read_page(source or "")
        if len(self.outlines.subtrees) > self.most:
            self._forget()
        numbers = self.outlines.read(page)
        found = self.main.get(numbers[0])
        if found is None:
            found = self.main[numbers[0]] = self._learn(numbers[0])
        nodes, keep = [-1] * len(numbers), [False] * len(numbers)
        for i, (parent, number) in enumerate(zip(page.parents, numbers)):
            nodes[i], keep[i] = found[nodes[parent] if i else -1, number]
        parts = (" " if text == " " else html.unescape(text) if "&" in text else text for node, text in page.texts if keep[node] or text == " ")
        return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    Blocks of the main text are joined by one space, and so is white space
    inside them.  A NULL or empty page, and one without main text, gives an
    empty text.  Rows are judged on their own, so repeated ones each get a row.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = Extractor(model)
        for batch in in_slices(batches, 2):
            texts = [extractor.text(page.as_py()) for page in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"), train(labelled_pages()))
