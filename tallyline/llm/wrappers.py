"""Main text of web pages, by wrappers inferred for each host.

A wrapper is a union-free regular expression over markup, written as a tree: every node is a block
element that may be optional or repeated, and may have a text slot. Pages of one host are aligned
one after another. Neighbouring elements of one kind fold into a repeated group; elements that
only one side has become optional groups; text that differs becomes a slot. Numbers in ids and classes are wildcards, so
a wrapper's size depends on a host's layouts, not on its pages. The text slots inside the wrapper's
article region, less regions that are never part of it, make up the main text. A host may have pages of several
layouts; each page takes the slots of the first kind of region that it has.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.stored import stored
from tallyline.llm.url_filter import url_parts

# Elements that do not start a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
# Elements whose content is not text of the page. Those of the first kind reach to the end of the page if they are not closed.
RAW = "script|style|textarea|title"
HIDDEN = "noscript|template|svg|iframe|object|select|button"
# Regions that never belong to an article, by element and by a word of class, id or role. Words are a hint only: they
# can also name a state of what holds the article, so they don't count for a region with most of its text.
OTHER_ELEMENTS = frozenset("head nav header footer aside form menu dialog fieldset".split())
OTHER_WORDS = re.compile(
    r"(?i)(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|side-?bar|footer|header|cookies?|consent|"
    r"notices?|alert|pop-?up|modal|newsletter|subscri\w*|comments?|replies|disqus|related|share|sharing|social|login|search)(?![a-z])"
)
COMMENT_WORDS = re.compile(r"(?i)(?<![a-z])(comments|replies|disqus)(?![a-z])")
# Elements that an element of the same set ends if it is still open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# A name with its value: quoted, or without quotes up to a space, in which quotes mean themselves.
_ATTRIBUTE = r"""[\s/]+|[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*))?|="""
_TOKEN = re.compile(
    rf"(?is)<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    rf"|<({HIDDEN})(?=[\s/>])(?:[^>]*/>|[^>]*+>.*?</\2\s*>)"
    rf"|<(/?)([a-z][^\s/>]*+)((?:{_ATTRIBUTE})*+)>|<[!?/][^>]*+>"
)
_NAMES = re.compile(r"""(?is)(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""")
_NUMBER = re.compile(r"\d+")
_SPACE = re.compile(r"\s+")


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(path of elements, text) of every text block in page order; references are decoded."""
    stack: list[str] = []
    texts: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        text = _SPACE.sub(" ", html.unescape("".join(texts))).strip()
        texts.clear()
        if text:
            yield tuple(stack), text

    for token in _TOKEN.finditer(page):
        texts.append(page[at : token.start()])
        at = token.end()
        name = (token[4] or "").lower()
        if not name:
            continue
        if name in INLINE or "-" in name:  # custom elements are inline, too
            if name == "br":
                texts.append(" ")
            continue
        yield from flush()
        kinds = [x.partition(" ")[0] for x in stack]
        if token[3]:
            if name in kinds:
                del stack[len(kinds) - 1 - kinds[::-1].index(name) :]
            continue
        if kinds and kinds[-1] == "p":
            stack.pop()
            kinds.pop()
        while kinds and kinds[-1] in _ENDS.get(name, ()):
            stack.pop()
            kinds.pop()
        if name not in EMPTY:
            names = " ".join("".join(x) for x in _NAMES.findall(token[5]))
            stack.append(_NUMBER.sub("*", f"{name} {names}".strip()) if names else name)
    texts.append(page[at:])
    yield from flush()


class Node:
    """An element of a wrapper: how it may occur, how much text its slot held, and what is in it."""

    def __init__(self, label: str, text: int = 0, fixed: str | None = None) -> None:
        self.label, self.text, self.fixed = label, text, fixed
        self.optional = self.repeated = False
        self.inside: list[Node] = []

    def align(self, other: Node) -> None:
        """Make this node also fit what ``other`` fits."""
        if other.text:
            self.fixed = other.fixed if not self.text or self.fixed == other.fixed else None
        self.text += other.text
        self.optional |= other.optional
        self.repeated |= other.repeated
        mine, theirs, out = self.inside, other.inside, []
        labels = {x.label for x in theirs}
        at = 0
        for node in mine:
            found = next((i for i in range(at, len(theirs)) if theirs[i].label == node.label), None) if node.label in labels else None
            if found is None:
                node.optional = True
            else:
                for skipped in theirs[at:found]:
                    skipped.optional = True
                    out.append(skipped)
                node.align(theirs[found])
                at = found + 1
            out.append(node)
        for rest in theirs[at:]:
            rest.optional = True
            out.append(rest)
        self.inside = _folded(out)

    def size(self) -> int:
        """Characters of text in this element and all that is in it."""
        return self.text + sum(x.size() for x in self.inside)

    def pack(self) -> list:
        return [self.label, self.text, self.fixed, self.optional, self.repeated, [x.pack() for x in self.inside]]

    @staticmethod
    def unpack(data: list) -> Node:
        node = Node(*data[:3])
        node.optional, node.repeated = data[3:5]
        node.inside = [Node.unpack(x) for x in data[5]]
        return node


def _folded(nodes: list[Node]) -> list[Node]:
    """One repeated node for all of a kind; alternation of kinds becomes a group of optional ones."""
    kinds: dict[str, Node] = {}
    for node in nodes:
        if node.label in kinds:
            kinds[node.label].align(node)
            kinds[node.label].repeated = True
        else:
            kinds[node.label] = node
    return list(kinds.values())


def page_wrapper(page: str) -> Node:
    """The wrapper that fits one page."""
    root = Node("")
    for path, text in blocks(page):
        node = root
        for label in path:
            found = next((x for x in reversed(node.inside) if x.label == label), None)
            if found is None:
                found = Node(label)
                node.inside.append(found)
            node = found
        node.repeated |= node.text > 0
        node.fixed = text if not node.text and len(text) < 200 else None
        node.text += len(text)
    return root


def content_slots(wrapper: Node) -> list[list[list[str]]]:
    """Paths of the text slots that make up the main text, for each kind of region in order of trust.

    Regions are article elements, then main elements, then the deepest element that holds most of the text, where
    text that is the same on all pages of the host does not count.
    """

    def regions(node: Node, path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], Node]]:
        if node.label.partition(" ")[0] not in OTHER_ELEMENTS:
            yield path, node
            for x in node.inside:
                yield from regions(x, (*path, x.label))

    def slots(node: Node, path: tuple[str, ...], most: float) -> Iterator[tuple[str, ...]]:
        if node.text:
            yield path
        for x in node.inside:
            if not _other(x, most):
                yield from slots(x, (*path, x.label), most)

    every = list(regions(wrapper, ()))
    name = lambda node: node.label.partition(" ")[0]
    articles = [x for x in every if name(x[1]) == "article"]
    mains = [x for x in every if name(x[1]) == "main" or " main" in x[1].label and name(x[1]) == "div"]
    size = {path: 0 for path, _ in every}
    for path, node in every:
        if node.fixed is None and not any(OTHER_WORDS.search(x.partition(" ")[2]) for x in path):
            for depth in range(len(path) + 1):
                size[path[:depth]] += node.text
    deepest = max((p for p in size if 2 * size[p] > size[()]), key=len, default=())
    kinds = (articles, mains, [x for x in every if x[0] == deepest])
    return [sorted({tuple(p) for path, node in kind for p in slots(node, path, node.size() / 2)}) for kind in kinds]


def _other(node: Node, most: float) -> bool:
    """Whether a part of a region is none of its text; ``most`` is half of the region's text."""
    name, _, words = node.label.partition(" ")
    if name in OTHER_ELEMENTS or COMMENT_WORDS.search(words):
        return True
    return bool(words and OTHER_WORDS.search(words)) and node.size() <= most


def _merged(wrappers: Iterable[Node]) -> Node:
    out: Node | None = None
    for wrapper in wrappers:
        if out is None:
            out = wrapper
        else:
            out.align(wrapper)
    return out or Node("")


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a batch."""
    for batch in batches:
        hosts: dict[str, Node] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            wrapper = page_wrapper(page or "")
            if host in hosts:
                hosts[host].align(wrapper)
            else:
                hosts[host] = wrapper
        yield pa.record_batch(
            [pa.array(list(hosts), pa.string()), pa.array([json.dumps(x.pack()) for x in hosts.values()], pa.string())],
            ["host", "wrapper"],
        )


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) for a table with host and html: each host's pages aligned into one wrapper.

    Pages are aligned where they are read, then wrappers in two steps, so no task gets more than
    a share of a large host's wrappers.
    """

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = _merged(Node.unpack(json.loads(x)) for x in group["wrapper"])
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(wrapper.pack())]})

    partial = pages.select("host", "html").mapInArrow(_infer, "host string, wrapper string")
    share = F.pmod(F.xxhash64("wrapper"), F.lit(32))
    partial = partial.groupBy("host", share.alias("share")).applyInPandas(merge, "host string, wrapper string")
    return partial.groupBy("host").applyInPandas(merge, "host string, wrapper string")


def _main_text(page: str, kinds: list[set[tuple[str, ...]]]) -> str:
    """The blocks in the slots of the first kind of region that the page has text in."""
    found = list(blocks(page))
    for slots in kinds:
        if texts := [text for path, text in found if path in slots]:
            return "\n".join(texts)
    return ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, list[set[tuple[str, ...]]]] = {}
    for batch in batches:
        texts = []
        for page, slots in zip(batch.column("html").to_pylist(), batch.column("slots").to_pylist(), strict=True):
            if slots not in known:
                if len(known) > 1000:
                    known.clear()
                known[slots] = [set(map(tuple, kind)) for kind in json.loads(slots)]
            texts.append(_main_text(page or "", known[slots]))
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [json.dumps(content_slots(Node.unpack(json.loads(x)))) for x in batch.column("wrapper").to_pylist()]
        yield pa.record_batch([batch.column("host"), pa.array(slots, pa.string())], ["host", "slots"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page (page_id, url, html).

    White space inside a block is one space, blocks are parted by a line break, character references
    are decoded. A null or empty page has an empty text; pages whose url has no host share a wrapper.
    Each input row gives one row, repeated ones too; an empty table gives an empty one; further columns are not read.
    """
    rows = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    # stored, so that its true size decides how it is joined
    slots = stored(host_wrappers(rows).mapInArrow(_slots_of, "host string, slots string"), "page-slots")
    wrapped = rows.join(slots, "host")
    return wrapped.select("page_id", "url", "html", "slots").mapInArrow(_extract, "page_id long, url string, text string")
