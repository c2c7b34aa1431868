"""Main text of web pages by composite text density.

Every page becomes a tree of elements. An element's density is its characters
per tag, lowered by the share of them that lies in links. The element whose
children have the largest densities in sum lies in the main text; the smallest
density on its path to the page's body is the threshold for dense elements.
From there the search goes outwards, to the page's article if it marks one, else to the
element that holds all dense parts, so that an article of several sections stays whole.
An article keeps all it holds. Elsewhere, lists of links before the first or after the last
dense part are taken for menus. Elements that state by name or class that they
aren't content (menus, notices, adverts, reader comments and the like) take no part, unless such
a class is on an element with most of the page's unlinked text and no article is beside it.
The time taken grows in proportion to the page's length.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|$)|<[!?][^>]*(?:>|$)",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time u var".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WHOLE = frozenset("article main".split())
_ARTICLE = _WHOLE | {"h1"}
# Kept in the main element even if all of their text is linked.
_KEPT = _INLINE | _HEADINGS | {"p"}
_LEFT_OUT = frozenset("head nav footer aside form menu dialog button select".split())
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# A whole name, to which only words for a place or a part of the page may be added: site-footer, but not no-sidebar.
_PLACE = r"(?:site|page|main|global|top|bottom|left|right|header|list|box|block|area|wrapper|container|section|bar|links?|buttons?|form|items?|\d+)"
_MARKED = re.compile(
    rf"(?:{_PLACE}[-_]+)*(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|footer|comments?|replies|disqus"
    rf"|cookies?|consent|notice|banner|newsletter|subscribe|popup|modal|share|social|related|widget)"
    rf"(?:[-_]+(?:{_PLACE}|ads?|nav|menu|footer|comments?|consent|notice|banner|popup|modal|share|widget))*",
    re.I,
)
# An opening tag ends an open element of these names.
_ENDS = {"li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class _Node:
    __slots__ = ("block", "characters", "children", "density", "link_characters", "link_tags", "marked", "name", "out", "own", "parent", "signs", "tags", "unlinked")

    def __init__(self, name: str, parent: _Node | None, out: bool) -> None:
        self.name, self.parent, self.out = name, parent, out
        # The nearest element around the text that isn't inline.
        self.block: _Node = parent.block if parent and name in _INLINE else self
        self.children: list[_Node | str] = []
        self.marked = False
        self.characters = self.tags = self.link_characters = self.link_tags = self.own = self.signs = self.unlinked = 0
        self.density = 0.0


def _is_marked(attributes: str) -> bool:
    names = (name for found in _NAMES.finditer(attributes) for name in (found[1] or found[2] or found[3] or "").split())
    return any(map(_MARKED.fullmatch, names))


def _parse(page: str) -> list[_Node]:
    """All elements in page order; the first one is the root."""
    top = _Node("body", None, False)
    nodes, at, last = [top], top, 0
    open_names: Counter[str] = Counter()

    def close(node: _Node) -> _Node:
        """Close an open element and all within it; what follows belongs to its parent."""
        inner = at
        while inner is not node.parent:
            open_names[inner.name] -= 1
            inner = inner.parent
        return inner

    for found in _TOKEN.finditer(page):
        if found.start() > last:
            at.children.append(page[last : found.start()])
        last = found.end()
        if not found[3]:
            continue
        name = found[3].lower()
        if found[2]:
            if open_names[name] > 0:
                open_node = at
                while open_node.name != name:
                    open_node = open_node.parent
                at = close(open_node)
            continue
        if name in ("html", "body"):
            continue
        if name in _VOID:
            at.children.append(" " if name in ("br", "hr") else "")
            continue
        ended = {"p"} if name in _ENDS_PARAGRAPH else _ENDS.get(name, ())
        while at.block is not top and at.block.name in ended:
            at = close(at.block)
        node = _Node(name, at, at.out or name in _LEFT_OUT)
        node.marked = _is_marked(found[4])
        if name == "header" and at is top:
            node.out = True
        at.children.append(node)
        nodes.append(node)
        open_names[name] += 1
        at = node
    if last < len(page):
        at.children.append(page[last:])
    return nodes


def _leave_out_marked(nodes: list[_Node]) -> None:
    """Leave out elements by class, id or role, except one that holds the article.

    That one has most of the page's unlinked text, and every element that is a sign of an article.
    """
    for node in reversed(nodes):
        node.own = sum(len(" ".join(c.split())) for c in node.children if isinstance(c, str))
        node.unlinked = 0 if node.out or node.name == "a" else node.unlinked + node.own
        node.signs += node.name in _ARTICLE and not node.out
        if node.parent:
            node.parent.unlinked += node.unlinked
            node.parent.signs += node.signs
    page = nodes[0]
    for node in nodes[1:]:
        holds_article = 2 * node.unlinked > page.unlinked and node.signs == page.signs
        node.out = node.out or node.parent.out or (node.marked and not holds_article)


def _weigh(nodes: list[_Node]) -> None:
    for node in reversed(nodes):
        if node.out:
            continue
        node.characters += node.own
        if node.name == "a":
            node.link_characters, node.link_tags = node.characters, node.link_tags + 1
        if node.parent:
            for name in ("characters", "link_characters", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
            node.parent.tags += node.tags + 1
    body = nodes[0]
    linked = body.link_characters / max(1, body.characters)
    for node in nodes:
        if node.out or not node.characters:
            continue
        c, t, lc, lt = node.characters, max(1, node.tags), max(1, node.link_characters), max(1, node.link_tags)
        base = math.log(c * lc / max(1, c - lc) + linked * c + math.e)
        node.density = c / t * math.log(max(1.0, c / lc * t / lt)) / math.log(max(base, 1.0001))


def _main(nodes: list[_Node]) -> tuple[_Node, float]:
    """The element that holds the whole main text, and the least density of a dense part."""
    best, most = nodes[0], -1.0
    for node in nodes:
        total = sum(c.density for c in node.children if isinstance(c, _Node) and not c.out)
        if not node.out and node.name not in _INLINE and total > most:
            best, most = node, total
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    around = next((node for node in path if node.name in _WHOLE), None)
    if around is None:
        # An article inside the densest element, if nothing else on the page looks like one.
        inside = (node for node in nodes if node.name in _WHOLE and not node.out and node.signs == nodes[0].signs)
        around = next((node for node in inside if 2 * node.unlinked > best.unlinked), None)
    if around:
        return around, threshold
    for inner, outer in zip(path, path[1:]):
        if any(c is not inner and _is_dense(c, threshold) for c in outer.children):
            best = outer
    return best, threshold


def _is_dense(child: _Node | str, threshold: float) -> bool:
    return isinstance(child, _Node) and not child.out and child.unlinked > 0 and child.density >= threshold


def _kept_children(best: _Node, threshold: float) -> list[_Node | str]:
    """All that belongs to the main text; menus at the edges of an unmarked article don't."""
    if best.name in _WHOLE:
        return best.children
    dense = [i for i, c in enumerate(best.children) if _is_dense(c, threshold) and c.name not in _HEADINGS]
    first, last = (dense[0], dense[-1]) if dense else (0, -1)
    return [
        c for i, c in enumerate(best.children)
        if first <= i <= last or isinstance(c, str) or c.name in _KEPT or c.density >= threshold or not c.link_characters
    ]


def _blocks(node: _Node, blocks: list[list[str]]) -> None:
    stack: list[_Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif not item.out:
            block = item.name not in _INLINE
            stack += [None] * block + item.children[::-1] + [None] * block


def main_text(page: str) -> str:
    """The page's main text: its blocks in page order, joined by single spaces."""
    nodes = _parse(page)
    _leave_out_marked(nodes)
    _weigh(nodes)
    best, threshold = _main(nodes)
    blocks: list[list[str]] = [[]]
    for child in _kept_children(best, threshold):
        if isinstance(child, str):
            blocks[-1].append(child)
        else:
            _blocks(child, blocks)
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return " ".join(t for t in texts if t)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in slices(batch.column(2)):
            rows = batch.slice(first, len(part))
            texts = pa.array([main_text(p) for p in part.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), texts], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of each page's whole ``html``.

    Character references are decoded and white space inside a block becomes one
    space. NULL, empty and text-free pages give an empty text. Other columns are ignored.
    """
    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), "html"]
    return pages.select(*columns).mapInArrow(_extract, "page_id long, url string, text string")
