"""Lenient HTML reading of stored supplier collection pages, run inside ``mapInPandas``.

Only the tree walk is Python: each tile's raw fields (attributes, text pieces, the
first hit of each price selector) are emitted as columns, and Spark expressions
choose among them, resolve URLs and derive keys. The tree follows the forgiving
rules of a standard-library parser: void elements never nest, an end tag closes
the nearest open element of its name, and a stray end tag is ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import batched

import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

TILE_SCHEMA = (
    "crawl_id string, category_slug string, page int, tile_index int, href string, data_name string, "
    "link_text string, data_sku string, link_price string, cart_price string, has_cart boolean, "
    "img_src string, img_data_src string, img_srcset string, points array<string>, "
    "now_desc string, now_p string, now_any string, was_desc string, was_p string, was_any string, tile_text string"
)

PAGE_SCHEMA = "crawl_id string, category_slug string, page int, page_text string, hrefs array<string>"

#: Rows that a task holds before it hands them on. A page can have many tiles, and a task many pages.
TOGETHER = 500


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.classes = frozenset((attrs.get("class") or "").split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {}, None)
        self.stack = [self.root]

    def _node(self, tag: str, attrs) -> Node:
        values: dict[str, str] = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        self.in_text = False
        node = Node(tag, values, self.stack[-1])
        self.stack[-1].children.append(node)
        return node

    #: Whether text goes on in the piece before it: the parser also breaks it at a bare "<".
    in_text = False

    def handle_comment(self, data):
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        node = self._node(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._node(tag, attrs)

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.in_text:
            self.stack[-1].children[-1] += data
        else:
            self.stack[-1].children.append(data)
        self.in_text = True


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def descendants(node: Node) -> Iterator[Node]:
    """Element descendants in document order."""
    todo = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while todo:
        n = todo.pop()
        yield n
        todo.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def strings(node: Node) -> Iterator[str]:
    """Text pieces under a node in document order."""
    todo = list(reversed(node.children))
    while todo:
        c = todo.pop()
        if isinstance(c, Node):
            if c.tag not in ("script", "style"):
                todo.extend(reversed(c.children))
        else:
            yield c


def text(node: Node, sep: str = "") -> str:
    """Stripped, non-blank text pieces joined by ``sep``."""
    return sep.join(s.strip() for s in strings(node) if s.strip())


def _matches(node: Node, tag: str | None, classes: tuple[str, ...]) -> bool:
    return (tag is None or node.tag == tag) and all(c in node.classes for c in classes)


def _has_ancestor(node: Node, tag: str | None, classes: tuple[str, ...]) -> Node | None:
    p = node.parent
    while p is not None:
        if _matches(p, tag, classes):
            return p
        p = p.parent
    return None


def select_one(
    scope: Node, chain: list[tuple[str | None, tuple[str, ...]]], nodes: list[Node] | None = None
) -> Node | None:
    """First descendant of ``scope`` matching a descendant-combinator chain of simple
    selectors (tag and classes), the outer steps matched against any ancestor.
    ``nodes`` may pass the scope's descendants when they are already listed."""
    for node in descendants(scope) if nodes is None else nodes:
        if _chain_matches(node, chain):
            return node
    return None


def _chain_matches(node: Node, chain) -> bool:
    if not _matches(node, *chain[-1]):
        return False
    current = node
    for step in reversed(chain[:-1]):
        current = _has_ancestor(current, *step)
        if current is None:
            return False
    return True


_NOW = [
    [(None, ("product-desc",)), (None, ("product-price",)), ("span", ())],
    [("p", ("product-price",)), ("span", ())],
    [(None, ("product-price",)), ("span", ())],
]
_WAS = [[*chain[:-1], ("del", ())] for chain in _NOW]


def _first_text(tile: Node, chain, nodes: list[Node]) -> str | None:
    hit = select_one(tile, chain, nodes)
    return None if hit is None else text(hit)


def tile_fields(tile: Node) -> dict | None:
    """Raw fields of one product tile, or None when it has no /product/ link."""
    nodes = list(descendants(tile))
    link = next((n for n in nodes if n.tag == "a" and n.attrs.get("href", "").startswith("/product/")), None)
    if link is None:
        return None
    img = select_one(tile, [(None, ("product-picture-wrap",)), ("img", ())], nodes)
    cart = select_one(tile, [("a", ("js_add_to_cart",))], nodes)
    points = []
    for point in nodes:
        if _chain_matches(point, [("div", ("product-points",)), ("p", ("product-point",))]):
            spans = [n for n in descendants(point) if n.tag == "span"]
            if spans:
                points.append(text(spans[-1]))
    return {
        "href": link.attrs.get("href"),
        "data_name": link.attrs.get("data-name"),
        "link_text": text(link),
        "data_sku": link.attrs.get("data-sku"),
        "link_price": link.attrs.get("data-price"),
        "cart_price": None if cart is None else cart.attrs.get("data-price"),
        "has_cart": cart is not None,
        "img_src": None if img is None else img.attrs.get("src"),
        "img_data_src": None if img is None else img.attrs.get("data-src"),
        "img_srcset": None if img is None else img.attrs.get("srcset"),
        "points": points,
        "now_desc": _first_text(tile, _NOW[0], nodes),
        "now_p": _first_text(tile, _NOW[1], nodes),
        "now_any": _first_text(tile, _NOW[2], nodes),
        "was_desc": _first_text(tile, _WAS[0], nodes),
        "was_p": _first_text(tile, _WAS[1], nodes),
        "was_any": _first_text(tile, _WAS[2], nodes),
        "tile_text": text(tile, " "),
    }


def tiles_of(html: str) -> list[dict]:
    """Fields of every product tile of a page, in document order, linkless tiles dropped."""
    root = parse(html)
    out = []
    for node in descendants(root):
        if node.tag == "div" and {"js_product", "site-product"} <= node.classes:
            fields = tile_fields(node)
            if fields is not None:
                out.append(fields)
    return out


def in_parts(rows: Iterable[dict], schema: str) -> Iterator[pd.DataFrame]:
    """The rows in frames of at most ``TOGETHER``, each made only when the one before has been taken."""
    columns = [c.split()[0] for c in schema.split(", ")]
    for part in batched(rows, TOGETHER):
        yield pd.DataFrame(list(part), columns=columns)


def extract_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one output row per product tile of each page."""
    rows = (
        {"crawl_id": crawl_id, "category_slug": slug, "page": page, "tile_index": i, **fields}
        for batch in batches
        for crawl_id, slug, page, html in zip(batch["crawl_id"], batch["category_slug"], batch["page"], batch["html"])
        for i, fields in enumerate(tiles_of(html))
    )
    return in_parts(rows, TILE_SCHEMA)


def signals_of(html: str) -> dict:
    root = parse(html)
    hrefs = [n.attrs["href"] for n in descendants(root) if n.tag == "a" and "href" in n.attrs]
    return {"page_text": "".join(strings(root)), "hrefs": hrefs}


def page_signals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: a page's whole text and its link targets, from which page counts are read.

    These can be as long as the page, so those of one batch are handed on before the next is read.
    """
    for batch in batches:
        rows = (
            {"crawl_id": crawl_id, "category_slug": slug, "page": page, **signals_of(html)}
            for crawl_id, slug, page, html in zip(batch["crawl_id"], batch["category_slug"], batch["page"], batch["html"])
        )
        yield from in_parts(rows, PAGE_SCHEMA)
