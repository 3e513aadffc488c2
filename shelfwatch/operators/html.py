"""One parse pass over captured pages.

Every page is parsed once, on the executors, by ``mapInArrow``: the standard
library's tolerant HTML tokenizer builds a small element tree, and the fields
both shop layouts need are read from it with tag/class/descendant selectors.
The pass returns plain columns (arrays of card structs, detail fields, the
attribute table, breadcrumbs and the next link); everything after it is a
native Spark expression.

Text of an element is its text nodes, each stripped, joined by one space, with
entities decoded; script and style text and comments are ignored.  Class
selectors match whole class tokens, never substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)
# Elements whose text is not page text.
RAW_TEXT_ELEMENTS = frozenset(["script", "style", "template"])

# Pages whose content and parsed fields are in a task's memory at once.
PAGES_AT_ONCE = 64


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None) -> None:
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list[Element | str] = []
        self.parent = parent

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        values: dict[str, str] = {}
        for name, value in attrs:
            if name not in values:
                values[name] = value if value is not None else ""
        node = Element(tag, values, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag not in RAW_TEXT_ELEMENTS:
            self.stack[-1].children.append(data)


def parse_html(content: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(content or "")
    builder.close()
    return builder.root


def _descendants(node: Element) -> Iterator[Element]:
    stack = list(reversed([c for c in node.children if isinstance(c, Element)]))
    while stack:
        current = stack.pop()
        yield current
        stack.extend(reversed([c for c in current.children if isinstance(c, Element)]))


def _simple(selector: str) -> tuple[str | None, frozenset[str]]:
    parts = selector.split(".")
    return (parts[0] or None), frozenset(p for p in parts[1:] if p)


def _matches(node: Element, simple: tuple[str | None, frozenset[str]]) -> bool:
    tag, classes = simple
    return (tag is None or node.tag == tag) and classes <= node.classes


def select(scope: Element, selector: str) -> list[Element]:
    """Elements under ``scope`` matching a descendant chain such as 'div.item.active img'."""
    chain = [_simple(s) for s in selector.split()]
    found = []
    for node in _descendants(scope):
        if not _matches(node, chain[-1]):
            continue
        wanted = len(chain) - 2
        ancestor = node.parent
        while wanted >= 0 and ancestor is not None:
            if _matches(ancestor, chain[wanted]):
                wanted -= 1
            ancestor = ancestor.parent
        if wanted < 0:
            found.append(node)
    return found


def select_one(scope: Element, selector: str) -> Element | None:
    hits = select(scope, selector)
    return hits[0] if hits else None


def element_text(node: Element | None) -> str:
    """Text nodes under ``node``, each stripped, joined by a space; '' for a missing element."""
    if node is None:
        return ""
    pieces: list[str] = []
    stack: list[Element | str] = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            text = item.strip()
            if text:
                pieces.append(text)
        else:
            stack.extend(reversed(item.children))
    return " ".join(pieces)


def _attr_or_none(node: Element | None, name: str) -> str | None:
    return node.get(name) if node is not None else None


def listing_cards(root: Element) -> list[dict]:
    """Layout A listing: one entry per article.product_pod card, in document order."""
    cards = []
    for card in select(root, "article.product_pod"):
        link = select_one(card, "h3 a")
        href = _attr_or_none(link, "href")
        title = _attr_or_none(link, "title")
        cards.append(
            {
                "href": href,
                "has_link": bool(href),
                "product_name": title if title else element_text(link),
                "image_url": _attr_or_none(select_one(card, "div.image_container img"), "src"),
                "listed_price": element_text(select_one(card, "p.price_color")),
                "availability": element_text(select_one(card, "p.instock.availability")),
            }
        )
    return cards


def thumbnail_cards(root: Element) -> list[dict]:
    """Layout B listing: one entry per div.thumbnail card, in document order."""
    cards = []
    for card in select(root, "div.thumbnail"):
        link = select_one(card, "a.title")
        href = _attr_or_none(link, "href")
        title = _attr_or_none(link, "title")
        cards.append(
            {
                "href": href,
                "has_link": bool(href),
                "product_name": title if title else element_text(link),
                "image_url": _attr_or_none(select_one(card, "img.img-responsive"), "src"),
                "listed_price": element_text(select_one(card, "h4.price")),
                "description": element_text(select_one(card, "p.description")),
                "review_summary": element_text(select_one(card, "p.pull-right")),
            }
        )
    return cards


def attribute_rows(root: Element) -> list[dict]:
    """Rows of the first table.table-striped as (header, value); empty headers skipped, last repeat wins."""
    table = next((t for t in select(root, "table") if {"table", "table-striped"} <= t.classes), None)
    values: dict[str, str] = {}
    if table is not None:
        for row in select(table, "tr"):
            header = element_text(select_one(row, "th"))
            if header:
                values[header] = element_text(select_one(row, "td"))
    return [{"key": k, "value": v} for k, v in values.items()]


def detail_fields(root: Element) -> dict:
    return {
        "title": element_text(select_one(root, "div.product_main h1")),
        "image_url": _attr_or_none(select_one(root, "div.item.active img"), "src"),
        "price_text": element_text(select_one(root, "p.price_color")),
        "stock_text": element_text(select_one(root, "p.instock.availability")),
        "breadcrumbs": [element_text(a) for a in select(root, "ul.breadcrumb li a")],
        "attributes": attribute_rows(root),
    }


def next_link(root: Element) -> str | None:
    href = _attr_or_none(select_one(root, "li.next a"), "href")
    return href or None


LISTING_CARD = StructType(
    [
        StructField("href", StringType()),
        StructField("has_link", BooleanType()),
        StructField("product_name", StringType()),
        StructField("image_url", StringType()),
        StructField("listed_price", StringType()),
        StructField("availability", StringType()),
    ]
)

THUMBNAIL_CARD = StructType(
    [
        StructField("href", StringType()),
        StructField("has_link", BooleanType()),
        StructField("product_name", StringType()),
        StructField("image_url", StringType()),
        StructField("listed_price", StringType()),
        StructField("description", StringType()),
        StructField("review_summary", StringType()),
    ]
)

DETAIL = StructType(
    [
        StructField("title", StringType()),
        StructField("image_url", StringType()),
        StructField("price_text", StringType()),
        StructField("stock_text", StringType()),
        StructField("breadcrumbs", ArrayType(StringType())),
        StructField(
            "attributes",
            ArrayType(StructType([StructField("key", StringType()), StructField("value", StringType())])),
        ),
    ]
)

PARSED_FIELDS = [
    StructField("listing_cards", ArrayType(LISTING_CARD)),
    StructField("thumbnail_cards", ArrayType(THUMBNAIL_CARD)),
    StructField("detail", DETAIL),
    StructField("next_href", StringType()),
    StructField("parse_error", StringType()),
]


def _take_apart(root: Element) -> None:
    """Cut the links from elements to their parents, so that the tree is freed at once and not by a later collection."""
    stack = [root]
    while stack:
        node = stack.pop()
        stack.extend(c for c in node.children if isinstance(c, Element))
        node.parent, node.children = None, []


def _parse_one(content: str | None, page_type: str | None, layout: str | None) -> dict:
    try:
        root = parse_html(content or "")
    except Exception as error:  # the parser asserts what markup it expects; such a page must not stop the others
        return dict.fromkeys(field.name for field in PARSED_FIELDS) | {"parse_error": f"{type(error).__name__}: {error}"}
    found = _page_fields(root, page_type, layout)
    _take_apart(root)
    return found


def _page_fields(root: Element, page_type: str | None, layout: str | None) -> dict:
    out: dict = dict.fromkeys(field.name for field in PARSED_FIELDS)
    if page_type == "listing":
        if layout == "site_a":
            out["listing_cards"] = listing_cards(root)
            out["next_href"] = next_link(root)
        elif layout == "site_b":
            out["thumbnail_cards"] = thumbnail_cards(root)
            out["next_href"] = next_link(root)
        else:
            out["listing_cards"] = listing_cards(root)
            out["thumbnail_cards"] = thumbnail_cards(root)
            out["next_href"] = next_link(root)
    elif page_type == "detail":
        out["detail"] = detail_fields(root)
    return out


def parse_pages(pages: DataFrame, layout_col: str = "layout") -> DataFrame:
    """Add the parsed columns to every page and drop its content.

    ``pages`` needs content, page_type and ``layout_col`` (the shop's scraper id,
    which decides what to extract).  Filter pages before calling: the pass is
    opaque to the optimizer.  A page that the parser cannot read has only ``parse_error``.
    """
    from pyspark import cloudpickle

    import shelfwatch.operators.html as this_module

    cloudpickle.register_pickle_by_value(this_module)
    kept = [f for f in pages.schema.fields if f.name != "content"]
    out_schema = StructType(kept + PARSED_FIELDS)
    kept_names = [f.name for f in kept]
    parsed_struct = StructType(PARSED_FIELDS)

    def parse_batches(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        parsed_arrow = to_arrow_schema(parsed_struct)
        for batch in (b.slice(at, PAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAGES_AT_ONCE)):
            contents = batch.column("content").to_pylist()
            types = batch.column("page_type").to_pylist()
            layouts = batch.column(layout_col).to_pylist()
            parsed = [_parse_one(c, t, lay) for c, t, lay in zip(contents, types, layouts)]
            fields = [batch.schema.field(name) for name in kept_names]
            arrays = [batch.column(name) for name in kept_names]
            for field in parsed_arrow:
                fields.append(field)
                arrays.append(pa.array([p[field.name] for p in parsed], type=field.type))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return pages.mapInArrow(parse_batches, out_schema)
