"""Product cards from captured listings by layout rules that are data.

A layout names a selector for its cards and, per field, a selector and what to take from the first
match inside the card.  A selector is a chain of elements below one another, such as ``h3 a``, each given by tag,
``.class``, ``#id``, ``[attribute]`` or ``[attribute=value]``.  A new shop layout needs a new entry and no code.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import html

TEXT = "text"


@dataclass(frozen=True)
class Field:
    """What to read from the first element that ``selector`` finds in a card.

    ``take`` lists attribute names, or ``text`` for the element's text.  The next entry counts where an attribute
    is missing or empty; the last entry counts as it is.
    """

    selector: str
    take: tuple[str, ...] = (TEXT,)


@dataclass(frozen=True)
class Layout:
    """How to find product cards on a listing, and the fields of each."""

    cards: str
    fields: dict[str, Field]


LAYOUTS = {
    "site_a": Layout(
        "article.product_pod",
        {
            "name": Field("h3 a", ("title", TEXT)),
            "price": Field("p.price_color"),
            "rating": Field("p.star-rating", ("class",)),
        },
    ),
    "site_b": Layout(
        "div.thumbnail",
        {
            "name": Field("a.title", ("title", TEXT)),
            "price": Field("h4.price"),
            "rating": Field("p[data-rating]", ("data-rating",)),
        },
    ),
}

_NAME = r"[\w-]+"
_TEST = re.compile(rf"""\.({_NAME})|#({_NAME})|\[({_NAME})(?:=["']?([^"'\]]*)["']?)?\]""")
_ELEMENT = re.compile(rf"({_NAME}|\*)?((?:{_TEST.pattern})*)")


@dataclass(frozen=True)
class _Element:
    tag: str | None
    classes: frozenset[str]
    attributes: tuple[tuple[str, str | None], ...]

    def fits(self, node: html.Element) -> bool:
        if self.tag not in (None, node.tag) or not self.classes <= node.classes:
            return False
        return all(name in node.attrs and value in (None, node.attrs[name]) for name, value in self.attributes)


def compile_selector(selector: str) -> list[_Element]:
    """The elements of a selector from the outermost to the one to find; an unknown form is a ValueError."""
    chain = []
    for part in re.findall(r"(?:\[[^\]]*\]|\S)+", selector):
        found = _ELEMENT.fullmatch(part)
        if found is None:
            raise ValueError(f"unsupported selector: {selector!r}")
        tests = _TEST.findall(found[2])
        attributes = [("id", own) for _, own, _, _ in tests if own]
        attributes += [(name, value if f"{name}=" in part else None) for _, _, name, value in tests if name]
        tag = None if found[1] in (None, "", "*") else found[1].lower()
        chain.append(_Element(tag, frozenset(own for own, *_ in tests if own), tuple(attributes)))
    if not chain:
        raise ValueError("an empty selector finds nothing")
    return chain


def _found(node: html.Element, chain: list[_Element]) -> bool:
    if not chain[-1].fits(node):
        return False
    wanted, above = len(chain) - 2, node.parent
    while wanted >= 0 and above is not None:
        wanted -= chain[wanted].fits(above)
        above = above.parent
    return wanted < 0


def _value(node: html.Element, take: tuple[str, ...]) -> str | None:
    value = None
    for source in take:
        value = html.element_text(node) if source == TEXT else node.get(source)
        if value:
            break
    return value


class Extractor:
    """A layout with its selectors compiled."""

    def __init__(self, layout: Layout):
        self.cards = compile_selector(layout.cards)
        self.fields = {name: (compile_selector(field.selector), field.take) for name, field in layout.fields.items()}

    def read(self, content: str) -> Iterator[dict[str, str | None]]:
        """The fields of every card in document order; each card is walked once for all its fields."""
        for card in html._descendants(html.parse_html(content)):
            if _found(card, self.cards):
                values, open_fields = dict.fromkeys(self.fields), dict(self.fields)
                for node in html._descendants(card):
                    for name in [name for name, (chain, _) in open_fields.items() if _found(node, chain)]:
                        values[name] = _value(node, open_fields.pop(name)[1])
                    if not open_fields:
                        break
                yield values


def extract_by_rules(pages: DataFrame, shops: DataFrame, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """One row per card of every listing captured with status 200: page_id, card_index and the fields of all layouts.

    ``layouts`` maps a shop's ``scraper`` to its layout (default ``LAYOUTS``).  A field that a layout does not have, or
    that has no match, is null.  Shops without a layout and pages that cannot be parsed give no rows.
    """
    layouts = LAYOUTS if layouts is None else layouts
    extractors = {name: Extractor(layout) for name, layout in layouts.items()}
    names = list(dict.fromkeys(name for layout in layouts.values() for name in layout.fields))
    for module in (html, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, scraper, content in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    cards = list(extractors[scraper].read(content or ""))
                except AssertionError:  # raised by the parser for markup that it does not know
                    cards = []
                rows += [(page_id, place, *map(card.get, names)) for place, card in enumerate(cards)]
            columns = list(zip(*rows)) or [[]] * (2 + len(names))
            kinds = [pa.int64(), pa.int32(), *[pa.string()] * len(names)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "card_index", *names])

    known = shops.where(F.col("scraper").isin(*layouts)).select(F.col("name").alias("source_name"), "scraper")
    listings = pages.where("page_type = 'listing' AND status_code = 200").join(known, "source_name")
    schema = ", ".join(["page_id bigint", "card_index int", *(f"`{name}` string" for name in names)])
    return listings.select("page_id", "scraper", "content").mapInArrow(run, schema)


def shops_without_layout(shops: DataFrame, layouts: dict[str, Layout] | None = None) -> DataFrame:
    """(name, scraper) of the shops whose scraper has no layout, so that ``extract_by_rules`` skips them."""
    known = F.col("scraper").isin(*(LAYOUTS if layouts is None else layouts))
    return shops.where(~F.coalesce(known, F.lit(False))).select("name", "scraper")
