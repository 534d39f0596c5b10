"""Extract event links and listing fields from the site's HTML.

Spark's built-in functions can't parse nested elements, so this is the only step that runs in
Python. It runs once per page, in Arrow batches, before any shuffle.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from gigledger.schemas import RAW_COLUMNS, to_ddl

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Site-specific selectors for event links and event page fields.
EVENT_LINK_SELECTOR = "a[class=list-group-item agendaitem]"
EVENT_PATH_PREFIX = "/party.p"
EVENT_BLOCK_SELECTOR = "div[id=eventinfo]"
DETAIL_TABLE_SELECTOR = "div.table-partydetail"
DETAIL_LABEL_SELECTOR = "div.label-partydetail"
DETAIL_VALUE_SELECTOR = "div.value-partydetail"
GENRE_TITLE_SELECTOR = "div[title=Genre indication]"
TEXT_FIELD_SELECTORS = {
    "name": ["div.titlewithnav"],
    "location": ["div[itemprop=location]", "span[itemprop=name]"],
    "address": ["span[itemprop=streetAddress]"],
    "locality": ["span[itemprop=addressLocality]"],
    "country": ["span[itemprop=addressRegion]"],
    "price": ["div[itemprop=offers]"],
    "lineup": ["div.lineup-partydetail", "div"],
    "state": ["span[class=red smallfont]"],
}
META_FIELD_SELECTORS = {
    "start_date": "meta[itemprop=startDate]",
    "end_date": "meta[itemprop=endDate]",
    "latitude": "meta[itemprop=latitude]",
    "longitude": "meta[itemprop=longitude]",
}

# Matches a comment, script, style or tag, any of which may be truncated at the end of the page.
MARKUP_PATTERN = re.compile(
    r"""(<(?:!--.*?(?:-->|\Z)
        |(?i:script[\s>].*?(?:</script\s*>|\Z))
        |(?i:style[\s>].*?(?:</style\s*>|\Z))
        |[/!?a-zA-Z](?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*>?))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
TAG_NAME_PATTERN = re.compile(r"<(/?[a-zA-Z][^\s/>]*)", re.ASCII)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))|[^\s/>=]+"""
)
ENTITY_PATTERN = re.compile(r"&(#\w{1,32};?|\w+[;=]?)", re.ASCII)


class Tag:
    """A parsed tag with its ``name`` (``/``-prefixed if closing) and the ``selectors`` it matches."""

    def __init__(self, source: str) -> None:
        name_match = TAG_NAME_PATTERN.match(source) if source.endswith(">") else None
        self.name = name = name_match[1].lower() if name_match else ""
        self.attributes: dict[str, str] = {}
        if name not in ("", "script", "style"):
            for key, *value in ATTRIBUTE_PATTERN.findall(source, name_match.end()):
                self.attributes.setdefault(
                    key.lower(), _decode_attribute("".join(value))
                )
        self.selectors = {name}
        self.selectors.update(
            f"{name}[{key}={value}]" for key, value in self.attributes.items()
        )
        self.selectors.update(
            f"{name}.{css_class}"
            for css_class in self.attributes.get("class", "").split()
        )


class Page:
    """A parsed HTML page. Elements are identified by opening tag index, or ``None`` if missing."""

    def __init__(self, html: str, parse_tag: Callable[[str], Tag]) -> None:
        tokens = MARKUP_PATTERN.split(html)
        self.tags = list(map(parse_tag, tokens[1::2]))
        self.text_after = tokens[2::2]
        self.matches: dict[str, list[int]] = defaultdict(list)
        self.ends: dict[int, int] = {}
        open_tags = defaultdict(list)
        for index, tag in enumerate(self.tags):
            if not tag.name.startswith("/"):
                open_tags["/" + tag.name].append(index)
                for selector in tag.selectors:
                    self.matches[selector].append(index)
            elif open_tags[tag.name]:
                self.ends[open_tags[tag.name].pop()] = index

    def inside(self, parent: int | None, selector: str) -> list[int]:
        """Find matching descendants of ``parent``. Unclosed elements extend to the end of the page."""
        if parent is None:
            return []
        end = self.ends.get(parent, len(self.tags))
        return [element for element in self.matches[selector] if parent < element < end]

    def first(self, parent: int | None, *selectors: str) -> int | None:
        """Follow a chain of descendant selectors, taking the first match at each step."""
        for selector in selectors:
            parent = min(self.inside(parent, selector), default=None)
        return parent

    def next_sibling(self, element: int, selector: str) -> int | None:
        """Return the first following sibling that matches the selector."""
        while (element := self.ends.get(element, element) + 1) < len(self.tags):
            if selector in self.tags[element].selectors:
                return element
            if self.tags[element].name.startswith("/"):
                break
        return None

    def text(self, element: int | None) -> str:
        """Return all text in the element, concatenated without separators."""
        if element is None:
            return ""
        return "".join(
            map(_decode_text, self.text_after[element : self.ends.get(element)])
        )

    def attribute(self, element: int | None, name: str) -> str:
        return "" if element is None else self.tags[element].attributes.get(name, "")


def extract_event_paths(html: str) -> Column:
    """Extract the event link paths from an agenda page, in document order."""
    return _make_page_udf(_parse_event_paths, "string", pa.string())(
        F.make_valid_utf8(html)
    )


def extract_listings(html: str) -> Column:
    """Extract the page's raw listing as a one-element array, empty for error or consent pages."""
    listing_type = pa.struct(dict.fromkeys(RAW_COLUMNS, pa.string()))
    return _make_page_udf(
        _parse_listings, f"struct<{to_ddl(RAW_COLUMNS)}>", listing_type
    )(F.make_valid_utf8(html))


def has_listing(html: str) -> Column:
    """Check whether ``extract_listings`` would find an event, stopping at its opening tag."""

    @F.arrow_udf("boolean")
    def has_event_block(pages: pa.Array) -> pa.Array:
        is_event_tag = lru_cache(maxsize=1024)(
            lambda tag: EVENT_BLOCK_SELECTOR in Tag(tag).selectors
        )
        tags_per_page = (
            MARKUP_PATTERN.finditer(html or "") for html in pages.to_pylist()
        )
        return pa.array(
            [any(is_event_tag(tag[0]) for tag in tags) for tags in tags_per_page],
            pa.bool_(),
        )

    return has_event_block(F.make_valid_utf8(html))


def _make_page_udf(
    extract: Callable[[Page], list], sql_type: str, arrow_type: pa.DataType
) -> Callable:
    @F.arrow_udf(f"array<{sql_type}>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        # Cache parsed tags: pages share a template, so most tags repeat.
        parse_tag = lru_cache(maxsize=1024)(Tag)
        results = [extract(Page(html or "", parse_tag)) for html in pages.to_pylist()]
        return pa.array(results, pa.list_(arrow_type))

    return parse_pages


def _parse_event_paths(page: Page) -> list[str]:
    hrefs = [page.attribute(link, "href") for link in page.matches[EVENT_LINK_SELECTOR]]
    return [href for href in hrefs if href.startswith(EVENT_PATH_PREFIX)]


def _parse_listings(page: Page) -> list[dict[str, str]]:
    block = min(page.matches[EVENT_BLOCK_SELECTOR], default=None)
    if block is None:
        return []
    fields = {
        field: page.text(page.first(block, *selectors))
        for field, selectors in TEXT_FIELD_SELECTORS.items()
    }
    for field, selector in META_FIELD_SELECTORS.items():
        fields[field] = page.attribute(page.first(block, selector), "content")
    for table in page.inside(block, DETAIL_TABLE_SELECTOR)[1:2]:
        capacity_text = page.text(page.first(table, DETAIL_VALUE_SELECTOR))
        fields["capacity"] = "".join(filter(str.isdecimal, capacity_text))
    genre_labels = set(page.inside(block, DETAIL_LABEL_SELECTOR)).intersection(
        page.matches[GENRE_TITLE_SELECTOR]
    )
    if genre_labels:
        fields["genre"] = page.text(
            page.next_sibling(min(genre_labels), DETAIL_VALUE_SELECTOR)
        )
    return [{field: value for field, value in fields.items() if value}]


def _decode_text(text: str) -> str:
    return (
        ENTITY_PATTERN.sub(lambda match: unescape(match[0]), text)
        if "&" in text
        else text
    )


def _decode_attribute(value: str) -> str:
    """Decode HTML entities, matching only full names so ``?id=1&region=2`` is left unchanged."""

    def decode_entity(match: re.Match) -> str:
        return (
            unescape(match[0]) if match[1][0] == "#" else html5.get(match[1], match[0])
        )

    return ENTITY_PATTERN.sub(decode_entity, value) if "&" in value else value
