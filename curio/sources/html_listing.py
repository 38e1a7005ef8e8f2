"""Scraping landed HTML listing pages with simple CSS selectors.

Each page is parsed where it lies, inside a `mapInPandas` task, with the
standard library's tolerant HTML parser; there is no shuffle. Selectors
support a tag, `.class`, `#id`, their combinations (`div.item`) and the
descendant combinator (`div.list a.link`); other selector syntax is refused.
Script and style contents and comments are not text. An unclosed element
ends where its parent ends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curio.sources.landed import PAGE_COLUMNS, spread

# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose content is not document text.
OPAQUE = {"script", "style", "template"}

_SIMPLE = re.compile(r"^([a-zA-Z][a-zA-Z0-9-]*)?((?:[.#][A-Za-z0-9_-]+)*)$")


def compile_selector(selector: str):
    """A predicate list for a descendant chain of simple selectors."""
    parts = []
    for token in selector.split():
        m = _SIMPLE.match(token)
        if not m:
            raise ValueError(f"unsupported selector {token!r}: use tag, .class, #id and descendants")
        tag = (m.group(1) or "").lower()
        classes = re.findall(r"\.([A-Za-z0-9_-]+)", m.group(2))
        ids = re.findall(r"#([A-Za-z0-9_-]+)", m.group(2))
        parts.append((tag, classes, ids))
    if not parts:
        raise ValueError("empty selector")
    return parts


class _Element:
    """An open element, with how many parts of each selector its path has matched."""

    __slots__ = ("tag", "path", "item", "captured")

    def __init__(self, tag: str, path: list[int]):
        self.tag, self.path, self.item, self.captured = tag, path, None, None


class _Captured:
    """An element whose text an item needs. `opaque` counts the open elements, itself
    included, that hide text."""

    __slots__ = ("href", "opaque", "pieces")

    def __init__(self, href: str | None, opaque: int):
        self.href, self.opaque, self.pieces = href, opaque, []

    def text(self) -> str:
        return " ".join(p.strip() for p in self.pieces if p.strip())


class ListingParser(HTMLParser):
    """Takes the items out of a page while it is read.

    Only the open elements are kept, in a list, so a page may be nested as deeply as
    it likes. An item has the first element inside it for each of `SINGLE` and the
    links of all its assets."""

    SINGLE = ("title", "link", "desc")

    def __init__(self, selectors: dict[str, list | None]):
        super().__init__(convert_charrefs=True)
        self.selectors = [(role, parts) for role, parts in selectors.items() if parts]
        self.stack = [_Element("", [0] * len(self.selectors))]
        self.open_tags: Counter[str] = Counter()
        self.opaque = 0
        self.items: list[dict] = []
        self.open_items: list[dict] = []
        # Open items that have no such element yet, innermost last.
        self.waiting = {role: [] for role in self.SINGLE}
        self.capturing: list[_Captured] = []

    def handle_starttag(self, tag, attrs):
        values = {k: v if v is not None else "" for k, v in attrs}
        above = self.stack[-1].path
        element = _Element(tag, above[:])
        self.opaque += tag in OPAQUE
        roles = set()
        for i, (role, parts) in enumerate(self.selectors):
            if _simple_match(tag, values, parts[above[i]]):
                if above[i] == len(parts) - 1:
                    roles.add(role)
                else:
                    element.path[i] += 1
        found = None
        for role in self.SINGLE:
            if role in roles and self.waiting[role]:
                found = found or _Captured(values.get("href"), self.opaque)
                for item in self.waiting[role]:
                    item[role] = found
                self.waiting[role].clear()
        if found:
            element.captured = found
            self.capturing.append(found)
        if "asset" in roles and "href" in values:
            for item in self.open_items:
                item["assets"].append(values["href"])
        if "list" in roles:
            element.item = {"assets": []}
            self.items.append(element.item)
            self.open_items.append(element.item)
            for waiting in self.waiting.values():
                waiting.append(element.item)
        self.stack.append(element)
        self.open_tags[tag] += 1
        if tag in VOID:
            self._close()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._close()

    def handle_endtag(self, tag):
        if self.open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        element = self.stack.pop()
        self.open_tags[element.tag] -= 1
        self.opaque -= element.tag in OPAQUE
        if element.captured:
            self.capturing.pop()
        if element.item is not None:
            self.open_items.pop()
            for waiting in self.waiting.values():
                if waiting and waiting[-1] is element.item:
                    waiting.pop()
        return element.tag

    def handle_data(self, data):
        for captured in self.capturing:
            if captured.opaque == self.opaque:
                captured.pieces.append(data)


def listed_items(page: str, selectors: dict[str, list | None]) -> list[dict]:
    """The items of a page with both a title and a link, in document order."""
    parser = ListingParser(selectors)
    parser.feed(page)
    parser.close()
    return [item for item in parser.items if "title" in item and "link" in item]


def _simple_match(tag: str, attrs: dict[str, str], part) -> bool:
    wanted, classes, ids = part
    if wanted and tag != wanted:
        return False
    have = attrs.get("class", "").split()
    return all(c in have for c in classes) and all(attrs.get("id") == i for i in ids)


_RECORD = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("query_rank", T.IntegerType()),
        T.StructField("query_string", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("asset_urls", T.ArrayType(T.StringType())),
    ]
)


def read_html_listings(
    api_pages: DataFrame,
    list_selector: str,
    title_selector: str,
    link_selector: str,
    description_selector: str | None = None,
    asset_selector: str | None = None,
    max_items: int | None = None,
    source_name: str = "html_listing",
) -> DataFrame:
    """One row per listed item with both a title and a link, in document order.

    `max_items` caps the items taken per page (None or 0: no cap).
    """
    sel = {
        "list": compile_selector(list_selector),
        "title": compile_selector(title_selector),
        "link": compile_selector(link_selector),
        "desc": compile_selector(description_selector) if description_selector else None,
        "asset": compile_selector(asset_selector) if asset_selector else None,
    }
    cap = max_items or None

    def scrape(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            rows = []
            for page in pages.itertuples(index=False):
                for position, item in enumerate(listed_items(page.body, sel)[:cap]):
                    href = item["link"].href
                    rows.append(
                        {
                            "page_id": page.page_id,
                            "position": position,
                            "query_rank": page.query_rank,
                            "query_string": page.query_string,
                            "page_no": page.page_no,
                            "source_url": href if href is not None else page.request_url,
                            "title": item["title"].text(),
                            "description": item["desc"].text() if "desc" in item else None,
                            "asset_urls": item["assets"],
                        }
                    )
            yield pd.DataFrame(rows, columns=[f.name for f in _RECORD.fields])

    pages = api_pages.filter((F.col("source_name") == source_name) & F.col("body").isNotNull())
    pages = spread(pages.select(*PAGE_COLUMNS, "body"))
    return pages.mapInPandas(scrape, _RECORD)
