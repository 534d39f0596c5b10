"""Reference HTML parser built on the standard library, used to verify page extraction."""

from __future__ import annotations

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

VOID_ELEMENTS = {"meta", "br", "hr", "img", "input", "link"}


class HtmlTreeParser(HTMLParser):
    """Build an element tree with one element per text node, skipping script and style content."""

    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.root = Element("page")
        self.open = [self.root]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = SubElement(
            self.open[-1], tag, {key: value or "" for key, value in attrs}
        )
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "text").text = data


def extract_event_paths(html: str | None) -> list[str]:
    links = HtmlTreeParser(html).root.findall(
        ".//a[@class='list-group-item agendaitem'][@href]"
    )
    return [
        link.get("href") for link in links if link.get("href").startswith("/party.p")
    ]


def parse_listing(html: str | None) -> dict[str, str | None] | None:
    event_info = HtmlTreeParser(html).root.find(".//div[@id='eventinfo']")
    if event_info is None:
        return None

    def find_itemprop(tag: str, name: str, parent: Element = event_info) -> Element:
        return _nth(parent.findall(f".//{tag}[@itemprop='{name}']"))

    capacity_text = _get_text(
        _find_div(_find_div(event_info, "table-partydetail", 1), "value-partydetail")
    )
    fields = {
        "name": _get_text(_find_div(event_info, "titlewithnav")),
        "start_date": find_itemprop("meta", "startDate").get("content"),
        "end_date": find_itemprop("meta", "endDate").get("content"),
        "location": _get_text(
            find_itemprop("span", "name", find_itemprop("div", "location"))
        ),
        "address": _get_text(find_itemprop("span", "streetAddress")),
        "locality": _get_text(find_itemprop("span", "addressLocality")),
        "country": _get_text(find_itemprop("span", "addressRegion")),
        "latitude": find_itemprop("meta", "latitude").get("content"),
        "longitude": find_itemprop("meta", "longitude").get("content"),
        "capacity": "".join(filter(str.isdecimal, capacity_text)),
        "price": _get_text(find_itemprop("div", "offers")),
        "genre": _get_text(_find_genre(event_info)),
        "lineup": _get_text(
            _nth(_find_div(event_info, "lineup-partydetail").findall(".//div"))
        ),
        "state": _get_text(_nth(event_info.findall(".//span[@class='red smallfont']"))),
    }
    return {field: value or None for field, value in fields.items()}


def _find_genre(event_info: Element) -> Element:
    candidates = event_info.findall(".//div[@title='Genre indication']")
    label = _nth(
        [element for element in candidates if _is_div(element, "label-partydetail")]
    )
    siblings = next(
        (list(parent) for parent in event_info.iter() if label in list(parent)), [label]
    )
    next_siblings = siblings[siblings.index(label) + 1 :]
    return _nth(
        [element for element in next_siblings if _is_div(element, "value-partydetail")]
    )


def _find_div(parent: Element, css_class: str, index: int = 0) -> Element:
    return _nth(
        [div for div in parent.findall(".//div") if _is_div(div, css_class)], index
    )


def _is_div(element: Element, css_class: str) -> bool:
    return element.tag == "div" and css_class in element.get("class", "").split()


def _nth(elements: list[Element], index: int = 0) -> Element:
    return elements[index] if index < len(elements) else Element("missing")


def _get_text(element: Element) -> str:
    return "".join(element.itertext())
