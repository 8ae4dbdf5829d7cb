"""Slow but simple reference ad parser that builds a full element tree with the standard library's HTML parser."""

from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement


class _HtmlTreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("page")]
        self.closed = []

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag, dict(attrs))
        if tag not in ("br", "meta", "img"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if tag in (element.tag for element in self.path):
            while (element := self.path.pop()).tag != tag:
                pass
            self.closed.append(element)

    def handle_data(self, data):
        if self.path[-1].tag != "script":
            SubElement(self.path[-1], "text").text = data


def _normalized_text(element: Element | None) -> str | None:
    return (
        None
        if element is None
        else b" ".join("".join(element.itertext()).encode().split()).decode() or None
    )


def parse_ad_from_tree(html: str) -> tuple | None:
    """Return the price, address, amenities and <dt>/<dd> pairs, or None if <main> is missing or unclosed."""
    parser = _HtmlTreeParser()
    parser.feed(html)
    main = parser.path[0].find(".//main")
    if main not in parser.closed:
        return None
    values = {}
    for parent in main.iter():
        children = [child for child in parent if child.tag not in ("text", "script")]
        values |= {
            key: value
            for key, value in zip(children, children[1:])
            if value.tag == "dd"
        }
    return (
        _normalized_text(main.find(".//*[@class='harga']")),
        _normalized_text(main.find(".//*[@class='alamat']")),
        ",".join(
            filter(
                None, map(_normalized_text, main.findall(".//*[@class='fasilitas']"))
            )
        )
        or None,
        [
            [_normalized_text(key), _normalized_text(values.get(key))]
            for key in main.iter("dt")
        ],
    )
