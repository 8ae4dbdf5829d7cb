"""Extract the ad from a stored HTML page. Implemented in Python because matching nested tags requires a stack."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape

# HTML void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_WHITE_SPACE = re.compile(r"\s+", re.ASCII)
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                       # a comment
           | script(?=[\s/>]).*?(?:</script\s*>|\Z)                 # a whole script
           | (/)? ((title|style|textarea)(?=[\s/>]) | [a-z][^\s/>]*+)             # a tag: its slash and name,
             ((?:[^>=/]++ | /(?!>) | =\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))*+) (/?>|\Z)  # attributes and end,
             (?(1)|(?(3)(?:(?<=/>) | (.*?)(?=</\3[\s/>]|\Z))))                    # and text that holds no tags
           | [!?/][^>]*>?                                           # a declaration
         )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


@dataclass(frozen=True)
class PageMarkers:
    """Site-specific tags and CSS classes that locate the fields of an ad."""

    container_tag: str = "main"
    # Output column -> CSS class. `first_of` takes the first match; `all_of` joins all matches with commas.
    first_of: Mapping[str, str] = field(
        default_factory=lambda: {"harga": "harga", "alamat": "alamat"}
    )
    all_of: Mapping[str, str] = field(
        default_factory=lambda: {"fasilitas": "fasilitas"}
    )
    key_tag: str = "dt"
    value_tag: str = "dd"


@dataclass(slots=True)
class _Element:
    """An HTML element and the index range of the text nodes it spans."""

    tag: str
    classes: str | None
    start: int
    end: int
    last_child: "_Element | None" = None
    next_sibling: "_Element | None" = None


def parse_listing_html(html: str | None, markers: PageMarkers) -> dict | None:
    """Return the ad's fields and `spesifikasi` pairs, or None if the container is missing or unclosed."""
    parts = _MARKUP.split(html or "")
    slashes, names, _, attributes, terminators, raw_texts, tails = (
        parts[group::7] for group in range(1, 8)
    )
    elements = _find_container_elements(
        zip(slashes, names, attributes, terminators), markers.container_tag
    )
    if elements is None:
        return None
    text_nodes = [
        unescape(raw_text or tail) for raw_text, tail in zip(raw_texts, tails)
    ]

    def get_text(element: _Element) -> str | None:
        return (
            _WHITE_SPACE.sub(
                " ", "".join(text_nodes[element.start : element.end])
            ).strip(" ")
            or None
        )

    def iter_texts_by_class(css_class: str) -> Iterator[str | None]:
        return (
            get_text(element) for element in elements if element.classes == css_class
        )

    def get_spec_value(key: _Element) -> str | None:
        return (
            get_text(key.next_sibling)
            if key.next_sibling and key.next_sibling.tag == markers.value_tag
            else None
        )

    return {
        **{
            name: next(iter_texts_by_class(css_class), None)
            for name, css_class in markers.first_of.items()
        },
        **{
            name: ",".join(filter(None, iter_texts_by_class(css_class))) or None
            for name, css_class in markers.all_of.items()
        },
        "spesifikasi": [
            [get_text(key), get_spec_value(key)]
            for key in elements
            if key.tag == markers.key_tag
        ],
    }


def _find_container_elements(
    tags: Iterable[tuple], container_tag: str
) -> list[_Element] | None:
    """Return the descendants of the first `container_tag` in document order, or None if it is never closed."""
    elements, stack, open_counts = [], [], Counter()
    for index, (is_end_tag, name, attributes, terminator) in enumerate(tags):
        tag = terminator and name.lower()
        if not tag or not (stack or tag == container_tag):
            continue
        if is_end_tag:
            open_count = open_counts[tag]
            while open_count and open_counts[tag] == open_count:
                closed = stack.pop()
                closed.end = index
                open_counts[closed.tag] -= 1
            if open_count and not stack:
                return elements
            continue
        element = _Element(
            tag, _get_class_attribute(attributes) if attributes else None, index, index
        )
        if stack:
            elements.append(element)
            parent = stack[-1]
            if parent.last_child:
                parent.last_child.next_sibling = element
            parent.last_child = element
        if tag not in _VOID_TAGS and terminator != "/>":
            stack.append(element)
            open_counts[tag] += 1
    return None


def _get_class_attribute(attributes: str) -> str | None:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)
        if name.lower() == "class"
    )
    return next(map(unescape, values), None)
