"""Read HTML into a tree of block elements with the text that stands in each."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody "
    "td template tfoot th thead tr ul object svg video audio canvas".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset("button option select template object svg video audio canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of these ends an open paragraph.
ENDS_PARAGRAPH = BLOCKS - frozenset("button object svg video audio canvas option select template".split())
#: Elements that end an open element of the same group, up to the nearest container named last.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
            "option": ({"option"}, {"select"})}

_RAW = "script|style|title|textarea|noscript|iframe|xmp"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW})(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?(?P<broken>[a-z][a-z0-9:-]*+)[^>]*+>"
    r"|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
_NAMING = ("class", "id", "role", "itemprop")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def read_attributes(source: str) -> tuple[str, bool]:
    """The names that an element's attributes give it, and whether they hide it."""
    names, hidden = [], False
    for name, *values in _ATTRIBUTE.findall(source):
        name, value = name.lower(), "".join(values)
        if name in _NAMING:
            names.append(value)
        hidden = hidden or name == "hidden" or (name == "style" and bool(_NOT_SHOWN.search(value)))
    return " ".join(names), hidden


@dataclass
class Element:
    """A block element.  ``parent`` is an index into the page's elements, -1 for the root."""

    tag: str
    parent: int
    names: str = ""
    attributes: str = ""
    unseen: bool = False
    chars: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """Elements in page order, parents first, and the text blocks as (element, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_page(source: str | None) -> Page:
    """The page's block elements and text, forgiving unclosed and misplaced tags as browsers do.

    Character references are decoded and white space within a block becomes one space.  Scripts, styles,
    titles and comments leave nothing behind.
    """
    page, source = Page(), source or ""
    elements, current, links, at = page.elements, 0, 0, 0
    opened: Counter = Counter()  # how many elements of each tag are open, so that stray end tags cost nothing
    pieces: list[str] = []

    def flush() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            pieces.clear()
            if text and not elements[current].unseen:
                page.blocks.append((current, text))

    def read(text: str) -> None:
        if "&" in text:
            text = html.unescape(text)
        pieces.append(text)
        elements[current].chars += len(text)
        if links:
            elements[current].link_chars += len(text)

    def close(tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        nonlocal current
        if not any(opened[tag] for tag in tags):
            return
        up = current
        while up > 0 and elements[up].tag not in within:
            if elements[up].tag in tags:
                end = elements[up].parent
                while current != end:
                    opened[elements[current].tag] -= 1
                    current = elements[current].parent
                return
            up = elements[up].parent

    # Behind the last > no tag ends, and none is looked for.
    end = source.rfind(">") + 1
    for found in _MARKUP.finditer(source, 0, end):
        if found.start() > at:
            read(source[at : found.start()])
        at = found.end()
        tag = (found["tag"] or found["broken"] or "").lower()
        if not tag:
            continue
        ends = found[0][1] == "/"
        if tag == "a":
            links = 0 if ends else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            links = 0
            if ends:
                close({tag})
                continue
            if tag in ENDS_PARAGRAPH:
                close({"p"}, BLOCKS - {"p"})
            if tag in SIBLINGS:
                close(*SIBLINGS[tag])
            if tag in VOID or tag in ("html", "body"):
                continue
            attributes = found["attributes"] or ""
            names, hidden = read_attributes(attributes) if attributes else ("", False)
            unseen = elements[current].unseen or tag in UNSEEN or hidden
            opened[tag] += 1
            elements.append(Element(tag, current, names, attributes, unseen))
            current = len(elements) - 1
    if at < len(source):
        read(source[at:].partition("<!--")[0])
    flush()
    return page
