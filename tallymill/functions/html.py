"""Extract titles and matching blocks from an HTML page using the standard library parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Placeholders for a missing title, Open Graph title or link.
NO_TITLE = "No title found"
NO_OG_TITLE = "No og:title found"
NO_LINK = "No link"

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Numeric character references far outside the Unicode range and too long for the parser to convert to int.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{1000,}")


@dataclass(slots=True)
class _ElementSpan:
    """Index ranges of the text nodes and links inside an element. An end of ``None`` means the end of the page."""

    first_text: int
    first_link: int
    end_text: int | None = None
    end_link: int | None = None


class _PageParser(HTMLParser):
    """Lenient parser: end tags close the nearest matching element and its descendants, or are ignored if unmatched."""

    def __init__(self, block_tag: str, block_class: str) -> None:
        super().__init__()
        self.block_tag = block_tag
        self.block_class = block_class
        self.texts: list[str] = []
        self.links: list[str] = []
        self.blocks: list[_ElementSpan] = []
        self.title: _ElementSpan | None = None
        self.og_title: str | None = None
        self._open: list[tuple[str, _ElementSpan | None]] = []
        self._open_counts: Counter[str] = Counter()
        self._text_pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_text_node()
        span = None
        if (
            tag == self.block_tag
            and self.block_class in _get_attribute(attrs, "class", "").split()
        ):
            span = _ElementSpan(len(self.texts), len(self.links) + (tag == "a"))
            self.blocks.append(span)
        if tag == "a":
            self.links.append(_get_attribute(attrs, "href", NO_LINK))
        elif tag == "title" and self.title is None:
            span = self.title = _ElementSpan(len(self.texts), len(self.links))
        elif (
            tag == "meta"
            and self.og_title is None
            and _get_attribute(attrs, "property", "") == "og:title"
        ):
            self.og_title = _get_attribute(attrs, "content", NO_OG_TITLE)
        self._open.append((tag, span))
        self._open_counts[tag] += 1
        if tag in _VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.end_text_node()
        closed_tag = None if self._open_counts[tag] else tag
        while closed_tag != tag:
            closed_tag, span = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if span:
                span.end_text, span.end_link = len(self.texts), len(self.links)

    def handle_data(self, data: str) -> None:
        if self.cdata_elem not in ("script", "style"):
            self._text_pieces.append(data)

    def end_text_node(self, _markup: str = "") -> None:
        if self._text_pieces:
            self.texts.append("".join(self._text_pieces))
            self._text_pieces.clear()

    handle_comment = handle_decl = handle_pi = end_text_node

    def parse_marked_section(self, start: int) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base method raises on unknown section types."""
        return self.parse_bogus_comment(start)


def _get_attribute(attrs: list[tuple[str, str | None]], name: str, default: str) -> str:
    return dict(attrs).get(name, default) or ""


def parse_page(html: str | None, block_tag: str, block_class: str) -> dict:
    """Extract a page's ``title``, ``og_title`` and ``blocks``, with each block's ``text`` and first ``link``."""
    parser = _PageParser(block_tag, block_class)
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#65533", html or ""))
    ends_inside_markup = parser.rawdata.startswith("<")
    if not ends_inside_markup:
        parser.close()
    parser.end_text_node()

    def get_text_nodes(span: _ElementSpan) -> list[str]:
        return parser.texts[span.first_text : span.end_text]

    def get_first_link(span: _ElementSpan) -> str:
        end = len(parser.links) if span.end_link is None else span.end_link
        return parser.links[span.first_link] if span.first_link < end else NO_LINK

    return {
        "title": (
            ("".join(get_text_nodes(parser.title)) or None)
            if parser.title
            else NO_TITLE
        ),
        "og_title": NO_OG_TITLE if parser.og_title is None else parser.og_title,
        "blocks": [
            {
                "text": "".join(map(str.strip, get_text_nodes(span))),
                "link": get_first_link(span),
            }
            for span in parser.blocks
        ],
    }
