"""Tokenize an HTML page for template inference, tolerating malformed markup.

A token is the start or end of a block element, or the text between two such boundaries. Its key is a hash of its
path from the root, so identical tags or text at different paths are distinct tokens. Inline markup, comments,
scripts and styles produce no tokens.
"""

import html
import re
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# HTML tag names by category.
_BLOCK_TAGS = set(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section select summary svg table tbody td
    template tfoot th thead tr ul""".split()
)
_BREAK_TAGS = {"body", "br", "hr"}
_UNRENDERED_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "select",
    "svg",
    "template",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button", "select", "svg", "template"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adv advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | [!?][^>]*+>?
            | ({"|".join(_UNRENDERED_TAGS)})(?![\w-]) .*? (?:</\1(?![\w-])[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_PATTERN = re.compile(
    r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden(?:[\s=]|$)|display\s*:\s*none""", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(
    r"[A-Z]?[a-z]+(?![a-z\d])|[A-Z]+(?![A-Za-z\d])|[A-Za-z\d]+"
)

# Keys are non-negative 64-bit integers whose two lowest bits encode the token kind.
START, END, TEXT = 0, 1, 2
KIND_MASK = 3
_KEY_MASK = (1 << 63) - 1 - KIND_MASK


@dataclass(slots=True)
class Element:
    """A block element spanning token positions ``first`` to ``last``. The root has no parent."""

    tag: str
    key: int
    parent: "Element | None"
    furniture: bool
    labelled: bool
    first: int
    last: int = 0


@dataclass(slots=True)
class Block:
    """The text token at ``position``, unescaped and whitespace-collapsed. ``linked`` counts characters in links."""

    position: int
    element: Element
    text: str
    linked: int


@dataclass
class Page:
    """A page's token keys, elements and text blocks, each in document order."""

    keys: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def tokenize(source: str) -> Page:
    """Tokenize a page. Unmatched end tags are ignored, and unclosed elements are closed with their parent."""
    builder = _PageBuilder()
    leading_text, *parts = _MARKUP_PATTERN.split(source)
    builder.add_text(leading_text)
    for tag, attributes, text in zip(
        parts[1::4], parts[2::4], parts[3::4], strict=True
    ):
        if tag:
            builder.add_tag(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self._open = Element("", START, None, False, False, 0)
        self._page = Page([START], [self._open])
        self._depths = dict.fromkeys([*_BLOCK_TAGS, ""], 0)
        self._texts: list[str] = []
        self._in_link = False
        self._linked = 0

    def add_text(self, text: str) -> None:
        self._texts.append(html.unescape(text))
        if self._in_link:
            self._linked += len(text)

    def add_tag(self, tag: str, attributes: str) -> None:
        name = tag.lstrip("/")
        if name == "a":
            self._in_link = tag == name
        elif name in _BREAK_TAGS:
            self._end_block()
        elif name in _BLOCK_TAGS:
            self._end_block()
            if tag == name:
                self._start(name, attributes)
            elif self._depths[name]:
                self._in_link = False
                while self._end().tag != name:
                    pass

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._end()
        return self._page

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open.tag, ()):
            self._end()
        signature = tag
        is_boilerplate = tag in _BOILERPLATE_TAGS
        if attributes:
            words = _LABEL_WORD_PATTERN.findall(
                " ".join(map("".join, _LABEL_PATTERN.findall(attributes)))
            )
            # Drop numbers, as in post-1234: they identify an instance rather than a type of element.
            labels = [word.lower() for word in words if not word.isdigit()]
            signature = " ".join([tag, *labels])
            is_boilerplate = (
                is_boilerplate
                or not _BOILERPLATE_KEYWORDS.isdisjoint(labels)
                or bool(_HIDDEN_PATTERN.search(attributes))
            )
        key = xxh3_64_intdigest(signature.encode(), self._open.key) & _KEY_MASK
        self._open = Element(
            tag, key, self._open, is_boilerplate, signature != tag, len(self._page.keys)
        )
        self._page.elements.append(self._open)
        self._page.keys.append(key)
        self._depths[tag] += 1

    def _end(self) -> Element:
        element, self._open = self._open, self._open.parent
        element.last = len(self._page.keys)
        self._page.keys.append(element.key | END)
        self._depths[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            self._page.blocks.append(
                Block(
                    len(self._page.keys), self._open, text, min(self._linked, len(text))
                )
            )
            self._page.keys.append(
                xxh3_64_intdigest(text.encode(), self._open.key) & _KEY_MASK | TEXT
            )
        self._texts, self._linked = [], 0
