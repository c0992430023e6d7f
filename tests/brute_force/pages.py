"""Reference HTML parser that tokenizes a page with a single regex, then builds and searches an element tree."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from tallymill.plans.news.headlines import NEWS_PAGES
from tests.builders import read_rows

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(script|style)\b.*?(?:</\1\s*>|\Z) | <[!?][^>]*>
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>
      | </?[a-z].*\Z | (?P<text>(?:[^<]|<(?![a-z/!?]))+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def below(self) -> Iterator:
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.below()

    def find(self, tag: str) -> list["Element"]:
        return [
            node
            for node in self.below()
            if isinstance(node, Element) and node.tag == tag
        ]

    def texts(self) -> list[str]:
        return [node for node in self.below() if isinstance(node, str)]


def tree(page: str | None) -> Element:
    stack = [Element("", {})]
    for token in _TOKEN_PATTERN.finditer(page or ""):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            stack[-1].children.append(html.unescape(token["text"]))
        elif token["end"]:
            depths = [
                depth for depth, element in enumerate(stack) if element.tag == tag
            ]
            del stack[max(depths, default=len(stack)) :]
        elif tag:
            attr_matches = _ATTRIBUTE_PATTERN.findall(token["attributes"])
            element = Element(
                tag,
                {
                    name.lower(): html.unescape("".join(value))
                    for name, *value in attr_matches
                },
            )
            stack[-1].children.append(element)
            if tag not in ("br", "img", "meta"):
                stack.append(element)
    return stack[0]


def head(page: str | None) -> tuple[str | None, str]:
    root = tree(page)
    titles = ["".join(title.texts()) or None for title in root.find("title")]
    metas = [
        meta.attributes
        for meta in root.find("meta")
        if meta.attributes.get("property") == "og:title"
    ]
    return [*titles, "No title found"][0], [*metas, {}][0].get(
        "content", "No og:title found"
    )


def headlines(page: str | None) -> list[tuple[str, str]]:
    blocks = [
        div
        for div in tree(page).find("div")
        if "post__title" in div.attributes.get("class", "").split()
    ]
    links = [
        [*(a.attributes for a in block.find("a")), {}][0].get("href", "No link")
        for block in blocks
    ]
    return list(
        zip(
            ("".join(text.strip() for text in block.texts()) for block in blocks),
            links,
            strict=True,
        )
    )


def latest_headlines(data_dir: str) -> list[tuple]:
    fetches = sorted(
        read_rows(data_dir, NEWS_PAGES), key=lambda fetch: (fetch[2], fetch[0])
    )
    latest_by_url = {
        url: (fetch_id, page)
        for fetch_id, url, _, status, page in fetches
        if status == 200
    }
    return [
        (url, block_no, fetch_id, *headline)
        for url, (fetch_id, page) in latest_by_url.items()
        for block_no, headline in enumerate(headlines(page), 1)
    ]
