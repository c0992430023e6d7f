"""Extract the main text of web pages from the variable slots of each host's template.

Pages are read twice and never grouped by host: once to build the outlines used for template inference, and once
to match them against the templates. The article is the template element whose slots hold the most prose (non-link
text) across the host. Constant template text and link lists inside it are removed. Elements marked up as
navigation, ads, comments or similar boilerplate are removed everywhere.
"""

from collections import Counter
from math import inf
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    sha2,
    unhex,
    xxhash64,
)

from tallymill.llm.markup import HEADING_TAGS, Block, Element, Page, tokenize
from tallymill.llm.rows import add_computed_columns, text_bytes, unused_name
from tallymill.llm.templates import (
    CONSTANT_TEXT_RATIO,
    PAGES_PER_TASK,
    TemplateEntry,
    TemplateRules,
    infer_templates,
    make_token_table_reader,
)
from tallymill.operators.skew import salted_lookup_join
from tallymill.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[^:/?#]+://|//)?(?:[^@/?#]*@)?([^:/?#]*)"

# Elements whose text is attributed to their container: the nearest ancestor not in this set.
_TEXT_ELEMENTS = {
    *HEADING_TAGS,
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}

# Minimum page counts for removing constant text from an article: in its own container, and anywhere else.
_PAGES_FOR_A_NOTICE = 5
_PAGES_FOR_A_PARAGRAPH = 10

_MENU_LINK_DENSITY = 0.9
_CONSTANT_TEXT_WEIGHT = 0.01

# User comments follow the article and can be longer, so pick the first container with this fraction of the max prose.
_MIN_PROSE_RATIO = 0.25


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add ``text``, each page's article blocks joined with newlines, and its length ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed. If a host has too few pages to
    infer a template, extraction uses only the page's own prose.

    Null or empty HTML gives empty text, long pages are never truncated, and pages without a host are treated as
    one host. Ties between elements go to the first. Duplicate pages count once for template inference and each get
    a result. Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    host_col, digest_col, count_col, common_col, rare_col = map(
        unused_name, ("host", "digest", "rows", "common", "rare")
    )
    keyed_pages = pages.withColumn(
        host_col,
        lower(regexp_extract(text_bytes(url).cast("string"), _HOST_PATTERN, 1)),
    )
    keyed_pages = keyed_pages.withColumn(
        digest_col,
        unhex(sha2(concat(text_bytes(host_col), lit(b"/"), text_bytes(html)), 256)),
    )
    outlines = add_computed_columns(
        keyed_pages.select(
            col(host_col).alias("host"),
            col(digest_col).alias("digest"),
            text_bytes(html).alias("source"),
        ),
        [col("source")],
        lambda source: _build_outline(_parse_without_boilerplate(source)),
        "keys array<long>, tokens array<struct<key: long, box: long, occurrences: int, prose: int, links: int>>",
    )
    by_host, by_digest = infer_templates(
        materialize(outlines.drop("source")), rules or TemplateRules()
    )
    read_template = make_token_table_reader(TemplateEntry)

    def extract(source: bytes, *tables: str | None) -> tuple:
        text = "\n".join(
            block.text
            for block in _extract_article_blocks(
                _parse_without_boilerplate(source), read_template(*tables)
            )
        )
        return text, len(text)

    joined = keyed_pages
    salt = xxhash64(text_bytes(url), digest_col)
    for lookup, join_key, tokens_col in (
        (by_digest, digest_col, rare_col),
        (by_host, host_col, common_col),
    ):
        joined = salted_lookup_join(
            joined,
            lookup.toDF(join_key, count_col, tokens_col),
            join_key,
            count_col,
            salt,
            PAGES_PER_TASK,
        ).drop(count_col)
    extracted = add_computed_columns(
        joined,
        [text_bytes(html), col(common_col), col(rare_col)],
        extract,
        "text string, n_chars long",
    )
    return extracted.drop(host_col, digest_col, common_col, rare_col)


def _parse_without_boilerplate(source: bytes) -> Page:
    """Parse a page and drop the blocks inside elements marked as boilerplate.

    Wrappers of ``h1`` or ``main`` are exempt, except for ``aside``, ``footer``, ``nav`` and small top-level mastheads.
    """
    page = tokenize(source.decode(errors="replace"))
    wrapper_positions = set()
    for element in reversed(page.elements[1:]):
        if element.tag in ("h1", "main") or element.first in wrapper_positions:
            is_small = 2 * (element.last - element.first) < len(page.keys)
            is_masthead = (
                is_small
                and element.parent.parent is None
                and element.tag in ("div", "header")
            )
            element.furniture &= is_masthead or element.tag in (
                "aside",
                "footer",
                "nav",
            )
            wrapper_positions.add(element.parent.first)
    for element in page.elements[1:]:
        element.furniture |= element.parent.furniture
    page.blocks = [block for block in page.blocks if not block.element.furniture]
    return page


def _find_container(block: Block) -> Element:
    element = block.element
    while element.tag in _TEXT_ELEMENTS:
        element = element.parent
    return element


def _build_outline(page: Page) -> tuple:
    """Return token keys and stats. A block's characters count towards its own token and its container's start token."""
    prose_chars = Counter()
    link_chars = Counter()
    container_keys = {}
    for block in page.blocks:
        text_key = page.keys[block.position]
        container_key = _find_container(block).key
        container_keys[text_key] = container_key
        for key in (text_key, container_key):
            prose_chars[key] += len(block.text) - block.linked
            link_chars[key] += block.linked
    counts = Counter(page.keys).items()
    return page.keys, [
        (
            key,
            container_keys.get(key),
            count,
            prose_chars.get(key, 0),
            link_chars.get(key, 0),
        )
        for key, count in counts
    ]


def _extract_article_blocks(
    page: Page, template: dict[int, TemplateEntry]
) -> list[Block]:
    constant_chars = Counter()
    for key, container_key in {
        (page.keys[block.position], _find_container(block).key) for block in page.blocks
    }:
        if key in template:
            constant_chars[container_key] += template[key].prose
    body = _find_article_body(page, template, constant_chars)
    region = _find_enclosing_element(body, "article") or body
    region_positions = {
        position
        for part in _find_region_parts(region, page, template)
        for position in range(part.first, part.last)
    }

    # If the body is mostly constant text, the host's pages duplicate one article, so that text is not boilerplate.
    is_duplicate_article = (
        body.key in template and 2 * constant_chars[body.key] > template[body.key].prose
    )
    blocks = [
        block
        for block in page.blocks
        if is_duplicate_article or not _is_template_text(block, page, template)
    ]
    article_blocks = [
        block
        for block in blocks
        if block.position in region_positions
        and not _is_menu(_find_container(block), body, template)
    ]
    if (
        not article_blocks
        or region.tag == "article"
        or any(map(_is_headline, article_blocks))
    ):
        return article_blocks
    return sorted(
        article_blocks + _find_surrounding_blocks(blocks, region),
        key=attrgetter("position"),
    )


def _find_article_body(
    page: Page, template: dict[int, TemplateEntry], constant_chars: Counter
) -> Element:
    """Find the article's paragraph container by scoring variable prose across the host, falling back to this page."""
    prose_by_position = Counter()
    prose_by_key = Counter()
    for block in page.blocks:
        prose_by_position[_find_container(block).first] += (
            len(block.text) - block.linked
        )
        prose_by_key[_find_container(block).key] += len(block.text) - block.linked
    wrapper_keys = _find_layout_wrappers(page, template, prose_by_key)

    def score_prose(element: Element) -> float:
        if (entry := template.get(element.key)) and element.key not in wrapper_keys:
            return (
                entry.prose
                - (1 - _CONSTANT_TEXT_WEIGHT) * constant_chars.get(element.key, 0)
            ) / entry.pages
        return prose_by_key.get(element.key, 0)

    best, headline_container = max(page.elements, key=score_prose), None
    end = max(element.last for element in page.elements if element.key == best.key)
    if headlines := [
        block for block in page.blocks if block.position < end and _is_headline(block)
    ]:
        headline, headline_container = headlines[-1], _find_container(headlines[-1])
        scope = (
            _find_enclosing_element(headline.element, "article", "main")
            or page.elements[0]
        )
        candidates = [
            e
            for e in page.elements
            if e.first >= scope.first and headline.position < e.last <= scope.last
        ]
        min_score = _MIN_PROSE_RATIO * max(map(score_prose, candidates))
        best = next(
            element for element in candidates if score_prose(element) >= min_score
        )
    return max(
        (e for e in page.elements if e.key == best.key),
        key=lambda e: (e is headline_container, prose_by_position[e.first]),
    )


def _find_layout_wrappers(
    page: Page, template: dict[int, TemplateEntry], prose_by_key: Counter
) -> set[int]:
    """Return the keys of elements that are only layout wrappers on this page, even if they hold prose on others.

    A wrapper has no prose here, and is empty on at least as many pages as some nested prose container appears on.
    """
    wrapper_keys, min_pages_by_position = set(), {}
    for element in reversed(page.elements):
        entry = template.get(element.key)
        min_pages = min_pages_by_position.get(element.first, inf)
        if entry and prose_by_key.get(element.key):
            min_pages = min(min_pages, entry.pages)
        elif entry and min_pages <= entry.pages - entry.box_pages:
            wrapper_keys.add(element.key)
        if element.parent and min_pages < min_pages_by_position.get(
            element.parent.first, inf
        ):
            min_pages_by_position[element.parent.first] = min_pages
    return wrapper_keys


def _find_enclosing_element(element: Element | None, *tags: str) -> Element | None:
    while element and element.tag not in tags:
        element = element.parent
    return element


def _find_region_parts(
    region: Element, page: Page, template: dict[int, TemplateEntry]
) -> list[Element]:
    """Return the region and any elements with the same path that continue it, such as sections or paragraphs.

    The other elements are excluded if the region holds a complete article, or if they are layout cells: they have
    no class, a fixed count per page, and no shared headline.
    """
    same_path_elements = [
        element for element in page.elements if element.key == region.key
    ]
    entry = template.get(region.key)
    if len(same_path_elements) == 1 or region.tag == "section":
        return same_path_elements
    headlines = [block for block in page.blocks if _is_headline(block)]
    if any(region.first < headline.position < region.last for headline in headlines):
        return [region]
    has_fixed_count = (
        entry
        and entry.pages >= _PAGES_FOR_A_NOTICE
        and entry.occurrences == len(same_path_elements) * entry.pages
    )
    shares_headline = region.parent.parent and any(
        _find_container(headline) is region.parent for headline in headlines
    )
    return (
        [region]
        if has_fixed_count and not region.labelled and not shares_headline
        else same_path_elements
    )


def _is_template_text(
    block: Block, page: Page, template: dict[int, TemplateEntry]
) -> bool:
    """Check whether a block is its container's only text across pages, or is on nearly every page that populates it."""
    text_entry = template.get(page.keys[block.position])
    container_entry = template.get(_find_container(block).key)
    if text_entry is None:
        return False
    is_only_text = (
        container_entry is not None
        and container_entry.class_id == text_entry.class_id
        and container_entry.prose == text_entry.prose
    )
    is_constant = text_entry.pages >= max(
        CONSTANT_TEXT_RATIO * text_entry.box_pages, _PAGES_FOR_A_PARAGRAPH
    )
    return (is_only_text and text_entry.pages >= _PAGES_FOR_A_NOTICE) or is_constant


def _is_menu(
    container: Element, body: Element, template: dict[int, TemplateEntry]
) -> bool:
    entry = template.get(container.key)
    if entry is None or container.key == body.key:
        return False
    return entry.links > _MENU_LINK_DENSITY * (entry.links + entry.prose)


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1"


def _find_surrounding_blocks(blocks: list[Block], region: Element) -> list[Block]:
    """Return the last headline before the region, plus the prose blocks that follow it in the region's parent."""
    headlines = [
        block
        for block in blocks
        if block.position < region.first and _is_headline(block)
    ]
    if not headlines or region.parent.parent is None:
        return headlines[-1:]
    following_blocks = (
        block for block in blocks if block.position > headlines[-1].position
    )
    prose_blocks = (
        block
        for block in following_blocks
        if block.linked < _MENU_LINK_DENSITY * len(block.text)
    )
    return [
        headlines[-1],
        *(block for block in prose_blocks if _find_container(block) is region.parent),
    ]
