"""Tests for HTML page parsing, using synthetic and often deliberately malformed markup."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.functions.html import NO_LINK, NO_OG_TITLE, NO_TITLE, parse_page
from tests.brute_force import pages

HEADLINE_OPEN_TAG = '<div class="post__title">'


def blocks(html):
    return [
        tuple(block.values())
        for block in parse_page(html, "div", "post__title")["blocks"]
    ]


def head(html):
    page = parse_page(html, "div", "post__title")
    return page["title"], page["og_title"]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (None, (NO_TITLE, NO_OG_TITLE)),
        ("<TITLE> A &amp; B\n</TITLE><title>Second</title>", (" A & B\n", NO_OG_TITLE)),
        ("<title></title><title>Second</title>", (None, NO_OG_TITLE)),
        (
            "<!-- <title>No</title> --><script>'<title>No'</script><svg><title>Cut",
            ("Cut", NO_OG_TITLE),
        ),
        ("<META content='a&quot;>' PROPERTY=og:title />", (NO_TITLE, 'a">')),
        ('<meta property="og:title" content="">', (NO_TITLE, "")),
        (
            '<meta property="og:title"><meta property="og:title" content="Second">',
            (NO_TITLE, NO_OG_TITLE),
        ),
        (
            '<meta name="og:title" content="a"><meta property="OG:title" content="b">',
            (NO_TITLE, NO_OG_TITLE),
        ),
    ],
)
def test_extracts_title_and_og_title(html, expected):
    assert head(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f'{HEADLINE_OPEN_TAG} A  b <b>&nbsp;c </b><a href="/x?a&amp;b">d</a></div>',
            [("A  bcd", "/x?a&b")],
        ),
        (
            f'<a href="/around">{HEADLINE_OPEN_TAG}A</div></a><a href="/after">',
            [("A", NO_LINK)],
        ),
        (
            f'{HEADLINE_OPEN_TAG}<a name="top"></a><a href="/second">A</a></div>',
            [("A", NO_LINK)],
        ),
        (
            f'{HEADLINE_OPEN_TAG}<a href="">A</a></div>{HEADLINE_OPEN_TAG}<a href></a></div>',
            [("A", ""), ("", "")],
        ),
        (
            f"{HEADLINE_OPEN_TAG}A{HEADLINE_OPEN_TAG}B<a href=/in></div>C</div>D",
            [("ABC", "/in"), ("B", "/in")],
        ),
        (
            "<DIV CLASS='x\tpost__title'>A</DIV><div class='Post__Title post__title-2'>B</div>",
            [("A", NO_LINK)],
        ),
        ('<span class="post__title">A</span>', []),
        (f"<section>{HEADLINE_OPEN_TAG}<span>A</section>B", [("A", NO_LINK)]),
        (f"<br>{HEADLINE_OPEN_TAG}A </em> B </br> C</div>", [("ABC", NO_LINK)]),
        (
            f"{HEADLINE_OPEN_TAG}A <!-- <a href=/no> --> B<script>'</div>'</script><style>p{{}}</style>C",
            [("ABC", NO_LINK)],
        ),
        (f"{HEADLINE_OPEN_TAG}1 < 2 &amp", [("1 < 2 &", NO_LINK)]),
        (f'{HEADLINE_OPEN_TAG}A <a href="/cut', [("A", NO_LINK)]),
        (f"{HEADLINE_OPEN_TAG}A<!-- never closed </div>", [("A", NO_LINK)]),
        (f"{HEADLINE_OPEN_TAG}A<![unknown[ x ]]>B", [("AB", NO_LINK)]),
        (
            f"{HEADLINE_OPEN_TAG}&#{'9' * 5000};</div>{HEADLINE_OPEN_TAG}B",
            [("\ufffd", NO_LINK), ("B", NO_LINK)],
        ),
    ],
    ids=lambda value: value[:60] if isinstance(value, str) else "",
)
def test_extracts_block_text_and_link(html, expected):
    assert blocks(html) == expected


def test_supports_custom_block_tag_and_class():
    page = parse_page('<a class="card" href="/own">A</a><a href="/next">', "a", "card")
    assert page["blocks"] == [{"text": "A", "link": NO_LINK}]


def test_deep_nesting_does_not_hit_recursion_limit():
    assert blocks(HEADLINE_OPEN_TAG + "<b>" * 20_000 + "A" + "</i>" * 20_000) == [
        ("A", NO_LINK)
    ]


_HTML_FRAGMENTS = [
    HEADLINE_OPEN_TAG,
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<a href=/1>",
    "<a>",
    "</a>",
    "<br>",
    " x ",
    "&lt;",
    "<!--c-->",
]


@settings(max_examples=500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=14).map("".join))
def test_arbitrary_tag_order_matches_reference_tree_parser(html):
    assert blocks(html) == pages.headlines(html)


@settings(max_examples=500, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!?[]-&#;='\" \0x1", HEADLINE_OPEN_TAG, "<script", "CDATA", "<title>"]
        )
    ).map("".join)
)
def test_arbitrary_markup_does_not_raise(html):
    assert len(blocks(html)) <= html.count(HEADLINE_OPEN_TAG)
