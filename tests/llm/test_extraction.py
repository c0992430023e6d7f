"""Tests for HTML tokenization, equivalence classes and templates, including sites without semantic markup."""

from itertools import product

import pytest

from tallymill.llm.extraction import extract_main_text
from tallymill.llm.markup import tokenize
from tallymill.llm.templates import get_class_orders
from tests.helpers import assert_rows_equal

PAGES_SCHEMA = "url string, html string"


def test_single_page_hosts_fall_back_to_markup_heuristics(table):
    cases = {
        """<header><h1>Site</h1></header><div id="cookieNotice">Cookies</div><main><article><header><h1>Title</h1>
        </header><p>Lead</p><section><h2>Part</h2><p>A much longer <a href=x>linked</a> text</p></section>
        <aside>Aside</aside><form><p>Mail</p></form><p hidden>No</p><section class="comments"><article><p>A very
        long reader comment that goes on</p></article></section></article></main><footer>End</footer>""": (
            "Title\nLead\nPart\nA much longer linked text"
        ),
        '<form><div class="has-sidebar"><h1>Wrapped</h1><p>Body</p><div class="sidebar">Side': "Wrapped\nBody",
        "<nav>Only</nav><footer>furniture</footer>": "",
        "<div>" * 5_000 + "Deep": "Deep",
    }
    pages_df = table(
        PAGES_SCHEMA,
        [(f"http://host{index}.test", page) for index, page in enumerate(cases)],
    )
    assert_rows_equal(extract_main_text(pages_df).select("html", "text"), cases.items())


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<P>a<B>b</b>\n c<br/>d</div></p>e", ["ab c", "d", "e"]),
        (
            '<script>t="</p><p>x"</script ><style>p{}</style><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;&copy &am", ["<p> &amp; é🙂 © &am"]),
        ("a<script>never closed", ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<p class='cut off", ["a"]),
    ],
)
def test_extracts_blocks_from_malformed_markup(source, blocks):
    assert [block.text for block in tokenize(source).blocks] == blocks


def test_equivalence_classes_must_be_ordered_and_nested():
    classes = {1: (1, 3), 2: (1, 3), 3: (1, 3), 7: (2, 2), 8: (2, 2)}
    assert get_class_orders([1, 7, 0, 8, 7, 8, 2, 3], classes) == {
        1: (1, 2, 3),
        2: (7, 8),
    }
    assert get_class_orders([1, 7, 2, 8, 3], classes) == {1: (1, 2, 3), 2: None}
    assert get_class_orders([1, 7, 8, 8, 7, 2, 3], classes) == {1: (1, 2, 3), 2: None}


LAYOUTS = {
    "cells": "<table><tr><td>{menu}</td><td><h1>{title}</h1><p>{first}<p>{second}</td><td>{other}</td></tr></table>",
    "plain": "<div>{menu}</div><div><h1>{title}</h1><p>{first}</p><p>{second}</p></div><div><p>{other}</p></div>",
    "boxes": '<div class="x">{menu}</div><div class="y"><h1>{title}</h1><div>{first}</div><div>{second}</div></div>',
    "breaks": '<h1>{title}</h1><div class="y">{first}<br><br>{second}</div><div class="z"><p>{other}</p></div>',
    "halves": '<main><h1>{title}</h1><div class="u"><p>{first}</div><div class="ad">{other}</div><div class="u">'
    "<p>{second}</div></main>",
}
