"""Tests for HTML parsing. All markup is synthetic, and much of it is deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garimpo.functions.markup import link_target, parse, sibling_texts, visible_text


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>  a \n\t b&nbsp;&nbsp;c </p>", ["a b c"]),
        ("<p>a<b>b</b> <I>c</I>d</p>", ["ab cd"]),
        ("<p> a <br> b<br/><br>c</br></p>", ["a\nb\n\nc"]),
        ("<p>&lt;b&gt; &#xE1;&#233;&ccedil; &amp;amp; R&D</p>", ["<b> áéç &amp; R&D"]),
        ("<p>1 < 2 <3</p>", ["1 < 2 <3"]),
        ("<p>a<!-- </p><p>x --->b<!-->c</p>", ["abc"]),
        ("<p>a<script>'</p><p>x'</SCRIPT >b<style>p{}</style></p>", ["ab"]),
        ("<title><p>x</p></title><p>a</p>", ["a"]),
        ("<p>a<span hidden>x<br><b>y</b></span>b</p>", ["ab"]),
        (
            "<p style='color:red; DISPLAY : none'>a<p style='display:block'>b",
            [None, "b"],
        ),
        ("<div hidden><p>a</p></div><p aria-hidden='true'>b</p>", [None, "b"]),
        ("<P title='a > b' data-x=\"hidden\">a</P>", ["a"]),
        ("<p>a<p>b<div>c</div>", ["a", "b"]),
        ("<div><p>a<b>b</div>c", ["ab"]),
        ("<p>a<div></div></p>", ["a", ""]),
        ("<p>a</span>b</div>c</p>", ["abc"]),
        ("<p/>a", ["a"]),
        ("<p>a<span class='cut", ["a"]),
        ("<p>a<!-- cut", ["a"]),
        ("", []),
    ],
)
def test_extracts_visible_paragraph_text(html, expected):
    assert [visible_text(p) for p in parse(html).iter("p")] == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<svg/><p>um</p><p>dois</p>", ["um", "dois"]),
        (
            "<p>um<SVG><title/><g hidden/><text>!</text></SVG><math/></p><p>dois",
            ["um!", "dois"],
        ),
        ("<svg><path><p>um</p>", ["um"]),
        ("<svg/><span/><p>um</p>", []),
        ("<b><p>um</b> dois</p><p>tres</p>", ["um dois", "tres"]),
        ("<b hidden><span><p>um</b> dois</p>", ["dois"]),
        ("<i><div><p>um</i> dois</p></div><p>tres</i>", ["tres"]),
    ],
)
def test_paragraph_nesting_matches_browser_parsing(html, expected):
    assert [visible_text(p) for p in parse(html).findall("p")] == expected


def test_list_items_close_implicitly_only_within_same_list():
    body = parse("<ul><li>a<ul><li>b<li>c</ul><li><div>d<li>e</ul>")
    assert [visible_text(item) for item in body.findall("ul/li")] == ["abc", "d", "e"]


def test_sibling_texts_keeps_empty_items_and_stops_at_first_non_match():
    body = parse(
        "<ul><li><b>1</b><li><b></b><li><b>3</b><li>4<li><b>5</b><li><b hidden>6</b></ul>"
    )
    assert sibling_texts(body, "ul", "li", "b", 1) == ["1", "", "3"]
    assert sibling_texts(body, "ul", "li", "b", 5) == ["5"]
    assert sibling_texts(body, "ol", "li", "b", 1) == []


@pytest.mark.parametrize(
    ("anchor", "target"),
    [
        ("<a href='/v/1#topo'>", "https://a.example/v/1"),
        (
            "<a href=' v?n=1&amp;t=2&copy=3 '>",
            "https://a.example/busca/v?n=1&t=2&copy=3",
        ),
        ("<a HREF=//b.example/v>", "https://b.example/v"),
        ("<a href>", "https://a.example/busca/x?q=1"),
        ("<a href='http://[broken#x'>", "http://[broken"),
        ("<a>", None),
        ("<b>", None),
    ],
)
def test_link_target_resolves_href_against_base_url(anchor, target):
    assert (
        link_target(parse(anchor).find("a"), "https://a.example/busca/x?q=1") == target
    )


FRAGMENTS = [
    *"<>'\"= ",
    "</",
    "!--",
    "&#",
    "p",
    "li",
    "br",
    "body",
    "td",
    "h1",
    "script",
]
FRAGMENTS += ["<b>", "</b>", "<p>", "<li>", "<div>", "<svg", "/>"]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_parse_returns_body_for_arbitrary_markup(html):
    assert parse(html).tag == "body"


def test_parse_handles_deep_nesting_and_oversized_character_references():
    assert visible_text(parse("<div>" * 20_000 + "fim")) == "fim"
    assert visible_text(parse("<p>&#" + "9" * 5_000 + "; fim")).endswith("fim")
