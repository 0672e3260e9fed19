import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import queries
from reelkin.llm.html_text import render, render_pages
from tests.llm.corpora import with_conflicting_columns

# The HTML pages in this file are synthetic, and many are intentionally malformed.
LAYOUT_CASES = [
    ("<h1>Title</h1><p>one <b>bo</b>ld\n  word<p>two", "Title\n\none bold word\n\ntwo"),
    ("<div>a</div><div><div>b</div></div>c", "a\nb\nc"),
    ("a <br> b<br><br>c</br>d", "a\nb\n\nc\nd"),
    ("a</p>b<hr>c", "a\n\nb\n\nc"),
    ("<p>x<pre>\n  a\n\n   <b>b</b>  c</pre>y", "x\n\n  a\n\n   b  c\n\ny"),
    ("1 &lt; 2 < 3 &amp;&#x41;&eacute;&nbsp;z", "1 < 2 < 3 &Aé z"),
    ("<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>", "- a\n  - b\n  - c\n- d\n  e"),
    (
        "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=3>d</ol>",
        "9. a\n10. b\n    c\n3. d",
    ),
    ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    ("<dl><dt>term<dd>sense<dt>next</dl><blockquote>q", "term\n  sense\nnext\n\n  q"),
    (
        "<span style='display:block'>a</span><div style='display: inline'>b</div>c",
        "a\nbc",
    ),
    ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
    ('<a title="a > b" href=x>link</a><!doctype x><?php y ?>', "link"),
]
TABLE_CASES = [
    (
        "<table><tr><th>Name<th>Qty<tr><td>Fig<td align=right>7</table>",
        "Name  Qty\nFig     7",
    ),
    (
        "<table><td>a<br>aa<td>b<tbody><tr><td><td>c</table>after",
        "a   b\naa\n    c\n\nafter",
    ),
    (
        "<table><tr><td colspan=2>wide one<td>c<tr><td>a<td>b<td>d",
        "wide one  c\na  b      d",
    ),
    ("<table><caption>T<tr><td rowspan=2>a<td>b<tr><td>c", "T\na  b\n   c"),
    ("<table><tr><td>日本<td>x<tr><td>é<td>y", "日本  x\né     y"),
    ("<table><td><table><tr><td>a<td>b<tr><td>c</table><td>d</table>", "a  b  d\nc"),
    ("<table><tr><td>a</td>stray<td>b</table>", "stray\n\na  b"),
    ("<table><tr hidden><td>x<tr><td>a<td hidden>y<td>b", "a  b"),
]
HIDDEN_MARKUP = [
    "<script>if (a < b) write('</p>x')</script>",
    "<style>p { color: red }</style><title>x</title>",
    "<!-- <p>x</p> -->",
    "<template><p>x</template>",
    "<span hidden>x<b>x</b></span>",
    "<SPAN STYLE='color:red; DISPLAY : None'>x</span>",
    "<span style='visibility:hidden'>x</span>",
    "<style>/* } */ .ad, #top { display: none }</style><i class='big ad'>x</i><i id=top>x</i>",
    "<dialog>x</dialog><noscript>x</noscript><input value=x><img alt=x>",
    "<p hidden>x<p hidden>x</p>",
]
TAGS = "p div b a li ul ol table tr td th tbody caption pre h1 dd dl br hr span option".split()


@pytest.mark.parametrize("page, text", LAYOUT_CASES + TABLE_CASES)
def test_layout(page, text):
    assert render(page)[1] == text


@pytest.mark.parametrize("hidden", HIDDEN_MARKUP)
def test_hidden_content_is_omitted(hidden):
    assert render(f"before {hidden} after")[1] == "before after"


def test_visibility_scope_follows_browser_rules():
    pages = [
        "<p hidden>x<div>seen</div>",
        "<div style='visibility:hidden'>x<b style='visibility:visible'>seen</b></div>",
        "<details><summary>seen</summary>x<p>x</details>",
        "<style>@media print { p { display: none } }</style><p>seen",
        "<style>.a { display: none } .b { display: block }</style><p class='b a'>seen",
    ]
    assert [render(page)[1] for page in pages] == ["seen"] * len(pages)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(TAGS))),
    st.booleans(),
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags, deeply_nested):
    page = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(tags))
    text = render("<div>" * 94 * deeply_nested + page)[1]
    assert sorted(map(int, re.findall(r"w(\d+)", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w",
        "<b>w ",
        "<ul><li>w",
        "<table><td>w",
        "</i>w ",
        "<td colspan=99>w",
        "< w",
    ],
)
def test_pathological_pages_render_fully_within_time_limit(unit):
    start_time = time.process_time()
    assert render("<table><td>" + unit * 10_000)[1].count("w") == 10_000
    assert time.process_time() - start_time < 5


def test_render_pages_handles_edge_case_rows(spark):
    page = "<title> A &amp;\nB </title><p>text"
    rows = [(1, None), (2, ""), (3, page), (3, page), (None, "<p"), (4, "plain")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    assert render_pages(pages_df).select(
        "page_id", "title", "text", "`a.b`"
    ).collect() == [
        (1, None, "", "extra"),
        (2, None, "", "extra"),
        *[(3, "A & B", "text", "extra")] * 2,
        (None, None, "", "extra"),
        (4, None, "plain", "extra"),
    ]
    assert render_pages(pages_df.limit(0)).collect() == []


def test_query_preserves_visible_characters_in_order(spark, data_dirs):
    def strip_formatting(text):
        return re.sub(r"[\s-]", "", text)

    markup_pattern = r"(?s)<head>.*?</head>|<script>.*?</script>|<!--.*?-->|<[^>]*>"
    pages = pq.read_table(f"{data_dirs['sf0.01']}/pages.parquet").to_pylist()
    expected = {
        page["page_id"]: html.unescape(re.sub(markup_pattern, "", page["html"]))
        for page in pages
    }
    results = queries.rendered_pages(spark, data_dirs["sf0.01"]).collect()
    assert len(results) == len(pages)
    assert all(
        strip_formatting(row.text) == strip_formatting(expected[row.page_id])
        for row in results
    )
