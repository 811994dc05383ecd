"""Test HTML-to-text rendering. All markup is synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.support import make_df, tuples
from triplake.llm.html_text import render, extract_visible_text

CASES = {
    "blocks": (
        "<h1>Top</h1>loose<div>a</div><div><div>b</div></div><p>c</p><p>d",
        "Top\n\nloose\na\nb\n\nc\n\nd",
    ),
    "inline": (
        "  a \n <b> b </b><i>c</i>d&nbsp;&amp;&#233;&eacute 1 < 2",
        "a b cd\xa0&éé 1 < 2",
    ),
    "breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e<hr>f", "a\nb\n\nc\nd\n\ne\n\nf"),
    "preformatted": (
        "a<pre>\n x  <b>y</b>\r\n\n\tz</pre><p style='white-space: pre'>b  c",
        "a\n\n x  y\n\n\tz\n\nb  c",
    ),
    "implied paragraph ends": (
        "<p hidden>a<p>b<p hidden>c<div>d</div>e</p>f",
        "b\n\nd\ne\n\nf",
    ),
    "implied head end": (
        "<!doctype html><head><title>a<b></title><meta charset=x>shown",
        "shown",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=1>e</ol><li><p>f</ul>g",
        "- a\n  9. b\n  10. c\n      d\n  1. e\n\n- f\n\ng",
    ),
    "letters": (
        "<ol type=A start=26><li>a<li>b<li value=0>c</ol>",
        "Z. a\nAA. b\n0. c",
    ),
    "roman numerals": (
        "<ol type=i start=1994><li>a<li value=4000>b</ol>",
        "mcmxciv. a\n4000. b",
    ),
    "countdown": ("<ol reversed><li>a<li hidden>x<li>b<li>c</ol>", "3. a\n2. b\n1. c"),
    "hidden and empty items": ("<ol><li hidden>a<li>b<li></li></ol>c", "1. b\n\nc"),
    "indented blocks": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "table": (
        "<table><caption>Fares<tr><th>Zone<th>Fare<tr><td>Harbour<td>9</table>",
        "Fares\nZone     Fare\nHarbour  9",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>wide one<td>f",
        "a  bb     c\n   d      e\nwide one  f",
    ),
    "tall and wide cells": (
        "<table><tr><td>a<br>語語<td>b<br>c<br>d",
        "a     b\n語語  c\n      d",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    "strays": ("<td>a</td><table>b<tr><td>c</td>d</tr></table>", "a\n\nbd\nc"),
    "scripts": (
        "a<script>if (1<2) x='</p>'</script><style>p{}</STYLE ><!-- <p>x -->b<noscript>x</noscript>",
        "ab",
    ),
    "unshown elements": (
        "<template><p>x</p></template><dialog>x</dialog><svg><title/><text>a</text></svg>",
        "a",
    ),
    "styles": (
        'a<p style="color:red; DISPLAY : none">x<b style="display:block">x</b></p><i style=display:block>b',
        "a\nb",
    ),
    "sheets": (
        "<p class='a off'>x<p id=gone>x<p class=Off>a<b>x</b><style>/* p{ */ .off, #gone, B {display:none}</style>",
        "a",
    ),
    "cascade": (
        "<style>p.on{display:block} .on,.off{display:none} .never{display:none !important}</style>"
        "<p class=on>a<i class=on>x</i><p class=off style=display:block>b<p class=never style=display:block>x",
        "a\n\nb",
    ),
    "layout by sheet": (
        "<style>@import 'x'; i{display:block; white-space:pre}</style>a<i>b  c</i>",
        "a\nb  c",
    ),
    "rules that may not hold": (
        "<style>@media print{p{display:none}} nav p, p:empty{display:none} .menu{display:none}"
        ".open > .menu{display:block}</style><style media=print>p{display:none}</style>"
        "<template><style>p{display:none}</style></template><p>a<p class=menu>b",
        "a\n\nb",
    ),
    "visibility": (
        "<div style=visibility:hidden>x<b>x</b><b style=visibility:visible>a</b></div>",
        "a",
    ),
    "details": (
        "<details>x<summary>a</summary><p>x</details><details open><summary>b</summary>c",
        "a\nb\nc",
    ),
    "attributes": ("<a title='>' href=\"a>b\" data-hidden class=hidden>a</a>", "a"),
    "misnested": ("<b>a<p>b</b>c</p></span></div>d", "a\n\nbc\n\nd"),
    "cut off": ("a<p>b<!-- x", "a\n\nb"),
    "overlong reference": ("&#" + "9" * 5000 + ";", "\ufffd"),
}
VISIBLE_TAGS = "p div b a li ul ol table tr td th tbody caption pre h1 dd dl br button option svg".split()


@pytest.mark.parametrize("case", CASES)
def test_rendering(case):
    html, expected = CASES[case]
    assert render(html) == expected


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=60,
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    html = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><td>", "<ul><li>"])
def test_deep_nesting_preserves_visible_text_and_omits_hidden_text(opening):
    text = render(f"{opening}w " * 3000 + "<span hidden><i>secret</i></span>end")
    assert text.count("w") == 3000 and text.endswith("end") and "secret" not in text


def test_extracts_untruncated_text_for_every_row(spark):
    pages = [
        (None,),
        ("",),
        ("<p>a",),
        ("<p>a",),
        ("<p>" + "long " * 500_000 + "<p>end",),
    ]
    rendered = tuples(
        make_df(spark, pages, html="string", text="string").select(
            extract_visible_text("html")
        )
    )
    assert rendered == [
        ("",),
        ("",),
        ("a",),
        ("a",),
        (" ".join(["long"] * 500_000) + "\n\nend",),
    ]
