"""Tests that a page's first HTML table is parsed as a browser renders it. All HTML is synthetic."""

from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rankcast.functions.html_table import parse_first_table


def extract_cell_texts(html: str) -> list[list[str]]:
    return [[text for _, text in row] for row in parse_first_table(html)]


@pytest.mark.parametrize(
    "html",
    [
        None,
        "",
        "<tr><td>stray</td></tr>",
        "<!-- <table><tr><td>a -->",
        "<!-- never closed <table>",
        "<SCRIPT>write('<table>')</SCRIPT >",
        "<textarea><table></textarea>",
        '<a title="<table>">',
        "<tablet>",
    ],
)
def test_returns_none_when_page_has_no_table(html):
    assert parse_first_table(html) is None


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<table></table>", []),
        ("<table><tr></table>", [[]]),
        ("<table><td>a<td>b<tr><td>c", [["a", "b"], ["c"]]),
        ("<TABLE><TR><TD>a</TD></TR></TABLE><table><td>b</table>", [["a"]]),
        ("<table><td>a</td><table><td>b</table>", [["a"]]),
        (
            "<table><tfoot><td>f<tbody><td>b<thead><td>h</thead><td>c",
            [["h"], ["b"], ["c"], ["f"]],
        ),
        ("<table><caption>c<table><td>x</table></caption><td colspan=3>a", [["a"]]),
        ("<table><td>a<table><td>b<td>c</table>d<td>e", [["a b c d", "e"]]),
        ("<table>outside<tr>outside<td>a</td>outside", [["a"]]),
        ("<table><td>a</th>b</thead>c</tr><td>d", [["abc"], ["d"]]),
        ("<!--><table><td>a", [["a"]]),
    ],
)
def test_parses_rows_and_cells(html, expected):
    assert extract_cell_texts(html) == expected


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("\n a \t&nbsp; b&nbsp;", "a b"),
        ("<b>R</b>oad", "Road"),
        ("a<br/>b<div>c</div>d<p>e", "a b c d e"),
        ("a<!-- <td>x -->b<script>'</td>'</script>c<style>td{}</style>", "abc"),
        ("<span title='a > b' data-x=it's>c</span>", "c"),
        ("&eacute;&#44;&#x2D;&amp;lt; &unknown;", "é,-&lt; &unknown;"),
        ("&am<b></b>p;", "&amp;"),
        ("1 < 2 <3", "1 < 2 <3"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER}A"),
    ],
    ids=lambda text: text[:30],
)
def test_extracts_normalized_cell_text(markup, expected):
    assert extract_cell_texts(f"<table><tr><td>{markup}</td></tr></table>") == [
        [expected]
    ]


WORDS = st.lists(st.text("ab#&<>\"'é;", min_size=1), max_size=3).map(" ".join)


@given(
    st.lists(st.lists(st.tuples(st.booleans(), WORDS), max_size=4), max_size=4),
    st.booleans(),
)
def test_grid_round_trips_through_html(grid, with_end_tags):
    def render(tag: str, content: str) -> str:
        return f"<{tag}> {content}\n" + f"</{tag}>" * with_end_tags

    cells = [
        [render("th" if is_header else "td", escape(text)) for is_header, text in row]
        for row in grid
    ]
    rows = ["".join(row) for row in cells]
    assert (
        parse_first_table(render("table", "".join(render("tr", row) for row in rows)))
        == grid
    )


HTML_FRAGMENTS = '<table> </table> <tr> </tr> <td> </td> <thead> </tbody> <caption> <!-- <script> < > " &#'


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()) | st.text(max_size=3)))
def test_tolerates_malformed_html(fragments):
    assert parse_first_table("<table>" + "".join(fragments)) is not None
