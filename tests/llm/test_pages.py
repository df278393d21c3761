import re

import pytest

from lanestat.llm.main_text import Page, extract_main_text, fit_model, main_text
from lanestat.llm.page_layouts import LABEL, labelled_pages


def wanted(html):
    """The text that the generator marked as the article's."""
    page = Page(html)
    def inside(i):
        while i > 0:
            node = page.nodes[i]
            if node.silent or node.label == 0:
                return False
            i = node.parent
        return True
    return "\n".join(text for i, text in page.blocks if inside(i))


def test_unseen_layouts(spark):
    pages = labelled_pages(150, seed=5)
    found = main_text([re.sub(rf' {LABEL}="."', "", page) for page in pages], fit_model())
    assert sum(map(str.__eq__, found, map(wanted, pages))) >= 0.93 * len(pages)


@pytest.mark.parametrize("html, blocks", [
    ("<p>a &amp; b<br>c<p>d  <b>e</b>", ["a & b c", "d e"]),
    ("<ul><li>one<li>two <i>x</i></ul>tail", ["one", "two x", "tail"]),
    ("text <script>if (a<b) '</p>'</script>more", ["text more"]),
    ("<p>a<style>p{}</style>b<button>Buy</button> c<svg><g><text>x</text></g></svg>d</p>e", ["ab cd", "e"]),
    ("<p>one <select><option>x<option>y</select>two<textarea><p>z</textarea> three", ["one two three"]),
    ("<div>open <div>inner</div> rest", ["open", "inner", "rest"]),
    ("", []), ("</p></div>", []), ("a < b &copy; &#8364;", ["a < b © €"]),
])
def test_blocks(html, blocks):
    assert [text for _, text in Page(html).blocks] == blocks


def test_odd_pages(spark):
    article = "<article><h1>Title here</h1>" + "<p>Some words of prose, as a page has them. More of it.</p>" * 5 + "</article>"
    rows = spark.createDataFrame([(1, "u", f"<body><nav><ul><li><a href='/'>Home</a></li></ul></nav>{article}</body>"),
                                  (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(rows).collect()}
    assert found[1].startswith("Title here\nSome words") and found[1].count("\n") == 5 and "Home" not in found[1]
    assert found[2] == found[3] == ""
