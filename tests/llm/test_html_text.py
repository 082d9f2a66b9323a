"""Main text of pages made up for the tests."""

from __future__ import annotations

import random

import pytest

from shopfloor.llm.html_text import extract_text, main_text_report
from shopfloor.llm.page_tree import Page, align


def _blocks(html: str) -> list[str]:
    return [text for _, text in Page(html).main_blocks()]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", []),
        ("plain  text\n here", ["plain text here"]),
        ("a < b &amp; &lt;i&gt; &#233;&nbsp;x", ["a < b & <i> é x"]),
        ("<p>one<p>two <b>bold<br>line</b><div>three</div>tail", ["one", "two bold line", "three", "tail"]),
        ("<script>var t='</p>'</script><style>p{}</style><!-- <p>no</p> --><p>yes", ["yes"]),
        ("<nav><ul><li>Home</ul></nav><header><h1>Site</h1></header><article><header><h1>Title</h1></header>Body</article><footer>f",
         ["Title", "Body"]),
        ("<div class='page has-sidebar'><main><p>Text</p></main></div><div id=sidebar>side</div>", ["Text"]),
        ("<article><p>Text <a class='share-button' href=x>Share <b>now</b></a>goes on</p><form>Mail <input></form></article>",
         ["Text goes on"]),
        ("<article class='post comments-open'><p>Text</p><section class=comments><article>Nice!</article></section></article>", ["Text"]),
        ("<article><p>Text</p><article>A reader's words</article></article>", ["Text"]),
        ("<div title='a > b' aria-hidden=false>Text</div><div hidden>no</div>", ["Text"]),
        ("<ul><li><a href=/a>First</a><li><a href=/b>Second</a></ul><p>See <a href=/c>this</a> long report.", ["See this long report."]),
        ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
        ("<p>cut off <scr", ["cut off"]),
        ("<script>never closed <p>text", []),
    ],
)
def test_blocks(html, text):
    assert _blocks(html) == text


def test_deep_and_long_pages():
    assert _blocks("<div>" * 5000 + "deep") == ["deep"]
    assert _blocks("<b>" * 5000 + "<p>x</b>" * 5000) == ["x"] * 5000
    page = Page("<p>x</p>" * 3000)
    shape, places = page.shape([node for node, _ in page.main_blocks()])
    assert shape == "0 page\n1 p" and set(places.values()) == {0, 1}


def _largest(a: tuple, b: tuple) -> int:
    """Size of the largest order-keeping match of two trees, by trying every choice."""
    if a[0] != b[0]:
        return 0

    def forest(x: tuple, y: tuple) -> int:
        return max(forest(x[1:], y), forest(x, y[1:]), _largest(x[0], y[0]) + forest(x[1:], y[1:])) if x and y else 0

    return 1 + forest(a[1], b[1])


def test_alignment_is_the_largest_match():
    rng = random.Random(3)

    def tree(depth: int) -> tuple:
        return rng.choice("ab"), tuple(tree(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0))

    def lines(node: tuple, depth: int = 0) -> list[str]:
        return [f"{depth} {node[0]}", *(line for child in node[1] for line in lines(child, depth + 1))]

    for _ in range(60):
        a, b = ("r", (tree(2), tree(2))), ("r", (tree(2), tree(2), tree(1)))
        slots = align("\n".join(lines(a)), "\n".join(lines(b)))
        matched = [slot for slot in slots if slot >= 0]
        assert len(matched) == len(set(matched)) == _largest(a, b)
        assert matched == sorted(matched)


def _page(words: str, notice: str, extra: str = "") -> str:
    return f"<div class=c1><p>{notice}</p><h2>About {words[:9]}</h2>{extra}<p>{words}</p></div><div class=c2>All rights reserved</div>"


def test_repeated_parts_of_a_host_are_template(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice(["mill", "cold", "steel", "ran", "lathe"]) + str(rng.randint(0, 99)) for _ in range(n))
    bodies = [text(30) for _ in range(12)]
    pages = [(i, f"http://One.example/{i}", _page(b, "Mind the step", "<p>odd</p>" * (i % 3)), "x") for i, b in enumerate(bodies)]
    pages += [(20 + i, "http://two.example/", _page(bodies[0], "Mind the step"), "x") for i in range(5)]  # copies of one article
    pages += [(30, None, _page(bodies[1], "Mind the step"), "x"), (31, "http://one.example/n", None, None), (32, "", "", "x")]
    pages += [pages[3]]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, host string").repartition(4)
    found = extract_text(frame)
    assert found.columns == ["page_id", "url", "host", "text", "n_chars"]
    rows = found.collect()
    assert len(rows) == len(pages) and all(r["n_chars"] == len(r["text"]) for r in rows)
    got = {r["page_id"]: r["text"] for r in rows}
    for i, body in enumerate(bodies):
        kept = ["About " + body[:9].strip(), *["odd"] * (i % 3), body]
        assert got[i].split("\n") == kept
    assert got[20] == "\n".join(["Mind the step", "About " + bodies[0][:9].strip(), bodies[0], "All rights reserved"])
    assert got[30].startswith("Mind the step\n") and got[31] == got[32] == ""


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_report_keeps_every_page(spark, sf0001):
    report = main_text_report(spark, sf0001)
    assert report.columns == ["page_id", "url", "text", "n_chars"]
    assert report.count() == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert report.where("text = '' or text like '%<%>%'").count() == 0
