"""Main text of pages: reading markup, aligning lines and comparing neighbours. All pages are made up."""

from __future__ import annotations

import random

import pytest

from ledgerlake.llm import page_text
from ledgerlake.llm.markup import page_blocks

SCHEMA = "page_id long, url string, html string, text string, host string"


def subsequence_length(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        before = best[:]
        for j, y in enumerate(b):
            best[j + 1] = before[j] + 1 if x == y else max(before[j + 1], best[j])
    return best[-1]


@pytest.mark.parametrize("bits", [1 << 29, 10])
def test_shared_lines_are_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(page_text, "ALIGNMENT_BITS", bits)
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(rng.choice([2, 5, 30])) for _ in range(rng.randrange(40))] for _ in range(2))
        places = page_text.shared_lines(a, b)
        assert places == sorted(set(places)) and len(places) == subsequence_length(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in places)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("", []),
        ("a < b &amp; c&nbsp;&#100;\n e", ["a < b & c d e"]),
        ("<p>one<p>t<b>w</b>o<br>three</p>four", ["one", "two three", "four"]),
        ("<title>t</title><script>'<p>no</p>'</script><!-- <p>no --><p>yes<style>p{}", ["yes"]),
        ("<body><nav>menu</nav><article><h1>T</h1><p title='a>b'>x</article><div>after</div>", ["T", "x"]),
        ("<main><h1>T</h1><div class='cookie-notice'>accept</div><div class=with-sidebar>x</div></main>y", ["T", "x"]),
        ("<form>Search<article><header><h1>T</h1></header>x<footer>by</footer></article></form>", ["T", "x"]),
        ("<article>x</div>y<div id='comments'><p>First!</div><p hidden>z</p></article><article class=comment>no</article>", ["x", "y"]),
        ("<table><tr><td>1</td><td>2</td><tr><td>3</table><ul><li class=ad>buy<li>own</ul>", ["1 2", "3", "own"]),
        ("<header>Site</header><div class=header>Site</div><div class=entry-header>T</div><p class='x", ["T", "<p class='x"]),
    ],
)
def test_blocks_of_a_page(html, lines):
    assert page_blocks(html)[0] == lines


def framed(*article):
    return "".join(f"<div>{line}</div>" for line in ("Daily News", "Home", *article, "Contact us", "(c) Daily News"))


def test_neighbours_tell_the_frame_apart(spark):
    rows = [
        (1, "http://News.example/a/1", framed("Rain", "It rained.")),
        (2, "http://news.example/a/2?x=1", framed("Sun", "It was dry.", "More soon.")),
        # The frame of another section differs; its pages are compared with each other.
        (3, "http://news.example/b/1", framed("Sport", "Cup final", "Two goals.")),
        (4, "http://news.example/b/2", framed("Sport", "Cup draw", "No goals.")),
        # Copies of one article say nothing about the frame, and a lone page or no host neither.
        (5, "http://copies.example/1", framed("Same")),
        (6, "http://copies.example/2", framed("Same")),
        (7, "http://lone.example/", framed("Alone")),
        (8, None, framed("Nowhere")),
        (9, "http://news.example/a/3", "<article><p>Contact us</p></article>"),
        (10, "http://news.example/a/4", None),
        (None, "http://news.example/a/1", framed("Rain", "It rained.")),
    ]
    pages = spark.createDataFrame([(*r, "clash", "clash") for r in rows + rows[:1]], SCHEMA)
    found = page_text.extract_page_text(pages).collect()
    assert len(found) == len(rows) + 1
    assert all(r.n_chars == len(r.text) for r in found)
    whole = [["Daily News", "Home", t, "Contact us", "(c) Daily News"] for t in ("Same", "Alone", "Nowhere")]
    assert {r.page_id: r.text.split("\n") for r in found} == {
        1: ["Rain", "It rained."],
        2: ["Sun", "It was dry.", "More soon."],
        3: ["Cup final", "Two goals."],
        4: ["Cup draw", "No goals."],
        5: whole[0],
        6: whole[0],
        7: whole[1],
        8: whole[2],
        9: ["Contact us"],
        10: [""],
        None: ["Rain", "It rained."],
    }


def test_empty_table(spark):
    assert page_text.extract_page_text(spark.createDataFrame([], SCHEMA)).collect() == []
