"""The main text of made-up pages."""

import random

import numpy as np
import pytest

from stratum.llm import page_text

PAGES = "page_id long, url string, html string, text string, lines int"


def extracted(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(3)
    return sorted(((r.page_id, r.url, r.text) for r in page_text.main_text(frame).collect()), key=str)


@pytest.mark.parametrize("html, lines", [
    ("<nav>Menu</nav><article><h1>A&amp;B</h1><p>one\n <b>two</b>&nbsp;three<p>fo<i>ur</i></article>outside", ["A&B", "one two three", "four"]),
    ("<ARTICLE><p>a<br>b<!-- <p>no --><script>'</p>x'</script><p>c &lt;p&gt; 1 < 2</ARTICLE>", ["a b", "c <p> 1 < 2"]),
    ("<main><header><h1>T</h1></header><aside>no</aside><form>no</form><p>t</p><section id='comments'><article>no</article></section></main>", ["T", "t"]),
    ("<div class='ad'><div>no<article><p>no</div></div><article class=post>yes<div class='cookie-notice'>no</div></article>", ["yes"]),
    ("<article><p>x<p class=share-buttons>no<p>y<ul><li>p<li>q</ul><table><tr><td>1<td>2<tr><td>3</table></article>", ["x", "y", "p", "q", "1 2", "3"]),
    ("<header>no</header><div>open</div><div title='a>b'>text</div><footer>no", ["open", "text"]),
    ("<article>cut off <a href='", ["cut off"]),
    ("<article>kept</article><script>never closed", ["kept"]),
    ("", []), (None, []), ("&#x41;&copy;", ["A©"]),
])
def test_lines_of_a_page(html, lines):
    assert page_text.read_lines(html)[0] == lines


def test_lines_of_very_long_pages():
    n = 200_000
    assert len(page_text.read_lines("<article>" + "<p>x<b>" * n)[0]) == n
    for odd in ("<div>" * n + "</i>" * n, "<" * n, "<a " * n, "<!--" * n, "<a '" * n + ">", "</p" * n):
        page_text.read_lines(odd)


def length(a, b):
    """Length of the longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        above, row = row, [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(above[j + 1], row[-1]))
    return row[-1]


@pytest.mark.parametrize("bits", [1 << 29, 40])
def test_common_subsequence_is_a_longest_one(monkeypatch, bits):
    monkeypatch.setattr(page_text, "TABLE_BITS", bits)
    rnd = random.Random(2)
    for size in (0, 1, 5, 30, 90):
        for _ in range(20):
            a, b = ([rnd.randrange(6) for _ in range(rnd.randint(0, size))] for _ in range(2))
            pairs = page_text.common_subsequence(a, b)
            assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == length(a, b)
            assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_pages_without_a_marked_article_lose_what_their_site_repeats(spark):
    page = lambda *own: "<div>Home<div>Shop</div></div>" + "".join(f"<p>{x}</p>" for x in own) + "<div>All rights reserved</div>"
    story = [f"A made-up story, part {i}, long enough to count." for i in range(12)]
    news = [f"A made-up piece of news, number {i}." for i in range(9)]
    rows = [(i, f"http://a.test/news/{i}", page(news[i], f"More on {i} of this long text.")) for i in range(9)]
    rows += [(20 + i, f"http://A.test/news/copy{i}?x", page(*story)) for i in range(3)]  # exact copies
    rows += [(30, "http://a.test/news/copy3", page(*story, "changed"))]  # a near copy
    rows += [(40, "http://alone.test/", page(story[0])), (41, None, page("x")), (42, "no-url", None), (42, "no-url", None)]
    rows += [(50, "http://a.test/news/1", f"<article><p>Home<p>{story[1]}</article>")]
    got = {i: text for i, _, text in extracted(spark, rows)}
    assert len(extracted(spark, rows)) == len(rows)
    for i in range(9):
        assert got[i] == f"{news[i]}\nMore on {i} of this long text."
    whole = lambda *own: "\n".join(["Home", "Shop", *own, "All rights reserved"])
    assert {got[20 + i] for i in range(3)} == {"\n".join(story)}
    assert got[30] in ("\n".join([*story, "changed"]), whole(*story, "changed"))
    assert (got[40], got[41], got[42]) == (whole(story[0]), whole("x"), "")
    assert got[50] == f"Home\n{story[1]}"


def test_marked_articles_are_compared_with_their_neighbours(spark):
    """Made-up pages whose markup calls a teaser an article, as it does their story."""
    teaser = "<article><h2>Read this too</h2><p>The same teaser on every page.</p></article>"
    story = lambda i: f"<article><p>Story {i} is made up and says {i * 37} things of its own, at some length.<p>Free to copy.</article>"
    rows = [(i, f"http://b.test/{i}", f"<div>Home</div>{teaser}{story(i)}") for i in range(6)]
    rows += [(10 + i, f"http://c.test/{i}", f"{story(1)}<p>Note {i}") for i in range(2)]  # copies, each with a note beside it
    rows += [(20, "http://d.test/", teaser + story(0))]  # no neighbour
    got = {i: text for i, _, text in extracted(spark, rows)}
    own = lambda i: f"Story {i} is made up and says {i * 37} things of its own, at some length.\nFree to copy."
    assert [got[i] for i in range(6)] == [own(i) for i in range(6)]
    assert got[10] == got[11] == own(1)
    assert got[20] == "Read this too\nThe same teaser on every page.\n" + own(0)


def test_no_pages(spark):
    assert extracted(spark, []) == []


def test_copies_tell_nothing_about_their_site():
    a = ["menu", "one long line of text", "another line of text"]
    assert not np.any(np.concatenate(page_text.shared_lines(a, a + ["x"])))
    assert page_text.shared_lines(a, ["menu", "something else of its own"])[0].tolist() == [True, False, False]
