import random

import pytest

from farebox.llm.html_text import Page, _main_texts, common_lines, extract_text, page_lines

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="page">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy &amp; save</div><!-- ad -->
<article><h1>Caf&eacute;&nbsp;news</h1><p>One <b>bo</b>ld&#33;<br>next<p>Tail   of
 text</b></div><aside>Side</aside><form>Send <input name=q></form><div class="cookie-notice">Accept</div><section id="comments"><p>Nice!</p></section></article>
<footer>&copy; 2024</footer></body></html>"""


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_article_and_odd_pages(spark):
    rows = [(1, "http://h/1", PAGE), (2, None, None), (3, "http://h/2", ""), (4, "http://h/3", "just text < 5 &lt;b&gt;"), (5, "http://h/4", "<article></article>"), (1, "http://h/1", PAGE)]
    out = extract_text(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, Text int"))
    assert out.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id, r.text) for r in out.collect()) == [
        (1, "Café news One bold! next Tail of text"), (1, "Café news One bold! next Tail of text"), (2, ""), (3, ""), (4, "just text < 5 <b>"), (5, ""),
    ]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><p>The story</p></body>",
    "<html><head><title>T</title><p>The story</p>",
    "<head><title>T</title>The story",
    '<div class="content with-sidebar"><div class="sidebar-right">Links</div><p>The story</p></div>',
    '<article class="post no-comments"><p>The story<section id="comments"><article>Nice!</article></section></article>',
    '<div><p class="notice">Mind the gap<p>The story</div>',
    '<div><p class="notice">Mind <b>the gap<h2>The</h2><p>story</div>',
    "<ul><li class=ad>Buy<li>The<ul><li>story</ul></ul>",
    "<table><tr><td class=ad>Buy<td>The<tr><td>story</table>",
    "<dl><dt class=promo>New<dd>The<dt>story</dl>",
    '<form action="/page"><nav>Menu</nav><article>The story</article><div class="site-footer">End</div></form>',
    "<div>The story</div><form><p>Your name</p><input name=q><label>Send</label></form>",
])
def test_valid_pages_keep_their_article(page):
    assert " ".join(text for text, _ in page_lines(page)) == "The story"


def test_template_lines_go_by_comparison(spark):
    body = lambda i: f"<div>Welcome to our site</div><div>Story {i} has its own words, told at length here.</div><p>Part two of {i}.</p><div>All rights kept</div>"
    rows = [(i, f"http://host/{i:03}", body(i)) for i in range(40)] + [(100 + i, f"http://copy/{i}", "<p>The very same page</p>") for i in range(3)]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Story {i} has its own words, told at length here. Part two of {i}." for i in range(40))
    assert all(out[100 + i] == "The very same page" for i in range(3))


def texts_of(spark, bodies):
    rows = [(i, f"http://host/{i:03}", body) for i, body in enumerate(bodies)]
    out = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    return [r.text for r in sorted(out, key=lambda r: r.page_id)]


def test_comparison_decides_on_pages_with_mark_up_too(spark):
    story = "Story {0} stands in a plain block and is told at some length, far longer than any teaser."
    teasers = [f"<div>{story.format(i)}</div><article>Read {i}</article>" for i in range(12)]
    assert all(story.format(i) in text for i, text in enumerate(texts_of(spark, teasers)))
    inside = [f"<main><p>Print this page</p><p>{story.format(i)}</p></main>" for i in range(12)]
    assert texts_of(spark, inside) == [story.format(i) for i in range(12)]


def test_short_article_in_a_long_template_and_copied_article(spark):
    template = "".join(f"<div>Line {n} of a long template that every page of the host repeats</div>" for n in range(9))
    assert texts_of(spark, [f"{template}<p>News {i}</p>" for i in range(12)]) == [f"News {i}" for i in range(12)]
    article = "A long article that two pages of the host have in common, word for word and line for line."
    bodies = [f"<div>Welcome</div><p>{article if i in (5, 6) else f'Another story, number {i}, with words of its own'}</p><p>Seen {i} times</p>" for i in range(12)]
    found = texts_of(spark, bodies)
    assert found[5:7] == [f"{article} Seen {i} times" for i in (5, 6)] and "Welcome" not in " ".join(found)


def test_result_does_not_depend_on_batches(spark):
    pages = [Page(f"host{i // 3}", [("Welcome", False), (f"Story {i} has words of its own", False)], frozenset(("Welcome", f"Story {i} has words of its own"))) for i in range(9)]
    assert list(_main_texts(pages)) == [f"Story {i} has words of its own" for i in range(9)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        assert texts_of(spark, [f"<div>Welcome</div><p>Story {i} has words of its own</p>" for i in range(9)]) == [f"Story {i} has words of its own" for i in range(9)]
    finally:
        spark.conf.set(setting, before)


def test_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        shared = sorted(common_lines(a, b))
        rest = iter(b)
        assert len(shared) == longest(a, b) and all(a[i] in rest for i in shared)
