import pytest

from parcelwatch.llm.main_text import extract_main_text, main_text

# A made-up page whose article stands among everything that is not part of it.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1><a href="/">Home</a></header><div class="cookie-notice">We use cookies, please accept all of them now.</div>
<div class="menu"><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></div>
<div id="wrapper"><div class="post-content"><h2>Title &amp; more</h2>
<p>First   paragraph with <a href="x">a link</a> in it, long enough to be <b>main text</b>.<br>New line
<script>var a = "<p>no</p>";</script><p>Second paragraph&nbsp;here, which goes on for a while, as texts do.
<form><input name="q"><p>Subscribe now</form><aside>Related stories</aside><blockquote>A quote</blockquote><ul><li>one<li>two</ul></div>
<section id="comments"><p>Great article, I really liked it a lot, and here is my very long comment about it that goes on and on.</p></section></div>
<div class="sidebar"><p>Text beside the article that is fairly long but has nothing to do with it at all, really.</p></div>
<footer>&copy; Site</footer></body></html>"""
ARTICLE = (
    "Title & more\n\nFirst paragraph with a link in it, long enough to be main text. New line\n\n"
    "Second paragraph here, which goes on for a while, as texts do.\n\nA quote\n\none\n\ntwo"
)


@pytest.mark.parametrize("html, text", [
    (PAGE, ARTICLE), (PAGE.replace('div class="post-content"', "article"), ARTICLE), (None, ""), ("", ""), ("<p>", ""),
    ("only text", "only text"), ("<p>cut off &amp", "cut off &"), ("<nav><a href=/>x</a></nav>", ""), ("<b>" * 3000 + "deep", "deep"),
    ("<article><h1>A</h1><p><b>B<br><p>C</article><footer>D", "A\n\nB\n\nC"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("menu", ["", '<div><a href="/a">First</a> <a href="/b">Second</a> <a href="/c">Third</a></div>'])
@pytest.mark.parametrize("sizes", [(5, 5), (12, 2), (4, 9, 6)])
def test_article_split_over_sections(menu, sizes):
    # Made-up paragraphs; no article or main element holds the sections together.
    parts = [[f"Paragraph {i} of section {k} goes on for a while, as the texts of an article do." for i in range(n)] for k, n in enumerate(sizes)]
    sections = "".join("<section>" + "".join(f"<p>{p}</p>" for p in part) + "</section>" for part in parts)
    assert main_text(f"<body>{menu}<div>{sections}</div></body>") == "\n\n".join(p for part in parts for p in part)


@pytest.mark.parametrize("wrapper", [
    'div class="layout has-sidebar"', 'div style="overflow:hidden"', 'div class="overflow-hidden"', 'form action="/page"', 'div class="search"',
    'div data-state="hidden"', "header",
])
def test_wrapper_around_the_page_is_no_aside(wrapper):
    opened, closed = f"<{wrapper}>", f"</{wrapper.split()[0]}>"
    assert main_text(PAGE.replace('<div id="wrapper">', f'{opened}<div id="wrapper">').replace("<footer>", f"{closed}<footer>")) == ARTICLE


def test_a_long_advert_does_not_replace_a_short_article():
    # A made-up page.
    advert = "Buy two of these things today and get a third one for free, only here and only now."
    assert main_text(f'<body><div class="ad">{advert}</div><article><h1>Short</h1><p>So it is.</article>') == "Short\n\nSo it is."


@pytest.mark.parametrize("mark", [
    "hidden", "hidden=''", 'style="color:red; display: none"', 'aria-hidden="true"', 'class="x site-footer"', 'class="sidebar-left"', 'id="ad-1"', 'role="search"',
])
def test_marked_parts_are_left_out(mark):
    # A made-up text beside the article.
    beside = f"<div {mark}><p>Words that stand beside the article and are not part of it.</p></div>"
    assert main_text(PAGE.replace("<aside>", f"{beside}<aside>")) == ARTICLE


PARAGRAPHS = [f"Paragraph {i} of the article goes on for a while, as the texts of an article do." for i in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize("html, title", [
    (f'<div class="a"">{BODY}</div>', []), (f"<div><p title=it's>{BODY}</div>", []), (f"<a href=/x?a=\"b>Top</a><div title='a>b'>{BODY}</div>", []),
    (f'<div class="newsletter">{BODY}</div>', []), (f'<div class="page related-content">{BODY}</div>', []),
    (f"<article><header><h1>Title</h1><span>by A</span></header>{BODY}</article>", ["Title"]),
    (f"<article><header><h1>Title</h1></header><div><a href=/>Up</a></div><div>{BODY}</div></article>", ["Title"]),
    (f'<div><div class="post-header"><h1>Title</h1></div>{BODY}</div>', ["Title"]),
])
def test_whole_articles_of_uncommon_pages(html, title):
    # Made-up pages: stray quotes, names that suggest an aside, and titles in a header of the article.
    page = f"<body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>{html}<footer>End</footer></body>"
    assert main_text(page) == "\n\n".join(title + PARAGRAPHS)


def test_table(spark):
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, None), (2, None, None, None)], schema)
    found = extract_main_text(pages).collect()
    assert sorted((r.page_id, r.url, r.text) for r in found if r.page_id == 1) == [(1, "u", ARTICLE)]
    assert [r.text for r in found if r.page_id == 2] == ["", ""]
    assert extract_main_text(pages.limit(0)).collect() == []
