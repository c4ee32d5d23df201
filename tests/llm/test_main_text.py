import pytest

from stratum.llm import main_text

#: A made-up page with everything that is not part of the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page-7">
<header><p>Site</p></header><div class="nav-bar menu"><a href="/a">A link</a></div>
<div class="cookie-notice"><p>We use cookies and other things that take many words to explain to readers.</p></div>
<div class="post post-%d"><h1>Fish &amp; chips</h1><p>One
 two&nbsp;three<br>four<p>Five <b>six</b>, <a href="x?a>b">seven</a>.
<div class="ad">Buy!</div><ul><li>x<li>y</ul><form><p>Your mail</p></form><script>var p = "</p><p>no";</script><p>a < b %s</div>
<div class="comments"><p>%s</p></div><aside><p>Read more</p></aside><footer>&copy; me</footer></body></html>"""
TEXT = "Fish & chips\n\nOne two three four\n\nFive six, seven.\n\nx\n\ny\n\na < b"


def test_pages_of_a_host_agree(spark):
    pages = [(i, "http://a.example/x", PAGE % (i, "", "Nice! " * 5)) for i in range(9)]
    pages += [(20, "http://A.example:80/", PAGE % (1, "", "") + "<div class='box'><p>" + "loud " * 200 + "</p></div>"), (21, None, PAGE % (3, "", "")), (22, "http://a.example/", None), (23, "bad url", "plain\n text"), (24, "http://b.example", "<p"), (8, "http://a.example/x", PAGE % (8, "", ""))]
    found = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as path")).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == len(pages)
    assert all(text[i] == TEXT for i in [*range(9), 20, 21]) and text[22] == "" and text[23] == "plain text"
    assert main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string").where("false")).count() == 0


LONG = "many words " * 40 + "end"


@pytest.mark.parametrize(
    "article",
    [
        "<article><h1>Title</h1><p>Lead</p><section><p>%s</p></section><section><p>%s</p></section></article>",
        "<div class=story><div class=title><h1>Title</h1></div><div class=lead>Lead</div><div class=text><p>%s<p>%s</div></div>",
        "<main><h1>Title</h1><p>Lead</p><table><tr><td>%s</td><td>%s</td></tr></table></main>",
        "<main><div><h1>Title</h1>Lead</div><article><p>%s</p><p>%s</p></article></main>",
    ],
)
def test_nested_and_neighbouring_containers_stay_whole(spark, article):
    html = "<body><nav>Menu</nav><div><a href=x>Other pages</a></div>" + article % (LONG, LONG) + "<footer>End</footer>"
    pages = spark.createDataFrame([(i, "http://a.example/", html) for i in range(3)], "page_id long, url string, html string")
    assert {" ".join(r.text.split()) for r in main_text.main_texts(pages).collect()} == {f"Title Lead {LONG} {LONG}"}


@pytest.mark.parametrize(
    "article",
    [
        '<div class="site-content has-sidebar"><h1>Title</h1><p>Lead</p><p>%s</p></div>',
        '<div class="sidebar-layout"><h1>Title</h1><p>Lead</p><p>%s</p></div>',
        '<article><header><h1>Title</h1></header><p>Lead</p><p>%s</p></article>',
        '<div class="text"><h2 class="section-header">Title</h2><svg/><p>Lead</p><p>%s</p></div>',
        '<article><div class="article-header"><h1>Title</h1></div><svg class="x" /><p>Lead</p><p>%s</p></article>',
    ],
)
def test_names_and_headers_hide_no_article(spark, article):
    html = '<header class="site-header"><p>Site</p></header><div class="nav">Menu</div>' + article % LONG + '<div class="sidebar"><p>Aside</p></div>'
    pages = spark.createDataFrame([(1, "http://a.example/", html)], "page_id long, url string, html string")
    assert main_text.main_texts(pages).first().text == f"Title\n\nLead\n\n{LONG}"


def test_an_article_is_whole_where_other_pages_have_one_container():
    page = main_text.read_page(f"<article><h1>Title</h1><section>{LONG}</section></article>")
    assert main_text.widened(page, "/article/section", page_wide=False) == "/article"


@pytest.mark.parametrize("html", ["<" * 5000, "<a " + "x='" * 3000, "<div>" * 3000 + "deep", "<!-- open", "<script>open", "</p></div>x", "&#0;&#xFFFFFFFF;&nope;"])
def test_broken_markup_is_read(html):
    page = main_text.read_page(html)
    assert isinstance(main_text.text_under(page, main_text.best_path(page)[0]), str)


def test_articles_of_the_table(spark, data_dir):
    for r in main_text.page_texts(spark, f"{data_dir}/sf0.001").collect():
        assert r.text and r.n_chars == len(r.text) and "\n\n\n" not in r.text and "©" not in r.text
