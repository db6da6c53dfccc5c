import random

import pytest

from epitables.llm.main_text import extract_text, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>No &amp; no</title><style>p{}</style><script>var t="</p><article>no</article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- <article>no</article> --><div class="ad">Buy</div>
<article class="post"><header><h1>The &lt;Title&gt;</h1></header><p><b>One &amp;amp two
  three&nbsp;four.<br><p>Five<span> six</span> 3 < 4<div class="share-buttons">Share</div><ul><li>a<li>b</ul>
<table><tr><td>c</td><td>d</td></tr></table><div id="newsletter"><p>Sign up</div><form>Name<input></form><aside>Also</aside>last</article>
<section id="comments"><article>I disagree</article></section><div role="contentinfo">Imprint</div><footer>&copy;</footer></body></html>"""


def test_article_only():
    got = [text for sure, text in page_blocks(PAGE) if sure]
    assert got == ["The <Title>", "One &amp two three four.", "Five six 3 < 4", "a", "b", "c d", "last"]


def test_names_of_topics_inside_an_article():
    page = """<article id="social-history"><section id="related-work"><h2>Related work</h2><p>Earlier</p></section>
    <h2 id="ad-hoc-queries">Ad hoc queries</h2><p>Asked once</p><div id="search"><h3><a href="#">Search</a></h3><p>Trees</p></div>
    <section aria-label="Social history"><p>Towns</p></section><h2 id="navigation">Navigation</h2><p class="notice-of-arrival">Stars</p>
    <div class="related-posts">More</div><div class="ad">Buy</div><ul class="x comments"><li>Me too</ul><div role="search">Find</div><div id="share_buttons">Share</div></article>"""
    got = [text for sure, text in page_blocks(page) if sure]
    assert got == ["Related work", "Earlier", "Ad hoc queries", "Asked once", "Search", "Trees", "Towns", "Navigation", "Stars"]


@pytest.mark.parametrize("page", ["", "<", "<p", "<script>", "<!--", "</div></p>", "plain", "<a b='>x", "<p>" * 2000 + "x"])
def test_broken_markup(page):
    page_blocks(page)


def test_repeated_blocks_of_a_host(spark):
    rng = random.Random(3)
    say = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    legal = "this site uses small files to remember what you have read before"
    stories = [say(30) for _ in range(6)]
    rows = [(i, f"http://A.example/{i}", f"<div>{legal}</div><div>{s}</div><div>Home</div>") for i, s in enumerate(stories)]
    rows.append((6, "http://a.example/copy", rows[0][2]))
    rows.append((7, "http://b.example/", f"<div>{legal}</div>"))
    rows += [(8, None, None), (9, "http://a.example/9", ""), (10, "x", PAGE)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"{s}\nHome" for i, s in enumerate(stories))
    assert got[6] == got[0] and got[7] == legal and got[8] == got[9] == "" and got[10].startswith("The <Title>\n")


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, text int")).count() == 0


def test_pages_with_clashing_column_names(spark):
    pages = spark.createDataFrame([("http://a.b/", "<p>text</p>", 1, 2)], "url string, html string, of_host int, repeated_starts int")
    assert [(r.text, r.of_host, r.repeated_starts) for r in extract_text(pages).collect()] == [("text", 1, 2)]
