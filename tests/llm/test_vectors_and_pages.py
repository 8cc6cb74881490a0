"""Embedding search and page texts on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from reelkit.llm.html_text import extract_pages, main_text
from reelkit.llm.neighbours import nearest_neighbours


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 64)).astype("float32").astype(float)
    vectors[300:340] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1050, [0.0] * 64, "x"), (1100, [float("nan")] * 64, "x"),
             (1150, [None] * 64, "x"), (None, [1.0] * 64, "x"), (1200, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank string")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near, kind="stable")[:5].tolist()) & set(found[q]))
    assert hits >= 0.9 * 5 * 12
    assert found[0] == [300, 301, 302, 303, 304] and found[300] == [0, 301, 302, 303, 304]
    assert set(found) == set(range(0, 600, 50))
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_article_text_only():
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body>"
            "<nav><ul><li>Menu</ul></nav><article><header><h1>Head&amp;line</h1></header>"
            "<p><b>One  \n two<br>three<p>Four<div class='comments'>Nice!</div>"
            "<form>Mail <input></form></article><aside>Side</aside><footer>&copy;</footer>")
    assert main_text(page) == "Head&line\n\nOne two three\n\nFour"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain &lt;text&gt; <i>only</i>") == "plain <text> only"


def test_site_template_goes_where_no_article_is_marked(spark):
    notice = "<div><p>Welcome to this site</p><p>Read more</p></div>"
    rows = [(i, "http://a.example/x", f"<body>{notice}<div><p>Text {i}</p></div></body>", "x")
            for i in range(8)]
    rows += [(100 + i, "http://b.example/", "<body><p>Stored many times</p></body>", "x")
             for i in range(8)]
    rows += [(200, None, None, "x"), (201, "", "", "x"), (None, "http://a.example/", notice, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert [found[i] for i in range(8)] == [f"Text {i}" for i in range(8)]
    assert found[100] == "Stored many times" and found[200] == found[201] == ""
    assert found[None] == "Welcome to this site\n\nRead more"
    assert extract_pages(pages.limit(0)).count() == 0


def test_template_in_articles_goes_and_text_beside_articles_stays(spark):
    block = "<div class='x1'><p>Read our house rules</p></div>"
    rows = [(i, "http://a.example/", f"<article><p>Text {i}</p>{block}</article>") for i in range(8)]
    rows += [(10, "http://b.example/", "<article>Teaser</article><div><p>The page's text</p></div>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert [found[i] for i in range(8)] == [f"Text {i}" for i in range(8)]
    assert found[10] == "Teaser\n\nThe page's text"


def test_template_of_a_part_of_a_large_site(spark):
    menu = "<div><p>Other articles of this section</p></div>"
    rows = [(i, "http://a.example/", f"<p>Text {i}</p>{menu if i < 5 else ''}") for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert all(r.text == f"Text {r.page_id}" for r in extract_pages(pages).collect())


def test_headings_and_paragraphs_shared_by_articles_stay(spark):
    menu = "<div><ul><li>Home</li><li>Archive</li></ul></div>"
    rows = [(i, "http://a.example/", f"<article><h2>Introduction</h2><p>Text {i}</p>"
             f"<p>Free to copy</p>{menu}</article>") for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert [found[i] for i in range(8)] == [f"Introduction\n\nText {i}\n\nFree to copy" for i in range(8)]
