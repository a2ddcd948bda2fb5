import os
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgeframe.llm.html_text import best_run, extract_texts, learn_weights, main_text, page_texts

#: A made-up page with every kind of text around its article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav>
<div class="cookie-notice">We use many cookies on this site today</div>
<div class="content"><h1>A  title</h1><p>One &amp; two<br>three &lt;b&gt; <b>bo</b>ld.<p>Last
 line<!-- hidden > --> here</p><div id='ad'>Buy now</div><ul><li>An item of the list at the end</li></ul><form>Your name</form></div>
<aside>Read also</aside><section class="comments"><p>First! What a long comment by a reader of this page</p></section>
<footer>&copy; all rights are reserved by the owner of this fine site</footer></body></html>"""
TEXT = "A title\nOne & two three <b> bold.\nLast line here\nAn item of the list at the end"


def test_article_without_its_surroundings():
    assert main_text(PAGE, {}) == TEXT
    assert main_text(PAGE, learn_weights([PAGE.replace('<div class="content">', "<article>")])) == TEXT


def test_weights_from_marked_pages():
    page = '<body><div class="zone7">teaser words here</div><article><p>text of it</p></article></body>'
    weights = learn_weights([page] * 50)
    assert main_text(page.replace("article", "div"), weights) == "text of it"


def test_long_boxes_inside_an_article_do_not_cut_it():
    links = "<ul>" + "<li><a href='#x'>a part of it</a></li>" * 80 + "</ul>"
    body = f"<p>A short lead</p><nav>{links}</nav><p>{'text ' * 300}</p><aside>{'aside ' * 60}</aside><p>A short end</p>"
    text = "\n".join(["A short lead", ("text " * 300).strip(), "A short end"])
    assert main_text(f"<body><article>{body}</article><aside>{'more ' * 50}</aside><p>Imprint</p></body>", {}) == text
    weights = learn_weights(["<article><div class='story'>some text of it</div></article>"] * 50)
    assert main_text(f"<body><div class='story'>{body}</div></body>", weights) == text


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_run_is_the_best_of_all(scores):
    a, b = best_run(scores)
    assert sum(scores[a:b]) == max(sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1))


@pytest.mark.parametrize(
    "opening, closing",
    [
        ('<body class="no-sidebar">', "</body>"),
        ('<body class="has-header comments-open">', "</body>"),
        ('<body><div class="content with-sidebar">', "</div></body>"),
        ('<body><form action="/page"><div>', "</div></form></body>"),
        ("<body><svg/>", "</body>"),
        ('<body><svg width="1" /><script>var a = "</title>", b = "not text";</script>', "</body>"),
    ],
)
def test_pages_whose_frame_names_other_boxes(opening, closing):
    some = "Some text here and some more of it, long enough for an article"
    inner = f"<h1>The title of this very page</h1><ul class='menu'><li>Home</ul><p>{some}<p class='advert'>Buy now<p>More text"
    page = f"<html>{opening}{inner}<ul><li>an item<li>another</ul><aside>see also</aside>{closing}</html>"
    for weights in ({}, learn_weights([PAGE.replace('<div class="content">', "<article>")] * 20)):
        assert main_text(page, weights) == f"The title of this very page\n{some}\nMore text\nan item\nanother"


def test_reader_comments_marked_as_articles():
    # Made-up comments.
    comments = "<section id='comments'>" + "<article class='comment'><p>I say so too</p></article>" * 50 + "</section>"
    assert main_text(f"<body><main><p>Short text</p>{comments}</main></body>", {}) == "Short text"
    assert main_text(f"<body><div><p>Short text</p></div>{comments}</body>", {}) == "Short text"


def test_stored_pages_equal_their_marked_articles(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.page_id: r for r in page_texts(spark, tables).collect()}
    for page in spark.read.parquet(f"{tables}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = [re.sub("<[^>]*>", "", b) for b in re.split("</?(?:p|h1)>", article)]
        plain = [" ".join(b.replace("&quot;", '"').replace("&amp;", "&").split()) for b in blocks]
        assert got[page.page_id].text == "\n".join(b for b in plain if b)
        assert got[page.page_id].n_chars == len(got[page.page_id].text)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>" * 30_000 + "x"), (5, "<a b='"), (5, "<a b='"), (6, "<div>" * 100_000 + "y"), (None, "<nav>x</nav>")]
    frame = spark.createDataFrame([(i, None, h, "clash") for i, h in rows], "page_id long, url string, html string, text string")
    got = extract_texts(frame, {}).collect()
    assert len(got) == 8
    assert {r.page_id: r.text for r in got if r.page_id != 5} == {1: "", 2: "", 3: "plain words", 4: "x", 6: "y", None: ""}
    assert extract_texts(frame.where("false"), {}).collect() == []
