"""Main-text extraction on pages that the tests put together from a known article."""

from __future__ import annotations

import random
import time

import pytest

from starforge.llm.extraction import best_container, main_text, text_at
from starforge.llm.html import read_page

ARTICLE = ["A heading & more", "First paragraph, with a link inside.", "Second one “quoted” over lines.", "An item", "x < y"]
BODY = ("<h1>A heading &amp; more</h1><p>First <b>paragraph</b>, with a\n <a href='/x'>link</a> inside."
        "<p>Second one &ldquo;quoted&#8221;<br>over\t lines.</p><ul><li>An item<li>x &lt; y</ul>")
PAGES = {
    "article": "<body><nav><a href=/>Home</a></nav><header><p>Site name</p></header>"
               "<article>{}<div class='ad-slot'>Buy this</div><script>var t='</p><p>no';</script></article>"
               "<aside>See also</aside><section id=comments><p>A reader's long comment on it all.</p></section></body>",
    "classes": "<div class='top menu'><ul><li>One<li>Two</ul></div><div class='layout'><div class='post post-17'>{}</div>"
               "<div class='sidebar'><p>Latest news and other things to read</p></div></div>"
               "<div class='cookie-notice'>We use cookies</div><form><label>Mail</label><input name=q></form><footer>(c)</footer>",
    "table": "<table><tr><td class='nav'>Menu<td class='story'>{}<tr><td colspan=2><!-- <p>old</p> --><div id=footer>End</div></table>",
}


def test_articles_come_back_whole(spark):
    rows = [(i, f"http://{kind}.example.com/{i}", template.format(BODY).replace("post-17", f"post-{i}"), "x")
            for i, (kind, template) in enumerate(list(PAGES.items()) * 3)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    for row in main_text(frame).collect():
        assert row.text == "\n".join(ARTICLE), row.url


def test_short_page_follows_its_host(spark):
    """One page's sidebar is longer than its article; the host's other pages outvote it."""
    page = "<div class=story>{}</div><div class=box><p>{}</p></div>"
    rows = [(i, "https://a.example/p", page.format("<p>" + "Long story text. " * 20 + "</p>", "Box")) for i in range(3)]
    rows.append((9, "https://a.example/q", page.format("<p>Short story.</p>", "A long box text that goes on. " * 5)))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(frame).collect()}[9] == "Short story."


def test_title_and_lead_outside_the_body_container(spark):
    text = "Long story text. " * 20
    story = f"<h1>Title</h1><p>Lead</p><div class=body><p>{text}</p></div><p><a href=/t>A topic with a long name</a></p>"
    links = "<div class=box>" + "<a href=/x>Another page to read</a> " * 5 + "</div>"
    rows = [(1, "http://a.example/", f"<body>{links}<article>{story}</article></body>"),
            (2, "http://b.example/", f"<body>{links}<div class=page>{story}</div></body>"),
            (3, "http://c.example/", f"<body><div class=head><h1>Title</h1></div><div class=body><p>{text}</p></div></body>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == f"Title\nLead\n{text.strip()}\nA topic with a long name"
    assert found[3] == f"Title\n{text.strip()}"


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "http://b.example/", "plain &amp; text only"), (3, "http://b.example/", "plain &amp; text only"),
            (None, "not a url", "<p>one<p>two</div></p>"), (5, "http://c.example", "<script>never closed <p>x"),
            (6, "http://d.example", "<article><p>" + "word " * 100_000 + "</p></article>"), (7, "http://e.example", "a < b <p> c")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id or 0, r.text) for r in found)
    assert texts == [(0, "one\ntwo"), (1, ""), (2, ""), (3, "plain & text only"), (3, "plain & text only"), (5, ""),
                     (6, ("word " * 100_000).strip()), (7, "a < b\nc")]
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def text_of(html: str) -> str:
    page = read_page(html)
    best, _ = best_container(page)
    return text_at(page, page.paths[best or 0])


@pytest.mark.parametrize("names", ["content has-sidebar", "page-with-sidebar", "post social-post", "article-share story", "no-comments entry"])
def test_class_names_that_only_mention_furniture(names):
    story = "Long story text. " * 20
    page = (f"<body><div class='top-menu'>Menu</div><div class='{names}'><header><h1>Title</h1></header><p>{story}</p>"
            f"<div class='post-sidebar'>More</div></div><div class='comment-list'>{'A long comment. ' * 40}</div></body>")
    assert text_of(page) == f"Title\n{story.strip()}"


def test_site_header_goes():
    assert text_of("<body><header><h1>Site</h1></header><div class=post><p>Story text</p></div>") == "Story text"
    assert text_of("<div class=page><header><h1><a href=/>Site</a></h1></header><p>Story text</p></div>") == "Story text"


@pytest.mark.parametrize("page", [
    "<div>" * 20_000 + "text", "<div class=a><p>x" * 20_000, "<div>" * 20_000 + "</td>" * 20_000 + "text",
    "<a href=\"" * 100_000, "<a href='x\">y" * 80_000, "<p title='" + "a=" * 500_000, "<p x=" + "a" * 1_000_000 + ">text", "<" * 1_000_000,
    "<a" * 500_000, "<!" * 500_000, "<a x='>' " * 120_000, "<!--" * 250_000, "&" * 1_000_000, "</p" * 300_000 + ">", "<li>" * 250_000])
def test_broken_markup_takes_linear_time(page):
    start = time.process_time()
    text_of(page)
    assert time.process_time() - start < 2


def test_votes_equal_a_plain_replay(spark):
    """Made-up pages of several hosts; the vote is counted again from the pages' own choices."""
    rng = random.Random(2)
    layouts = ["<div class=story>{}</div><div class=box>{}</div>", "<div class=box><div class=story>{}</div></div><p>{}</p>"]
    rows = [(i, f"http://h{i % 7}.example/{i}", rng.choice(layouts).format(*("<p>" + "word " * rng.randint(1, 60) + "</p>" for _ in range(2))))
            for i in range(300)]
    votes: dict = {}
    for _, url, html in rows:
        page = read_page(html)
        best, score = best_container(page)
        host = votes.setdefault(url.split("/")[2], {})
        if best:
            host[page.paths[best]] = host.get(page.paths[best], 0) + score
    winner = {host: max(paths, key=lambda p: (paths[p], p)) for host, paths in votes.items()}
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()
    assert {r.page_id: r.text for r in found} == {i: text_at(read_page(html), winner[url.split("/")[2]]) for i, url, html in rows}
