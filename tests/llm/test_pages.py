"""Archives and main texts of web pages that the tests make up."""

import base64
import hashlib

from learnlytics.llm import page_text, warc

PAGES = [(1, "http://a.example/1", "<p>same</p>"), (2, "http://a.example/2\r\nx", "<p>same</p>"), (3, None, None), (4, "http://a.example/4", ""),
         (5, "http://b.example/5", "é" * 100_000), (None, "http://b.example", "<p>no id</p>"), (2, "http://a.example/2", "<p>same</p>")]


def test_archives_give_back_what_was_written(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")
    rows = warc.archive_pages(pages).collect()
    assert len(rows) == len(PAGES)
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in rows}
    assert kinds == {(1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None), (None, "response", None)}
    for r in rows:
        payload = next((p[2] or "" for p in PAGES if p[0] == r.page_id)).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_any_ranges_read_each_record_once(spark, tmp_path):
    # Stored blocks of random bytes hold the signature of gzip by chance and by intent.
    pages = spark.createDataFrame([(k, f"http://x.example/{k}", f"{k} \x1f\x8b\x08 " * (k % 50), None) for k in range(300)], "page_id long, url string, html string, refers_to long")
    archives = warc.write_archives(pages, str(tmp_path / "archives"), archive_bytes=20_000)
    assert archives.count() > 1
    for size in (100, 7_001, 1 << 20):
        rows = warc.read_archives(archives, size).collect()
        assert sorted((r.page_id, r.payload.decode()) for r in rows) == [(k, f"{k} \x1f\x8b\x08 " * (k % 50)) for k in range(300)]


def page(article: str, box: str = "Follow us on the net", k: int = 0) -> str:
    return (f"<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><header><h1>Site</h1></header><nav><ul><li>Home<li>{k}</ul></nav>"
            f"<div><div class=q7>{box}</div><h1>Title {k}</h1>{article}</div><div id='comments'><p>Nice!</p></div><footer>&copy; {k}</footer></body></html>")


def test_recurring_subtrees_go_and_articles_stay(spark):
    own = [(k, f"http://a.example/{k}", page(f"<p>Text &amp; <b>b</b>old\n {k}<p>Two<br>lines", k=k)) for k in range(8)]
    copies = [(100 + k, f"http://c.example/{k}", page("<div><p>Copied</p></div>", f"box {k}")) for k in range(8)]
    odd = [(200, None, None), (201, "x", "plain & text"), (202, "http://b.example", "<article><p>a</p><aside>b</aside><p hidden>c</p></article><div>d</div>"), (203, "", "<p>cut <a hr")]
    rows = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(own + copies + odd, "page_id long, url string, html string")).collect()}
    assert all(rows[k] == f"Title {k} Text & bold {k} Two lines" for k in range(8))
    assert all(rows[100 + k] == f"box {k} Title 0 Copied" for k in range(8))
    assert [rows[k] for k in range(200, 204)] == ["", "plain & text", "a", "cut"]


def texts(spark, pages: dict) -> dict:
    rows = spark.createDataFrame([(k, f"http://s.example/{k}", html) for k, html in pages.items()], "page_id long, url string, html string")
    return {r.page_id: r.text for r in page_text.extract_main_text(rows).collect()}


def main_text(html: str) -> str:
    return page_text.without_templates(page_text.parse_page(html)[2], [])


def test_notices_inside_articles_go_if_they_recur(spark):
    found = texts(spark, {k: f"<article><h1>Title {k}</h1><p>Story {k}</p><p>Subscribe for more</p><p>End {k}</p></article>" for k in range(12)})
    assert found == {k: f"Title {k} Story {k} End {k}" for k in range(12)}
    few = texts(spark, {k: f"<article><h1>Title {k}</h1><p>Story {k}</p><p>Subscribe for more</p></article>" for k in range(4)})
    assert few == {k: f"Title {k} Story {k} Subscribe for more" for k in range(4)}


def test_headings_go_only_with_their_sections(spark):
    box = "<h2>Newsletter</h2><div>Write to us</div>"
    recipes = {k: f"<article><h1>Dish {k}</h1><div><h2>Ingredients</h2></div><ul><li>Salt</li><li>{k} eggs</li></ul>{box}<h2>Method</h2><h3>First</h3><p>Stir {k}</p></article>"
               for k in range(12)}
    assert texts(spark, recipes) == {k: f"Dish {k} Ingredients Salt {k} eggs Method First Stir {k}" for k in range(12)}


def test_a_line_in_some_articles_stays_on_small_and_large_hosts(spark):
    for size in (24, 300):
        pages = {k: f"<article><h1>Title {k}</h1><p>Story {k}</p>{'<p>That was all</p>' * (k % 2)}<p>Subscribe</p></article>" for k in range(size)}
        assert texts(spark, pages) == {k: f"Title {k} Story {k}" + " That was all" * (k % 2) for k in range(size)}


def test_only_whole_names_mark_what_is_not_the_article():
    for start in ('<div class="layout has-sidebar">', '<article class="post category-social tag-search">', '<section id="related-work">'):
        assert main_text(f"{start}<h1>Title</h1><p>Story") == "Title Story"
    assert main_text('<p>A long story</p><div class="box sidebar">Links</div><div id=comments>Nice, and longer than the story is</div>') == "A long story"
    assert main_text('<nav>Home</nav><form id=search><h1>Title</h1><p>Story</p></form><div class=widget>Links</div>') == "Title Story"
    assert main_text("<p>By me</p><div class=widget><p>The story has most of the text</div>") == "By me The story has most of the text"


def test_a_box_goes_however_many_pages_its_host_has(spark):
    pages = {k: f"<h1>Title {k}</h1><p>Story {k}</p>" + "<div>Box</div>" * (k < 5) for k in range(400)}
    assert texts(spark, pages) == {k: f"Title {k} Story {k}" for k in range(400)}


def test_teasers_in_articles_do_not_replace_the_story(spark):
    cards = "".join(f"<article><h3>Other {k}</h3></article>" for k in range(3))
    assert main_text(f"<main><h1>Title</h1><p>The story is here</p></main>{cards}") == "Title The story is here"
    assert main_text(f"<div><h1>Title</h1><p>The story is here</p></div>{cards}").startswith("Title The story is here")
    found = texts(spark, {k: f"<div><h1>Title {k}</h1><p>Story {k}</p></div>{cards}" for k in range(6)})
    assert found == {k: f"Title {k} Story {k}" for k in range(6)}


def test_elements_without_end_tags_do_not_hide_the_text():
    assert main_text("<head><title>t</title><meta charset=utf-8><h1>Title</h1><p>Story") == "Title Story"
    for tag in ("button", "svg", "object", "select", "noscript"):
        assert main_text(f"<body><h1>Title</h1><div><{tag}>x</div><p>Story</p><{tag}>y<p>More</p><{tag}>z</{tag}></body>") == "Title Story More"
    assert main_text("<p>One <svg><title>icon</title><g></g></svg>two <button><div>x</div></button>three</p>") == "One two three"
    assert main_text("<div><button>x<div>y</div></div><p>Story</p>") == "y Story"


def test_a_long_notice_does_not_stand_for_the_content(spark):
    notice = "<div>All rights reserved, and many more words than any item has</div>"
    for start in ("", "<header><h1>Site</h1></header>"):
        found = texts(spark, {k: f"{start}<p>Item {k}</p>{notice}<div>Another notice of the same site</div>" for k in range(6)})
        assert {k: t.removeprefix("Site ") for k, t in found.items()} == {k: f"Item {k}" for k in range(6)}
