"""Web archives by round trip, and main text of hand-made pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from hhreach.llm import archives, extraction

PAGES = "page_id long, url string, html string, part string, sha1 string"


def _table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], PAGES)


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


ROWS = [(5, "http://a.example/ä b", "<p>same</p>"), (2, None, "<p>same</p>"), (9, "http://c.example", "<p>same</p>"),
        (3, "http://d.example", None), (4, "http://e.example", ""), (7, "http://f.example", "WARC/1.1\r\n\r\nnot a record é"),
        (8, "http://g.example", "long " * 200_000)]


def test_archive_round_trip(spark, out_dir):
    manifest = archives.write_archive(_table(spark, ROWS), out_dir, shard_bytes=1000, range_bytes=2000).collect()
    found = {tuple(row)[:5] for row in archives.read_archive(spark, out_dir).collect()}
    first = {"<p>same</p>": 2, "": 3}
    assert found == {(i, len((html or "").encode()), _digest(html), "revisit" if first.get(html or "", i) < i else "response",
                      first[html or ""] if first.get(html or "", i) < i else None) for i, _, html in ROWS}
    assert sum(row["n_records"] for row in manifest) == len(ROWS)
    ids = []
    for row in sorted(manifest, key=lambda row: row["file"]):
        data = open(os.path.join(out_dir, row["file"]), "rb").read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (row["n_bytes"], row["sha256"])
        ids += [int(line.split(b":")[-1].rstrip(b">\r\n")) for line in gzip.decompress(data).splitlines()
                if line.startswith(b"WARC-Record-ID")]
    assert ids == sorted(row[0] for row in ROWS)


def test_same_pages_give_the_same_shards(spark, tmp_path):
    shards = []
    for number, rows in enumerate((ROWS, ROWS[::-1])):
        manifest = archives.write_archive(_table(spark, rows).repartition(1 + 3 * number), str(tmp_path / str(number)), range_bytes=2000)
        shards.append({tuple(row) for row in manifest.collect()})
    assert shards[0] == shards[1]


def test_many_shards_are_read_by_several_tasks(spark, out_dir):
    draw = random.Random(5)
    pages = _table(spark, [(i, "u", "".join(draw.choices("abcdefghij", k=3000))) for i in range(40)])
    assert archives.write_archive(pages, out_dir, range_bytes=3000).count() >= 20
    tasks = archives.read_archive(spark, out_dir).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks >= min(4, spark.sparkContext.defaultParallelism)


def test_repeated_rows_and_rows_without_id_are_stored(spark, out_dir):
    archives.write_archive(_table(spark, [(1, "u", "x"), (1, "u", "x"), (None, "u", "x")]), out_dir)
    found = [(row["page_id"], row["record_type"]) for row in archives.read_archive(spark, out_dir).collect()]
    assert sorted(found, key=str) == [(1, "response"), (1, "response"), (None, "response")]


def test_damaged_shard_stops_the_reader(spark, out_dir):
    row = archives.write_archive(_table(spark, [(1, "u", "payload")]), out_dir).first()
    path = os.path.join(out_dir, row["file"])
    data = gzip.decompress(open(path, "rb").read()).replace(b"payload", b"changed", 1).replace(b"\r\n\r\npayload", b"\r\n\r\nchanged")
    with open(path, "wb") as out:
        out.write(gzip.compress(data))
    with pytest.raises(Exception, match="damaged payload"):
        archives.read_archive(spark, out_dir).collect()


ARTICLE = """<!DOCTYPE html><html><head><title>Title</title><style>p {color: red}</style></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for all our readers.</div>
<article><h1>A  headline</h1><p>First paragraph with <b>bold</b> words &amp; an entity,
 on two lines.</p><script>var x = "<p>no text</p>";</script><aside>Read also this other story.</aside>
<p>Second paragraph&nbsp;of the text, with several more words in it.</p></article>
<div id="comments"><p>A reader says that this is a fine text.</p></div><footer>All rights reserved by the owner.</footer></body></html>"""
TEXT = "A headline\nFirst paragraph with bold words & an entity, on two lines.\nSecond paragraph of the text, with several more words in it."


def test_main_text_of_pages(spark):
    plain = ARTICLE.replace("<article>", '<div class="post">').replace("</article>", "</div>")
    rows = [(1, "u", ARTICLE), (2, None, None), (3, "u", ""), (4, "u", "<nav>Home News</nav>"), (5, "u", plain), (1, "u", ARTICLE),
            (6, "u", "<article>" + "<p>Many words stand in this paragraph.</p>" * 20_000 + "</article>"), (None, "u", "<p>Words without an id.")]
    pages = _table(spark, rows)
    found = extraction.extract_text(pages, extraction.learn_weights(pages)).collect()
    assert len(found) == len(rows)
    texts = {row["page_id"]: row["text"] for row in found}
    assert all(row["n_chars"] == len(row["text"]) for row in found)
    assert texts[1] == texts[5] == TEXT
    assert texts[2] == texts[3] == texts[4] == ""
    assert texts[6] == "\n".join(["Many words stand in this paragraph."] * 20_000)
    assert texts[None] == "Words without an id."


def test_long_boxes_inside_an_article_cost_no_text():
    box = "<aside><p>" + "Other stories that readers liked. " * 40 + "</p></aside>"
    opening, body, ending = "A short opening of the text.", "The body of the text has some more words. " * 5, "A short ending."
    page = f"<nav>Home</nav><div><p>{opening}</p>{box}<p>{body}</p>{box.replace('aside', 'form')}<p>{ending}</p></div>"
    for weights in (extraction.RegionWeights(), extraction.fit_weights([ARTICLE])):
        assert extraction.main_text(page, weights) == f"{opening}\n{body.strip()}\n{ending}"


@pytest.mark.parametrize("start, end", [
    ('<article class="post has-sidebar">', "</article>"), ('<main class="no-comments">', "</main>"),
    ('<div id="content" class="with-header">', "</div>"), ('<article class="widget">', "</article>"),
    ('<div class="social"><p></p><article>', "</article></div>")])
def test_class_names_of_an_article_cost_no_text(start, end):
    page = (f'<div class="site-header">Name of the site</div>{start}<div class="entry-header"><h1>The headline</h1></div>'
            f'<p>Some words of the article, and some more.</p>{end}<div class="sidebar-left"><p>Words beside it.</p></div>'
            '<div id="comments" class="comments-area"><article class="comment"><p>A reader answers.</p></article></div>')
    assert extraction.main_text(page, extraction.RegionWeights()) == "The headline\nSome words of the article, and some more."


def test_header_classes_inside_an_article_are_text():
    page = '<div class="header">Site</div><article><div class="header"><h1>The headline</h1></div><p>Some words of the article.</p></article>'
    assert extraction.main_text(page, extraction.RegionWeights()) == "The headline\nSome words of the article."


@pytest.mark.parametrize("start", [
    "<html><head><title>Title</title><meta charset=utf-8><style>p {color: red}</style><body>", "<head><title>Title</title>\n<link rel=icon>",
    "<head><title>Title</title></head>", '<body><svg width="10" viewBox="0 0 1 1"/>', "<body><svg><path d='M0'/><text>Label</text></svg>",
    "<body><svg><path d='M0'>", "<body><select><option>", "<body><svg/><svg><text>Label</text></svg>"])
def test_text_after_elements_without_end_tag(start):
    page = f"{start}<p>Some words of the article.</p><svg/><p>And some more words.</p>"
    assert extraction.main_text(page, extraction.RegionWeights()) == "Some words of the article.\nAnd some more words."


def test_many_elements_without_end_tag_are_read_once():
    page = "<svg><p>word word word</p>" * 50_000
    assert extraction.main_text(page, extraction.RegionWeights()).count("word") == 150_000


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize("name", ["topnav", "legal", "trending", "reader-replies"])
def test_text_beside_a_marked_article_is_left_out(tag, name):
    """No list of names decides this: the article's words outweigh those beside it."""
    beside = f'<{tag} class="{name}"><p>Some words that stand beside the article, and many more of them.</p></{tag}>'
    page = f"<body>{beside}<article><h1>The headline</h1><p>Some words of the article.</p></article>{beside * 3}</body>"
    for weights in (extraction.RegionWeights(), extraction.fit_weights([ARTICLE])):
        assert extraction.main_text(page, weights) == "The headline\nSome words of the article."


def test_lists_of_links_beside_unmarked_text_are_left_out():
    links = "<ul>" + '<li><a href="/x">Another story that readers liked</a></li>' * 8 + "</ul>"
    page = f'<div>{links}</div><div><p>Some words of the text, with <a href="/y">a link</a> in them.</p><p>And some more words.</p></div>{links}'
    assert extraction.main_text(page, extraction.RegionWeights()) == "Some words of the text, with a link in them.\nAnd some more words."


@pytest.mark.parametrize("page", [
    '<p class="a>Some words', '<p class="a>Some words</p>', '<p class="a>Some words</p><p class="b"></p>', "<p title='it's'>Some words</p>",
    '<p data-html="<b>no</b> text">Some words</p>', '<p title="1 > 0">Some words</p>', '<p>Some words</p><p class="cut off', "<p>Some words</p><!-- cut off"])
def test_broken_tags_leave_no_markup(page):
    assert extraction.main_text(page, extraction.RegionWeights()) == "Some words"


@pytest.mark.parametrize("part", ["a <b ", '<b " > ', "<p class='x\" >a ", "<!-- ", "<script ", '<a b="'])
def test_broken_pages_take_linear_time(part):
    start = time.perf_counter()
    extraction.main_text(part * (1_000_000 // len(part)), extraction.RegionWeights())
    assert time.perf_counter() - start < 10


def test_best_stretch_equals_search_over_all_stretches():
    draw = random.Random(6)
    for _ in range(300):
        scores = [draw.choice([-3.0, -1.0, 0.0, 1.0, 2.0, 5.0]) for _ in range(draw.randint(0, 30))]
        start, end = extraction.best_stretch(scores)
        best = max((sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)), default=0.0)
        assert sum(scores[start:end]) == max(best, 0.0)
