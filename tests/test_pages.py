"""Text blocks, main text and curation on pages and records made up for the test."""

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.functions import boilerplate, html, warc
from crawlframe.operators import pages

STOPS = ["the", "and", "of", "to", "in"]
GOOD = "the cat and the dog went to the end of the road in the rain " * 4
NEAR = "the cat and the dog went to the end of the road and then home again in the rain"


def record(body: str, kind="response", headers="Content-Type: text/html; charset=utf-8") -> bytes:
    http = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n{body}".encode()
    return gzip.compress(b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Target-URI: https://a.edu/x/y\r\n\r\n" % kind.encode() + http)


def blocks(page):
    return [tuple(b) for b in html.parse_page(page).blocks]


@pytest.mark.parametrize("page, found", [
    ("a<p>b</p>c<br>d<br> <b></b> <br>e", [("a", False, 0), ("b", False, 0), ("c d", False, 0), ("e", False, 0)]),
    ("<h2> A  &amp;\n <i>B</i> </h2>x", [("A & B", True, 0), ("x", False, 0)]),
    ("<p>see <a href=x>the  map </a> now", [("see the map now", False, 8)]),
    ("<p>see<a> the map</a></p>", [("see the map", False, 8)]),
    ("<div><a href=x>open</div><p>after", [("open", False, 4), ("after", False, 0)]),
    ("<a href=x><div>one</div><div>two</div></a>", [("one", False, 3), ("two", False, 3)]),
    ("<a>one <a>two</a> three", [("one two three", False, 7)]),
    ("<!-- no --><title>t</title><p>a<script>'</p>'</script>b<select><option>c</select>d<textarea><p>e</textarea>f", [("abdf", False, 0)]),
    ("<title>t</title><svg><title>more</title></svg>x", [("x", False, 0)]),
])
def test_blocks(page, found):
    assert blocks(page) == found


def kept(*page):
    """Which of the (text, heading, linked) blocks are main text."""
    text = pages.main_texts([[html.Block(*b) for b in page]], frozenset(STOPS), boilerplate.Limits())[0].split("\n")
    return [b[0] in text for b in page]


def block(text, heading=False, linked=0):
    return text.strip(), heading, linked


def test_blocks_take_their_class_from_their_neighbours():
    good, near, short, bad = block(GOOD), block(NEAR), block("So."), block("menu", False, 4)
    title = block("Title", True)
    assert kept(good, short, bad) == [True, False, False]
    assert kept(good, short, near, bad) == [True, True, True, False]
    assert kept(short, good) == [False, True]
    assert kept(bad, near, bad) == [False, False, False]
    assert kept(title, good) == [True, True]
    assert kept(title, block("x" * 150 + " b c"), good) == [True, False, True]
    assert kept(title, block("x" * 250 + " b c"), good) == [False, False, True]
    assert kept(block("\N{COPYRIGHT SIGN} " + GOOD), good)[0] is False
    assert kept(good, short, good) == [True] * 3


def test_pages_are_classed_apart():
    page = [html.Block(*block(x)) for x in ("So.", GOOD)]
    assert pages.main_texts([page, [], page[:1], page], frozenset(STOPS), boilerplate.Limits()) == [GOOD.strip(), "", "", GOOD.strip()]


def test_text_blocks_have_densities(spark):
    rows = [("f", 0, record("<p>The cat <a href=z>and</a> dog</p>")), ("f", 1, record("<p>x", headers="Content-Type: text/plain")),
            ("f", 2, record("", "revisit")), ("f", 3, b"junk"), ("f", 4, record("", headers="Content-Type: TEXT/HTML"))]
    frame = spark.createDataFrame(rows, "warc_filename string, record_offset long, record binary")
    found = [tuple(r) for r in pages.text_blocks(frame, STOPS).collect()]
    assert found == [("f", 0, 0, "The cat and dog", False, 3 / 15, 0.5)]


def test_codecs_that_cannot_decode_count_as_unknown():
    assert html.decode_payload("é".encode(), "text/html; charset=idna") == "é"


def test_a_range_may_end_within_the_next_record():
    first, info = record("<p>one"), gzip.compress(b"WARC/1.0\r\nWARC-Type: metadata\r\n\r\nx")
    assert warc.decode_range(first + info[:9])["payload"] == b"<p>one"
    assert warc.decode_range(info + first)["payload"] == b"<p>one"
    assert warc.decode_range(info + first[:-9])["warc_type"] == "metadata"
    assert warc.decode_range(first[:-9])["error"] == warc.decode_range(b"")["error"] == "decode"


def test_curated_rows_of_every_outcome(spark):
    good = record(f"<title> T </title><p>{GOOD}</p><a href=../z>z</a>")
    stored = [("f", 0, len(good), good), ("f", 500, 9, b"not a zip"), ("g", 0, 5, record("", "revisit")), ("g", 9, 5, record(""))]
    records = spark.createDataFrame(stored, "warc_filename string, record_offset long, record_length long, record binary")
    pointers = [("f", 0, len(good)), ("f", 0, len(good)), ("f", 0, 7), ("f", None, 7), ("f", 500, 9), ("g", 0, 5), ("g", 9, 5), (None, 0, 5)]
    rows = [(f"https://b.edu/p/q{i}", "b.edu", "edu", "C", "1", *p) for i, p in enumerate(pointers)]
    frame = spark.createDataFrame(rows, "url string, domain string, tld string, crawl string, timestamp string, "
                                        "warc_filename string, offset long, length long")
    found = {r.url[-1]: r for r in pages.curate(frame, records, STOPS).collect()}
    assert len(found) == 8
    assert [(found[i].title, found[i].text, found[i].outlinks, found[i].status) for i in "01"] == [
        ("T", GOOD.strip(), ["https://b.edu/z"], 200)] * 2
    assert all(found[i].digest is None and (found[i].title, found[i].text, found[i].outlinks) == ("", "", []) for i in "234567")
    assert found["3"].parse_errors == "missing offset/length"
    assert [bool(found[i].parse_errors) for i in "0124567"] == [False, False, True, True, False, False, True]
    assert [found[i].status for i in "256"] == [None, None, 200]


def test_many_blocks_are_classed_in_linear_time():
    import time

    page = [html.Block(*block(GOOD)), *[html.Block("short line", False, 0)] * 50_000, html.Block(*block(GOOD))]
    start = time.process_time()
    assert pages.main_texts([page], frozenset(STOPS), boilerplate.Limits())[0].count("\n") == 50_001
    assert time.process_time() - start < 1
