"""Per-record helpers: WARC decoding, link resolution, titles."""

import gzip

from crawlframe.functions import html, warc


def _record(http: bytes, wtype: str = "response", uri: str = "https://a.example.edu/x") -> bytes:
    head = (f"WARC/1.0\r\nWARC-Type: {wtype}\r\nWARC-Target-URI: {uri}\r\n"
            f"Content-Length: {len(http)}\r\n\r\n").encode()
    return gzip.compress(head + http + b"\r\n\r\n")


def test_decode_plain_response():
    rec = _record(b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>x</title>")
    d = warc.decode_record(rec)
    assert d["error"] is None and d["status"] == 200 and d["payload"] == b"<title>x</title>"
    assert d["target_uri"] == "https://a.example.edu/x"


def test_decode_chunked_and_gzip_body():
    body = gzip.compress(b"hello world")
    chunked = b"%x\r\n" % len(body) + body + b"\r\n0\r\n\r\n"
    rec = _record(b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n" + chunked)
    d = warc.decode_record(rec)
    assert d["status"] == 404 and d["payload"] == b"hello world"


def test_decode_failures_are_reported():
    rec = _record(b"HTTP/1.1 200 OK\r\n\r\nabc")
    assert warc.decode_record(rec[:-10])["error"] == "decode"
    assert warc.decode_record(gzip.compress(b"not a warc record\r\n\r\n"))["error"] == "decode"
    assert warc.decode_record(rec + b"junk")["error"] == "decode"
    revisit = warc.decode_record(_record(b"", wtype="revisit"))
    assert revisit["warc_type"] == "revisit" and revisit["payload"] is None


def test_inspect_record():
    assert warc.inspect_record(_record(b"x", wtype="request")) == ("request", False)
    assert warc.inspect_record(b"\x1f\x8b garbage")[1] is True


BASE = "https://www.alpha.edu/dept/cs/index.html?x=1"


def test_resolve_cases():
    cases = {
        "../x": "https://www.alpha.edu/dept/x",
        "?p=2": "https://www.alpha.edu/dept/cs/index.html?p=2",
        "#top": "https://www.alpha.edu/dept/cs/index.html?x=1#top",
        "/a/../b": "https://www.alpha.edu/b",
        "//cdn.example.org/a": "https://cdn.example.org/a",
        "mailto:a@b.edu": "mailto:a@b.edu",
        "javascript:void(0)": "javascript:void(0)",
    }
    for ref, want in cases.items():
        assert html.resolve(BASE, ref) == want, ref
    assert html.outlinks(["", "  ", "http://[bad/", " ../x "], BASE) == ["https://www.alpha.edu/dept/x"]


def test_title_and_links():
    page = ("<html><head><TITLE>  A &amp; B  </TITLE><title>second</title></head><body>"
            "<!-- <a href='/hidden'>x</a> --><script>var s='<a href=\"/js\">';</script>"
            "<a href='/one'>1</a><a href=\"/two?a=1&amp;b=2\">2</a><a>none</a></body></html>")
    p = html.parse_page(page)
    assert p.title == "A & B"
    assert p.hrefs == ["/one", "/two?a=1&b=2"]
    assert html.parse_page("<html><body>no title</body></html>").title is None


def test_charset_decoding():
    latin = "<meta charset='iso-8859-1'><title>caf\xe9</title>".encode("latin-1")
    assert "café" in html.decode_payload(latin, None)
    assert "café" in html.decode_payload("<title>café</title>".encode("latin-1"), "text/html; charset=ISO-8859-1")
