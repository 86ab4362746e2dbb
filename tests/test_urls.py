"""URL column functions against hand-written cases and a brute-force canonical form."""

import re

import pytest
from pyspark.sql import functions as F

from crawlframe.functions import urls


HOST_CASES = [
    ("https://WWW.Example.EDU/a", "www.example.edu", "edu", "www.example.edu"),
    ("http://u:p@h.example.gov:8080/x", "u:p@h.example.gov:8080", "", "h.example.gov"),
    ("HTTP://X.EDU/", "", "", "x.edu"),
    ("http://x.edu?q=1", "x.edu?q=1", "", "x.edu"),
    ("http://a_b.example.edu/", "a_b.example.edu", "edu", "a_b.example.edu"),
    ("http://example.edu/a b", "example.edu", "edu", "example.edu"),
    ("http://10.0.0.12/", "10.0.0.12", "12", "10.0.0.12"),
    ("http://[::1]:80/", "[::1]:80", "", "::1"),
    ("http://[bad/", "[bad", "", ""),
    ("mailto:x@y.edu", "", "", ""),
]


def test_authority_and_host(spark):
    df = spark.createDataFrame([(c[0],) for c in HOST_CASES], "url string")
    got = {r.url: (r.a, r.t, r.h) for r in df.select(
        "url", urls.authority("url").alias("a"), urls.authority_tld("url").alias("t"),
        urls.host("url").alias("h")).collect()}
    for url, a, t, h in HOST_CASES:
        assert got[url] == (a, t, h), url


def _dots(path):
    out = []
    segs = path.split("/")[1:]
    for i, s in enumerate(segs):
        last = i == len(segs) - 1
        if s == "..":
            if out:
                out.pop()
            if last:
                out.append("")
        elif s == ".":
            if last:
                out.append("")
        else:
            out.append(s)
    return "/" + "/".join(out)


def canonical_reference(url):
    """Plain-Python statement of the canonical form, for comparison."""
    if "://" not in url:
        return url
    scheme, rest = url.split("://", 1)
    scheme = scheme.lower()
    m = re.match(r"^([^/?#]*)", rest)
    auth = m.group(1)
    after = rest[len(auth):]
    after = after.split("#", 1)[0]
    path, _, query = after.partition("?")
    has_q = "?" in after
    hostport = auth.rsplit("@", 1)[-1]
    hm = re.match(r"^(\[[^\]]*\]|[^:]*)", hostport)
    host = hm.group(1)
    port = hostport[len(host):]
    host = host.lower()
    if host.endswith("."):
        host = host[:-1]
    if (scheme == "http" and port == ":80") or (scheme == "https" and port == ":443"):
        port = ""
    path = "/" if path == "" else (_dots(path) if path.count("/") >= 1 else path)
    out = f"{scheme}://{host}{port}{path}" + (f"?{query}" if has_q else "")
    return re.sub(r"%([0-9a-fA-F]{2})", lambda mm: "%" + mm.group(1).upper(), out)


ODD_URLS = [
    "HTTP://Www.Example.EDU:80/a/./b/../c?x=%2f#frag",
    "https://user:pw@host.example.org.:443",
    "https://host.example.org:8443/a/b/..",
    "http://h.example.net/%7euser/./",
    "http://[::1]:80/x/../y",
    "mailto:someone@example.org",
    "https://h.example.com/a//b/./c/%c3%a9?q=1&p=2",
]


def test_canonical_matches_reference(spark, sf001):
    from crawlframe.sources import tables

    idx = tables.load_index(spark, sf001).select("url").distinct()
    extra = spark.createDataFrame([(u,) for u in ODD_URLS], "url string")
    df = idx.unionByName(extra).select("url", urls.canonical_url("url").alias("c"))
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.c == canonical_reference(r.url), r.url


def test_canonical_is_idempotent(spark):
    df = spark.createDataFrame([(u,) for u in ODD_URLS], "url string")
    once = df.select(urls.canonical_url("url").alias("u"))
    twice = once.select("u", urls.canonical_url("u").alias("v"))
    assert all(r.u == r.v for r in twice.collect())


@pytest.mark.parametrize("a,b", [("HTTP://X.Example.EDU/p", "http://x.example.edu/p")])
def test_scheme_and_host_case_share_canonical(spark, a, b):
    df = spark.createDataFrame([(a,), (b,)], "url string").select(urls.canonical_url("url").alias("c"))
    assert len({r.c for r in df.collect()}) == 1
