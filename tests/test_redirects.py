"""Redirect chains on made-up captures."""

from crawlframe.operators import redirects


def test_long_chains_loops_and_missing_ends(spark):
    chain = [("c", f"u{i}", 301, f"u{i + 1}") for i in range(1000)] + [("c", "u1000", 200, None)]
    other = [("c", "self", 302, "self"), ("c", "a", 302, "b"), ("c", "b", 302, "a"), ("c", "into", 302, "a"), ("c", "gone", 301, "nowhere"),
             ("d", "u0", 301, "u1"), ("d", "empty", 301, "")]
    answers = spark.createDataFrame(chain + other, "crawl string, url string, status int, redirect string")
    found = {(r.crawl, r.url): tuple(r)[2:] for r in redirects.follow_redirects(answers).collect()}
    want = {("c", f"u{i}"): ("resolved", 1000 - i, "u1000", 200) for i in range(1000)}
    want |= {("c", u): ("loop", None, None, None) for u in ("self", "a", "b", "into")}
    want |= {("c", "gone"): ("not_captured", 1, "nowhere", None), ("d", "u0"): ("not_captured", 1, "u1", None),
             ("d", "empty"): ("not_captured", 1, "", None)}
    assert found == want
    assert redirects.follow_redirects(answers.limit(0)).count() == 0


def test_links_end_at_the_latest_capture_of_their_page(spark):
    captures = spark.createDataFrame([
        ("http://a.org/live", 1, 404, None), ("http://A.org/live#top", 2, 200, None), ("http://a.org/gone", 1, 410, None),
        ("http://a.org/moved", 1, 301, "http://a.org/gone"), ("http://a.org/lost", 1, 301, "http://b.org/"),
        ("http://a.org/round", 1, 302, "http://a.org/round"), ("http://a.org/odd", 1, 304, None), ("http://a.org/live", 1, 404, None),
    ], "url string, second long, fetch_status int, fetch_redirect string").selectExpr(
        "'c' AS crawl", "'warc' AS subset", "url", "timestamp_seconds(second) AS fetch_time", "fetch_status", "fetch_redirect",
        "'f' AS warc_filename", "0L AS warc_record_offset")
    want = {"http://a.org/live": ("live", "http://A.org/live#top", 200), "http://a.ORG/live#part": ("live", "http://A.org/live#top", 200),
            "http://a.org/gone": ("dead", "http://a.org/gone", 410), "http://a.org/moved": ("dead", "http://a.org/gone", 410),
            "http://a.org/lost": ("unknown", "http://b.org/", None), "http://a.org/round": ("loop", None, None),
            "http://a.org/odd": ("unknown", "http://a.org/odd", 304), "http://c.org/": ("unknown", None, None)}
    links = spark.createDataFrame([("p", u) for u in want] * 2 + [("q", "http://c.org/")], "url string, dst_url string")
    found = {(r.url, r.dst_url): (r.state, r.final_url, r.final_status) for r in redirects.check_links(links, captures).collect()}
    assert found == {("p", u): end for u, end in want.items()} | {("q", "http://c.org/"): want["http://c.org/"]}
    assert redirects.check_links(links, captures.limit(0)).where("state = 'unknown'").count() == len(want) + 1
