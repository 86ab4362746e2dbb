"""Cases that once gave wrong results, each on a few made-up rows."""

import gzip

import pytest
from pyspark.sql import functions as F

from crawlframe.functions import html, urls, warc
from crawlframe.operators import index, index_stats
from crawlframe.plans import archive_jobs, curation
from crawlframe import schemas
from crawlframe.sources import versions


def response(body: bytes, headers: bytes = b"") -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n" + body
    return gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\n\r\n" + block, 1)


def test_a_large_record_decodes():
    body = b"x" * (65 << 20)
    assert warc.decode_record(response(body))["payload"] == body


@pytest.mark.parametrize("headers", [b"Transfer-Encoding: chunked\r\n", b"Content-Encoding: gzip\r\n"])
def test_a_body_stored_plain_stays(headers):
    done = warc.decode_record(response(b"<p>plain", headers))
    assert (done["payload"], done["error"]) == (b"<p>plain", None)


def test_charset_far_down_and_codecs_that_are_not_for_text():
    page = b"<!--" + b"-" * 5000 + b"--><meta charset=iso-8859-1><p>caf\xe9"
    assert html.decode_payload(page, None).endswith("café")
    assert html.decode_payload("é".encode(), "text/html; charset=hex") == "é"


def test_script_links_have_no_host(spark):
    rows = spark.createDataFrame([("javascript:open('http://x.org/a')",), ("//y.org/b",), ("http://z.org",)], "u string")
    assert [r[0] for r in rows.select(urls.link_host("u")).collect()] == ["", "y.org", "z.org"]


def test_times_are_utc_when_the_clock_goes_back(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.range(2).select(F.timestamp_seconds(F.lit(1730613000) + F.col("id") * 3600).alias("t"))
        assert [r[0] for r in rows.select(index.utc_compact("t")).collect()] == ["20241103055000", "20241103065000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_top_domains_are_exact_counts(spark):
    rows = [("c", "warc", f"d{i % 7}.org") for i in range(100)] + [("c", "robotstxt", "d1.org"), ("c", "warc", None)]
    df = spark.createDataFrame(rows, "crawl string, subset string, url_host_registered_domain string")
    found = [(r.domain, r.est) for r in index_stats.approx_top_domains(df, 3).collect()]
    assert sorted(found) == [("d0.org", 15), ("d1.org", 15), ("d2.org", 14)]


def test_overlapping_records_are_not_contiguous(spark, tmp_path):
    record = response(b"x")
    rows = [("f", 0, 10, record), ("f", 5, 5, record), ("f", 10, 10, record), ("g", 0, 10, record), ("g", 10, 5, record)]
    spark.createDataFrame(rows, "warc_filename string, record_offset long, record_length long, record binary").write.parquet(
        str(tmp_path / "warc_records.parquet"))
    found = {r.warc_filename: r.contiguous for r in archive_jobs.archive_file_stats(spark, str(tmp_path)).collect()}
    assert found == {"f": False, "g": True}


def test_merging_moves_a_page_whose_language_changed(spark, tmp_path):
    def page(time, lang, crawl="A"):
        values = {"url": "u", "crawl": crawl, "tld": "edu", "lang": lang, "timestamp": time, "warc_filename": "f", "offset": 1}
        return spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schemas.CURATED.fields])

    table = str(tmp_path / "curated")
    versions.replace_crawls(page("1", "fr").union(page("1", "fr", "B")), table, ["crawl", "tld", "lang"])
    for _ in range(2):
        curation.merge_curated(spark, table, page("2", "en"))
        assert sorted((r.crawl, r.lang) for r in versions.read(spark, table, schemas.CURATED).collect()) == [("A", "en"), ("B", "fr")]
