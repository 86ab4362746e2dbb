"""Comparison of crawls, tiers and topic fits; the rows are made up."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from crawlframe import schemas
from crawlframe.operators import comparison, reports, topics
from crawlframe.operators import pages as page_rows
from crawlframe.plans import cdx_jobs, curation

LINK = "http://{}/".format


def curated(spark, rows):
    names = ["crawl", "url", "timestamp", "domain", "text", "digest", "outlinks"]
    given = spark.createDataFrame(rows, ", ".join(f"{n} {'array<string>' if n == 'outlinks' else 'string'}" for n in names))
    return given.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CURATED.fields])


@pytest.fixture(scope="module")
def pages(spark):
    x, y = LINK("x.org"), LINK("y.org")
    return comparison.compared_pages(curated(spark, [
        ("old", "p", "1", "a", "Stale words", "d", [y, y]),
        ("old", "p", "2", "a", "The Lemma lemma", "d", [x, x, "mailto:nobody"]),
        ("old", "q", "1", "a", "lemma", "d", []),
        ("new", "p", "1", "a", "lemma proof", "d", [x, y]),
        ("new", "r", "1", None, " \n", "d", [x]),
        ("new", "s", "1", "a", "lemma lost", None, [y]),
        ("older", "p", "1", "a", "lemma", "d", [x]),
    ]), "old", "new").persist()


def test_links_are_counted_once_a_page_and_shared_by_all_pages(pages):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in comparison.link_changes(pages).collect()}
    assert found == {("a", "x.org"): (1, 1, 0.5, 1.0), ("a", "y.org"): (0, 1, 0.0, 1.0), (None, "x.org"): (0, 1, None, 1.0)}


def test_terms_are_counted_once_a_page(pages):
    found = {r.term: tuple(r)[1:] for r in comparison.term_trends(pages, ["the"], 1).collect()}
    assert found == {"lemma": (2, 1, 1.0, 1.0, 0.0), "proof": (0, 1, 0.0, 1.0, 1.0)}
    assert [r.term for r in comparison.term_trends(pages, [], 3).collect()] == ["lemma"]
    assert comparison.term_trends(pages.where("newer"), [], 1).where("old_share is null and change is null").count() == 2
    assert comparison.term_trends(pages.limit(0), []).count() == 0


def test_tiers_report_repeats_and_failures(spark):
    rows = [("s", "en", "d", 5, ["a"])] * 2 + [("s", None, None, None, []), ("l", "und", "d", 1, []), ("f", None, None, None, [])]
    given = spark.createDataFrame(rows, "tier string, lang string, digest string, length long, outlinks array<string>")
    found = {r.tier: tuple(r)[1:] for r in reports.curation_by_tier(given).collect()}
    assert found == {"s": (3, 2, 2 / 3, False, 10, 2, {"en": 2}), "l": (1, 1, 1.0, True, 1, 0, {"und": 1}), "f": (1, 0, 0.0, False, 0, 0, {})}


def test_tiers_hold_what_the_cdx_route_curates(spark, sf001):
    report = {r.tier: r for r in curation.tier_curation_report(spark, sf001).collect()}
    tiers = dict(cdx_jobs.cdx_offset_tiers(spark, sf001).groupBy("tier").count().collect())
    assert {t: r.pages for t, r in report.items()} == tiers
    whole = curation.curated_pages_from_cdx(spark, sf001)
    assert (report["200k"].parsed, report["200k"].links) == whole.agg(F.count("digest"), F.sum(F.size("outlinks"))).first()[:]
    assert all(sum(r.languages.values()) == r.parsed for r in report.values())


def test_topic_fits_keep_their_bounds(spark):
    docs = [(["a"] * 3 + ["b"],), (["b", "c", "c"],), ([],)] * 10
    vectors = topics.vectorize(spark.createDataFrame(docs, "filtered array<string>"), ["a", "b", "c"])
    fits = topics.convergence(vectors, [2, 3], [5, 20])
    least = -(3 * math.log(3 / 4) + math.log(1 / 4) + math.log(1 / 3) + 2 * math.log(2 / 3)) / 7
    assert [fit[:4] for fit in fits] == [(k, n, 20, 70) for k in (2, 3) for n in (5, 20)]
    assert all(fit[4] >= least for fit in fits) and fits[1][4] <= 1.01 * fits[0][4]
    assert topics.convergence(vectors.limit(0), [2], [5]) == []


def test_unchanged_pages_take_the_latest_earlier_result(spark):
    pointers = (curated(spark, [("new", u, "9", "a", None, None, None) for u in ("same", "same", "edited", "unknown", "added")])
                .withColumn("content_digest", F.when(F.col("url") != "unknown", F.concat("url", F.lit("2"))))
                .select(*[f.name for f in schemas.POINTERS.fields], "content_digest"))
    ready = curated(spark, [("old", "same", "1", "b", "first", "d1", []), ("old", "same", "2", "b", "second", "d2", ["x"]),
                            ("old", "edited", "1", "b", "before", "d3", []), ("old", "unknown", "1", "b", "text", "d4", [])])
    ready = ready.withColumn("content_digest", F.expr("CASE url WHEN 'same' THEN 'same2' WHEN 'edited' THEN 'edited1' END"))
    assert sorted(r.url for r in page_rows.changed(pointers, ready).collect()) == ["added", "edited", "unknown"]
    reused = page_rows.unchanged(pointers, ready)
    assert reused.columns == schemas.CURATED_COLUMNS
    assert [(r.crawl, r.url, r.timestamp, r.domain, r.text, r.digest, r.outlinks) for r in reused.collect()] == [
        ("new", "same", "9", "a", "second", "d2", ["x"])] * 2


def test_a_changed_crawl_is_curated_like_a_whole_one(spark, sf001):
    delta, whole = curation.curated_delta(spark, sf001), curation.curated_pages(spark, sf001)
    place = ["url", "crawl", "timestamp", "warc_filename", "offset", "length"]
    assert delta.where("reused").count() > 0
    assert delta.select(place).exceptAll(whole.select(place)).isEmpty() and delta.count() == whole.count()
    assert delta.where("NOT reused").drop("reused").exceptAll(whole).isEmpty()


def test_topics_shift_by_the_mean_of_each_crawl(spark):
    rows = [("a", False, [1.0, 0.0]), ("a", False, [0.0, 1.0]), ("a", True, [1.0, 0.0]), (None, False, [0.5, 0.5]), (None, True, [0.5, 0.5]),
            ("gone", False, [1.0, 0.0]), ("come", True, [1.0, 0.0])]
    mixed = spark.createDataFrame([(d, n, Vectors.dense(m)) for d, n, m in rows], ["domain", "newer", "topicDistribution"])
    assert {tuple(r)[:1] + tuple(r)[1:3] + (r.old_mixture[0], r.new_mixture[0], r.shift) for r in comparison.topic_shift(mixed).collect()} == {
        ("a", 2, 1, 0.5, 1.0, 0.5), (None, 1, 1, 0.5, 0.5, 0.0)}
