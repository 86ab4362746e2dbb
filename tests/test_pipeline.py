"""Laws of the archive, curation, link, feature and topic jobs at sf0.01."""

import math

import pytest
from pyspark.sql import functions as F

from crawlframe.plans import archive_jobs, curation, link_jobs, report_jobs, text_jobs
from crawlframe.sources import tables


@pytest.fixture(scope="module")
def curated(spark, sf001):
    return curation.curated_pages(spark, sf001).persist()


def test_range_fetch_matches_records(spark, sf001):
    fetched = archive_jobs.warc_range_fetch(spark, sf001)
    checks = archive_jobs.pointer_record_check(spark, sf001).where("outcome = 'ok'")
    recs = tables.load_warc_records(spark, sf001).select(
        "warc_filename", F.col("record_offset").alias("warc_record_offset"), "record")
    ok = (fetched.join(checks, ["warc_filename", "warc_record_offset", "warc_record_length"])
          .join(recs, ["warc_filename", "warc_record_offset"])
          .where(F.col("data") != F.col("record")))
    assert checks.count() > 0 and ok.count() == 0
    missing = fetched.join(archive_jobs.pointer_record_check(spark, sf001).where("outcome = 'no_file'"),
                           ["warc_filename", "warc_record_offset", "warc_record_length"])
    assert missing.where(F.col("error") != "missing file").count() == 0


def test_curated_row_per_pointer_and_outcome_laws(spark, sf001, curated):
    pointers = curation.index_pointers_for_curation(spark, sf001)
    assert curated.count() == pointers.count()
    bad = curated.where(F.col("digest").isNull() & F.col("lang").isNotNull())
    assert bad.count() == 0
    assert curated.where(F.col("digest").isNotNull() & F.col("parse_errors").isNotNull()).count() == 0
    failed = curated.where(F.col("parse_errors").isNotNull())
    assert failed.where((F.col("title") != "") | (F.size("outlinks") != 0) | (F.length("parse_errors") > 500)).count() == 0
    assert curated.where(F.col("digest").isNotNull()).count() > 0


def test_page_language_accuracy(spark, sf001, curated):
    idx = tables.load_index(spark, sf001).select("warc_filename", F.col("warc_record_offset").alias("offset"),
                                                  "content_languages").dropDuplicates(["warc_filename", "offset"])
    code = F.substring(F.lower("content_languages"), 1, 3)
    want = (F.when(code == "eng", "en").when(code == "fra", "fr").when(code == "deu", "de")
            .when(code == "spa", "es"))
    j = (curation.page_language(spark, sf001).join(idx, ["warc_filename", "offset"])
         .where(F.col("lang") != "und").withColumn("want", want).where(F.col("want").isNotNull()))
    n = j.count()
    assert n > 0 and j.where(F.col("lang") == F.col("want")).count() >= 0.9 * n


def test_language_identifier_accuracy(spark, sf001):
    li = curation.language_identifier(spark, sf001)
    n = li.count()
    assert n > 0 and li.where(F.col("lang") == F.col("predicted")).count() >= 0.9 * n


def test_link_laws(spark, sf001, curated):
    lh = link_jobs.link_hosts(spark, sf001)
    edges = link_jobs.domain_edges(spark, sf001)
    assert edges.agg(F.sum("weight")).collect()[0][0] == lh.count()
    ranks = link_jobs.domain_pagerank(spark, sf001)
    assert math.isclose(ranks.agg(F.sum("rank")).collect()[0][0], 1.0, abs_tol=1e-9)
    deg = link_jobs.domain_degrees(spark, sf001)
    nodes = deg.count()
    dist = link_jobs.degree_distribution(spark, sf001)
    for d in ("in", "out"):
        assert dist.where(F.col("direction") == d).agg(F.sum("n_nodes")).collect()[0][0] == nodes
    stats = link_jobs.page_link_stats(spark, sf001)
    assert stats.where(F.col("n_external") < 0).count() == 0


def test_reports(spark, sf001, curated):
    assert report_jobs.curated_count(spark, sf001).collect()[0].n == curated.count()
    mix = report_jobs.language_mix(spark, sf001).groupBy("crawl", "tld").agg(F.sum("share").alias("s"))
    assert all(math.isclose(r.s, 1.0) for r in mix.collect())
    prev = report_jobs.curated_preview(spark, sf001)
    assert prev.count() == min(5, curated.count())
    assert prev.where(F.length("url") > 80).count() == 0


def test_vocabulary_and_counts_laws(spark, sf001):
    vocab = text_jobs.vocabulary(spark, sf001)
    assert vocab.where(F.col("doc_freq") < 5).count() == 0
    counts = text_jobs.term_counts(spark, sf001)
    per_term = counts.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"), F.sum("tf").alias("s"))
    joined = vocab.join(per_term, "term_id")
    assert joined.where((F.col("n") != F.col("doc_freq")) | (F.col("s") != F.col("count"))).count() == 0
    ids = [r.term_id for r in vocab.orderBy("term_id").collect()]
    assert ids == list(range(len(ids)))


def test_tokens_example(spark):
    from crawlframe.operators import features as fx

    df = spark.createDataFrame([("Café für naïve_x a 42 don't U.S.",), ("",)], "text string")
    got = [r.t for r in df.select(fx.tokens("text").alias("t")).collect()]
    assert got == [["caf", "na", "ve_x", "42", "don"], []]
    f = df.select(fx.remove_stop_words(F.array(*[F.lit(x) for x in ["the", "tracking", "of", "tracking"]]),
                                       ["the", "of"]).alias("f")).collect()[0].f
    assert f == ["tracking", "tracking"]


def test_topic_laws(spark, sf001):
    topics = text_jobs.lda_topics(spark, sf001).collect()
    assert sorted(r.topic for r in topics) == list(range(50))
    for r in topics:
        assert len(r.term_indices) == 10 and len(set(r.term_indices)) == 10
        w = r.term_weights
        assert all(0 < x <= 1 for x in w) and all(a >= b for a, b in zip(w, w[1:]))
    for r in text_jobs.doc_topic_mixtures(spark, sf001).collect():
        s = sum(r.topic_distribution)
        assert len(r.topic_distribution) == 50 and (s == 0 or abs(s - 1) < 1e-6)
    terms = text_jobs.topic_terms(spark, sf001)
    assert terms.where(F.col("term").isNull()).count() == 0


def test_empty_vocabulary_is_rejected(spark):
    from crawlframe.operators import topics

    df = spark.createDataFrame([(["a"],)], "filtered array<string>")
    with pytest.raises(topics.EmptyVocabularyError):
        topics.vectorize(df, [])
