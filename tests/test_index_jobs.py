"""Index, CDX and pointer jobs against their reference SQL, plus sampling laws."""

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of
from crawlframe.plans import archive_jobs, cdx_jobs, index_jobs

SQL_CHECKED = [
    (index_jobs.index_offsets, index_jobs.INDEX_OFFSETS_SQL),
    (index_jobs.index_sample, index_jobs.INDEX_SAMPLE_SQL),
    (index_jobs.index_cap, index_jobs.INDEX_CAP_SQL),
    (index_jobs.index_fraction_tiers, index_jobs.INDEX_FRACTION_TIERS_SQL),
    (index_jobs.index_selection_extended, index_jobs.INDEX_SELECTION_EXTENDED_SQL),
    (index_jobs.url_parts, index_jobs.URL_PARTS_SQL),
    (index_jobs.latest_capture_per_url, index_jobs.LATEST_CAPTURE_PER_URL_SQL),
    (index_jobs.index_tld_volume_by_subset, index_jobs.INDEX_TLD_VOLUME_BY_SUBSET_SQL),
    (index_jobs.redirect_targets, index_jobs.REDIRECT_TARGETS_SQL),
    (index_jobs.crawl_index_summary, index_jobs.CRAWL_INDEX_SUMMARY_SQL),
    (index_jobs.status_mix_by_crawl, index_jobs.STATUS_MIX_BY_CRAWL_SQL),
    (index_jobs.mime_type_mix, index_jobs.MIME_TYPE_MIX_SQL),
    (index_jobs.index_language_mix, index_jobs.INDEX_LANGUAGE_MIX_SQL),
    (index_jobs.top_tlds_by_volume, index_jobs.TOP_TLDS_BY_VOLUME_SQL),
    (index_jobs.top_domains_by_pages, index_jobs.TOP_DOMAINS_BY_PAGES_SQL),
    (index_jobs.domain_dynamics_by_crawl, index_jobs.DOMAIN_DYNAMICS_BY_CRAWL_SQL),
    (index_jobs.new_and_lost_domains, index_jobs.NEW_AND_LOST_DOMAINS_SQL),
    (index_jobs.page_change_between_crawls, index_jobs.PAGE_CHANGE_BETWEEN_CRAWLS_SQL),
    (cdx_jobs.cdx_index_reconcile, cdx_jobs.CDX_INDEX_RECONCILE_SQL),
    (archive_jobs.pointer_record_check, archive_jobs.POINTER_RECORD_CHECK_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, fn, sql):
    root = f"{data_dir}/{folder}"
    got = fn(spark, root).toPandas()
    want = duck(root).execute(sql).fetchdf()
    want.columns = got.columns
    assert rows_of(got) == rows_of(want)


def test_hash_value(spark):
    from crawlframe.functions import hashing

    df = spark.createDataFrame([("a",)], "k string").select(hashing.keyed_hash(F.col("k"), 42).alias("h"))
    assert df.collect()[0].h == 4176343661


def test_samples_nest_and_ignore_partitioning(spark, sf001):
    small = {tuple(r) for r in index_jobs.index_sample(spark, sf001, fraction=0.1).collect()}
    large = {tuple(r) for r in index_jobs.index_sample(spark, sf001, fraction=0.3).collect()}
    assert small and small <= large
    from crawlframe.operators import index as ix
    from crawlframe.sources import tables

    idx = tables.load_index(spark, sf001).repartition(7)
    again = {tuple(r) for r in ix.hash_sample(ix.with_sample_hash(idx), 0.1)
             .select("url", "warc_filename", "warc_record_offset", "crawl", "h").collect()}
    assert again == small
    assert index_jobs.index_sample(spark, sf001, fraction=0).count() == tables.load_index(spark, sf001).count()


def test_caps_are_prefixes(spark, sf001):
    from crawlframe.operators import index as ix
    from crawlframe.sources import tables

    df = ix.with_sample_hash(tables.load_index(spark, sf001))
    caps = ix.hash_caps(df, {"a": 10, "b": 100, "c": 10_000})
    a, b, c = ([tuple(r) for r in caps[k].orderBy("h", "k").select("h", "k").collect()] for k in "abc")
    assert len(a) == 10 and len(b) == 100 and b[:10] == a and c[:100] == b
    want = [tuple(r) for r in df.orderBy("h", "k").limit(100).select("h", "k").collect()]
    assert b == want


def test_cdx_tiers_nest(spark, sf001):
    tiers = cdx_jobs.cdx_offset_tiers(spark, sf001, tiers={"s": 20, "m": 60, "l": 200_000})
    rows = {t: sorted(tuple(r) for r in tiers.where(F.col("tier") == t).drop("tier").collect()) for t in "sml"}
    assert len(rows["s"]) == 20 and set(rows["s"]) <= set(rows["m"]) <= set(rows["l"])
    assert tiers.where(F.col("warc_record_offset").isNull() | F.col("warc_record_length").isNull()).count() == 0


def test_approximations_within_bounds(spark, sf001):
    from crawlframe.sources import tables

    idx = tables.load_index(spark, sf001)
    est = {(r.crawl, r.url_host_tld): r.hosts_est for r in index_jobs.approx_distinct_hosts(spark, sf001).collect()}
    exact = {(r.crawl, r.url_host_tld): r.n for r in
             idx.groupBy("crawl", "url_host_tld").agg(F.countDistinct("url_host_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    top = index_jobs.approx_top_domains(spark, sf001)
    assert top.groupBy("crawl").count().agg(F.max("count")).collect()[0][0] <= 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_contiguity_matches_ordered_check(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = archive_jobs.archive_file_stats(spark, root).select("warc_filename", "contiguous").toPandas()
    want = duck(root).execute(archive_jobs.ARCHIVE_FILE_CONTIGUITY_SQL).fetchdf()
    assert rows_of(got) == rows_of(want)
    counts = archive_jobs.archive_file_stats(spark, root).agg(F.sum("n_records")).collect()[0][0]
    assert counts == duck(root).execute("SELECT count(*) FROM warc_records").fetchone()[0]
