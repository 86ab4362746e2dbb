"""Topic models and the curated pages they read: how rows are dealt to tasks, and what a fit reports."""

from pyspark.sql import functions as F

from crawlframe import schemas
from crawlframe.operators import pages, topics
from crawlframe.plans import curation


def test_documents_of_one_file_are_dealt_to_all_cores(spark):
    rows = spark.createDataFrame([(i, ["a", "b"]) for i in range(100)], "doc_id long, filtered array<string>").coalesce(1)
    dealt = topics.spread(topics.vectorize(rows, ["a", "b"]))
    sizes = dealt.rdd.glom().map(len).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and sum(sizes) == 100 and max(sizes) < 50


def test_few_bytes_of_records_are_parsed_by_many_tasks(spark):
    pointers = spark.createDataFrame([("http://a.org/", "a.org", "org", "c", "1", "a", i, 9) for i in range(80)], schemas.POINTERS)
    records = spark.createDataFrame([("a", i, 9, bytearray(b"damaged")) for i in range(80)], schemas.WARC_RECORDS)  # made up
    task = F.spark_partition_id().alias("task")
    assert pages.curate(pointers, records, []).select(task).distinct().count() == 2 * spark.sparkContext.defaultParallelism


def test_most_pages_in_one_partition_are_written_by_many_tasks(spark):
    rows = spark.range(400).selectExpr("concat('http://a.org/', id) AS url", "'a' AS warc_filename", "id AS offset", "'c' AS crawl", "'org' AS tld", "'en' AS lang")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # it would put these few rows together
    spark.conf.set(merging, "false")
    try:
        dealt = curation.evenly_dealt(rows, curation.CURATED_PARTITIONS)
        sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.unset(merging)
    assert dealt.columns == rows.columns and sum(sizes) == 400 and max(sizes) < 300


def test_records_are_not_broadcast(spark):
    pointers = spark.createDataFrame([("http://a.org/", "a.org", "org", "c", "1", "a", i, 9) for i in range(9)], schemas.POINTERS)
    records = spark.createDataFrame([("a", i, 9, bytearray(b"damaged")) for i in range(8)], schemas.WARC_RECORDS)  # made up
    found = pages.with_records(pointers, records)
    assert sum(r["record"] is None for r in found.collect()) == 1
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert "SortMergeJoin" in plan and "LeftOuter, BuildRight" not in plan


def test_records_of_other_files_are_dropped_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pages, "POINTER_HASHES", 64)  # so few that these pointers take them all
    pointers = spark.range(2000).selectExpr("'a' AS warc_filename", "id AS offset", "9L AS length")
    records = pointers.unionByName(pointers.withColumn("warc_filename", F.lit("b")))
    assert [tuple(r) for r in pages.selected(records, pointers).groupBy("warc_filename").count().collect()] == [("a", 2000)]


def test_log_perplexity_is_that_of_the_model(spark):
    texts = [(i, [f"w{i * j % 17}" for j in range(1, 12)]) for i in range(60)]
    vectors = topics.vectorize(spark.createDataFrame(texts, "doc_id long, filtered array<string>"), [f"w{i}" for i in range(17)])
    model = topics.fit_lda(vectors, 4, 5)
    assert abs(topics.log_perplexity(model, vectors, 60 * 11) - model.logPerplexity(vectors)) < 1e-4
