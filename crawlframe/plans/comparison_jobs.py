"""The longitudinal study: two crawls curated alike, and what changed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import comparison, features, topics
from crawlframe.plans import stages
from crawlframe.plans.curation import CURATION_TABLES, as_pointers, curate_pointers, read_curated
from crawlframe.plans.index_jobs import index_selection_extended
from crawlframe.plans.text_jobs import english_stop_words

OLD_CRAWL, NEW_CRAWL = "CRAWL-2024-33", "CRAWL-2025-14"


def pages_stage(spark: SparkSession, root: str, old: str = OLD_CRAWL, new: str = NEW_CRAWL) -> DataFrame:
    """One row per page of the two crawls, curated once for all comparisons."""

    def build(folder: str) -> None:
        selected = index_selection_extended(spark, root, crawls=(new, old))
        curate_pointers(spark, root, as_pointers(selected), f"{folder}/curated")
        pages = comparison.compared_pages(read_curated(spark, f"{folder}/curated"), old, new)
        pages.write.mode("overwrite").parquet(f"{folder}/pages")

    return stages.cached_stage(spark, "compared_pages", [stages.input_key(root, CURATION_TABLES), old, new], build,
                               lambda folder: spark.read.parquet(f"{folder}/pages"))


def link_changes_between_crawls(spark: SparkSession, root: str) -> DataFrame:
    """How each domain's links to other hosts changed."""
    return comparison.link_changes(pages_stage(spark, root))


def term_trends_between_crawls(spark: SparkSession, root: str) -> DataFrame:
    """Which words pages use more or less in the newer crawl."""
    return comparison.term_trends(pages_stage(spark, root), english_stop_words(spark, root))


def domain_topic_shift(spark: SparkSession, root: str, k: int = 50, max_iter: int = 20, seed: int = 42) -> DataFrame:
    """How far each domain's topics moved, by one topic model fitted to the pages of both crawls.

    The stage also holds the vocabulary and ``topics``, the ten top terms of each topic as words.
    """

    def build(folder: str) -> None:
        docs = comparison.documents(pages_stage(spark, root), english_stop_words(spark, root))
        docs.withColumn("doc_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{folder}/documents")
        docs = spark.read.parquet(f"{folder}/documents")
        features.fit_vocabulary(features.term_stats(docs)).write.mode("overwrite").parquet(f"{folder}/vocabulary")
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        terms = [r.term for r in vocabulary.orderBy("term_id").collect()]
        vectors = topics.spread(topics.vectorize(docs, terms)).where(F.size(F.unwrap_udt("features_vec")["indices"]) > 0).persist()
        try:
            model = topics.fit_lda(vectors, k, max_iter, seed)
            topics.topic_terms(topics.model_topics(model), vocabulary).write.mode("overwrite").parquet(f"{folder}/topics")
            comparison.topic_shift(model.transform(vectors)).write.mode("overwrite").parquet(f"{folder}/shift")
        finally:
            vectors.unpersist()

    key = [stages.input_key(root, CURATION_TABLES), k, max_iter, seed]
    return stages.cached_stage(spark, "topic_shift", key, build, lambda folder: spark.read.parquet(f"{folder}/shift"))
