"""The feature job and the topic job over English curated pages."""

from __future__ import annotations

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe import schemas
from crawlframe.operators import features as fx
from crawlframe.operators import topics as tp
from crawlframe.plans import stages
from crawlframe.plans.curation import curated_stage
from crawlframe.sources import sinks, tables

DOC_SCHEMA = ("doc_id long, url string, domain string, tld string, crawl string, warc_filename string, "
              "offset long, tokens array<string>, filtered array<string>")
_KEY_TABLES = ["url_index", "warc_records", "lang_samples", "stop_words"]


def english_stop_words(spark: SparkSession, root: str, lang: str = "en") -> list[str]:
    """The stop list of one language (a fixed, small table)."""
    return [r["word"] for r in tables.load_stop_words(spark, root).where(F.col("lang") == lang)
            .select("word").distinct().collect()]


def documents_stage(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """English curated pages as documents with a fixed ``doc_id``, tokens and filtered tokens.

    The read keeps only the ``lang`` partitions of the curated table. Each
    curated row is a document, repeats included; ``doc_id`` is assigned once
    here and stored, so later jobs agree on document identity.
    """
    key = [stages.input_key(root, _KEY_TABLES), lang]

    def build(folder: str) -> None:
        stops = english_stop_words(spark, root, lang)
        cur = curated_stage(spark, root).where((F.col("lang") == lang) & F.col("text").isNotNull())
        docs = (cur.select("url", "domain", "tld", "crawl", "warc_filename", "offset",
                           fx.tokens("text").alias("tokens"))
                .withColumn("filtered", fx.remove_stop_words("tokens", stops))
                .withColumn("doc_id", F.monotonically_increasing_id()))
        docs.write.mode("overwrite").parquet(folder)

    return stages.cached_stage(spark, "documents", key, build,
                               lambda f: spark.read.schema(DOC_SCHEMA).parquet(f))


def page_tokens(spark: SparkSession, root: str) -> DataFrame:
    return documents_stage(spark, root).select("url", "warc_filename", "offset", "tokens")


def content_tokens(spark: SparkSession, root: str) -> DataFrame:
    return documents_stage(spark, root).select("url", "warc_filename", "offset", "filtered")


def doc_terms(spark: SparkSession, root: str) -> DataFrame:
    return fx.term_stats(documents_stage(spark, root))


def vocabulary_stage(spark: SparkSession, root: str, min_df: int = 5, vocab_size: int = 50_000) -> DataFrame:
    """The fitted vocabulary (term_id, term, count, doc_freq), saved next to the features."""
    key = [stages.input_key(root, _KEY_TABLES), min_df, vocab_size]

    def build(folder: str) -> None:
        vocab = fx.fit_vocabulary(doc_terms(spark, root), min_df, vocab_size)
        sinks.write_table(vocab, folder)

    return stages.cached_stage(spark, "vocabulary", key, build,
                               lambda f: sinks.read_back(spark, f, schemas.VOCABULARY))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary_stage(spark, root)


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    """Documents with ``features_vec``, their counts over the vocabulary; no rows without a vocabulary."""
    terms = [r["term"] for r in vocabulary_stage(spark, root).orderBy("term_id").collect()]
    docs = documents_stage(spark, root).drop("tokens")
    return tp.vectorize(docs if terms else docs.limit(0), terms or [""]).drop("filtered")


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return fx.sparse_entries(_vectors(spark, root), "features_vec", "term_id", "tf")


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root).select("url", "warc_filename", "offset", "term_id", "tf")


def features_stage(spark: SparkSession, root: str) -> DataFrame:
    """The feature job: per document a term_id -> count map, written as Parquet."""
    key = [stages.input_key(root, _KEY_TABLES)]

    def build(folder: str) -> None:
        terms = [r["term"] for r in vocabulary_stage(spark, root).orderBy("term_id").collect()]
        docs = documents_stage(spark, root)
        keep = ["doc_id", "url", "domain", "tld", "crawl"]
        if terms:
            v = F.unwrap_udt("features_vec")
            maps = tp.vectorize(docs, terms).select(*keep, F.map_from_arrays(v["indices"], v["values"]).alias("features"))
        else:
            maps = docs.select(*keep, F.create_map().cast("map<int,double>").alias("features"))
        sinks.write_table(maps, folder)

    return stages.cached_stage(spark, "features", key, build, lambda f: spark.read.parquet(f))


def text_features(spark: SparkSession, root: str) -> DataFrame:
    return features_stage(spark, root).select("url", "domain", "tld", "crawl", "features")


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF over the vocabulary with ``idf = ln((N + 1) / (df + 1))``."""
    n_docs = documents_stage(spark, root).count()
    vocab = F.broadcast(vocabulary_stage(spark, root).select("term_id", "doc_freq"))
    return (_counts(spark, root).join(vocab, "term_id")
            .select("url", "warc_filename", "offset", "term_id",
                    (F.col("tf") * fx.idf(n_docs, F.col("doc_freq"))).alias("tfidf")))


def hashed_tfidf(spark: SparkSession, root: str, num_buckets: int = 1 << 18) -> DataFrame:
    """TF-IDF over MurmurHash3 buckets of terms; no vocabulary needed."""
    docs = documents_stage(spark, root).select("url", "warc_filename", "offset", "filtered")
    return fx.sparse_entries(fx.hashed_features(docs, num_buckets).drop("filtered"), "tfidf", "bucket", "tfidf")


# --- Topics ----------------------------------------------------------------------------

def lda_stage(spark: SparkSession, root: str, k: int = 50, max_iter: int = 20, seed: int = 42) -> str:
    """The topic job: fit LDA, write the model, ``doc_topics`` and ``model_topics``; returns the folder."""

    def build(folder: str) -> None:
        vocab_terms = [r["term"] for r in vocabulary_stage(spark, root).orderBy("term_id").collect()]
        vectors = tp.spread(tp.vectorize(documents_stage(spark, root).drop("tokens"), vocab_terms).drop("filtered")).persist()
        try:
            model = tp.fit_lda(vectors, k, max_iter, seed)
            model.write().overwrite().save(folder + "/model")
            sinks.write_table(tp.model_topics(model), folder + "/model_topics")
            keep = ["url", "domain", "tld", "crawl", "warc_filename", "offset", F.col("features_vec").alias("features")]
            sinks.write_table(tp.mixtures(model, vectors, keep), folder + "/doc_topics")
        finally:
            vectors.unpersist()

    return stages.built_stage(spark, "lda", [stages.input_key(root, _KEY_TABLES), k, max_iter, seed], build)


def lda_topics(spark: SparkSession, root: str) -> DataFrame:
    folder = lda_stage(spark, root)
    return spark.read.schema("topic int, term_indices array<int>, term_weights array<double>").parquet(
        folder + "/model_topics")


def lda_model(spark: SparkSession, root: str) -> LocalLDAModel:
    return LocalLDAModel.load(lda_stage(spark, root) + "/model")


def _mixtures(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(lda_stage(spark, root) + "/doc_topics")


def doc_topic_mixtures(spark: SparkSession, root: str) -> DataFrame:
    return _mixtures(spark, root).select("url", "domain", "tld", "crawl", "topic_distribution")


def topic_terms(spark: SparkSession, root: str) -> DataFrame:
    return tp.topic_terms(lda_topics(spark, root), vocabulary_stage(spark, root))


def topic_coherence(spark: SparkSession, root: str) -> DataFrame:
    return tp.umass_coherence(topic_terms(spark, root), _counts(spark, root))


def topic_drift_by_crawl(spark: SparkSession, root: str) -> DataFrame:
    return tp.topic_drift(_mixtures(spark, root))


def domain_topic_profile(spark: SparkSession, root: str) -> DataFrame:
    return tp.domain_profile(_mixtures(spark, root))


def topic_model_diagnostics(spark: SparkSession, root: str, topic_counts=(20, 30, 40), iterations=(5, 10, 20),
                            seed: int = 42) -> DataFrame:
    """How far topic models converge by number of topics and of iterations, to choose both before the topic job."""

    def build(folder: str) -> None:
        terms = [r["term"] for r in vocabulary_stage(spark, root).orderBy("term_id").collect()]
        fits = tp.convergence(tp.vectorize(documents_stage(spark, root), terms), topic_counts, iterations, seed)
        spark.createDataFrame(fits, "k int, iterations int, n_docs long, n_tokens long, log_perplexity double"
                              ).write.mode("overwrite").parquet(folder)

    key = [stages.input_key(root, _KEY_TABLES), topic_counts, iterations, seed]
    fits = stages.cached_stage(spark, "topic_fits", key, build, spark.read.parquet)
    fewer = F.lag("log_perplexity").over(Window.partitionBy("k").orderBy("iterations"))
    return fits.withColumn("improvement", fewer - F.col("log_perplexity"))
