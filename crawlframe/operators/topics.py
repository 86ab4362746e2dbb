"""Topic models of page features: LDA fitting, mixtures, readable terms, coherence and drift."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class EmptyVocabularyError(ValueError):
    """Raised when a topic model is requested over an empty vocabulary."""


def vectorize(docs: DataFrame, vocab_terms: list[str], tok_col: str = "filtered",
              out_col: str = "features_vec") -> DataFrame:
    """Sparse count vectors whose index i is vocabulary term_id i (a bounded vocabulary)."""
    if not vocab_terms:
        raise EmptyVocabularyError("the vocabulary is empty; there is nothing to fit topics on")
    cv = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol=tok_col, outputCol=out_col)
    return cv.transform(docs)


#: Documents that one task goes through in every iteration of a fit, at most.
DOCS_PER_TASK = 50_000


def spread(vectors: DataFrame) -> DataFrame:
    """``vectors`` dealt evenly over all cores, or more tasks where there are many, whatever files they come from."""
    return vectors.repartition(max(vectors.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() // DOCS_PER_TASK)))


def fit_lda(vectors: DataFrame, k: int = 50, max_iter: int = 20, seed: int = 42,
            features_col: str = "features_vec") -> LDAModel:
    return LDA(k=k, maxIter=max_iter, seed=seed, featuresCol=features_col).fit(vectors)


def convergence(vectors: DataFrame, topic_counts: Sequence[int], iterations: Sequence[int], seed: int = 42,
                features_col: str = "features_vec") -> list[tuple[int, int, int, int, float]]:
    """(topics, iterations, documents, tokens, log perplexity) of a model fitted for each pair; documents without counts are left out.

    Log perplexity is minus a lower bound on the log likelihood of the input, per token.
    """
    counts = F.unwrap_udt(features_col)["values"]
    filled = spread(vectors.select(features_col)).where(F.size(counts) > 0).persist()
    try:
        n_docs, n_tokens = filled.agg(F.count("*"), F.sum(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x))).first()
        if not n_docs:
            return []
        return [(k, n, n_docs, int(n_tokens), log_perplexity(fit_lda(filled, k, n, seed, features_col), filled, int(n_tokens), features_col))
                for k in topic_counts for n in iterations]
    finally:
        filled.unpersist()


def _digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function for positive ``x``: the series for large arguments, after six steps up."""
    y = x + 6
    return np.log(y) - 1 / (2 * y) - (1 / 12 - (1 / 120 - 1 / (252 * y**2)) / y**2) / y**2 - sum(1 / (x + i) for i in range(6))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    series = (1 / 12 - (1 / 360 - 1 / (1260 * y**2)) / y**2) / y
    return (y - 0.5) * np.log(y) - y + np.log(2 * np.pi) / 2 + series - sum(np.log(x + i) for i in range(6))


#: Documents whose terms are looked up in the topics at once.
DOCS_AT_ONCE = 100


def log_perplexity(model: LDAModel, vectors: DataFrame, n_tokens: int, features_col: str = "features_vec") -> float:
    """Minus a lower bound on the log likelihood of ``vectors``, none of them empty, per token.

    The bound is that of the model's own ``logPerplexity``, which takes the exponential of all topics' terms anew for every
    document. Here that is done once, and a document costs only its own terms. The two differ a little where a document's
    topics depend on the random weights that its inference starts from.
    """
    topics, alpha = model.topicsMatrix().toArray(), model.estimatedDocConcentration().toArray()
    eta = model.getTopicConcentration() if model.isSet("topicConcentration") else 1 / len(alpha)
    totals = topics.sum(0)
    log_beta = _digamma(topics) - _digamma(totals)
    of_topics = (((eta - topics) * log_beta).sum() + (_log_gamma(topics) - _log_gamma(np.array(eta))).sum()
                 + (_log_gamma(np.array(eta * len(topics))) - _log_gamma(totals)).sum())
    beta = np.exp(log_beta)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (b.slice(i, DOCS_AT_ONCE) for b in batches for i in range(0, b.num_rows, DOCS_AT_ONCE)):
            mixture, terms, counts = rows.columns
            doc, n = np.repeat(np.arange(len(rows)), np.diff(terms.offsets)), counts.flatten().to_numpy()
            # a document's topic weights add up to its tokens and the prior
            weights = mixture.flatten().to_numpy().reshape(len(rows), -1) * (alpha.sum() + np.bincount(doc, n, len(rows)))[:, None]
            total = weights.sum(1)
            log_theta = _digamma(weights) - _digamma(total)[:, None]
            likely = np.einsum("ij,ij->i", beta[terms.flatten().to_numpy()], np.exp(log_theta)[doc])
            bound = (n @ np.log(likely) + ((alpha - weights) * log_theta).sum() + (_log_gamma(weights) - _log_gamma(alpha)).sum()
                     + (_log_gamma(alpha.sum()) - _log_gamma(total)).sum())
            yield pa.RecordBatch.from_arrays([pa.array([float(bound)])], ["bound"])

    counts = F.unwrap_udt(features_col)
    found = model.transform(vectors).select(
        vector_to_array("topicDistribution").alias("mixture"), counts["indices"].alias("terms"), counts["values"].alias("counts"))
    return -(found.mapInArrow(bounds, "bound double").agg(F.sum("bound")).first()[0] + float(of_topics)) / n_tokens


def model_topics(model: LDAModel, n_terms: int = 10) -> DataFrame:
    return model.describeTopics(n_terms).select(
        F.col("topic").cast("int").alias("topic"),
        F.col("termIndices").cast("array<int>").alias("term_indices"),
        F.col("termWeights").alias("term_weights"))


def mixtures(model: LDAModel, vectors: DataFrame, keep: list[str]) -> DataFrame:
    """Topic mixture per document as ``array<double>`` (all zeros for an empty document)."""
    return model.transform(vectors).select(*keep, vector_to_array("topicDistribution").alias("topic_distribution"))


def topic_terms(topics: DataFrame, vocab: DataFrame) -> DataFrame:
    """(topic, rank, term_id, term, weight) with words from the vocabulary (bounded, broadcast)."""
    ex = topics.select("topic", F.posexplode(F.arrays_zip("term_indices", "term_weights")).alias("rank", "z"))
    ex = ex.select("topic", F.col("rank").cast("int").alias("rank"), F.col("z.term_indices").alias("term_id"),
                   F.col("z.term_weights").alias("weight"))
    return ex.join(F.broadcast(vocab.select("term_id", "term")), "term_id", "left").select(
        "topic", "rank", "term_id", "term", "weight")


def umass_coherence(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """UMass coherence per topic: sum over ranked pairs of ln((D(wi, wj) + 1) / D(wj)).

    Co-document counts come from one pass over the term counts restricted to
    the topics' top terms: per (document, topic) the ranks present are paired
    with array functions, so no document-by-document join is formed.
    """
    tt = terms.select("topic", "rank", "term_id")
    presence = counts.select("doc_id", "term_id").join(F.broadcast(tt), "term_id")
    per_doc = presence.groupBy("doc_id", "topic").agg(F.collect_set("rank").alias("ranks"))
    pairs = per_doc.select("topic", F.explode(F.flatten(F.transform(
        "ranks", lambda i: F.transform(F.filter("ranks", lambda j: j < i), lambda j: F.struct(i.alias("i"), j.alias("j"))))
    )).alias("p"))
    co = pairs.groupBy("topic", F.col("p.i").alias("i"), F.col("p.j").alias("j")).agg(F.count(F.lit(1)).alias("d_ij"))
    df = counts.groupBy("term_id").agg(F.count(F.lit(1)).alias("d_j"))
    left = tt.select("topic", F.col("rank").alias("i"))
    right = tt.select("topic", F.col("rank").alias("j"), "term_id")
    all_pairs = left.join(right, "topic").where(F.col("j") < F.col("i"))
    scored = (all_pairs.join(F.broadcast(df), "term_id", "left")
              .join(co, ["topic", "i", "j"], "left")
              .select("topic", F.log((F.coalesce("d_ij", F.lit(0)) + 1.0) / F.col("d_j")).alias("s")))
    return scored.groupBy("topic").agg(F.sum("s").alias("coherence"))


def non_zero(mix: DataFrame) -> DataFrame:
    return mix.where(F.aggregate("topic_distribution", F.lit(0.0), lambda a, x: a + x) > 0)


def topic_drift(mix: DataFrame) -> DataFrame:
    """Mean topic weight per (crawl, topic) and its change from the nearest earlier crawl."""
    docs = non_zero(mix)
    ex = docs.select("crawl", F.posexplode("topic_distribution").alias("topic", "weight"))
    agg = ex.groupBy("crawl", F.col("topic").cast("int").alias("topic")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("weight").alias("mean_weight"))
    w = Window.partitionBy("topic").orderBy("crawl")
    return (agg.withColumn("prev_weight", F.lag("mean_weight").over(w))
            .withColumn("change", F.col("mean_weight") - F.col("prev_weight"))
            .select("crawl", "topic", "n_docs", "mean_weight", "prev_weight", "change"))


def domain_profile(mix: DataFrame) -> DataFrame:
    """Per domain: documents, the topic with the largest mean weight (ties to the smallest topic)."""
    docs = non_zero(mix)
    ex = docs.select("domain", F.posexplode("topic_distribution").alias("topic", "weight"))
    agg = ex.groupBy("domain", "topic").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("weight").alias("mean"))
    w = Window.partitionBy("domain").orderBy(F.desc("mean"), F.asc("topic"))
    return (agg.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("domain", "n_docs", F.col("topic").cast("int").alias("top_topic"),
                    F.col("mean").alias("top_weight")))
