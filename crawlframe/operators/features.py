"""Text features of curated pages: tokens, stop-word removal, vocabulary, counts and TF-IDF.

Tokenising, filtering and counting are native array and aggregate
expressions or MLlib's vectorisers, one document at a time. The vocabulary
is bounded by ``vocab_size``; document identity is a ``doc_id`` fixed when the
documents are staged, so repeated curated rows stay separate documents.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tokens(text: Column | str) -> Column:
    """Lower-case, split at runs of characters other than ASCII letters, digits and '_',
    keep pieces of two or more characters (order and repeats kept)."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), "[^a-z0-9_]+", -1)
    return F.filter(parts, lambda t: F.length(t) >= 2)


def remove_stop_words(tok: Column | str, stop_words: list[str]) -> Column:
    """Tokens not equal, ignoring case, to a stop word; order and repeats kept."""
    c = F.col(tok) if isinstance(tok, str) else tok
    stops = sorted({w.lower() for w in stop_words})
    return F.filter(c, lambda t: ~F.lower(t).isin(stops)) if stops else c


def term_stats(docs: DataFrame, doc_col: str = "doc_id", tok_col: str = "filtered") -> DataFrame:
    """Per (document, term): tf. Partial aggregation folds repeats within a document map-side."""
    return (docs.select(doc_col, F.explode(tok_col).alias("term"))
            .groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def fit_vocabulary(doc_terms: DataFrame, min_df: int = 5, vocab_size: int = 50_000) -> DataFrame:
    """Terms in at least ``min_df`` documents, the ``vocab_size`` most frequent by total count.

    Ties are broken by term (byte order). The cut is placed with a small
    histogram of count sizes, so rarer terms are never sorted, and the
    final numbering runs over at most ``vocab_size`` rows.
    """
    terms = (doc_terms.groupBy("term")
             .agg(F.sum("tf").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("doc_freq"))
             .where(F.col("doc_freq") >= min_df))
    # a count's slot is its bit length: at most 64 slots, however many terms there are
    slot = F.length(F.bin("count"))
    kept, cut = 0, 0
    for r in terms.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("slot")).collect():
        kept += r["n"]
        if kept >= vocab_size:
            cut = r["slot"]
            break
    chosen = terms.where(slot >= cut).orderBy(F.desc("count"), F.col("term").cast("binary")).limit(vocab_size)
    w = Window.orderBy(F.desc("count"), F.col("term").cast("binary"))
    return chosen.select((F.row_number().over(w) - 1).cast("int").alias("term_id"), "term", "count", "doc_freq")


def sparse_entries(docs: DataFrame, vector: str, index: str, value: str) -> DataFrame:
    """One row per stored entry of each row's sparse ``vector``, next to the other columns."""
    v = F.unwrap_udt(vector)
    return (docs.withColumn("_entry", F.explode(F.arrays_zip(v["indices"].alias("at"), v["values"].alias("value"))))
            .select(*[c for c in docs.columns if c != vector],
                    F.col("_entry.at").alias(index), F.col("_entry.value").alias(value)))


def hashed_features(docs: DataFrame, num_buckets: int = 1 << 18, tok_col: str = "filtered") -> DataFrame:
    """``docs`` with ``tfidf``: a sparse vector of hashed terms weighted by ``ln((N + 1) / (df + 1))``."""
    counted = HashingTF(inputCol=tok_col, outputCol="_tf", numFeatures=num_buckets).transform(docs)
    if docs.isEmpty():
        return counted.withColumnRenamed("_tf", "tfidf")
    return IDF(inputCol="_tf", outputCol="tfidf").fit(counted).transform(counted).drop("_tf")


def idf(n_docs: int, doc_freq: Column) -> Column:
    """Smoothed inverse document frequency ``ln((N + 1) / (df + 1))``."""
    return F.log(F.lit(float(n_docs + 1)) / (doc_freq + F.lit(1.0)))
