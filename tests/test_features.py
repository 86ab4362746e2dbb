"""Text features on small rows with worked-out results."""

import math

import pytest
from pyspark.sql import functions as F

from crawlframe.operators import features as fx

# MurmurHash3 (x86, 32 bits, seed 42) of each word, modulo 2^18.
BUCKETS = {'river': 90523, 'mill': 146013, 'stone': 16806}


def test_hashed_weights(spark):
    docs = spark.createDataFrame([(1, ["river", "mill", "river"]), (2, ["river", "stone"]), (3, [])],
                                 "id int, filtered array<string>")
    found = {(r.id, r.bucket): r.tfidf for r in
             fx.sparse_entries(fx.hashed_features(docs).drop("filtered"), "tfidf", "bucket", "tfidf").collect()}
    both, one = math.log(4 / 3), math.log(4 / 2)
    assert found == pytest.approx({(1, BUCKETS["river"]): 2 * both, (1, BUCKETS["mill"]): one,
                                   (2, BUCKETS["river"]): both, (2, BUCKETS["stone"]): one})
    assert fx.hashed_features(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size, terms", [(2, ["d", "a"]), (3, ["d", "a", "b"]), (9, ["d", "a", "b", "c"])])
def test_vocabulary_takes_frequent_terms_and_breaks_ties_by_name(spark, size, terms):
    rows = [(i, t, n) for t, n in [("c", 1), ("b", 3), ("a", 3), ("d", 9)] for i in range(5)] + [(i, "rare", 99) for i in range(4)]
    vocab = fx.fit_vocabulary(spark.createDataFrame(rows, "doc_id int, term string, tf long"), 5, size)
    assert [r.term for r in vocab.orderBy("term_id").collect()] == terms
    assert vocab.where(F.col("doc_freq") != 5).count() == 0
