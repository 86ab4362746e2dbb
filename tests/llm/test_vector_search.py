"""Vector search against all inner products, on small made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import vector_search

SCHEMA = "vec_id long, vector array<long>, score long, router string"


def expected(vectors, asked, k):
    width = max(map(len, vectors.values()))
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] + [0] * (width - len(vectors[i])) for i in ids.tolist()])
    rows = set()
    for i in filter(asked, ids.tolist()):
        scores = matrix @ matrix[ids == i][0]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        rows |= {(i, n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(order)}
    return rows


@pytest.mark.parametrize("scale", [300, 2**29])
def test_matches_are_those_of_all_products(spark, scale):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 12))
    made = {int(i) * 3: (scale * (centres[i % 6] + 0.2 * rng.normal(size=12))).astype(int).tolist() for i in range(900)}
    made |= {10_000 + i: made[30] for i in range(250)}  # one vector many times
    made |= {20_000: [0] * 12, 20_010: [5], 20_020: [], 20_030: [-scale] * 12}
    rows = [(i, v, 1, "x") for i, v in made.items()] + [(None, [1] * 12, 1, "x"), (20_040, None, 1, "x"), (20_050, [1, None], 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = vector_search.top_matches(frame, F.col("vec_id") % 10 == 0, page_rows=100).collect()
    assert {tuple(r) for r in got} == expected(made, lambda i: i % 10 == 0, 10)
    assert len(got) == len(set(got))


def test_small_tables(spark):
    few = spark.createDataFrame([(0, [1, 2], 0, ""), (1, [3, 4], 0, ""), (2, [3, 4], 0, "")], SCHEMA)
    assert {tuple(r) for r in vector_search.top_matches(few, F.col("vec_id") == 0).collect()} == {(0, 1, 1, 11), (0, 2, 2, 11)}
    assert vector_search.top_matches(few.limit(1), F.lit(True)).count() == 0
    assert vector_search.top_matches(few.limit(0), F.lit(True)).count() == 0
