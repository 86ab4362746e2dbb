"""Exact search for the vectors with the greatest inner products, in a metric tree kept as a table.

One more component brings all vectors to the same length, and then a greater
inner product means a smaller distance, so that balls and the triangle inequality can rule
vectors out. The tree has three levels. A few routing vectors lie at the top. Below them, vectors sorted
by router and distance are cut into pages, so a page is a ring around its router. A page holds leaves: a centre, a covering
radius, and members in the order of their stored distance to the centre.

A query starts with the tenth best score of its own page. Blocks of queries visit the shards of pages
whose rings they can still reach. In a page, the nearest leaves come first; stored distances rule out leaves before
their centre is compared, and members before they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm import corpus

#: At most this many vectors, chosen by a hash of their ids, route all others.
ROUTERS = 256
PAGE_ROWS = 2048
LEAF_ROWS = 64
#: Queries that travel together.
BLOCK_QUERIES = 512
PAGES = ("router int, low double, high double, ids array<long>, vectors binary, parents array<double>, asked array<int>, "
         "centres array<int>, starts array<int>, radii array<double>, above array<double>")
BLOCKS = "shard int, query_ids array<long>, query_vectors binary, floors array<double>"
HITS = "query_id long, vec_id long, score long"


class Space:
    """Distances between vectors of ``width`` whole numbers whose squared length is at most ``limit``."""

    def __init__(self, width: int, limit: float):
        self.width, self.limit = width, limit
        self.kind = np.float64 if limit < 2**53 else np.int64  # sums of products are exact in either
        self.slack = 1e-6 * np.sqrt(limit) + 1e-9  # more than rounding can take from a distance

    def read(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, np.int64).reshape(-1, self.width).astype(self.kind)

    def lengths(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", vectors, vectors).astype(float)

    def to_query(self, lengths, products) -> np.ndarray:
        """Distance of stored vectors to queries of the given squared lengths."""
        return np.sqrt(np.maximum(lengths + self.limit - 2.0 * products, 0))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances between stored vectors, which have the added component."""
        added = [np.sqrt(np.maximum(self.limit - self.lengths(v), 0)) for v in (a, b)]
        return np.sqrt(np.maximum(2 * (self.limit - a @ b.T - np.outer(*added)), 0))


def _matrix(vectors: pa.Array, space: Space) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, space.width).astype(space.kind)


def _route(batches: Iterator[pa.RecordBatch], space: Space, routers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Give every vector its nearest router and the distance to it."""
    for batch in batches:
        away = space.between(_matrix(batch.column("vector"), space), routers)
        nearest = away.argmin(1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32()), pa.array(away.min(1))],
                                         [*batch.schema.names, "router", "distance"])


def _page_rows(batches: Iterator[pa.RecordBatch], page_rows: int) -> Iterator[pa.Table]:
    """Consecutive rows of one router, ``page_rows`` at a time."""
    held, size, now = [], 0, None
    for batch in batches:
        routers = batch.column("router").to_numpy()
        for first, last in pairwise([0, *(np.flatnonzero(np.diff(routers)) + 1), len(routers)]):
            while first < last:
                if held and (routers[first] != now or size == page_rows):
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
                now, taken = routers[first], min(last - first, page_rows - size)
                held.append(batch.slice(first, taken))
                size, first = size + taken, first + taken
    if held:
        yield pa.Table.from_batches(held)


def _build(batches: Iterator[pa.RecordBatch], space: Space, page_rows: int) -> Iterator[pa.RecordBatch]:
    """Pages with their leaves."""
    for rows in _page_rows(batches, page_rows):
        vectors = _matrix(rows.column("vector").combine_chunks(), space)
        distance = rows.column("distance").to_numpy()
        chosen = np.arange(0, len(vectors), LEAF_ROWS)
        away = space.between(vectors, vectors[chosen])
        leaf, parent = away.argmin(1), away.min(1)
        order = np.lexsort((parent, leaf))
        leaf, parent = leaf[order], parent[order]
        used, starts = np.unique(leaf, return_index=True)
        ends = np.append(starts[1:], len(leaf))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
            np.int32(rows.column("router")[0].as_py()), distance[0], distance[-1], rows.column("vec_id").to_numpy()[order],
            vectors[order].astype(np.int64).tobytes(), parent,
            np.flatnonzero(np.array(rows.column("asked").to_pylist())[order]).astype(np.int32), place[chosen[used]].astype(np.int32),
            np.append(starts, len(leaf)).astype(np.int32), parent[ends - 1], distance[chosen[used]])],
            [c.split()[0] for c in PAGES.split(", ")])


class Page:
    """A page read back from its row."""

    def __init__(self, row: dict, space: Space):
        self.space, self.router, self.low, self.high = space, row["router"], row["low"], row["high"]
        self.ids, self.parents, self.centres, self.starts, self.radii, self.above = (
            np.asarray(row[c]) for c in ("ids", "parents", "centres", "starts", "radii", "above"))
        self.vectors = space.read(row["vectors"])

    def search(self, query: np.ndarray, own: int, to_router: float, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` best scores of ``floor`` or more, and their ids; equal scores go to the smaller id."""
        space, length = self.space, float(query @ query)
        scores, ids = np.zeros(0, space.kind), np.zeros(0, np.int64)

        def reach() -> float:
            return space.to_query(length, floor) + space.slack

        far = reach()
        if max(self.low - to_router, to_router - self.high) > far:
            return scores, ids
        leaves = np.flatnonzero(np.abs(to_router - self.above) - self.radii <= far)
        away = space.to_query(length, self.vectors[self.centres[leaves]] @ query)
        nearest = away - self.radii[leaves]
        for i in np.argsort(nearest):
            if nearest[i] > far:
                break
            start, end = self.starts[leaves[i]], self.starts[leaves[i] + 1]
            first, last = start + np.searchsorted(self.parents[start:end], [away[i] - far, away[i] + far])
            found = self.vectors[first:last] @ query
            good = np.flatnonzero((found >= floor) & (self.ids[first:last] != own))
            if len(good):
                scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[first:last][good])
                if len(ids) >= k:
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                    floor, far = scores[-1], reach()
        return scores, ids


def _ask(batches: Iterator[pa.RecordBatch], space: Space, routers: np.ndarray, rings: dict[str, np.ndarray],
         k: int) -> Iterator[pa.RecordBatch]:
    """Blocks of queries, once for each shard that may hold one of their best matches."""

    def send(block):
        ids, queries, floors = (np.array(x) for x in zip(*block))
        lengths = space.lengths(queries)[:, None]
        away = space.to_query(lengths, queries @ routers.T)[:, rings["router"]]
        far = space.to_query(lengths, floors[:, None]) + space.slack
        reached = (np.maximum(rings["low"] - away, away - rings["high"]) <= far).any(0)
        shards = np.unique(rings["shard"][reached])
        data = queries.astype(np.int64).tobytes()
        for shard in shards:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (np.int32(shard), ids, data, floors)],
                                             [c.split()[0] for c in BLOCKS.split(", ")])

    block = []
    for batch in batches:
        for row in batch.to_pylist():
            if not row["asked"]:
                continue
            page = Page(row, space)
            for at in row["asked"]:
                query, own = page.vectors[at], int(page.ids[at])
                to_router = space.to_query(float(query @ query), routers[page.router] @ query)
                scores, _ = page.search(query, own, to_router, -np.inf, k)
                block.append((own, query, float(scores[-1]) if len(scores) == k else -np.inf))
                if len(block) == BLOCK_QUERIES:
                    yield from send(block)
                    block = []
    if block:
        yield from send(block)


def _search(batches: Iterator[pa.RecordBatch], space: Space, routers: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best matches of every query in every page that it meets."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            page, queries = Page(row, space), space.read(row["query_vectors"])
            to_router = space.to_query(space.lengths(queries), queries @ routers[page.router])
            found = [(own, *page.search(query, own, away, floor, k))
                     for own, query, away, floor in zip(row["query_ids"], queries, to_router, row["floors"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([own for own, _, _ in found], [len(ids) for _, _, ids in found]), pa.int64()),
                 pa.array(np.concatenate([ids for _, _, ids in found]), pa.int64()),
                 pa.array(np.concatenate([scores for _, scores, _ in found]).astype(np.int64))], ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, asked: Column, k: int = 10, page_rows: int = PAGE_ROWS) -> DataFrame:
    """The ``k`` other vectors with the greatest inner products, for every row where ``asked`` is true.

    ``vectors`` has a unique ``vec_id`` and ``vector``, an array of whole numbers; squared lengths must stay below 2^63. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the smaller ``vec_id``, and queries with fewer
    than ``k`` candidates have fewer rows. Rows with a null id, vector or component take no part; a null ``asked`` counts as
    false. Shorter vectors are filled up with zeros. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    whole = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.where(whole).select("vec_id", F.col("vector").cast("array<long>").alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, width, limit = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(squared)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space = Space(max(width, 1), max(limit, 1.0))
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(space.width) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    pages_wanted = -(-count // page_rows)
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(ROUTERS, pages_wanted)).select("vector").collect()
    routers = np.array([r["vector"] for r in chosen]).astype(space.kind)

    routed = corpus.saved(rows.mapInArrow(lambda b: _route(b, space, routers), corpus.extended(rows.schema, "router int, distance double")))
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), pages_wanted)
    order = ("router", "distance", "vec_id")
    pages = corpus.saved(routed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .mapInArrow(lambda b: _build(b, space, page_rows), PAGES).withColumn("shard", F.spark_partition_id()))
    # Shards follow one another, so there are fewer rings than shards and routers together.
    found = pages.groupBy("shard", "router").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
    rings = {c: found[c].to_numpy() for c in found}

    blocks = pages.select(*(c.split()[0] for c in PAGES.split(", "))).mapInArrow(lambda b: _ask(b, space, routers, rings, k), BLOCKS)
    hits = blocks.join(pages.drop("asked"), "shard").mapInArrow(lambda b: _search(b, space, routers, k), HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, with components in steps of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = corpus.table(spark, root, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 100 == 0)
