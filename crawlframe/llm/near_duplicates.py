"""Classes of near-duplicate documents by weighted Jaccard similarity.

A document is the weighted set of its five-word shingles. A shingle weighs its count
times the mean inverse document frequency of its words: phrases of common words
say little. (Frequencies of whole shingles would work against the aim, as large
groups of copies make their own shingles frequent.) Improved consistent weighted sampling gives every document
a signature in which a sample agrees with the probability of the similarity.
Documents that agree on all samples of a band are compared exactly, and the
connected components of the confirmed links are the classes.

In a small bucket every two documents are compared. In a large one each is compared
with the first, which joins most groups of copies. Documents of one template can be
slightly too different for that and still have a near duplicate among them, so the
documents of large buckets that are not yet in one class are split by many further
samples, in several orders, until the parts are small; there, too, every two are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus, tokens
from crawlframe.llm.decontamination import shingle_hashes

WIDTH = 5
BANDS, ROWS = 16, 4
SIMILARITY = 0.8
#: Up to so many documents are compared each with each.
PART = 16
#: Further samples of documents in large buckets, how many of them split one order, and how far apart orders start.
SPLITS, DEPTH, STRIDE = 256, 64, 4
#: Sorted rows that are split together.
BLOCK = 4096
#: Document frequencies are kept in this many slots, each shared by the words that hash to it.
SLOTS = 1 << 18
_DRAWS = 16


def _slot(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]):
    """In how many of a task's texts each slot occurs, in parts."""
    counts, texts = np.zeros(SLOTS, np.int64), 0
    for batch in batches:
        for _, hashes, edges in tokens.spans(batch.column("text"), tokens.SPACED):
            row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            pairs = np.unique(row * SLOTS + _slot(hashes))
            counts += np.bincount(pairs % SLOTS, minlength=SLOTS)
            texts += len(edges) - 1
    yield from corpus.vector_parts(np.append(counts, texts)).to_batches()


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot over all texts; a table of fixed size."""
    counts = corpus.summed_vector(docs.select("text").mapInArrow(_frequencies, corpus.PARTS), SLOTS + 1)
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)


def weighted_shingles(words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text in order, and their weights; a shorter text is one shingle."""
    width = min(WIDTH, len(words))
    if not width:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    sums = np.append(0, np.cumsum(weights[_slot(words)], dtype=np.float64))
    shingles, first, counts = np.unique(shingle_hashes(words, width), return_index=True, return_counts=True)
    return shingles, (counts * (sums[first + width] - sums[first]) / width).astype(np.float32)


class Sampler:
    """Consistent weighted samples: equal for two sets with the probability of their weighted Jaccard similarity."""

    def __init__(self, samples: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        size = 1 << _DRAWS
        self.rate = draw.gamma(2, 1, size).astype(np.float32)
        self.inverse = 1 / self.rate
        self.shift = draw.random(size, np.float32)
        self.log_c = np.log(draw.gamma(2, 1, size)).astype(np.float32)
        self.salts = draw.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)

    def samples(self, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value per sample, made of the chosen item and its quantised weight."""
        best = np.full(len(self.salts), np.inf, np.float32)
        out = np.zeros(len(self.salts), np.uint64)
        for at in range(0, len(items), 2048):  # bounds the memory of long texts
            part, logs = items[at:at + 2048], np.log(weights[at:at + 2048])
            draws = ((part[None, :] * self.salts[:, None]) >> np.uint64(64 - _DRAWS)).astype(np.int32)
            rate, shift = self.rate[draws], self.shift[draws]
            step = np.floor(logs * self.inverse[draws] + shift)
            value = self.log_c[draws] - rate * (step - shift + 1)
            low = value.argmin(1)
            rows = np.arange(len(low))
            better = value[rows, low] < best
            best[better] = value[rows, low][better]
            chosen = tokens.mix(part[low] + step[rows, low].astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            out[better] = chosen[better]
        return out


def _sign(batches: Iterator[pa.RecordBatch], weights, sampler: Sampler):
    table = weights.value
    for batch in corpus.slices(batches):
        keys = []
        for _, hashes, edges in tokens.spans(batch.column("text"), tokens.SPACED):
            for i in range(len(edges) - 1):
                items, w = weighted_shingles(hashes[edges[i]:edges[i + 1]], table)
                if not len(items):
                    keys.append([])
                    continue
                rows = sampler.samples(items, w).reshape(BANDS, ROWS)
                band = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    band = tokens.mix(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
                keys.append(band.view(np.int64).tolist())
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("copy"), pa.array(keys, pa.list_(pa.int64()))],
                                         ["doc", "copy", "bands"])


def shared_buckets(signed: DataFrame) -> DataFrame:
    """``bucket, doc`` of all buckets with two or more documents, with the bucket's size ``n`` and ``first`` document."""
    members = signed.select("doc", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1")
    return members.join(sizes, "bucket")


def _every_two(docs: str) -> Column:
    """All pairs ``a`` < ``b`` of a sorted array."""
    return F.flatten(F.transform(docs, lambda a, i: F.transform(
        F.slice(docs, i + 2, F.size(docs)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def candidate_links(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b``: all of every small bucket, and those with the first document of every large one."""
    small = shared.where(F.col("n") <= PART).groupBy("bucket").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
    large = shared.where((F.col("n") > PART) & (F.col("first") < F.col("doc")))
    return small.select(F.inline(_every_two("docs"))).union(large.select("first", "doc")).distinct()


def _orders(batches: Iterator[pa.RecordBatch], weights, sampler: Sampler):
    """A row for every order of a document's further samples, each shortened to two bytes."""
    table = weights.value
    starts = np.arange(0, SPLITS, STRIDE)
    places = (starts[:, None] + np.arange(DEPTH)) % SPLITS
    for batch in batches:
        docs = batch.column("doc").to_pylist()
        for row, hashes, edges in tokens.spans(batch.column("text"), tokens.SPACED):
            for i in range(len(edges) - 1):
                found = sampler.samples(*weighted_shingles(hashes[edges[i]:edges[i + 1]], table))
                keys = (found >> np.uint64(48)).astype(">u2")[places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), docs[row + i])), pa.array(starts, pa.int32()),
                     pa.array([k.tobytes() for k in keys], pa.binary())], ["doc", "start", "key"])


def small_parts(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split sorted rows by one column after the other until at most ``PART`` rows are left together."""
    todo = [(0, len(keys), 0)]
    while todo:
        low, high, depth = todo.pop()
        if high - low <= PART:
            if high - low > 1:
                yield low, high
        elif depth == keys.shape[1]:  # alike in all samples: overlapping parts link them
            yield from ((at, min(high, at + PART)) for at in range(low, high - 1, PART - 1))
        else:
            column = keys[low:high, depth]
            cuts = [low, *(np.flatnonzero(column[1:] != column[:-1]) + low + 1).tolist(), high]
            todo += [(x, y, depth + 1) for x, y in zip(cuts, cuts[1:]) if y - x > 1]


def _part_pairs(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("at")
    docs, start = rows.column("doc").to_numpy(), rows.column("start").to_numpy()
    keys = np.frombuffer(b"".join(rows.column("key").to_pylist()), ">u2").reshape(len(docs), DEPTH)
    pairs = [np.zeros((0, 2), np.int64)]
    for low, high in small_parts(np.column_stack([start, keys])):
        x, y = np.triu_indices(high - low, 1)
        pairs.append(np.sort(np.stack([docs[low + x], docs[low + y]], 1), 1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def split_links(texts: DataFrame, weights) -> DataFrame:
    """Pairs ``a`` < ``b`` of the documents (doc, text) that stay together until few are left.

    All rows are sorted and numbered, and blocks of equal length overlap by a part, so
    large groups are spread over tasks and no part is cut.
    """
    sampler = Sampler(SPLITS, seed=12)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.select("doc", "text").mapInArrow(lambda b: _orders(b, weights, sampler), "doc long, start int, key binary")
    laid = corpus.saved(rows.repartitionByRange(parts, "start", "key", "doc").sortWithinPartitions("start", "key", "doc")
                        .withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33)
    sizes = dict(laid.groupBy(task.cast("int")).count().collect())
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0))]).tolist()
    at = F.get(F.lit(before), task.cast("int")) + F.col("place").bitwiseAND((1 << 33) - 1)
    numbered = laid.select("doc", "start", "key", at.cast("long").alias("at"))
    block = F.floor(F.col("at") / BLOCK)
    blocks = F.when(F.col("at") % BLOCK < PART, F.array(block, block - 1)).otherwise(F.array(block))
    return (numbered.withColumn("block", F.explode(blocks)).groupBy("block")
            .applyInArrow(_part_pairs, "a long, b long").distinct())


def _compare(batches: Iterator[pa.RecordBatch], weights, similarity: float):
    """Keep the pairs whose exact weighted Jaccard similarity is high enough."""
    table = weights.value
    for batch in corpus.slices(batches):
        sides = []
        for name in ("text_a", "text_b"):
            sides.append([weighted_shingles(hashes[edges[i]:edges[i + 1]], table)
                          for _, hashes, edges in tokens.spans(batch.column(name), tokens.SPACED)
                          for i in range(len(edges) - 1)])
        keep = []
        for (x, wx), (y, wy) in zip(*sides):
            _, at, to = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            both = np.minimum(wx[at], wy[to]).sum(dtype=float)
            keep.append(both >= similarity * (wx.sum(dtype=float) + wy.sum(dtype=float) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """``doc, root`` for every document in ``links`` (a, b): the smallest document it is connected with.

    Every round gives each document the smallest root among its neighbours', then the root of that
    root, so the number of rounds grows with the logarithm of a component's width.
    """
    both = corpus.saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = corpus.saved(both.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        seen = (both.join(roots.select(F.col("doc").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("doc")).agg(F.min("root").alias("seen")))
        # a root also learns what its documents have seen
        told = roots.join(seen, "doc").select(F.col("root").alias("doc"), F.least("root", "seen").alias("seen"))
        best = seen.union(told).groupBy("doc").agg(F.min("seen").alias("seen"))
        moved = roots.join(best, "doc").select("doc", F.col("root").alias("old"), F.least("root", "seen").alias("root"))
        above = moved.select(F.col("doc").alias("root"), F.col("root").alias("top"))
        now = corpus.saved(moved.join(above, "root").select("doc", "old", F.least("root", "top").alias("root")))
        roots = now.select("doc", "root")
        if now.where("old != root").isEmpty():
            return roots


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest doc_id among its near duplicates.

    Words are separated by white space; A-Z count as a-z. Equal texts are one document until the end,
    so a group of copies of any size costs one signature. Texts without a word are duplicates
    only of equal texts. Rows with a null text or a null doc_id are in no class but their own: the
    class_id is the doc_id. ``doc_id`` must be an integer. ``docs`` must be a stored table.
    """
    sc = docs.sparkSession.sparkContext
    weights = sc.broadcast(word_weights(docs))
    sampler = Sampler(BANDS * ROWS)
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc"), F.md5("text").alias("copy"), "text")
    signed = corpus.saved(texts.mapInArrow(lambda b: _sign(b, weights, sampler), "doc long, copy string, bands array<long>"))
    distinct = signed.groupBy("copy").agg(F.min_by("bands", "doc").alias("bands"), F.min("doc").alias("doc"))
    shared = corpus.saved(shared_buckets(distinct))
    compared = corpus.saved(texts.select("doc", "text").join(shared.select("doc").distinct(), "doc", "left_semi")
                            .dropDuplicates(["doc"]))

    def confirmed(links: DataFrame) -> DataFrame:
        pairs = (links.join(compared.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
                 .join(compared.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
                 .select("a", "b", "text_a", "text_b"))
        return corpus.saved(pairs.mapInArrow(lambda b: _compare(b, weights, similarity), "a long, b long"))

    links = confirmed(candidate_links(shared))
    roots = components(links)
    large = shared.where(F.col("n") > PART).join(roots, "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    apart = large.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_docs = corpus.saved(large.join(apart, "bucket").select("doc", "root").distinct())
    if not open_docs.isEmpty():
        further = split_links(compared.join(open_docs, "doc", "left_semi"), weights)
        further = (further.join(open_docs.select(F.col("doc").alias("a"), F.col("root").alias("root_a")), "a")
                   .join(open_docs.select(F.col("doc").alias("b"), F.col("root").alias("root_b")), "b")
                   .where("root_a != root_b").select("a", "b"))
        roots = components(links.union(confirmed(further)))
    classes = (distinct.join(roots, "doc", "left").select("copy", F.coalesce("root", "doc").alias("class_id")))
    found = signed.select(F.col("doc").alias("doc_id"), "copy").join(classes, "copy").select("doc_id", "class_id")
    alone = docs.where("doc_id is null or text is null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("doc_id").cast("long").alias("class_id"))
    return found.union(alone)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents, and how many documents each class has."""
    classes = corpus.saved(near_duplicate_classes(corpus.table(spark, root, "documents")))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")
