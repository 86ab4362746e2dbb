"""Documents that hold passages of benchmark items.

Every benchmark item is cut into windows of ten consecutive words. A window can
only occur in a document that holds all of its three-word shingles, so it is
enough to look for the rarest one. Shingles are ordered by how often they occur
in the corpus, documents are joined to the windows on each window's rarest
shingle, the shingle's position in the window tells where the window must lie
and whether the document is long enough for it, and the words there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm import corpus, tokens

WINDOW = 10
SHINGLE = 3
#: Slots of the filter that lets tasks skip shingles no window has; its size is fixed.
FILTER_SLOTS = 1 << 23


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, by position of the first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = tokens.mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return out


def _windows(batches: Iterator[pa.RecordBatch], window: int):
    """One row per shingle of every window of every item."""
    for batch in batches:
        items = batch.column("item_id").to_pylist()
        found = []
        for row, hashes, edges in tokens.spans(batch.column("text"), tokens.ALPHANUMERIC):
            for i in range(len(edges) - 1):
                words = hashes[edges[i]:edges[i + 1]]
                size = min(window, len(words))
                width = min(SHINGLE, size)
                for start in range(len(words) - size + 1 if size else 0):
                    part = words[start:start + size]
                    body = part.view(np.int64).tolist()
                    for at, shingle in enumerate(shingle_hashes(part, width).view(np.int64).tolist()):
                        found.append({"item_id": items[row + i], "words": body, "width": width,
                                      "at": at, "shingle": shingle})
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("item_id", pa.string()), ("words", pa.list_(pa.int64())), ("width", pa.int32()),
            ("at", pa.int32()), ("shingle", pa.int64())]))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - FILTER_SLOTS.bit_length() + 1)).astype(np.int64)


def _filter_rows(batches: Iterator[pa.RecordBatch]):
    """The filter slots that a task's shingles need."""
    for batch in batches:
        slots = np.unique(_slots(batch.column(0).to_numpy().view(np.uint64)))
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32))], ["slot"])


def _slot_filter(shingles: DataFrame) -> bytes:
    """A bit for every filter slot that some shingle has (one megabyte, whatever the input)."""
    bits = np.zeros(FILTER_SLOTS, bool)
    rows = shingles.select("shingle").mapInArrow(_filter_rows, "slot int").distinct()
    slots = rows.toArrow().column("slot").to_numpy()
    bits[slots] = True
    return np.packbits(bits).tobytes()


def _count(batches: Iterator[pa.RecordBatch], bits, widths: list[int]):
    """How often each shingle that passes the filter occurs in a batch of documents."""
    wanted = np.unpackbits(np.frombuffer(bits.value, np.uint8)).view(bool)
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, hashes, edges in tokens.spans(batch.column("text"), tokens.ALPHANUMERIC):
            for width in widths:
                shingles = shingle_hashes(hashes, width)
                found.append(shingles[wanted[_slots(shingles)]])
        shingles, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])


def _candidates(batches: Iterator[pa.RecordBatch], bits, widths: list[int], window: int):
    """Every document with its places that may hold a wanted shingle, and the words around them."""
    wanted = np.unpackbits(np.frombuffer(bits.value, np.uint8)).view(bool)
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("first", pa.int32()),
                       ("words", pa.list_(pa.int64()))])
    for batch in batches:
        counts, digests, places = [], [], []
        for _, hashes, edges in tokens.spans(batch.column("text"), tokens.ALPHANUMERIC):
            counts += np.diff(edges).tolist()
            hits = []
            for width in widths:
                shingles = shingle_hashes(hashes, width)
                at = np.flatnonzero(wanted[_slots(shingles)])
                hits += [(p, s, width) for p, s in zip(at.tolist(), shingles[at].view(np.int64).tolist())]
            by_row: dict[int, list] = {}
            rows = np.searchsorted(edges, [p for p, _, _ in hits], "right") - 1
            for (p, shingle, width), row in zip(hits, rows.tolist()):
                low, high = int(edges[row]), int(edges[row + 1])
                if p + width > high:  # it runs on into the next document
                    continue
                first = max(low, p - window + width)
                by_row.setdefault(row, []).append({
                    "shingle": shingle, "at": p - low, "first": first - low,
                    "words": hashes[first:min(high, p + window)].view(np.int64).tolist()})
            for row in range(len(edges) - 1):
                words = hashes[edges[row]:edges[row + 1]]
                order = np.arange(1, 2 * len(words), 2, dtype=np.uint64)
                digests.append(int(np.sum(tokens.mix(words * order), dtype=np.uint64).view(np.int64)))
                places.append(by_row.get(row, []))
        yield pa.RecordBatch.from_arrays(
            [*(c for c, n in zip(batch.columns, batch.schema.names) if n != "text"), pa.array(counts, pa.int64()),
             pa.array(digests, pa.int64()), pa.array(places, pa.list_(place))],
            [*(n for n in batch.schema.names if n != "text"), "n_words", "digest", "places"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words, those inside benchmark passages, and the items.

    Returns ``doc_id, n_words, n_hit, items`` (sorted item ids as strings). Words
    are runs of digits, ASCII letters in either case and characters beyond ASCII. An item
    with fewer than ``window`` words is one window; items without words never match. Null texts
    have no words. Repeated rows each get the same result; a null doc_id is
    a value like any other. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    shingles = corpus.saved(items.mapInArrow(
        lambda b: _windows(b, window), "item_id string, words array<long>, width int, at int, shingle long"))
    sc = docs.sparkSession.sparkContext
    widths = [r["width"] for r in shingles.select("width").distinct().collect()]
    all_bits = sc.broadcast(_slot_filter(shingles))
    counts = (docs.select("text").mapInArrow(lambda b: _count(b, all_bits, widths), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    ranked = (shingles.join(counts, "shingle", "left").groupBy("item_id", "words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("rarest")))
    prefixes = corpus.saved(ranked.select("item_id", "words", F.col("rarest.at").alias("offset"),
                                          F.col("rarest.shingle").alias("shingle")))
    bits = sc.broadcast(_slot_filter(prefixes))
    scanned = corpus.saved(docs.select("doc_id", "text").mapInArrow(
        lambda b: _candidates(b, bits, widths, window),
        corpus.extended(docs.select("doc_id").schema, "n_words long, digest long, places array<struct<"
                        "shingle:bigint,at:int,first:int,words:array<bigint>>>")))
    key = ["doc_id", "digest"]
    found = (scanned.select(*key, F.explode("places").alias("p")).select(*key, "p.*")
             .join(prefixes.withColumnRenamed("words", "item_words"), "shingle"))
    start, size = F.col("at") - F.col("offset"), F.size("item_words")
    inside = start - F.col("first")
    found = (found.where((inside >= 0) & (inside + size <= F.size("words")))
             .where(F.slice("words", F.greatest(inside, F.lit(0)) + 1, size) == F.col("item_words"))
             .select(*key, "item_id", start.alias("start"), (start + size).alias("end")))
    earlier = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (found.select(*key, "start", "end").distinct()
               .withColumn("upto", F.coalesce(F.max("end").over(earlier), F.lit(0)))
               .groupBy(*key).agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "upto"))).alias("n_hit")))
    named = found.groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    hits = covered.alias("c").join(named.alias("i"), _same("c", "i", key)).select("c.*", "i.items")
    return (scanned.drop("places").alias("s").join(hits.alias("h"), _same("s", "h", key), "left")
            .select("s.doc_id", "s.n_words", F.coalesce("h.n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("h.items", F.array().cast("array<string>")).alias("items")))


def _same(left: str, right: str, key: list[str]):
    condition = F.lit(True)
    for name in key:
        condition = condition & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return condition


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    hits = benchmark_hits(corpus.table(spark, root, "documents"), corpus.table(spark, root, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
