"""Working out something once for every distinct word of a corpus and bringing it back to the texts.

Documents are packed into blocks of bounded size. Each block asks about its
distinct words; the questions meet by word, so a word is worked out once however
often it occurs; the answers return to the block, where the text is read against
them. What is shuffled is every text once, compressed, and each block's
distinct words, never a row per word of text. A word that is frequent everywhere
is one entry per block, so no word makes a task large.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm import corpus

#: A block ends with the text that takes it past this many bytes.
BLOCK_BYTES = 8 << 20
_COUNTED = "_counted"
REQUESTS = "bucket int, block long, words binary, counts binary"


def pack(data: bytes) -> bytes:
    """Zstandard-compressed bytes behind their length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Consecutive rows in blocks, each named by a hash of its texts."""
    held, size, digest = [], 0, xxhash.xxh3_64()
    for batch in batches:
        start = 0
        for i, text in enumerate(batch.column("text")):
            data = (text.as_py() or "").encode()
            digest.update(len(data).to_bytes(8, "little") + data)
            size += len(data)
            if size >= BLOCK_BYTES:
                held.append(batch.slice(start, i + 1 - start))
                yield np.uint64(digest.intdigest()).view(np.int64).item(), pa.Table.from_batches(held)
                held, size, digest, start = [], 0, xxhash.xxh3_64(), i + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield np.uint64(digest.intdigest()).view(np.int64).item(), pa.Table.from_batches(held)


def _texts(block: pa.Table) -> Iterator[bytes]:
    return ((t or "").encode() for t in block.column("text").to_pylist())


def _by_bucket(words, buckets: int) -> dict[int, list[bytes]]:
    """Distinct words by the bucket they belong to, in the order they come."""
    asked = defaultdict(list)
    for word in words:
        asked[crc32(word) % buckets].append(word)
    return asked


def _rows(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(unpack(packed)).read_all()


def _ask(batches, split: Callable[[bytes], list[bytes]], buckets: int):
    for batch in batches:
        for block, packed in zip(*batch.columns):
            rows, counts = _rows(packed.as_py()), Counter()
            for text, counted in zip(_texts(rows), rows.column(_COUNTED).to_pylist()):
                if counted:
                    counts.update(split(text))
                else:
                    counts.update(dict.fromkeys(split(text), 0))
            for bucket, words in _by_bucket(counts, buckets).items():
                numbers = np.fromiter(map(counts.__getitem__, words), np.int64, len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket], pa.int32()), pa.array([block.as_py()]), pa.array([pack(b"\n".join(words))]),
                     pa.array([pack(numbers.tobytes())])], ["bucket", "block", "words", "counts"])


def bucket_words(requests: pa.Table) -> tuple[list[bytes], np.ndarray, list[np.ndarray]]:
    """A bucket's distinct words, their total counts, and the places of each request's words among them."""
    index: defaultdict = defaultdict()
    index.default_factory = index.__len__
    places = []
    for packed in requests.column("words").to_pylist():
        words = unpack(packed).split(b"\n")
        places.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
    totals = np.zeros(len(index), np.int64)
    for at, packed in zip(places, requests.column("counts").to_pylist()):
        totals[at] += np.frombuffer(unpack(packed), np.int64)
    return list(index), totals, places


def _pack_rows(batches):
    for block, rows in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as out:
            out.write_table(rows)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack(sink.getvalue().to_pybytes())])],
                                         ["block", "rows"])


class WordTable:
    """The distinct words of ``docs``, a table with ``text``.

    ``split`` turns UTF-8 text into words without line feeds. ``counted`` tells whose words are counted, by
    default every row's. The blocks are stored once and both the questions and the result come from them, so
    a lost executor or another number of tasks can't part a question from its text. Where one query holds both the
    questions and the result, ``stored`` may be false: both then read one shuffle of the blocks, and the texts are written once, not twice.
    """

    def __init__(self, docs: DataFrame, split: Callable[[bytes], list[bytes]], counted: Column | None = None, stored: bool = True):
        rows = docs.withColumn(_COUNTED, F.lit(True) if counted is None else counted)
        packed, self.split = rows.mapInArrow(_pack_rows, "block long, rows binary"), split
        if stored:
            self.packed = corpus.saved(packed)
            blocks = self.packed.count()
        else:
            self.packed = packed.repartition("block")
            blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
        # a block asks for each of its words once, so a bucket holds a bounded share of a few blocks' words
        self.buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks // 32)

    def requests(self) -> DataFrame:
        """The distinct words of every block, by bucket of words; ``counts`` holds how often each stands in counted rows."""
        split, buckets = self.split, self.buckets
        return self.packed.mapInArrow(lambda b: _ask(b, split, buckets), REQUESTS)

    @staticmethod
    def once(requests: DataFrame, work: Callable[[pa.Table], pa.Table], schema) -> DataFrame:
        """``work`` applied to all requests of each bucket."""
        return requests.groupBy("bucket").applyInArrow(work, schema)

    def read(self, answers: DataFrame, read: Callable[[pa.Table, dict[bytes, int], list[tuple[int, bytes]]], pa.Table],
             schema) -> DataFrame:
        """``read(rows, index, values)`` for every block of the documents, as one DataFrame.

        ``answers`` holds ``block``, ``bucket`` and ``values``, which follow the request's words.
        ``values`` lists them by bucket, with the number of words; ``index`` gives each word's place in that list.
        """
        split, buckets = self.split, self.buckets

        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            found = dict(zip(right.column("bucket").to_pylist(), right.column("values").to_pylist()))
            parts = []
            for packed in left.column("rows").to_pylist():
                rows = _rows(packed).drop_columns([_COUNTED])
                words = dict.fromkeys(word for text in _texts(rows) for word in split(text))
                index: dict[bytes, int] = {}
                values = []
                for bucket, asked in _by_bucket(words, buckets).items():
                    values.append((len(asked), unpack(found[bucket])))
                    index.update(zip(asked, range(len(index), len(index) + len(asked))))
                parts.append(read(rows, index, values))
            return pa.concat_tables(parts)

        return self.packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(meet, schema)
