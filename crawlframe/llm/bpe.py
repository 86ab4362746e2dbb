"""Encoding texts with an existing byte-pair vocabulary, and decoding the ids.

The tokenizer never joins what spaces separate, so a text's ids are those of its
words in turn. Spark splits the texts, every distinct word is encoded once, and
the ids are put back at the words' places. Decoding joins ids to their pieces.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus, word_table

_TOKENIZERS: dict[int, object] = {}


def _tokenizer(definition: str):
    """The tokenizer of a JSON definition, built once per process."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        _TOKENIZERS[key] = Tokenizer.from_str(definition)
        _TOKENIZERS[key].no_padding()
        _TOKENIZERS[key].no_truncation()
    return _TOKENIZERS[key]


def _encode_bucket(requests: pa.Table, definition: str) -> pa.Table:
    words, _, places = word_table.bucket_words(requests)
    ids = [e.ids for e in _tokenizer(definition).encode_batch([w.decode() for w in words], add_special_tokens=False)]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for word in ids for i in word), np.uint32, lengths.sum())
    starts = np.cumsum(lengths) - lengths
    packed = [word_table.pack(lengths[at].astype(np.uint32).tobytes() + flat[_runs(starts[at], lengths[at])].tobytes())
              for at in places]
    return pa.table({"block": requests.column("block"), "bucket": requests.column("bucket"),
                     "values": pa.array(packed, pa.binary())})


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _place_ids(rows: pa.Table, index: dict[bytes, int], values: list[tuple[int, bytes]]) -> pa.Table:
    parts = [(n, np.frombuffer(packed, np.uint32)) for n, packed in values]
    lengths, flat = [part[:n].astype(np.int64) for n, part in parts], [part[n:] for n, part in parts]
    sizes = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
    ids = np.concatenate(flat) if flat else np.zeros(0, np.uint32)
    starts = np.cumsum(sizes) - sizes
    offsets, out = [0], []
    for text in rows.column("text").to_pylist():
        words = (text or "").encode().split()
        at = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        out.append(ids[_runs(starts[at], sizes[at])])
        offsets.append(offsets[-1] + len(out[-1]))
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(out).view(np.int32)))
    return rows.drop_columns(["text"]).append_column("ids", lists)


def encode(docs: DataFrame, definition: str, finish: Callable[[pa.Table], pa.Table] | None = None,
           schema: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (array of int) in place of ``text``.

    ``definition`` is the JSON text of a tokenizer whose pieces don't cross ASCII white
    space. The ids are those of encoding each whole text without added special
    tokens; special tokens written out in a text are read as such. Null and empty texts
    give an empty array. Repeated rows are kept. A column of ``docs`` named ``ids`` is
    replaced. ``finish``, with the ``schema`` of
    what it returns, changes each encoded block of rows before it leaves its task.
    """
    docs = docs.drop("ids")
    table = word_table.WordTable(docs, bytes.split, stored=False)
    answers = table.once(table.requests(), lambda t: _encode_bucket(t, definition),
                         "block long, bucket int, values binary")

    def read(*block) -> pa.Table:
        return finish(_place_ids(*block)) if finish else _place_ids(*block)

    return table.read(answers, read, schema or corpus.extended(docs.drop("text").schema, "ids array<int>"))


def piece_table(definition: str) -> pa.Array:
    """The piece of every id, by id."""
    vocabulary = _tokenizer(definition).get_vocab(with_added_tokens=True)
    pieces: list[str | None] = [None] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pa.array(pieces, pa.string())


def decode_batches(batches: Iterable[pa.RecordBatch], pieces: pa.Array) -> Iterator[pa.RecordBatch]:
    """Add ``decoded``: the pieces of each row's ids, joined by spaces."""
    for batch in batches:
        ids = batch.column("ids")
        joined = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), pieces.take(ids.flatten()))
        yield batch.append_column("decoded", pc.binary_join(joined, " "))


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (with ``ids`` as from ``encode``) and ``decoded``, the text its ids stand for.

    The vocabulary has a fixed size and goes to every task. An empty or null array
    decodes to an empty text, one with an id that the vocabulary lacks to null.
    """
    pieces = piece_table(definition)
    encoded = encoded.drop("decoded").withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    return encoded.mapInArrow(lambda b: decode_batches(b, pieces), corpus.extended(encoded.schema, "decoded string"))


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """``decode`` of ``encode``, in one worker per task: a second one would hold the vocabulary and the texts once more."""
    pieces = piece_table(definition)
    docs = docs.drop("ids", "decoded")
    return encode(docs, definition,
                  lambda encoded: pa.Table.from_batches(decode_batches(encoded.to_batches(max_chunksize=500), pieces)),
                  corpus.extended(docs.drop("text").schema, "ids array<int>, decoded string"))


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer definition from ``folder``, or from the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _digests(encoded: pa.Table, pieces: pa.Array) -> pa.Table:
    rows = []
    for batch in decode_batches(encoded.to_batches(max_chunksize=500), pieces):
        for doc_id, ids, text in zip(*batch.columns):
            raw = np.asarray(ids.values, np.uint32).tobytes()
            rows.append((doc_id.as_py(), len(raw) // 4, hashlib.sha256(raw).hexdigest(),
                         hashlib.sha256(text.as_py().encode()).hexdigest()))
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    definition = read_definition()
    pieces = piece_table(definition)
    return encode(corpus.table(spark, root, "documents").select("doc_id", "text"), definition,
                  lambda encoded: _digests(encoded, pieces),
                  "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
