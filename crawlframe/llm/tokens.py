"""Hashes of all words of a column of texts, computed on the Arrow buffer with numpy.

A word is a run of bytes that a 256-entry table maps to non-zero values; the
table also folds case. No Python string is made for a word: its 64-bit hash
comes from running sums over the buffer, so the cost is a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together in spans of about this many bytes; a longer text is a span of its own.
SPAN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def byte_table(separators: bytes) -> np.ndarray:
    """Table for words split at ``separators``, with A-Z folded to a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of characters other than space and \t \n \v \f \r.
SPACED = byte_table(b"\x00 \t\n\x0b\x0c\r")
#: Words are runs of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * SPAN_BYTES)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def hash_words(data: np.ndarray, edges: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts ``data[edges[i]:edges[i+1]]`` and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    letters = table[data]
    inside = np.zeros(len(letters) + 1, bool)
    inside[:-1] = letters != 0
    before = np.zeros(len(letters) + 1, bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(letters) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    up, down = Powers.upto(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * up[:len(letters)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, edges)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row boundaries; null rows are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[edges[0]:edges[-1]], edges - edges[0]


def spans(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, word boundaries of the rows) for consecutive rows."""
    if not len(texts):
        return
    data, edges = text_buffers(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(edges, edges[row] + SPAN_BYTES, "right")) - 1)
        hashes, words = hash_words(data[edges[row]:edges[last]], edges[row:last + 1] - edges[row], table)
        yield row, hashes, words
        row = last
