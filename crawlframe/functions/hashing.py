"""Keyed hashes for reproducible sampling.

``h = first 8 hex digits of md5(seed || ':' || key)`` read as an unsigned
32-bit integer. It depends only on the row, never on partitioning or task
order, so a sample or a cap is the same on any cluster and equal to what SQL
engines compute with the same formula. ``h < fraction * 2^32`` keeps a
fraction of rows; a smaller fraction always selects a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 1 << 32


def sample_key(url, warc_filename, offset) -> Column:
    """``url|warc_filename|offset`` with the offset in decimal; NULL if any part is NULL."""
    return F.concat(
        F.col(url) if isinstance(url, str) else url,
        F.lit("|"),
        F.col(warc_filename) if isinstance(warc_filename, str) else warc_filename,
        F.lit("|"),
        (F.col(offset) if isinstance(offset, str) else offset).cast("string"),
    )


def keyed_hash(key: Column, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of ``seed:key`` as a bigint."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def fraction_threshold(fraction: float) -> float:
    """Rows with ``h`` below this value form a sample of the given fraction."""
    return fraction * HASH_SPACE


def sampling_active(fraction) -> bool:
    """A fraction samples only when strictly between 0 and 1; otherwise every row is kept."""
    return fraction is not None and 0 < fraction < 1
