"""Selection of capture pointers from the URL index.

The selection is declarative so that Catalyst pushes the crawl, TLD and status
predicates into the Parquet scan and prunes the columns the offsets table does
not need. Sampling and capping use the keyed hash of
:mod:`crawlframe.functions.hashing`, so the result never depends on how the
index is split into files or tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import hashing, urls

OFFSET_COLUMNS = [
    "url", "domain", "tld", "crawl", "timestamp", "warc_filename",
    "warc_record_offset", "warc_record_length", "content_mime_detected",
]

DEFAULT_CRAWL = "CRAWL-2025-14"
DEFAULT_TLDS = ("edu", "gov")
DEFAULT_MIME_PREFIXES = ("text/html",)
DEFAULT_STATUSES = (200,)


def utc_compact(ts) -> Column:
    """A timestamp as a UTC ``yyyyMMddHHmmss`` string, whatever the session time zone.

    Counted from the epoch, so hours that a summer-time change repeats stay apart.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    since_epoch = F.make_dt_interval(secs=(F.unix_micros(col.cast("timestamp")) / F.lit(1_000_000)).cast("decimal(18,6)"))
    return F.date_format(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch, "yyyyMMddHHmmss")


def mime_matches(col, prefixes: Sequence[str]) -> Column:
    """The MIME type starts with one of ``prefixes`` in any case; NULL never does."""
    pattern = "(?i)^(" + "|".join(re.escape(p) for p in prefixes) + ")" if prefixes else "(?!)"
    return F.coalesce((F.col(col) if isinstance(col, str) else col).rlike(pattern), F.lit(False))


@dataclass(frozen=True)
class Selection:
    """Which captures a job works on.

    One description serves tables, sample tiers and streams: :meth:`predicate` is a
    single expression over index columns, which Spark splits up and pushes into the
    scan. An empty ``tlds``, ``mime_prefixes`` or ``statuses`` admits every value.
    """

    crawls: Sequence[str] = (DEFAULT_CRAWL,)
    tlds: Sequence[str] = DEFAULT_TLDS
    mime_prefixes: Sequence[str] = DEFAULT_MIME_PREFIXES
    statuses: Sequence[int] = DEFAULT_STATUSES
    https_only: bool = True
    min_record_length: int = 0
    with_query: bool = True

    def predicate(self) -> Column:
        listed = {"crawl": self.crawls, "url_host_tld": [t.lower() for t in self.tlds], "fetch_status": self.statuses}
        wanted = [
            (not self.with_query, F.coalesce(F.col("url_query"), F.lit("")) == ""),
            (self.min_record_length, F.col("warc_record_length") >= self.min_record_length),
            (self.https_only, urls.url_scheme_is("url", "https")),
            (self.mime_prefixes, mime_matches("content_mime_detected", self.mime_prefixes)),
        ]
        tests = [F.col(name).isin(list(values)) for name, values in listed.items() if values]
        return reduce(and_, tests + [test for needed, test in wanted if needed], F.lit(True))


def with_sample_hash(df: DataFrame, seed: int = 42, *, url="url", filename="warc_filename",
                     offset="warc_record_offset") -> DataFrame:
    """Add the sample key ``k`` and its hash ``h`` (bigint)."""
    k = hashing.sample_key(url, filename, offset)
    return df.withColumn("k", k).withColumn("h", hashing.keyed_hash(F.col("k"), seed))


def hash_sample(df: DataFrame, fraction) -> DataFrame:
    """Keep rows with ``h < fraction * 2^32`` when ``0 < fraction < 1``; else every row."""
    if not hashing.sampling_active(fraction):
        return df
    return df.where(F.col("h") < F.lit(hashing.fraction_threshold(fraction)))


# Width of the histogram used to place a cap: h >> 16 gives 65,536 buckets,
# a fixed-size summary whatever the size of the input.
_CAP_SHIFT = 16


def hash_caps(df: DataFrame, caps: dict[str, int]) -> dict[str, DataFrame]:
    """For each named cap n, the n rows smallest by ``(h, k)`` (all rows if fewer).

    A global ``orderBy(...).limit(n)`` would funnel the top n of every task into
    one task. Instead a fixed-size histogram of ``h`` (65,536 buckets, partial
    aggregation) finds the bucket where the running count passes n; rows below
    it are kept by a plain filter and only that one bucket is ordered and cut.
    The caps share one histogram and one order, so smaller caps are prefixes of
    larger ones.
    """
    bucket = F.shiftright(F.col("h"), _CAP_SHIFT)
    hist = (df.select(bucket.alias("b")).where(F.col("b").isNotNull())
            .groupBy("b").count().orderBy("b").collect())
    counts = [(r["b"], r["count"]) for r in hist]
    total = sum(c for _, c in counts)
    out = {}
    for name, n in caps.items():
        if not n or n <= 0 or total <= n:
            out[name] = df
            continue
        running = 0
        cut_bucket, need = None, 0
        for b, c in counts:
            if running + c >= n:
                cut_bucket, need = b, n - running
                break
            running += c
        below = df.where(bucket < F.lit(cut_bucket))
        edge = df.where(bucket == F.lit(cut_bucket)).orderBy("h", "k").limit(need)
        out[name] = below.unionByName(edge)
    return out


def hash_cap(df: DataFrame, n) -> DataFrame:
    """Keep the ``n`` rows smallest by ``(h, k)``; ``0`` or ``None`` disables the cap."""
    if not n or n <= 0:
        return df
    return hash_caps(df, {"cap": n})["cap"]


def to_offsets(df: DataFrame) -> DataFrame:
    """Index rows as pointers; the capture time is ``fetch_time``, or ``timestamp`` in indexes that call it so."""
    time = "fetch_time" if "fetch_time" in df.columns else "timestamp"
    compact = F.col(time) if df.schema[time].dataType.typeName() == "string" else utc_compact(time)
    named = {"domain": F.col("url_host_registered_domain"), "tld": F.col("url_host_tld"), "timestamp": compact}
    return df.select(*[named.get(c, F.col(c)).alias(c) for c in OFFSET_COLUMNS])


def sampled_offsets(index: DataFrame, selection: Selection, fraction=0.02, cap=200_000, seed: int = 42) -> DataFrame:
    """Pointers of a keyed-hash sample of the selected captures, at most ``cap`` of them."""
    chosen = with_sample_hash(index.where(selection.predicate()), seed)
    return to_offsets(hash_cap(hash_sample(chosen, fraction), cap))


def fraction_tiers(eligible: DataFrame, tiers: dict[str, float]) -> DataFrame:
    """One row per (tier, row) for every tier whose fraction admits the row's hash.

    One scan: each row carries the list of tiers it belongs to, then explodes.
    """
    names = F.array(*[
        F.when(F.col("h") < F.lit(hashing.fraction_threshold(f)), F.lit(name))
        for name, f in tiers.items()
    ])
    return (eligible.withColumn("tiers", F.filter(names, lambda x: x.isNotNull()))
            .select(F.explode("tiers").alias("tier"), "*").drop("tiers"))


def latest_capture(index: DataFrame) -> DataFrame:
    """Latest capture per (crawl, url) of the ``warc`` subset, with its capture count.

    One shuffle on (crawl, url): ``min_by`` with the ordering key (negated fetch
    time, file name, offset), so the latest capture wins and ties go to the
    smallest file and offset. Both aggregates are partial, so a URL captured many times is folded
    map-side before the shuffle.
    """
    w = index.where(F.col("subset") == "warc")
    best = F.min_by(
        F.struct("fetch_time", "content_digest", "warc_filename", "warc_record_offset",
                 "warc_record_length"),
        F.struct(
            (-F.unix_micros("fetch_time")).alias("t"),
            F.col("warc_filename").alias("f"),
            F.col("warc_record_offset").alias("o"),
        ),
    )
    return (w.groupBy("crawl", "url")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("n_captures"))
            .select("crawl", "url", "b.fetch_time", "b.content_digest", "b.warc_filename",
                    "b.warc_record_offset", "b.warc_record_length", "n_captures"))
