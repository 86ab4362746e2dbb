"""Jobs over the archive: the record store, ranged fetches, decoded responses and page fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe import session
from crawlframe.functions.boilerplate import Limits
from crawlframe.operators import archive, pages
from crawlframe.plans import stages
from crawlframe.sources import tables


def default_partitions(spark: SparkSession) -> int:
    """Tasks for Python-heavy passes: two per core slot, at least eight."""
    return max(8, 2 * spark.sparkContext.defaultParallelism)


def store_stage(spark: SparkSession, root: str) -> str:
    """Materialise the staged records as archive files; returns the store folder.

    Each archive file becomes the concatenation of its records by offset, the
    layout ranged fetches expect. The folder must be on a file system every
    executor mounts (the shared work root).
    """

    def build(folder: str) -> None:
        if "://" in session.local_path(folder):
            raise RuntimeError(f"the archive store needs a mounted file system path, got {folder}")
        archive.write_store(tables.load_warc_records(spark, root), folder)

    return stages.built_stage(spark, "archive_store", stages.input_key(root, ["warc_records"]), build)


def warc_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every stored record decoded: WARC type, status, target URI, content type, payload."""
    recs = tables.load_warc_records(spark, root)
    return (archive.decode_records(recs, keep=["warc_filename", "record_offset"])
            .select("warc_filename", "record_offset", "warc_type", "target_uri", "status",
                    "content_type", "payload", "payload_length", "error"))


def _pages(spark: SparkSession, root: str, *fields: str, **options) -> DataFrame:
    """Fields of the page in every response record with a payload."""
    records = tables.load_warc_records(spark, root).select("warc_filename", "record_offset", "record")
    read = pages.read_pages(records, [*fields, *({"digest", "target_uri"} - {*fields})], **options)
    return read.where(F.col("digest").isNotNull()).select("warc_filename", "record_offset", *fields)


def payload_digests(spark: SparkSession, root: str) -> DataFrame:
    """SHA-1 (hex) of every non-empty response payload."""
    return _pages(spark, root, "target_uri", "digest")


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Digests shared by two or more response records."""
    d = payload_digests(spark, root)
    return (d.groupBy("digest")
            .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("target_uri").alias("n_urls"),
                 F.min("target_uri").alias("first_uri"))
            .where(F.col("n_records") >= 2))


def page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title of every non-empty response payload ('' when there is none)."""
    return _pages(spark, root, "title")


def page_outlinks(spark: SparkSession, root: str) -> DataFrame:
    """Every link of every response payload, resolved against the record's target URI."""
    return _pages(spark, root, "outlinks").select("warc_filename", "record_offset", F.posexplode("outlinks").alias("position", "dst_url"))


def stop_list(spark: SparkSession, root: str, lang: str = "en") -> list[str]:
    """The stop words of one language (a fixed, small table)."""
    return [r["word"] for r in tables.load_stop_words(spark, root).where(F.col("lang") == lang).select("word").distinct().collect()]


def page_text_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The text blocks of every HTML response, with their shares of link text and of English stop words."""
    records = tables.load_warc_records(spark, root).select("warc_filename", "record_offset", "record")
    return pages.text_blocks(records, stop_list(spark, root))


def main_text(spark: SparkSession, root: str, limits: Limits = Limits()) -> DataFrame:
    """Main text of every non-empty response payload, without menus, adverts and footers."""
    return _pages(spark, root, "text", stop_words=stop_list(spark, root), limits=limits)


def archive_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per archive file: records by WARC type, bytes, damaged members and contiguity.

    The record bytes are inspected once in Arrow batches. Contiguity needs no
    per-file ordering: with distinct offsets, a file is contiguous exactly when
    its smallest offset is 0 and every record but one ends where another record
    of the file starts, and no bytes are counted twice, which a semi-join on (file, end = start) counts while
    spreading the work of a large file over many tasks.
    """
    info = archive.inspect_records(tables.load_warc_records(spark, root))
    starts = info.select(F.col("warc_filename").alias("s_file"), F.col("record_offset").alias("s_off"))
    followed = info.join(
        starts,
        (F.col("warc_filename") == F.col("s_file"))
        & ((F.col("record_offset") + F.col("record_length")) == F.col("s_off")),
        "left_semi",
    ).groupBy("warc_filename").agg(F.count(F.lit(1)).alias("n_followed"))

    def n_type(t):
        return F.sum((F.coalesce(F.col("warc_type"), F.lit("")) == t).cast("long")).alias(f"n_{t}")

    stats = info.groupBy("warc_filename").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("record_length").alias("n_bytes"),
        n_type("response"), n_type("revisit"), n_type("request"), n_type("metadata"), n_type("warcinfo"),
        F.sum(F.col("damaged").cast("long")).alias("n_damaged"),
        F.min("record_offset").alias("first_offset"),
        F.max(F.col("record_offset") + F.col("record_length")).alias("end"),
    )
    contiguous = ((F.col("first_offset") == 0)
                  & (F.coalesce(F.col("n_followed"), F.lit(0)) == F.col("n_records") - 1)
                  & (F.col("n_bytes") == F.col("end")))
    return (stats.join(followed, "warc_filename", "left")
            .select("warc_filename", "n_records", "n_bytes", "n_response", "n_revisit", "n_request",
                    "n_metadata", "n_warcinfo", "n_damaged", contiguous.alias("contiguous")))


ARCHIVE_FILE_CONTIGUITY_SQL = """
SELECT warc_filename,
       min(record_offset) = 0 AND bool_and(coalesce(nxt = record_offset + record_length, true)) AS contiguous
FROM (SELECT *, lead(record_offset) OVER (PARTITION BY warc_filename ORDER BY record_offset) AS nxt
      FROM warc_records)
GROUP BY warc_filename
"""


def index_pointers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (file, offset, length) pointers of the index with their crawl."""
    return (tables.load_index(spark, root)
            .groupBy("warc_filename", "warc_record_offset", "warc_record_length")
            .agg(F.min("crawl").alias("crawl")))


def pointer_record_check(spark: SparkSession, root: str) -> DataFrame:
    """Classify every index pointer against the staged records: ok, length mismatch, no record, no file."""
    ptr = index_pointers(spark, root)
    recs = tables.load_warc_records(spark, root).select(
        F.col("warc_filename").alias("r_file"), F.col("record_offset").alias("r_off"),
        F.col("record_length").alias("r_len"))
    files = recs.select(F.col("r_file").alias("f_file")).distinct()
    j = (ptr.join(recs, (ptr["warc_filename"] == recs["r_file"]) & (ptr["warc_record_offset"] == recs["r_off"]),
                  "left")
         .join(files, F.col("warc_filename") == F.col("f_file"), "left"))
    outcome = (F.when(F.col("f_file").isNull(), F.lit("no_file"))
               .when(F.col("r_off").isNull(), F.lit("no_record"))
               .when(F.col("r_len") != F.col("warc_record_length"), F.lit("length_mismatch"))
               .otherwise(F.lit("ok")))
    return j.select("crawl", "warc_filename", "warc_record_offset", "warc_record_length",
                    outcome.alias("outcome"))


def warc_range_fetch(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Read every distinct index pointer's byte range from the archive store."""
    store = store_stage(spark, root)
    ptr = index_pointers(spark, root).drop("crawl")
    fetched = archive.range_fetch(ptr, store, partitions or default_partitions(spark))
    return fetched.select("warc_filename", "warc_record_offset", "warc_record_length", "data", "error")


POINTER_RECORD_CHECK_SQL = """
WITH p AS (SELECT warc_filename, warc_record_offset, warc_record_length, min(crawl) AS crawl
           FROM url_index GROUP BY ALL),
f AS (SELECT DISTINCT warc_filename FROM warc_records)
SELECT p.crawl, p.warc_filename, p.warc_record_offset, p.warc_record_length,
  CASE WHEN f.warc_filename IS NULL THEN 'no_file'
       WHEN r.record_offset IS NULL THEN 'no_record'
       WHEN r.record_length <> p.warc_record_length THEN 'length_mismatch' ELSE 'ok' END AS outcome
FROM p LEFT JOIN warc_records r ON r.warc_filename = p.warc_filename AND r.record_offset = p.warc_record_offset
LEFT JOIN f ON f.warc_filename = p.warc_filename
"""
