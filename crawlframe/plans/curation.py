"""The curation job and the language identifier it uses.

Pointers (from the index or the CDX route) are joined to the staged archive records,
which are decoded and parsed into one curated row each, the language of the main text
is predicted by the MLlib identifier, and the rows are written as Parquet
partitioned by crawl, TLD and language, then read back with the fixed schema.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe import schemas
from crawlframe.operators import cdx, language, pages, remote, reports
from crawlframe.operators.index import DEFAULT_CRAWL
from crawlframe.plans import stages
from crawlframe.plans.archive_jobs import stop_list
from crawlframe.plans.cdx_jobs import CDX_TIERS, cdx_offset_tiers, validated_stage
from crawlframe.plans.index_jobs import offsets_stage
from crawlframe.sources import sinks, tables, versions


CURATED_PARTITIONS = ["crawl", "tld", "lang"]
#: Tables that curated pages of the index depend on.
CURATION_TABLES = ["url_index", "warc_records", "lang_samples", "stop_words"]


# --- Language identifier -------------------------------------------------------

def split_samples(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Usable labelled samples split into training (id % 5 != 0) and held-out rows."""
    usable = language.usable_samples(tables.load_lang_samples(spark, root))
    return usable.where(F.col("sample_id") % 5 != 0), usable.where(F.col("sample_id") % 5 == 0)


def language_model(spark: SparkSession, root: str) -> PipelineModel:
    """The fitted identifier, trained once per input and saved in the work root."""

    def build(folder: str) -> None:
        train, _ = split_samples(spark, root)
        language.fit_identifier(train).write().overwrite().save(folder + "/model")

    folder = stages.built_stage(spark, "lang_model", stages.input_key(root, ["lang_samples"]), build)
    return PipelineModel.load(folder + "/model")


def language_identifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out samples with their label and the identifier's prediction."""
    model = language_model(spark, root)
    _, test = split_samples(spark, root)
    return language.predict(model, test).select("sample_id", "lang", "predicted")


def with_language(curated: DataFrame, model: PipelineModel) -> DataFrame:
    """Set ``lang``: NULL for failed rows, 'und' for blank text, else the predicted code."""
    predicted = language.predict(model, curated)
    lang = (F.when(F.col("digest").isNull(), F.lit(None).cast("string"))
            .when(F.trim(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"\s+", " ")) == "", F.lit("und"))
            .otherwise(F.col("predicted")))
    return predicted.withColumn("lang", lang).select(*schemas.CURATED_COLUMNS)


# --- Curation ---------------------------------------------------------------------

def write_curated(curated: DataFrame, model: PipelineModel, out: str, mode: str = "overwrite") -> None:
    """Identify the language of curated rows and write them by crawl, TLD and language."""
    curated = sinks.null_empty(with_language(curated, model), CURATED_PARTITIONS)
    evenly_dealt(curated, CURATED_PARTITIONS).write.mode(mode).partitionBy(*CURATED_PARTITIONS).parquet(out)


def evenly_dealt(pages: DataFrame, partitions: list[str]) -> DataFrame:
    """``pages`` dealt to tasks by ``partitions``, each in as many shares as keep all cores busy.

    Most pages are of one TLD and language, so whole partitions would leave one task with most of the text. Small shares are
    put together again, so that few pages make few files.
    """
    share = F.pmod(F.xxhash64("url", "warc_filename", "offset"), F.lit(2 * pages.sparkSession.sparkContext.defaultParallelism))
    return pages.withColumn("_share", share).hint("rebalance", *partitions, "_share").drop("_share")


def curate_pointers(spark: SparkSession, root: str, pointers: DataFrame, out: str) -> None:
    """Curate ``pointers`` from the staged records."""
    records = tables.load_warc_records(spark, root)
    write_curated(pages.curate(pointers, records, stop_list(spark, root)), language_model(spark, root), out)


def curate_remote(spark: SparkSession, root: str, pointers: DataFrame, base: str, out: str, *,
                  open_connection: remote.Connect = remote.connect) -> None:
    """Curate ``pointers`` from the archive at ``base``, an ``https://`` address, by one byte range each.

    A range may be longer than its record: the first response in it is the page.
    """
    fetched = remote.fetch(pointers, base, open_connection)
    write_curated(pages.curated_rows(fetched, stop_list(spark, root), ranges=True), language_model(spark, root), out)


def fetch_plan(spark: SparkSession, root: str, tasks: int = 64) -> DataFrame:
    """The requests that a remote download of the default index selection takes, dealt evenly to ``tasks``.

    The plan of every pointer is written too, as the table that ``remote.fetch`` reads.
    """
    folder = stages.job_dir(spark, "fetch_plan")
    remote.plan_requests(index_pointers_for_curation(spark, root), tasks=tasks).write.parquet(folder)
    return (spark.read.parquet(folder).groupBy("warc_filename", "first_byte", "last_byte", "task")
            .agg(F.count("*").alias("pointers")).select("warc_filename", "first_byte", "last_byte", "pointers", "task"))


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_back(spark, path, schemas.CURATED)


def as_pointers(offsets: DataFrame, *keep: str) -> DataFrame:
    """Rows of an offsets table as the pointers that curation takes, next to columns to ``keep``."""
    return offsets.select(*keep, "url", "domain", "tld", "crawl", "timestamp", "warc_filename",
                          F.col("warc_record_offset").alias("offset"),
                          F.col("warc_record_length").alias("length"))


def index_pointers_for_curation(spark: SparkSession, root: str, crawl: str = DEFAULT_CRAWL) -> DataFrame:
    """The index selection of ``crawl`` with sampling and cap off, as pointer rows."""
    return as_pointers(offsets_stage(spark, root, fraction=0, cap=0, crawl=crawl))


def curated_location(spark: SparkSession, root: str) -> str:
    """Folder of the curated pages of the default index selection, built once per input."""

    def build(folder: str) -> None:
        curate_pointers(spark, root, index_pointers_for_curation(spark, root), folder)

    return stages.built_stage(spark, "curated", stages.input_key(root, CURATION_TABLES), build)


def crawl_location(spark: SparkSession, root: str, crawl: str) -> str:
    """Folder of the curated pages of one crawl, built once per input."""

    def build(folder: str) -> None:
        curate_pointers(spark, root, index_pointers_for_curation(spark, root, crawl), folder)

    return stages.built_stage(spark, "curated_crawl", [stages.input_key(root, CURATION_TABLES), crawl], build)


def curated_stage(spark: SparkSession, root: str) -> DataFrame:
    return read_curated(spark, curated_location(spark, root))


def curated_pages(spark: SparkSession, root: str) -> DataFrame:
    return curated_stage(spark, root)


def cdx_pointers_for_curation(spark: SparkSession, root: str, crawl: str = "CRAWL-2024-33") -> DataFrame:
    return as_pointers(cdx.cdx_pointers(validated_stage(spark, root), crawl))


def curated_pages_from_cdx(spark: SparkSession, root: str, crawl: str = "CRAWL-2024-33") -> DataFrame:
    """Curated rows for the CDX route's pointers of one crawl."""
    key = [stages.input_key(root, ["cdx_lines", "warc_records", "lang_samples", "stop_words"]), crawl]

    def build(folder: str) -> None:
        curate_pointers(spark, root, cdx_pointers_for_curation(spark, root, crawl), folder)

    return stages.cached_stage(spark, "curated_cdx", key, build, lambda f: read_curated(spark, f))


def page_language(spark: SparkSession, root: str) -> DataFrame:
    """Detected language of every parsed page ('und' for blank text)."""
    return (curated_stage(spark, root).where(F.col("digest").isNotNull())
            .select("url", "warc_filename", "offset", "lang"))


def merge_curated(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the versioned table at ``table``: the newest row per (crawl, url) wins.

    Only the crawls in the batch are written, and replaced in one step; other crawls' files are not touched. The winner
    is the greatest (timestamp, warc_filename, offset), so the result does not depend on how rows were split between
    table and batch, and merging the same batch again changes nothing. Returns the merged crawls.
    """
    crawls = [r["crawl"] for r in batch.select("crawl").distinct().collect()]
    merged = F.col("crawl").isin(crawls) | F.col("crawl").isNull() if None in crawls else F.col("crawl").isin(crawls)
    both = (versions.read(spark, table, schemas.CURATED).select(*schemas.CURATED_COLUMNS).where(merged)
            .unionByName(batch.select(*schemas.CURATED_COLUMNS)))
    order = F.struct("timestamp", "warc_filename", "offset")
    best = both.groupBy("crawl", "url").agg(F.max_by(F.struct(*schemas.CURATED_COLUMNS), order).alias("r")).select("r.*")
    versions.replace_crawls(best, table, CURATED_PARTITIONS, crawls)
    return versions.read(spark, table, schemas.CURATED).where(merged).select(*schemas.CURATED_COLUMNS)


def _split_crawl(spark: SparkSession, root: str, crawl: str, split_at: str) -> tuple[DataFrame, DataFrame]:
    """The curated rows of ``crawl`` captured before ``split_at``, and the others."""
    rows = curated_stage(spark, root).where(F.col("crawl") == crawl)
    early = F.coalesce(F.col("timestamp") < split_at, F.lit(False))
    return rows.where(early), rows.where(~early)


def curated_merge(spark: SparkSession, root: str, crawl: str = "CRAWL-2025-14",
                  split_at: str = "20250322000000") -> DataFrame:
    """Merge the later captures of a crawl into a table holding its earlier ones."""
    table = stages.job_dir(spark, "curated_table")
    early, late = _split_crawl(spark, root, crawl, split_at)
    versions.replace_crawls(early, table, CURATED_PARTITIONS, [crawl])
    return merge_curated(spark, table, late)


def recurated_crawls(spark: SparkSession, root: str, table: str, old: str = "CRAWL-2024-33", new: str = "CRAWL-2025-14",
                     split_at: str = "20250322000000") -> Iterator[None]:
    """Fill the versioned table at ``table`` as crawls are curated, and pause after every commit.

    The old crawl comes first, then the new crawl's early captures, then the whole new crawl with one row per page, twice.
    """
    versions.commit(spark, table, {old: [crawl_location(spark, root, old)]})
    yield
    early, late = _split_crawl(spark, root, new, split_at)
    versions.replace_crawls(early, table, CURATED_PARTITIONS, [new])
    yield
    for _ in range(2):
        merge_curated(spark, table, late)
        yield


DELTA_PAGES = T.StructType([*schemas.CURATED.fields, T.StructField("reused", T.BooleanType())])


def curated_delta(spark: SparkSession, root: str, old: str = "CRAWL-2024-33", new: str = DEFAULT_CRAWL) -> DataFrame:
    """Curate the ``new`` crawl, fetching only pages that changed since the ``old`` one; the rest take the earlier results.

    The index tells by a page's content digest whether it changed. Both kinds of rows are written by crawl, TLD and
    language, in folders of their own.
    """

    def build(folder: str) -> None:
        place = ["warc_filename", "offset"]
        digests = (tables.load_index(spark, root).where(F.col("content_digest").isNotNull())
                   .groupBy("warc_filename", F.col("warc_record_offset").alias("offset"))
                   .agg(F.min("content_digest").alias("content_digest")))
        pointers = index_pointers_for_curation(spark, root, new).join(digests, place, "left")
        ready = read_curated(spark, crawl_location(spark, root, old)).where(F.col("digest").isNotNull()).join(digests, place)
        fresh = pages.changed(pointers, ready).select(*(f.name for f in schemas.POINTERS.fields))
        curate_pointers(spark, root, fresh, f"{folder}/reused=false")
        sinks.write_partitioned(pages.unchanged(pointers, ready), f"{folder}/reused=true", CURATED_PARTITIONS)

    return stages.cached_stage(spark, "curated_delta", [stages.input_key(root, CURATION_TABLES), old, new], build,
                               lambda folder: sinks.read_back(spark, folder, DELTA_PAGES))


TIER_PAGES = T.StructType([T.StructField("tier", T.StringType()), *schemas.CURATED.fields])


def tier_curation_report(spark: SparkSession, root: str, crawl: str = "CRAWL-2024-33", target: float = 0.8) -> DataFrame:
    """How well each nested sample tier of a crawl curates: pages parsed, bytes, links and languages.

    Tiers share rows, so each different pointer is fetched once, whatever tiers it is in. A tier's curated rows are written
    to its own folder by crawl, TLD and language; ``rates`` beside the folders holds each tier's pages and bytes a second,
    the shared fetch included.
    """
    fields = [f.name for f in schemas.POINTERS.fields]

    def build(folder: str) -> None:
        began = time.monotonic()
        tiered = as_pointers(cdx_offset_tiers(spark, root, crawl), "tier")
        copies = tiered.groupBy(*fields).agg(*(F.count_if(F.col("tier") == tier).alias(f"in_{tier}") for tier in CDX_TIERS))
        curate_pointers(spark, root, copies.select(*fields), f"{folder}/pages")
        pages = read_curated(spark, f"{folder}/pages")
        shared = time.monotonic() - began
        same = reduce(lambda a, b: a & b, (pages[c].eqNullSafe(copies[c]) for c in fields))
        found, rates = pages.join(copies, same).select(*pages, *(f"in_{tier}" for tier in CDX_TIERS)), []
        for tier in CDX_TIERS:
            began = time.monotonic()
            rows = found.select(*schemas.CURATED_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col(f"in_{tier}").cast("int")))).drop("col")
            sinks.write_partitioned(rows, f"{folder}/tiers/tier={tier}", CURATED_PARTITIONS)
            n, size = read_curated(spark, f"{folder}/tiers/tier={tier}").agg(F.count("*"), F.sum("length")).first()
            seconds = shared + time.monotonic() - began
            rates.append((tier, n, size or 0, seconds, n / seconds, (size or 0) / seconds))
        spark.createDataFrame(rates, "tier string, pages long, bytes long, seconds double, pages_per_second double, bytes_per_second double"
                              ).write.mode("overwrite").parquet(f"{folder}/rates")

    key = [stages.input_key(root, ["cdx_lines", "warc_records", "lang_samples", "stop_words"]), crawl]
    folder = stages.built_stage(spark, "tier_pages", key, build)
    return reports.curation_by_tier(sinks.read_back(spark, f"{folder}/tiers", TIER_PAGES), target)
