"""Jobs of the CDX route: validate result lines, publish pointer tiers, reconcile with the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe import schemas
from crawlframe.operators import cdx
from crawlframe.operators import index as ix
from crawlframe.plans import stages
from crawlframe.sources import sinks, tables

# Named fixed-size tiers of CDX pointers.
CDX_TIERS = {"10k": 10_000, "50k": 50_000, "200k": 200_000}

QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, reason string"


def validated_stage(spark: SparkSession, root: str) -> DataFrame:
    """Classify every CDX line; publish valid pointers and quarantine the rest.

    Two folders are written from one classification pass: ``pointers`` (valid
    rows) and ``quarantine`` (source file, line number, raw line, reason). The
    result is both folders read back, one row per input line.
    """

    def build(folder: str) -> None:
        classified = cdx.classify_lines(tables.load_cdx_lines(spark, root)).persist()
        try:
            sinks.write_table(classified.where("valid").drop("line"), f"{folder}/pointers")
            (classified.where(~F.col("valid"))
             .select("source_file", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(f"{folder}/quarantine"))
        finally:
            classified.unpersist()

    def read(folder: str) -> DataFrame:
        valid = sinks.read_back(spark, f"{folder}/pointers", schemas.CDX_VALIDATED)
        bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")
        null = F.lit(None)
        bad = bad.select("source_file", "line_no", F.lit(False).alias("valid"), "reason",
                         null.cast("string").alias("url"), null.cast("string").alias("warc_filename"),
                         null.cast("long").alias("warc_record_offset"),
                         null.cast("long").alias("warc_record_length"),
                         null.cast("string").alias("timestamp"), null.cast("string").alias("status"))
        return valid.unionByName(bad)

    return stages.cached_stage(spark, "cdx_validated", stages.input_key(root, ["cdx_lines"]), build, read)


def cdx_validate(spark: SparkSession, root: str) -> DataFrame:
    return validated_stage(spark, root)


def index_from_cdx(spark: SparkSession, root: str) -> DataFrame:
    """A URL index made from CDX results, for crawls whose own index cannot be read.

    The default selection runs on it, and its pointers are written partitioned by TLD
    to ``offsets`` beside the table.
    """

    def build(folder: str) -> None:
        cdx.index_rows(tables.load_cdx_lines(spark, root)).write.mode("overwrite").parquet(f"{folder}/index")
        offsets = ix.sampled_offsets(spark.read.parquet(f"{folder}/index"), ix.Selection())
        sinks.write_partitioned(offsets, f"{folder}/offsets", ["tld"], spread_by=["warc_filename"])

    return stages.cached_stage(spark, "index_from_cdx", stages.input_key(root, ["cdx_lines"]), build,
                               lambda folder: spark.read.parquet(f"{folder}/index"))


def cdx_offset_tiers(spark: SparkSession, root: str, crawl: str = "CRAWL-2024-33",
                     tiers: dict[str, int] | None = None, seed: int = 42,
                     write_partitions: int = 64) -> DataFrame:
    """Nested fixed-size random tiers of one crawl's CDX pointers.

    Each tier is the first N rows in keyed-hash order (see
    :func:`crawlframe.operators.index.hash_caps`), written to a folder named by
    crawl and tier, hashed over ``write_partitions`` tasks by archive file and
    partitioned by TLD.
    """
    tiers = tiers or CDX_TIERS
    key = [stages.input_key(root, ["cdx_lines"]), crawl, tiers, seed, write_partitions]

    def build(folder: str) -> None:
        pointers = cdx.cdx_pointers(validated_stage(spark, root), crawl)
        hashed = ix.with_sample_hash(pointers, seed).persist()
        try:
            capped = ix.hash_caps(hashed, tiers)
            for name, df in capped.items():
                sinks.write_partitioned(df.drop("h", "k"), f"{folder}/{crawl}_{name}", ["tld"],
                                        spread_by=["warc_filename"], num_partitions=write_partitions)
        finally:
            hashed.unpersist()

    def read(folder: str) -> DataFrame:
        parts = [sinks.read_back(spark, f"{folder}/{crawl}_{name}", schemas.CDX_OFFSETS)
                 .select(F.lit(name).alias("tier"), "*") for name in tiers]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return stages.cached_stage(spark, "cdx_tiers", key, build, read)


def cdx_index_reconcile(spark: SparkSession, root: str,
                        crawls=("CRAWL-2024-33", "CRAWL-2025-14"), tlds=("edu", "gov"),
                        subsets=("warc", "crawldiagnostics")) -> DataFrame:
    """Count pointers named by both routes, only by CDX, or only by the index, per crawl.

    Both sides are reduced to distinct (crawl, file, offset) keys before one
    full outer join on those keys, which spreads evenly over tasks.
    """
    valid = validated_stage(spark, root).where("valid")
    cdx_side = (valid.select(cdx.crawl_of_source().alias("crawl"), "warc_filename",
                             F.col("warc_record_offset").alias("offset"))
                .distinct().withColumn("in_cdx", F.lit(True)))
    index = tables.load_index(spark, root)
    idx_side = (index.where(F.col("crawl").isin(list(crawls)) & F.col("subset").isin(list(subsets))
                            & F.col("url_host_tld").isin(list(tlds))
                            & F.col("url_host_registered_domain").isNotNull())
                .select("crawl", "warc_filename", F.col("warc_record_offset").alias("offset"))
                .distinct().withColumn("in_index", F.lit(True)))
    both = cdx_side.join(idx_side, ["crawl", "warc_filename", "offset"], "full_outer")
    side = (F.when(F.col("in_cdx") & F.col("in_index"), F.lit("both"))
            .when(F.col("in_cdx"), F.lit("cdx_only")).otherwise(F.lit("index_only")))
    return both.groupBy("crawl", side.alias("side")).agg(F.count(F.lit(1)).alias("n"))


CDX_INDEX_RECONCILE_SQL = r"""
WITH c AS (
  SELECT split_part(source_file, '/', 2) AS crawl, j->>'filename' AS warc_filename,
         TRY_CAST(j->>'offset' AS BIGINT) AS off
  FROM (SELECT source_file, TRY_CAST(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g') AS JSON) AS j
        FROM cdx_lines)
  WHERE json_type(j) = 'OBJECT' AND j->>'url' IS NOT NULL AND j->>'filename' IS NOT NULL
    AND regexp_full_match(j->>'offset', '[0-9]+') AND regexp_full_match(j->>'length', '[0-9]+')),
cd AS (SELECT DISTINCT crawl, warc_filename, off FROM c),
ix AS (SELECT DISTINCT crawl, warc_filename, warc_record_offset AS off FROM url_index
       WHERE crawl IN ('CRAWL-2024-33', 'CRAWL-2025-14') AND subset IN ('warc', 'crawldiagnostics')
         AND url_host_tld IN ('edu', 'gov') AND url_host_registered_domain IS NOT NULL)
SELECT coalesce(cd.crawl, ix.crawl) AS crawl,
       CASE WHEN cd.crawl IS NOT NULL AND ix.crawl IS NOT NULL THEN 'both'
            WHEN cd.crawl IS NOT NULL THEN 'cdx_only' ELSE 'index_only' END AS side,
       count(*) AS n
FROM cd FULL OUTER JOIN ix ON cd.crawl = ix.crawl AND cd.warc_filename = ix.warc_filename AND cd.off = ix.off
GROUP BY ALL
"""
