"""Validation reports over curated pages: counts, histograms, preview and parse outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators.index_stats import share_within

TARGET_SUCCESS_RATE = 0.8


def count_rows(curated: DataFrame) -> DataFrame:
    return curated.agg(F.count(F.lit(1)).alias("n"))


def top_values(curated: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of ``col`` (NULL is a value), ties by value, NULL last."""
    counts = curated.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last(col)).limit(k)


def shorten(col: str, width: int = 80) -> Column:
    """Strings longer than ``width`` cut to ``width - 3`` characters plus '...'."""
    c = F.col(col)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)


def preview(curated: DataFrame, n: int = 5) -> DataFrame:
    ordered = curated.orderBy(F.asc_nulls_last("url"), F.asc_nulls_last("warc_filename"),
                              F.asc_nulls_last("offset")).limit(n)
    return ordered.select(shorten("url").alias("url"), "status", shorten("lang").alias("lang"),
                          shorten("title").alias("title"), shorten("parse_errors").alias("parse_errors"))


def parse_success_rate(curated: DataFrame, target: float = TARGET_SUCCESS_RATE) -> DataFrame:
    return (curated.groupBy("crawl", "tld")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count_if(F.col("digest").isNotNull()).cast("long").alias("parsed"))
            .withColumn("rate", F.col("parsed") / F.col("pages"))
            .withColumn("meets_target", F.col("rate") >= F.lit(target)))


def language_mix(curated: DataFrame) -> DataFrame:
    counts = (curated.where(F.col("digest").isNotNull())
              .groupBy("crawl", "tld", "lang").agg(F.count(F.lit(1)).alias("n")))
    return share_within(counts, ["crawl", "tld"])


def parse_outcome() -> Column:
    return (F.when(F.col("digest").isNotNull(), F.lit("parsed"))
            .when(F.col("parse_errors") == "missing offset/length", F.lit("missing_pointer"))
            .when(F.col("parse_errors").isNotNull(), F.lit("error"))
            .when(F.col("status").isNotNull(), F.lit("empty_payload"))
            .otherwise(F.lit("no_response")))


def parse_error_summary(curated: DataFrame) -> DataFrame:
    counts = curated.groupBy("crawl", parse_outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, ["crawl"])


# ISO 639-3 codes of the index mapped to the identifier's two-letter codes.
DECLARED_CODES = {"eng": "en", "fra": "fr", "deu": "de", "spa": "es", "ita": "it", "nld": "nl"}


def declared_language(col="content_languages") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    first = F.lower(F.trim(F.substring_index(c, ",", 1)))
    expr = None
    for k, v in DECLARED_CODES.items():
        expr = (F.when(first == k, F.lit(v)) if expr is None else expr.when(first == k, F.lit(v)))
    mapped = expr.otherwise(first)
    return F.when(first == "", F.lit(None)).otherwise(mapped)


def language_agreement(curated: DataFrame, index: DataFrame) -> DataFrame:
    """Cross-tab of the index's declared language against the detected page language."""
    parsed = curated.where(F.col("digest").isNotNull()).select("warc_filename", "offset", "lang")
    declared = (index.select("warc_filename", F.col("warc_record_offset").alias("offset"),
                             declared_language().alias("declared"))
                .dropDuplicates(["warc_filename", "offset"]))
    joined = parsed.join(declared, ["warc_filename", "offset"], "left")
    return joined.groupBy("declared", F.col("lang").alias("detected")).agg(F.count(F.lit(1)).alias("n"))


__all__ = ["count_rows", "top_values", "preview", "parse_success_rate", "language_mix",
           "parse_error_summary", "language_agreement"]


def curation_by_tier(pages: DataFrame, target: float = 0.8) -> DataFrame:
    """Pages, parsed pages and their share, record bytes, links and languages of each ``tier`` of curated rows."""
    by_lang = pages.groupBy("tier", "lang").agg(
        F.count("*").alias("pages"), F.count("digest").alias("parsed"), F.sum("length").alias("bytes"),
        F.sum(F.size("outlinks")).alias("links"))
    rate = F.sum("parsed") / F.sum("pages")
    spoken = F.collect_list(F.when((F.col("parsed") > 0) & F.col("lang").isNotNull(), F.struct("lang", "parsed")))
    return by_lang.groupBy("tier").agg(
        F.sum("pages").alias("pages"), F.sum("parsed").alias("parsed"), rate.alias("rate"), (rate >= target).alias("meets_target"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.sum("links").alias("links"), F.map_from_entries(spoken).alias("languages"))
