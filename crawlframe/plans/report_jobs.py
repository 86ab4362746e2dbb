"""The curated validation report and quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe.operators import reports
from crawlframe.plans.curation import curated_stage
from crawlframe.sources import tables


def curated_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_rows(curated_stage(spark, root))


def status_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_values(curated_stage(spark, root), "status")


def language_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_values(curated_stage(spark, root), "lang")


def curated_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return reports.preview(curated_stage(spark, root), n)


def parse_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.parse_success_rate(curated_stage(spark, root))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.language_mix(curated_stage(spark, root))


def parse_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.parse_error_summary(curated_stage(spark, root))


def language_agreement(spark: SparkSession, root: str) -> DataFrame:
    return reports.language_agreement(curated_stage(spark, root), tables.load_index(spark, root))
