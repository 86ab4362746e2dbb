"""Readers of the input tables, each with its own fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlframe import schemas

TABLE_SCHEMAS = {
    "url_index": schemas.URL_INDEX,
    "cdx_lines": schemas.CDX_LINES,
    "warc_records": schemas.WARC_RECORDS,
    "lang_samples": schemas.LANG_SAMPLES,
    "stop_words": schemas.STOP_WORDS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred from files)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def load_index(spark: SparkSession, root: str) -> DataFrame:
    """The columnar URL index: one row per capture, in arrival order."""
    return read_table(spark, root, "url_index")


def load_cdx_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw CDX result lines with their file name and 1-based line number."""
    return read_table(spark, root, "cdx_lines")


def load_warc_records(spark: SparkSession, root: str) -> DataFrame:
    """Staged archive records: one gzip member per row, with its file position."""
    return read_table(spark, root, "warc_records")


def load_lang_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lang_samples")


def load_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
