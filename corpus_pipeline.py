"""A corpus from raw documents to token ids, in five stages.

Every stage takes the documents that the one before it kept, and its result is
written as a table before the next one starts, so a failed run loses one stage at most. All stages but
the last return the columns of their input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import bpe, corpus, decontamination, language_id, line_dedup, near_duplicates
from crawlframe.session import ship_package, work_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language: those that are null or hold no letter.

    Where no document is labelled, no language can be told, and every text with a letter stays.
    """
    told = (F.col("lang_pred") != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}")
    return language_id.identify(docs).where(told).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that had nothing else goes."""
    cut = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every class of near duplicates: the one with the smallest doc_id, then text hash.

    Rows are told apart by doc_id and text, as different texts may share a doc_id and rows may be repeated.
    """
    key = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")
    classes = near_duplicates.near_duplicate_classes(docs.select(key.alias("doc_id"), "text"))
    names = docs.select(key.alias("_key"), "doc_id", F.md5("text").alias("hash"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash", "_key"))
    kept = (names.join(classes.select(F.col("doc_id").alias("_key"), "class_id").distinct(), "_key")
            .groupBy("class_id").agg(first.alias("first")).select("first._key"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, corpus.table(spark, sf_dir, "benchmark"))
    found = hits.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every text, and whether they decode to as many pieces."""
    return bpe.encode_and_decode(docs.select("doc_id", "text"), bpe.read_definition()).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.md5("decoded").alias("decoded_md5"))


STAGES = [
    ("language", known_language),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each_class),
    ("decontamination", no_benchmark_text),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's table."""
    ship_package(spark)
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = corpus.table(spark, sf_dir, "documents")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
