"""Tables whose crawls are replaced in one step, with a log that streams can follow.

A commit is one small JSON file in the table's ``log`` folder. For each crawl that it sets it names the
folders that hold all of the crawl's rows from then on. Data folders never change once written, so readers that
began before a commit finish on the old rows, and a run that stops before its commit changes nothing.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.sources import sinks

LOG = "version long, crawl string, folders array<string>"


def log_folder(table: str) -> str:
    return f"{table.rstrip('/')}/log"


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log_folder(table))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(LOG).json(log_folder(table))


def crawl_folders(spark: SparkSession, table: str) -> dict[str | None, list[str]]:
    """The data folders of every crawl in ``table`` now; a crawl without rows has none."""
    log = _log(spark, table)
    if log is None:
        return {}
    return {r["crawl"]: r["folders"] for r in log.groupBy("crawl").agg(F.max_by("folders", "version").alias("folders")).collect()}


def commit(spark: SparkSession, table: str, folders: dict[str | None, list[str]]) -> None:
    """Set the data folders of some crawls, all in one step.

    Writers may commit at the same time: each takes the next free version, and the later version of a crawl counts.
    """
    sc = spark.sparkContext
    hadoop, conf = sc._jvm.org.apache.hadoop.fs, sc._jsc.hadoopConfiguration()
    log = _log(spark, table)
    version = 0 if log is None else (log.agg(F.max("version")).first()[0] or 0)
    draft = hadoop.Path(f"{log_folder(table)}/_{uuid.uuid4().hex}")
    files = hadoop.FileContext.getFileContext(draft.toUri(), conf)
    keep_existing = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    while True:
        version += 1
        out = draft.getFileSystem(conf).create(draft, True)
        for crawl, held in folders.items():
            out.write((json.dumps({"version": version, "crawl": crawl, "folders": held}) + "\n").encode())
        out.close()
        try:
            return files.rename(draft, hadoop.Path(f"{log_folder(table)}/{version:012d}.json"), keep_existing)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise


def replace_crawls(rows: DataFrame, table: str, partition_by: list[str], crawls: list[str | None] | None = None) -> None:
    """Make ``rows`` the whole content of ``crawls``, by default of every crawl that they name.

    ``partition_by`` begins with ``crawl``; empty partition values become null.
    """
    spark = rows.sparkSession
    folder = f"{table.rstrip('/')}/data/{uuid.uuid4().hex}"
    sinks.write_partitioned(rows, folder, partition_by)
    if crawls is None:
        crawls = [r["crawl"] for r in sinks.read_back(spark, folder, rows.schema).select("crawl").distinct().collect()]
    commit(spark, table, {crawl: [folder] for crawl in crawls})


def read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` as of now."""
    crawls_of: dict[str, list[str | None]] = {}
    for crawl, folders in crawl_folders(spark, table).items():
        for folder in folders:
            crawls_of.setdefault(folder, []).append(crawl)
    parts = [sinks.read_back(spark, folder, schema)
             .where(reduce(lambda a, b: a | b, (F.col("crawl").eqNullSafe(F.lit(c)) for c in crawls)))
             for folder, crawls in crawls_of.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
