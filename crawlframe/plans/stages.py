"""Stage folders: where jobs write their outputs and how later jobs find them.

Jobs hand data to one another through Parquet folders under the shared work
root (``spark.checkpoint.dir``). A stage folder's name carries a digest of the
inputs it was built from (their paths, sizes and modification times), of the
job's parameters and of the code that builds it, so a later job reuses a finished stage and never reads
one built from other inputs or by other rules. A stage counts as finished once its marker file
exists, which is written only after the whole stage has been committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlframe import session
from crawlframe.sources import tables

DONE_MARKER = "_STAGE_DONE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mark_done(spark: SparkSession, folder: str) -> None:
    fs, p = _fs_path(spark, folder.rstrip("/") + "/" + DONE_MARKER)
    fs.create(p, True).close()


def input_key(root: str, table_names: list[str]) -> list:
    """Paths, sizes and times of the input tables a stage depends on."""
    return [(tables.table_path(root, t), session.input_signature(tables.table_path(root, t))) for t in table_names]


def stage_dir(spark: SparkSession, name: str, key) -> str:
    return f"{session.work_root(spark)}/{name}-{session.fingerprint(name, key)}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job (outputs that are not reused)."""
    import uuid

    return f"{session.work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def built_stage(spark: SparkSession, name: str, key, build: Callable[[str], None]) -> str:
    """The folder of a stage, which ``build(folder)`` writes once for ``key`` and its code.

    A stage whose build did not finish is rebuilt from scratch (``overwrite`` writers replace partial output).
    """
    folder = stage_dir(spark, name, [key, session.code_version(build)])
    if not path_exists(spark, folder + "/" + DONE_MARKER):
        build(folder)
        mark_done(spark, folder)
    return folder


def cached_stage(spark: SparkSession, name: str, key, build: Callable[[str], None],
                 read: Callable[[str], DataFrame]) -> DataFrame:
    """A stage built once and read back by ``read(folder)`` with its fixed schema."""
    return read(built_stage(spark, name, key, build))
