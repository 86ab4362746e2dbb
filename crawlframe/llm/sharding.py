"""Contiguous shards of nearly equal byte size.

Rows are sorted once over the cluster. The byte totals of the sorted partitions,
one small row each, give every partition its place in the global running sum,
and equal cuts of the grand total decide each row's shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus


def _cut(batches: Iterator[pa.RecordBatch], before: dict[int, tuple[int, int]], total: int, shards: int):
    """Add each row's place in the global order and the shard in whose byte range its middle lies."""
    target = max(1, -(-2 * total // shards))
    done = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, size = done or before[batch.column("_part")[0].as_py()]
        sizes = batch.column("_size").to_numpy()
        ends = size + np.cumsum(sizes)
        shard = np.minimum((2 * ends - sizes) // target, shards - 1)
        done = rows + len(sizes), int(ends[-1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.arange(rows, done[0])), pa.array(shard, pa.int32())],
            [*batch.schema.names, "_place", "shard"])


def assign_shards(rows: DataFrame, size: Column, order: Sequence[Column], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows are laid out in the order of ``order`` and cut where the running sum of
    ``size`` passes equal parts of the total, so shards are contiguous and differ
    by no more than the sizes of the rows at their ends. Null sizes count as 0. Rows that tie
    in ``order`` follow one another in any order, each with a slot of its own.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced; an empty table
    stays empty. With fewer rows than shards some shards are empty.
    """
    keys = [f"_order{i}" for i in range(len(order))]
    rows = rows.drop("shard", "slot")
    keyed = rows.withColumns({"_size": F.coalesce(size, F.lit(0)).cast("long"), **dict(zip(keys, order))})
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = corpus.saved(keyed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop(*keys))
    laid = laid.withColumn("_part", F.spark_partition_id())
    sums = laid.groupBy("_part").agg(F.count("*").alias("rows"), F.sum("_size").alias("bytes")).collect()
    before, rows_done, total = {}, 0, 0
    for part in sorted(sums, key=lambda r: r["_part"]):
        before[part["_part"]] = rows_done, total
        rows_done, total = rows_done + part["rows"], total + part["bytes"]
    cut = laid.mapInArrow(lambda batches: _cut(batches, before, total, shards),
                          corpus.extended(laid.schema, "_place long, shard int"))
    first = cut.groupBy("shard").agg(F.min("_place").alias("_first"))  # one row per shard
    return (cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("_place") - F.col("_first"))
            .select(*rows.columns, "shard", "slot"))


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write rows with a ``shard`` column as one folder of Parquet files per shard."""
    rows.write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts side by side."""
    text = F.col("text").cast("binary")
    docs = corpus.table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = assign_shards(docs, F.col("size"), [F.col("text_hash"), F.col("doc_id")], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
