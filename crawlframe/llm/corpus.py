"""Reading corpus tables and cutting lineage, shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlframe.session import checkpoint_root, ship_package


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``, read by Spark from any store."""
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later readers take the same rows in the same partitions, also after an
    executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, a few at a time, so that what is worked out for them stays small."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))
    pa.default_memory_pool().release_unused()  # the worker process lives on and serves other stages


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id written as text, modulo ``folds``."""
    col = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(col.cast("string").cast("binary")), F.lit(0)) % folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def extended(schema: StructType, ddl: str) -> StructType:
    """``schema`` followed by the columns of a DDL string."""
    return StructType(schema.fields + StructType.fromDDL(ddl).fields)


#: Columns of ``vector_parts``.
PARTS = "part int, values array<double>"
_PARTS = 32


def vector_parts(vector: np.ndarray) -> pa.Table:
    """A vector of fixed length in a few rows, so that many tasks' vectors are added in parallel."""
    parts = np.array_split(vector.astype(float), _PARTS)
    return pa.table({"part": pa.array(range(_PARTS), pa.int32()),
                     "values": pa.array([p.tolist() for p in parts], pa.list_(pa.float64()))})


def _add(table: pa.Table) -> pa.Table:
    total = table.column("values").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(0)
    return pa.table({"part": table.column("part")[:1], "values": pa.array([total.tolist()], pa.list_(pa.float64()))})


def summed_vector(parts: DataFrame, length: int) -> np.ndarray:
    """The sum of all vectors in ``parts``; zeros if there is none."""
    found = parts.groupBy("part").applyInArrow(_add, PARTS).toArrow().sort_by("part")
    return found.column("values").combine_chunks().flatten().to_numpy() if found.num_rows else np.zeros(length)
