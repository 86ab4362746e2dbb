"""Writers of stage tables.

Partition columns are cleaned before a partitioned write: an empty string
would be written as the default partition and come back as NULL anyway, so it
is turned into NULL explicitly, and tables are always reread with their fixed
schema so that partition values keep their string type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_empty(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace '' by NULL in the given string columns."""
    for c in cols:
        df = df.withColumn(c, F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)))
    return df


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    *,
    mode: str = "overwrite",
    dynamic: bool = False,
    spread_by: list[str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.

    ``spread_by`` hashes rows over ``num_partitions`` write tasks first, so a
    partition value with few distinct keys (two TLDs, say) does not leave all
    but two writers idle. ``dynamic`` replaces only the partitions present in
    ``df`` and leaves the others under ``path`` untouched.
    """
    df = null_empty(df, partition_cols)
    if spread_by:
        if num_partitions:
            df = df.repartition(num_partitions, *spread_by)
        else:
            df = df.repartition(*spread_by)
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write an unpartitioned result table, replacing previous output."""
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reread a stage table with its fixed schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
