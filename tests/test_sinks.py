"""Partitioned writes: empty values become NULL partitions and numeric-looking values stay strings."""

from pyspark.sql import types as T

from crawlframe.sources import sinks


def test_partition_values_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("tld", T.StringType())])
    rows = [("a", "edu"), ("b", ""), ("c", "123"), ("d", None)]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "t")
    sinks.write_partitioned(df, out, ["tld"], spread_by=["url"], num_partitions=3)
    back = {r.url: r.tld for r in sinks.read_back(spark, out, schema).collect()}
    assert back == {"a": "edu", "b": None, "c": "123", "d": None}


def test_dynamic_overwrite_keeps_other_partitions(spark, tmp_path):
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("crawl", T.StringType())])
    out = str(tmp_path / "t")
    sinks.write_partitioned(spark.createDataFrame([("a", "A"), ("b", "B")], schema), out, ["crawl"])
    sinks.write_partitioned(spark.createDataFrame([("c", "B")], schema), out, ["crawl"], dynamic=True)
    back = sorted((r.url, r.crawl) for r in sinks.read_back(spark, out, schema).collect())
    assert back == [("a", "A"), ("c", "B")]
