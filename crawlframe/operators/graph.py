"""Graph analytics over weighted edge tables: degrees, their distribution and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def degrees(edges: DataFrame, src: str = "domain", dst: str = "dst_domain") -> DataFrame:
    """In/out degree and weight of every node; an edge table has one row per (src, dst)."""
    e = edges.where(F.col(src).isNotNull())
    out = e.groupBy(F.col(src).alias("node")).agg(
        F.countDistinct(dst).alias("out_degree"), F.sum("weight").alias("out_weight"))
    inn = e.groupBy(F.col(dst).alias("node")).agg(
        F.countDistinct(src).alias("in_degree"), F.sum("weight").alias("in_weight"))
    zero = F.lit(0).cast("long")
    return (out.join(inn, "node", "full_outer")
            .select("node",
                    F.coalesce("out_degree", zero).alias("out_degree"),
                    F.coalesce("in_degree", zero).alias("in_degree"),
                    F.coalesce("out_weight", zero).alias("out_weight"),
                    F.coalesce("in_weight", zero).alias("in_weight")))


def degree_distribution(deg: DataFrame) -> DataFrame:
    """Number of nodes per (direction, degree)."""
    stacked = deg.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
    )).alias("d")).select("d.*")
    return stacked.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def pagerank(edges: DataFrame, src: str, dst: str, *, iterations: int = 15, damping: float = 0.85,
             checkpoint: bool = True, partitions: int | None = None) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly over all nodes.

    ``rank'(v) = (1-d)/N + d * (sum_{u->v} rank(u) * w(u,v) / W(u) + S/N)``
    where ``S`` is the rank held by nodes without outgoing edges. The edge table
    (with normalised weights) is cached once and partitioned by source; each
    iteration joins it with the current ranks and sums contributions per
    destination. Ranks and edges are hash-partitioned the same way (ranks by
    node, edges by source), so the join needs no exchange and each iteration
    shuffles only the contributions. Ranks are checkpointed to the shared checkpoint folder after
    every iteration, so lineage stays one iteration long and a lost executor
    recomputes at most one step. ``N`` and ``S`` are scalars.
    """
    spark = edges.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("t"), F.col("weight").cast("double").alias("w"))
    out_w = e.groupBy("s").agg(F.sum("w").alias("w_total"))
    norm = (e.join(out_w, "s").select("s", "t", (F.col("w") / F.col("w_total")).alias("p"))
            .repartition(parts, "s").persist())
    nodes = e.select(F.col("s").alias("node")).union(e.select(F.col("t").alias("node"))).distinct()
    sources = out_w.select(F.col("s").alias("node"), F.lit(True).alias("has_out"))
    nodes = nodes.join(sources, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out")).persist()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).repartition(parts, "node")
    for _ in range(iterations):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
        contrib = (norm.join(ranks.select(F.col("node").alias("s"), "rank"), "s")
                   .groupBy(F.col("t").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = (ranks.select("node", "has_out").join(contrib, "node", "left")
                 .select("node", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"))
                 .repartition(parts, "node"))
        ranks = ranks.checkpoint(eager=True) if checkpoint else ranks.persist()
    norm.unpersist()
    nodes.unpersist()
    return ranks.select("node", "rank")
