"""The large-scale shape of a directed graph: strongly connected components, and how the rest hangs on the largest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("ahead", "behind", "around")


def both_ways(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Every link twice: from ``at`` to ``to`` with ``forward``, and back without."""
    ends = [F.struct(F.col(a).alias("at"), F.col(b).alias("to"), F.lit(a == src).alias("forward")) for a, b in ((src, dst), (dst, src))]
    return links.select(F.inline(F.array(*ends)))


def spread(steps: DataFrame, labels: DataFrame) -> DataFrame:
    """Give every node the smallest labels that reach it; null is no label.

    Labels in ``ahead`` move along the links of ``both_ways``, those in ``behind`` against them, and those in ``around`` both
    ways. Only nodes whose labels changed send them on. Every round ends in a checkpoint, so a lost executor costs one round.
    """
    moves = {"ahead": F.col("forward"), "behind": ~F.col("forward"), "around": F.lit(True)}
    labels = labels.select("node", *LABELS, F.lit(True).alias("changed")).checkpoint()
    while not labels.where("changed").isEmpty():
        sent = steps.join(labels.where("changed").withColumnRenamed("node", "at"), "at").select(
            F.col("to").alias("node"), *(F.when(moves[c], F.col(c)).alias(c) for c in LABELS), F.lit(False).alias("own"))
        met = labels.select("node", *LABELS, F.lit(True).alias("own")).unionByName(sent).groupBy("node").agg(
            F.struct(*(F.min(c).alias(c) for c in LABELS)).alias("best"),
            F.struct(*(F.min(F.when(F.col("own"), F.col(c))).alias(c) for c in LABELS)).alias("had"))
        labels = met.select("node", "best.*", (~F.col("best").eqNullSafe(F.col("had"))).alias("changed")).checkpoint()
    return labels.drop("changed")


def components(steps: DataFrame) -> DataFrame:
    """The strongly connected component of every node, as the ``root`` that its nodes share.

    A node that the same label reaches along and against the links is in the component where that label began. Nodes of one
    component always get equal labels, so links between others are dropped before the next pass. Labels are
    ordered by hash: every pass then parts what is left at random places, and passes grow with the logarithm of the graph.
    """
    own = F.struct(F.xxhash64("node").alias("hash"), "node")
    nodes = steps.select(F.col("at").alias("node")).distinct()
    steps = steps.where("at <> to").checkpoint()
    found = []
    while not nodes.isEmpty():
        labels = spread(steps, nodes.select("node", own.alias("ahead"), own.alias("behind"), F.lit(None).cast("int").alias("around")))
        found.append(labels.where("ahead = behind").select("node", F.col("ahead.node").alias("root")))
        rest = labels.where("ahead <> behind").select("node", F.struct("ahead", "behind").alias("mark"))
        steps = (steps.join(rest.select(F.col("node").alias("at"), F.col("mark").alias("here")), "at")
                 .join(rest.select(F.col("node").alias("to"), F.col("mark").alias("there")), "to")
                 .where("here = there").select("at", "to", "forward").checkpoint())
        nodes = rest.select("node")
    whole = nodes.select("node", F.col("node").alias("root"))
    for part in found:
        whole = whole.unionByName(part)
    return whole


def regions(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Every node's component, named by its smallest node, and its place around the core, the largest component.

    ``region`` is ``core``, ``in`` (leads to the core), ``out`` (reached from it), ``attached`` (joined to it only when
    directions are ignored) or ``apart``. Ties for the core go to the component with the smallest name. Weights don't matter.
    """
    steps = both_ways(links.select(src, dst).distinct(), src, dst).checkpoint()
    members = components(steps)
    named = members.groupBy("root").agg(F.min("node").alias("component"), F.count("*").alias("component_size")).checkpoint()
    core = [r.component for r in named.orderBy(F.desc("component_size"), "component").limit(1).collect()]
    placed = members.join(named, "root").select("node", "component", "component_size").checkpoint()
    start = F.when(F.col("component").isin(core), True)
    reached = spread(steps, placed.select("node", *(start.alias(c) for c in LABELS)))
    region = (F.when(F.col("component").isin(core), "core").when(F.col("behind"), "in").when(F.col("ahead"), "out")
              .when(F.col("around"), "attached").otherwise("apart"))
    return placed.join(reached, "node").select("node", "component", "component_size", region.alias("region"))
