"""The link job and graph analytics over curated pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe import schemas
from crawlframe.operators import graph, links, redirects, regions
from crawlframe.operators.index import DEFAULT_CRAWL
from crawlframe.plans import stages
from crawlframe.plans.curation import curated_stage
from crawlframe.sources import sinks, tables


def link_hosts(spark: SparkSession, root: str) -> DataFrame:
    return links.link_hosts(curated_stage(spark, root)).select("domain", "url", "dst_url", "dst_domain")


def edges_stage(spark: SparkSession, root: str) -> DataFrame:
    """The link job: weighted domain edges written as Parquet (replacing earlier output) and reread."""
    key = stages.input_key(root, ["url_index", "warc_records", "lang_samples", "stop_words"])

    def build(folder: str) -> None:
        sinks.write_table(links.domain_edges(link_hosts(spark, root)), folder)

    return stages.cached_stage(spark, "edges", key, build,
                               lambda f: sinks.read_back(spark, f, schemas.EDGES))


def domain_edges(spark: SparkSession, root: str) -> DataFrame:
    return edges_stage(spark, root)


def host_edges(spark: SparkSession, root: str) -> DataFrame:
    return links.host_edges(link_hosts(spark, root))


def link_check(spark: SparkSession, root: str, crawl: str = DEFAULT_CRAWL) -> DataFrame:
    """Which links of the curated pages are live or dead, redirects followed, by the captures of ``crawl``."""
    captures = tables.load_index(spark, root).where(F.col("crawl") == crawl)
    return redirects.check_links(link_hosts(spark, root), captures)


def link_graph_regions(spark: SparkSession, root: str) -> DataFrame:
    """The core of hosts that reach one another, the hosts that lead into it, and those reached from it."""
    return regions.regions(host_edges(spark, root), "src_host", "dst_host").withColumnRenamed("node", "host")


def page_link_stats(spark: SparkSession, root: str) -> DataFrame:
    return links.page_link_stats(curated_stage(spark, root))


def external_link_ratio(spark: SparkSession, root: str) -> DataFrame:
    return links.external_link_ratio(link_hosts(spark, root))


def tld_link_flows(spark: SparkSession, root: str) -> DataFrame:
    return links.tld_link_flows(curated_stage(spark, root))


def domain_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph.degrees(edges_stage(spark, root))


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return graph.degree_distribution(domain_degrees(spark, root))


def pagerank_stage(spark: SparkSession, root: str, iterations: int = 15) -> DataFrame:
    key = [stages.input_key(root, ["url_index", "warc_records", "lang_samples", "stop_words"]), iterations]

    def build(folder: str) -> None:
        ranks = graph.pagerank(host_edges(spark, root), "src_host", "dst_host", iterations=iterations)
        sinks.write_table(ranks.select(F.col("node").alias("host"), "rank"), folder)

    return stages.cached_stage(spark, "pagerank", key, build,
                               lambda f: spark.read.schema("host string, rank double").parquet(f))


def domain_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of hosts on the weighted host graph, 15 iterations."""
    return pagerank_stage(spark, root)


def top_pagerank_domains(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    ranked = pagerank_stage(spark, root).orderBy(F.desc("rank"), F.asc("host")).limit(k)
    w = Window.orderBy(F.desc("rank"), F.asc("host"))
    return ranked.select(F.row_number().over(w).alias("position"), "host", "rank")
