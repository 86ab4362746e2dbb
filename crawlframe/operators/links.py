"""Outlinks of curated pages: link rows, weighted edges and per-page link statistics.

Destination hosts are native string expressions (no Python UDF), so exploding
links, taking hosts and the partial aggregation of edge weights all run inside
whole-stage code generation. Partial aggregation folds a hot source domain's
links map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import urls


def is_internal(dst: Column, domain: Column) -> Column:
    """A destination host inside ``domain``: equal to it or a subdomain of it."""
    return domain.isNotNull() & ((dst == domain) | dst.endswith(F.concat(F.lit("."), domain)))


def link_hosts(curated: DataFrame, *keep: str) -> DataFrame:
    """One row per outlink with a non-empty destination host: columns to ``keep``, domain, url, dst_url, dst_domain."""
    links = curated.select(*keep, "domain", "url", F.explode("outlinks").alias("dst_url"))
    return (links.withColumn("dst_domain", urls.link_host("dst_url"))
            .where(F.col("dst_domain") != ""))


def domain_edges(links: DataFrame, *by: str) -> DataFrame:
    """Weighted edges from each page's domain to each linked host (link occurrences), apart for each value of ``by``."""
    return links.groupBy(*by, "domain", "dst_domain").agg(F.count(F.lit(1)).alias("weight"))


def host_edges(links: DataFrame) -> DataFrame:
    """Weighted edges from each page's own host to each linked host."""
    return (links.withColumn("src_host", urls.host("url")).where(F.col("src_host") != "")
            .groupBy("src_host", F.col("dst_domain").alias("dst_host"))
            .agg(F.count(F.lit(1)).alias("weight")))


def page_link_stats(curated: DataFrame) -> DataFrame:
    """Per parsed page: links, links with a host, internal, external and distinct hosts.

    Computed per row with array functions, so no shuffle is needed.
    """
    parsed = curated.where(F.col("digest").isNotNull())
    hosts = F.transform("outlinks", lambda u: urls.link_host(u))
    with_host = F.filter(hosts, lambda h: h != "")
    internal = F.filter(with_host, lambda h: is_internal(h, F.col("domain")))
    n_with = F.size(with_host)
    n_int = F.size(internal)
    return parsed.select(
        "url", "crawl", "warc_filename", "offset",
        F.size("outlinks").alias("n_links"),
        n_with.alias("n_with_host"),
        n_int.alias("n_internal"),
        (n_with - n_int).alias("n_external"),
        F.size(F.array_distinct(with_host)).alias("n_dst_hosts"),
    )


def external_link_ratio(links: DataFrame) -> DataFrame:
    """Share of each source domain's links that leave the domain."""
    ext = (~is_internal(F.col("dst_domain"), F.col("domain"))).cast("long")
    return (links.where(F.col("domain").isNotNull())
            .groupBy("domain")
            .agg(F.count(F.lit(1)).alias("links"), F.sum(ext).alias("n_external"))
            .withColumn("ratio", F.col("n_external") / F.col("links")))


def tld_link_flows(curated: DataFrame) -> DataFrame:
    """Links and distinct source pages between top-level domains."""
    links = (curated.select("tld", "warc_filename", "offset", F.explode("outlinks").alias("dst_url"))
             .withColumn("dst_domain", urls.link_host("dst_url")).where(F.col("dst_domain") != ""))
    return (links.select(F.col("tld").alias("src_tld"),
                         F.substring_index("dst_domain", ".", -1).alias("dst_tld"), "warc_filename", "offset")
            .groupBy("src_tld", "dst_tld")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.countDistinct("warc_filename", "offset").alias("pages")))
