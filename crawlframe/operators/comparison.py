"""Two crawls compared page by page: the hosts that domains link to and the words that pages use.

Comparisons take one row per page with a ``newer`` flag, so each counts both crawls in one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import urls
from crawlframe.operators import features


def compared_pages(curated: DataFrame, old: str, new: str) -> DataFrame:
    """The latest parsed row of every page of the ``old`` and ``new`` crawl, with ``newer`` and its distinct linked ``hosts``."""
    order = F.struct("timestamp", "warc_filename", "offset")
    hosts = F.array_distinct(F.filter(F.transform("outlinks", urls.link_host), lambda host: host != ""))
    return (curated.where(F.col("digest").isNotNull() & F.col("crawl").isin(old, new))
            .groupBy("crawl", "url").agg(F.max_by(F.struct("domain", "text", "outlinks"), order).alias("page"))
            .select("crawl", "url", "page.*")
            .select((F.col("crawl") == new).alias("newer"), "url", "domain", "text", hosts.alias("hosts")))


def _by_crawl(what: str) -> list[Column]:
    return [F.count_if(~F.col("newer")).alias(f"old_{what}"), F.count_if("newer").alias(f"new_{what}")]


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def link_changes(pages: DataFrame) -> DataFrame:
    """For each domain and host that it links to, the pages with such a link in each crawl, and their share of the domain's pages."""
    linking = pages.select("newer", "domain", F.explode("hosts").alias("dst_domain")).groupBy("domain", "dst_domain").agg(*_by_crawl("pages"))
    totals = pages.groupBy(F.col("domain").alias("whole")).agg(*_by_crawl("total"))
    return linking.join(totals, F.col("domain").eqNullSafe(F.col("whole"))).select(
        "domain", "dst_domain", "old_pages", "new_pages", _share("old_pages", "old_total").alias("old_share"),
        _share("new_pages", "new_total").alias("new_share"))


def documents(pages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Pages that are not blank as documents: ``newer``, ``domain`` and their tokens without stop words, ``filtered``."""
    terms = features.remove_stop_words(features.tokens("text"), list(stop_words))
    return pages.where(F.col("text").rlike(r"\S")).select("newer", "domain", terms.alias("filtered"))


def term_trends(pages: DataFrame, stop_words: Sequence[str], min_docs: int = 5) -> DataFrame:
    """For each term in at least ``min_docs`` pages, its pages in each crawl and the change of their share; blank pages don't count."""
    docs = documents(pages, stop_words)
    counted = (docs.select("newer", F.explode(F.array_distinct("filtered")).alias("term")).groupBy("term").agg(*_by_crawl("docs"))
               .where(F.col("old_docs") + F.col("new_docs") >= min_docs))
    totals = docs.agg(*_by_crawl("total"))  # one row
    return (counted.join(F.broadcast(totals))
            .select("term", "old_docs", "new_docs", _share("old_docs", "old_total").alias("old_share"),
                    _share("new_docs", "new_total").alias("new_share"))
            .withColumn("change", F.col("new_share") - F.col("old_share")))


def topic_shift(mixtures: DataFrame) -> DataFrame:
    """How far the mean ``topicDistribution`` of each domain's documents moved between the crawls.

    ``shift`` is half the sum of absolute differences: 0 for equal mixtures, 1 for mixtures without a common topic. Domains with
    documents in one crawl only are left out.
    """
    means = mixtures.groupBy("domain", "newer").agg(
        F.count("*").alias("docs"), vector_to_array(Summarizer.mean(F.col("topicDistribution"))).alias("mixture"))
    crawls = {"old": ~F.col("newer"), "new": F.col("newer")}
    sides = means.groupBy("domain").agg(*(F.max(F.when(which, F.col(c))).alias(f"{crawl}_{c}")
                                          for c in ("docs", "mixture") for crawl, which in crawls.items()))
    moved = F.zip_with("old_mixture", "new_mixture", lambda a, b: F.abs(a - b))
    return (sides.where("old_docs > 0 AND new_docs > 0")
            .withColumn("shift", F.aggregate(moved, F.lit(0.0), lambda total, d: total + d) / 2))
