"""Statistics over the URL index: sanity summaries, mixes, top-k and crawl dynamics.

All are partial-then-final hash aggregates; windows only run over aggregated
rows (one per crawl and key), never over raw captures, so a hot domain holding
a large share of the index costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import urls
from crawlframe.operators.index import latest_capture, mime_matches


def tld_volume_by_subset(index: DataFrame) -> DataFrame:
    """Captures and their bytes per crawl, top-level domain and subset; repeated index rows count once."""
    captures = index.groupBy("warc_filename", "warc_record_offset").agg(
        F.min(F.struct("crawl", "url_host_tld", "subset", "warc_record_length")).alias("c"))
    return captures.groupBy("c.crawl", "c.url_host_tld", "c.subset").agg(
        F.count(F.lit(1)).alias("captures"), F.sum("c.warc_record_length").alias("bytes"))


def crawl_index_summary(index: DataFrame) -> DataFrame:
    """Rows, distinct URLs and domains, and HTML/HTTPS/200 shares per (crawl, subset)."""
    html = mime_matches("content_mime_detected", ["text/html"]).cast("double")
    https = urls.url_scheme_is("url", "https").cast("double")
    ok = F.coalesce((F.col("fetch_status") == 200), F.lit(False)).cast("double")
    return index.groupBy("crawl", "subset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("url").alias("urls"),
        F.countDistinct("url_host_registered_domain").alias("domains"),
        F.avg(html).alias("html_share"),
        F.avg(https).alias("https_share"),
        F.avg(ok).alias("ok_share"),
        F.min("fetch_time").alias("first_fetch"),
        F.max("fetch_time").alias("last_fetch"),
    )


def share_within(df: DataFrame, group_cols: list[str], n: str = "n") -> DataFrame:
    """Add ``share = n / sum(n)`` over ``group_cols`` (a window over aggregated rows)."""
    w = Window.partitionBy(*group_cols)
    return df.withColumn("share", F.col(n) / F.sum(n).over(w))


def status_mix_by_crawl(index: DataFrame) -> DataFrame:
    counts = index.groupBy("crawl", "fetch_status").agg(F.count(F.lit(1)).alias("n"))
    return share_within(counts, ["crawl"])


def normalised_mime(col="content_mime_detected"):
    """MIME lower-cased, cut before the first ';', trimmed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.substring_index(F.lower(c), ";", 1))


def mime_type_mix(index: DataFrame) -> DataFrame:
    counts = (index.select("crawl", normalised_mime().alias("mime"))
              .groupBy("crawl", "mime").agg(F.count(F.lit(1)).alias("n")))
    return share_within(counts, ["crawl"])


def primary_language(col="content_languages"):
    """First comma-separated code, trimmed and lower-cased; NULL or empty gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    first = F.lower(F.trim(F.substring_index(c, ",", 1)))
    return F.when(first == "", F.lit(None)).otherwise(first)


def index_language_mix(index: DataFrame) -> DataFrame:
    counts = (index.where(F.col("subset") == "warc")
              .select("crawl", "url_host_tld", primary_language().alias("primary_lang"))
              .groupBy("crawl", "url_host_tld", "primary_lang")
              .agg(F.count(F.lit(1)).alias("n")))
    return share_within(counts, ["crawl", "url_host_tld"])


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, pos: str = "position") -> DataFrame:
    """First ``k`` rows per group in ``order``, numbered from 1 (over aggregated rows)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)


def top_tlds_by_volume(index: DataFrame, k: int = 5) -> DataFrame:
    counts = (index.where((F.col("subset") == "warc") & F.col("url_host_tld").isNotNull())
              .groupBy("crawl", F.col("url_host_tld").alias("tld"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (top_per_group(counts, ["crawl"], [F.desc("n"), F.asc("tld")], k)
            .select("crawl", "position", "tld", "n"))


def distinct_urls_per_domain(index: DataFrame) -> DataFrame:
    """Distinct URL count per (crawl, domain) of the ``warc`` subset.

    ``distinct`` shuffles on (crawl, domain, url), which spreads a hot domain
    over many tasks; the following count is partial, so it stays cheap.
    """
    return (index.where((F.col("subset") == "warc") & F.col("url_host_registered_domain").isNotNull())
            .select("crawl", F.col("url_host_registered_domain").alias("domain"), "url")
            .distinct()
            .groupBy("crawl", "domain").agg(F.count(F.lit(1)).alias("urls")))


def top_domains_by_pages(index: DataFrame, k: int = 10) -> DataFrame:
    counts = distinct_urls_per_domain(index)
    return (top_per_group(counts, ["crawl"], [F.desc("urls"), F.asc("domain")], k)
            .select("crawl", "position", "domain", "urls"))


def crawl_sequence(index: DataFrame) -> DataFrame:
    """Every crawl label with its predecessor and successor in string order.

    The window runs over the distinct crawl labels only (a handful of rows).
    """
    w = Window.orderBy("crawl")
    return (index.select("crawl").distinct()
            .withColumn("prev_crawl", F.lag("crawl").over(w))
            .withColumn("next_crawl", F.lead("crawl").over(w)))


def domain_dynamics_by_crawl(index: DataFrame) -> DataFrame:
    """Captures and distinct URLs per (domain, crawl) and growth over the preceding crawl."""
    warc = index.where((F.col("subset") == "warc") & F.col("url_host_registered_domain").isNotNull())
    captures = (warc.groupBy(F.col("url_host_registered_domain").alias("domain"), "crawl")
                .agg(F.count(F.lit(1)).alias("captures")))
    url_counts = distinct_urls_per_domain(index)
    stats = captures.join(url_counts, ["crawl", "domain"])
    seq = F.broadcast(crawl_sequence(index).select("crawl", "prev_crawl"))
    with_prev = stats.join(seq, "crawl")
    prev = url_counts.select(F.col("domain").alias("p_domain"), F.col("crawl").alias("p_crawl"),
                             F.col("urls").alias("p_urls"))
    joined = with_prev.join(
        prev,
        (with_prev["domain"] == prev["p_domain"]) & (with_prev["prev_crawl"] == prev["p_crawl"]),
        "left",
    )
    prev_urls = F.when(F.col("prev_crawl").isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.col("p_urls"), F.lit(0).cast("long")))
    return (joined.select("domain", "crawl", "captures", "urls", prev_urls.alias("prev_urls"))
            .withColumn("growth", F.col("urls") - F.col("prev_urls")))


def new_and_lost_domains(index: DataFrame) -> DataFrame:
    """Domains that appear in ('new') or vanish from ('lost') each crawl after the first."""
    present = (index.where((F.col("subset") == "warc") & F.col("url_host_registered_domain").isNotNull())
               .select(F.col("url_host_registered_domain").alias("domain"), "crawl").distinct())
    seq = F.broadcast(crawl_sequence(index))
    with_seq = present.join(seq, "crawl")
    other = present.select(F.col("domain").alias("o_domain"), F.col("crawl").alias("o_crawl"))
    new = (with_seq.where(F.col("prev_crawl").isNotNull())
           .join(other, (F.col("domain") == F.col("o_domain")) & (F.col("prev_crawl") == F.col("o_crawl")),
                 "left_anti")
           .select("crawl", "domain", F.lit("new").alias("status")))
    lost = (with_seq.where(F.col("next_crawl").isNotNull())
            .join(other, (F.col("domain") == F.col("o_domain")) & (F.col("next_crawl") == F.col("o_crawl")),
                  "left_anti")
            .select(F.col("next_crawl").alias("crawl"), "domain", F.lit("lost").alias("status")))
    return new.unionByName(lost)


def latest_capture_with_domain(index: DataFrame) -> DataFrame:
    """Latest capture per (crawl, url) carrying the URL's registered domain."""
    w = index.where(F.col("subset") == "warc")
    best = F.min_by(
        F.struct("fetch_time", "content_digest", "warc_filename", "warc_record_offset",
                 "warc_record_length", "url_host_registered_domain"),
        F.struct((-F.unix_micros("fetch_time")).alias("t"), F.col("warc_filename").alias("f"),
                 F.col("warc_record_offset").alias("o")),
    )
    return (w.groupBy("crawl", "url").agg(best.alias("b"))
            .select("crawl", "url", "b.content_digest",
                    F.col("b.url_host_registered_domain").alias("domain")))


def page_change_between_crawls(index: DataFrame) -> DataFrame:
    """Per (domain, crawl): URLs captured here and in the preceding crawl, and how many changed."""
    latest = latest_capture_with_domain(index).where(F.col("content_digest").isNotNull())
    seq = F.broadcast(crawl_sequence(index).select("crawl", "prev_crawl"))
    cur = latest.join(seq, "crawl").where(F.col("prev_crawl").isNotNull())
    prev = latest.select(F.col("crawl").alias("p_crawl"), F.col("url").alias("p_url"),
                         F.col("content_digest").alias("p_digest"))
    both = cur.join(prev, (F.col("prev_crawl") == F.col("p_crawl")) & (F.col("url") == F.col("p_url")))
    return (both.groupBy("domain", "crawl")
            .agg(F.count(F.lit(1)).alias("n_both"),
                 F.sum((F.col("content_digest") != F.col("p_digest")).cast("long")).alias("changed"))
            .withColumn("change_rate", F.col("changed") / F.col("n_both")))


def canonical_url_groups(index: DataFrame) -> DataFrame:
    """Groups of ``warc`` captures in one crawl whose distinct URL spellings share a canonical URL.

    Captures are first folded to (crawl, url, digest) counts so the canonical
    form, the costliest expression here, is computed once per distinct URL and
    digest rather than per capture.
    """
    folded = (index.where(F.col("subset") == "warc")
              .groupBy("crawl", "url", "content_digest").agg(F.count(F.lit(1)).alias("c")))
    canon = folded.withColumn("canonical_url", urls.canonical_url("url"))
    return (canon.groupBy("crawl", "canonical_url")
            .agg(F.countDistinct("url").alias("n_urls"),
                 F.sum("c").alias("n_captures"),
                 F.countDistinct("content_digest").alias("n_digests"))
            .where(F.col("n_urls") >= 2))


def url_parts(index: DataFrame) -> DataFrame:
    u = index.select("url").distinct()
    return u.select(
        "url",
        urls.authority("url").alias("authority"),
        urls.authority_tld("url").alias("authority_tld"),
        urls.host("url").alias("host"),
        urls.host_tld("url").alias("host_tld"),
    )


def url_canonical(index: DataFrame) -> DataFrame:
    return index.select("url").distinct().select("url", urls.canonical_url("url").alias("canonical_url"))


def approx_distinct_hosts(index: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per (crawl, TLD); ``rsd`` is the relative std."""
    return (index.groupBy("crawl", "url_host_tld")
            .agg(F.approx_count_distinct("url_host_name", rsd).cast("double").alias("hosts_est")))


def approx_record_length_quantiles(index: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of record length; rank error at most n / accuracy."""
    q = F.percentile_approx("warc_record_length", [0.5, 0.9, 0.99], accuracy)
    return (index.groupBy("crawl", "subset").agg(q.alias("q"))
            .select("crawl", "subset", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_domains(index: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` registered domains with the most captures in each crawl.

    The counts are exact: partial sums per task fold a hot domain before the
    shuffle, which costs less than drawing a sample first.
    """
    warc = index.where((F.col("subset") == "warc") & F.col("url_host_registered_domain").isNotNull())
    counts = (warc.groupBy("crawl", F.col("url_host_registered_domain").alias("domain"))
              .agg(F.count(F.lit(1)).alias("est")))
    return (top_per_group(counts, ["crawl"], [F.desc("est"), F.asc("domain")], k)
            .select("crawl", "domain", "est"))


__all__ = [
    "tld_volume_by_subset", "crawl_index_summary", "status_mix_by_crawl", "mime_type_mix", "index_language_mix",
    "top_tlds_by_volume", "top_domains_by_pages", "domain_dynamics_by_crawl",
    "new_and_lost_domains", "page_change_between_crawls", "canonical_url_groups", "url_parts",
    "url_canonical", "approx_distinct_hosts", "approx_record_length_quantiles",
    "approx_top_domains", "latest_capture",
]
