"""Jobs over the URL index: pointer selection, samples, tiers and index statistics.

Each job is a function of ``(spark, root)``, where ``root`` is the folder that
holds the input tables, and returns a DataFrame. Jobs that publish a table
write it under the shared work root and return it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe import schemas
from crawlframe.operators import index as ix
from crawlframe.operators import index_stats as st
from crawlframe.operators import redirects
from crawlframe.plans import stages
from crawlframe.sources import sinks, tables

# Default tiers of nested hash samples, by fraction of the eligible rows.
FRACTION_TIERS = {"t0_2": 0.002, "t0_5": 0.005, "t1_0": 0.01}


def offsets_stage(spark: SparkSession, root: str, *, fraction=0.02, cap=200_000, seed=42,
                  crawl=ix.DEFAULT_CRAWL, tlds=ix.DEFAULT_TLDS, mime_prefixes=ix.DEFAULT_MIME_PREFIXES,
                  statuses=ix.DEFAULT_STATUSES, https_only=True, write_partitions: int | None = None
                  ) -> DataFrame:
    """Select pointers and publish them as an offsets table partitioned by TLD.

    Rows are spread over write tasks by archive file before the partitioned
    write, so a selection of two TLDs still uses every writer.
    """
    params = dict(fraction=fraction, cap=cap, seed=seed, crawl=crawl, tlds=list(tlds),
                  mime_prefixes=list(mime_prefixes), statuses=list(statuses), https_only=https_only)

    def build(folder: str) -> None:
        selection = ix.Selection([crawl], tlds, mime_prefixes, statuses, https_only)
        offsets = ix.sampled_offsets(tables.load_index(spark, root), selection, fraction, cap, seed)
        sinks.write_partitioned(offsets, folder, ["tld"], spread_by=["warc_filename"],
                                num_partitions=write_partitions)

    def read(folder: str) -> DataFrame:
        return sinks.read_back(spark, folder, schemas.OFFSETS)

    return stages.cached_stage(spark, "offsets", [stages.input_key(root, ["url_index"]), params],
                               build, read)


def index_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Index selection with the shipped defaults: one crawl, edu/gov, HTML, 200, HTTPS, 2%, cap 200k."""
    return offsets_stage(spark, root)


def index_sample(spark: SparkSession, root: str, fraction=0.02, seed: int = 42) -> DataFrame:
    """Keyed-hash sample of every index row; the same rows on any partitioning."""
    df = ix.with_sample_hash(tables.load_index(spark, root), seed)
    return ix.hash_sample(df, fraction).select("url", "warc_filename", "warc_record_offset", "crawl", "h")


def index_cap(spark: SparkSession, root: str, n=200_000, seed: int = 42) -> DataFrame:
    """The ``n`` index rows first in keyed-hash order."""
    df = ix.with_sample_hash(tables.load_index(spark, root), seed)
    return ix.hash_cap(df, n).select("url", "warc_filename", "warc_record_offset", "crawl", "h")


def index_fraction_tiers(spark: SparkSession, root: str, tiers: dict[str, float] | None = None,
                         seed: int = 42, write_partitions: int | None = None) -> DataFrame:
    """Nested hash-sample tiers of the eligible rows, each published as its own offsets table."""
    tiers = tiers or FRACTION_TIERS
    eligible = ix.with_sample_hash(tables.load_index(spark, root).where(ix.Selection().predicate()), seed)
    tagged = ix.fraction_tiers(eligible, tiers)
    offsets_cols = ix.OFFSET_COLUMNS
    projected = tagged.select("tier", *[
        F.col("url_host_registered_domain").alias("domain") if c == "domain" else
        F.col("url_host_tld").alias("tld") if c == "tld" else
        ix.utc_compact("fetch_time").alias("timestamp") if c == "timestamp" else F.col(c)
        for c in offsets_cols
    ])
    key = [stages.input_key(root, ["url_index"]), tiers, seed]

    def build(folder: str) -> None:
        projected.persist()
        try:
            for name in tiers:
                part = projected.where(F.col("tier") == name).drop("tier")
                sinks.write_partitioned(part, f"{folder}/{name}", ["tld"], spread_by=["warc_filename"],
                                        num_partitions=write_partitions)
        finally:
            projected.unpersist()

    def read(folder: str) -> DataFrame:
        parts = [sinks.read_back(spark, f"{folder}/{name}", schemas.OFFSETS)
                 .select(F.lit(name).alias("tier"), "*") for name in tiers]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return stages.cached_stage(spark, "fraction_tiers", key, build, read)


def index_selection_extended(spark: SparkSession, root: str,
                             crawls=("CRAWL-2025-14", "CRAWL-2024-33"), tlds=("edu", "gov"),
                             mime_prefix="text/html", statuses=(200,), https_only=True,
                             min_content_length=1000, exclude_querystrings=False) -> DataFrame:
    """Index selection over several crawls with a minimum record length and an optional query filter."""
    selection = ix.Selection(crawls, tlds, [mime_prefix] if mime_prefix else [], statuses, https_only,
                             min_content_length, not exclude_querystrings)
    df = tables.load_index(spark, root).where(selection.predicate())
    return ix.to_offsets(df)


def url_parts(spark: SparkSession, root: str) -> DataFrame:
    return st.url_parts(tables.load_index(spark, root))


def url_canonical(spark: SparkSession, root: str) -> DataFrame:
    return st.url_canonical(tables.load_index(spark, root))


def canonical_url_groups(spark: SparkSession, root: str) -> DataFrame:
    return st.canonical_url_groups(tables.load_index(spark, root))


def latest_capture_per_url(spark: SparkSession, root: str) -> DataFrame:
    return ix.latest_capture(tables.load_index(spark, root))


def redirect_targets(spark: SparkSession, root: str) -> DataFrame:
    """Where every captured redirect of each crawl ends."""
    answers = redirects.latest_answers(tables.load_index(spark, root)).checkpoint()
    return redirects.follow_redirects(answers)


def crawl_index_summary(spark: SparkSession, root: str) -> DataFrame:
    return st.crawl_index_summary(tables.load_index(spark, root))


def status_mix_by_crawl(spark: SparkSession, root: str) -> DataFrame:
    return st.status_mix_by_crawl(tables.load_index(spark, root))


def mime_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return st.mime_type_mix(tables.load_index(spark, root))


def index_language_mix(spark: SparkSession, root: str) -> DataFrame:
    return st.index_language_mix(tables.load_index(spark, root))


def index_tld_volume_by_subset(spark: SparkSession, root: str) -> DataFrame:
    """Volume to fetch per crawl, top-level domain and subset."""
    return st.tld_volume_by_subset(tables.load_index(spark, root))


def top_tlds_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return st.top_tlds_by_volume(tables.load_index(spark, root))


def top_domains_by_pages(spark: SparkSession, root: str) -> DataFrame:
    return st.top_domains_by_pages(tables.load_index(spark, root))


def domain_dynamics_by_crawl(spark: SparkSession, root: str) -> DataFrame:
    return st.domain_dynamics_by_crawl(tables.load_index(spark, root))


def new_and_lost_domains(spark: SparkSession, root: str) -> DataFrame:
    return st.new_and_lost_domains(tables.load_index(spark, root))


def page_change_between_crawls(spark: SparkSession, root: str) -> DataFrame:
    return st.page_change_between_crawls(tables.load_index(spark, root))


def approx_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    return st.approx_distinct_hosts(tables.load_index(spark, root))


def approx_record_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return st.approx_record_length_quantiles(tables.load_index(spark, root))


def approx_top_domains(spark: SparkSession, root: str) -> DataFrame:
    return st.approx_top_domains(tables.load_index(spark, root))


# --- Reference SQL (DuckDB dialect, tables registered as views) -------------

_H = "('0x' || substr(md5('42:' || url || '|' || warc_filename || '|' || warc_record_offset::VARCHAR), 1, 8))::BIGINT"
_TS = "strftime(fetch_time AT TIME ZONE 'UTC', '%Y%m%d%H%M%S')"
_ELIGIBLE = """crawl = 'CRAWL-2025-14' AND url_host_tld IN ('edu', 'gov')
  AND coalesce(starts_with(lower(content_mime_detected), 'text/html'), false)
  AND fetch_status IN (200) AND lower(substr(url, 1, 6)) = 'https:'"""
_OFFSET_COLS = f"""url, url_host_registered_domain AS domain, url_host_tld AS tld, crawl, {_TS} AS timestamp,
  warc_filename, warc_record_offset, warc_record_length, content_mime_detected"""

INDEX_SAMPLE_SQL = f"""
SELECT url, warc_filename, warc_record_offset, crawl, h FROM (
  SELECT *, {_H} AS h FROM url_index) WHERE h < 0.02 * 4294967296
"""

INDEX_CAP_SQL = f"""
SELECT url, warc_filename, warc_record_offset, crawl, h FROM (
  SELECT *, {_H} AS h, url || '|' || warc_filename || '|' || warc_record_offset::VARCHAR AS k FROM url_index)
ORDER BY h, k LIMIT 200000
"""

INDEX_OFFSETS_SQL = f"""
SELECT {_OFFSET_COLS} FROM (
  SELECT *, {_H} AS h, url || '|' || warc_filename || '|' || warc_record_offset::VARCHAR AS k
  FROM url_index WHERE {_ELIGIBLE})
WHERE h < 0.02 * 4294967296 ORDER BY h, k LIMIT 200000
"""

INDEX_FRACTION_TIERS_SQL = f"""
WITH e AS (SELECT *, {_H} AS h FROM url_index WHERE {_ELIGIBLE}),
t(tier, f) AS (VALUES ('t0_2', 0.002), ('t0_5', 0.005), ('t1_0', 0.01))
SELECT tier, {_OFFSET_COLS} FROM e JOIN t ON e.h < t.f * 4294967296
"""

INDEX_SELECTION_EXTENDED_SQL = f"""
SELECT {_OFFSET_COLS} FROM url_index
WHERE crawl IN ('CRAWL-2025-14', 'CRAWL-2024-33') AND url_host_tld IN ('edu', 'gov')
  AND coalesce(starts_with(lower(content_mime_detected), 'text/html'), false)
  AND fetch_status IN (200) AND lower(substr(url, 1, 6)) = 'https:' AND warc_record_length >= 1000
"""

URL_PARTS_SQL = r"""
WITH u AS (SELECT DISTINCT url FROM url_index),
a AS (SELECT url, lower(regexp_extract(url, '^[a-z]+://([^/]*)', 1)) AS authority,
        CASE WHEN contains(url, '//') THEN regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '^.*@', '')
             ELSE NULL END AS hp FROM u),
h AS (SELECT url, authority, regexp_extract(authority, '\.([a-z0-9-]{2,})$', 1) AS authority_tld,
        CASE WHEN hp IS NULL THEN ''
             WHEN starts_with(hp, '[') THEN CASE WHEN contains(hp, ']') THEN lower(regexp_extract(hp, '^\[([^\]]*)\]', 1)) ELSE '' END
             ELSE lower(split_part(hp, ':', 1)) END AS host FROM a)
SELECT url, authority, authority_tld, host,
       CASE WHEN contains(host, '.') THEN split_part(host, '.', -1) ELSE '' END AS host_tld FROM h
"""

LATEST_CAPTURE_PER_URL_SQL = """
SELECT crawl, url, fetch_time, content_digest, warc_filename, warc_record_offset, warc_record_length, n_captures
FROM (SELECT *, count(*) OVER (PARTITION BY crawl, url) AS n_captures,
             row_number() OVER (PARTITION BY crawl, url ORDER BY fetch_time DESC, warc_filename, warc_record_offset) AS rn
      FROM url_index WHERE subset = 'warc') WHERE rn = 1
"""

CRAWL_INDEX_SUMMARY_SQL = """
SELECT crawl, subset, count(*) AS n_rows, count(DISTINCT url) AS urls,
  count(DISTINCT url_host_registered_domain) AS domains,
  avg(CASE WHEN coalesce(starts_with(lower(content_mime_detected), 'text/html'), false) THEN 1.0 ELSE 0.0 END) AS html_share,
  avg(CASE WHEN lower(substr(url, 1, 6)) = 'https:' THEN 1.0 ELSE 0.0 END) AS https_share,
  avg(CASE WHEN fetch_status = 200 THEN 1.0 ELSE 0.0 END) AS ok_share,
  min(fetch_time) AS first_fetch, max(fetch_time) AS last_fetch
FROM url_index GROUP BY crawl, subset
"""

STATUS_MIX_BY_CRAWL_SQL = """
SELECT crawl, fetch_status, n, n / sum(n) OVER (PARTITION BY crawl) AS share
FROM (SELECT crawl, fetch_status, count(*) AS n FROM url_index GROUP BY ALL)
"""

MIME_TYPE_MIX_SQL = """
SELECT crawl, mime, n, n / sum(n) OVER (PARTITION BY crawl) AS share
FROM (SELECT crawl, trim(split_part(lower(content_mime_detected), ';', 1)) AS mime, count(*) AS n
      FROM url_index GROUP BY ALL)
"""

INDEX_LANGUAGE_MIX_SQL = """
SELECT crawl, url_host_tld, primary_lang, n, n / sum(n) OVER (PARTITION BY crawl, url_host_tld) AS share
FROM (SELECT crawl, url_host_tld, nullif(lower(trim(split_part(content_languages, ',', 1))), '') AS primary_lang,
             count(*) AS n FROM url_index WHERE subset = 'warc' GROUP BY ALL)
"""

INDEX_TLD_VOLUME_BY_SUBSET_SQL = """
SELECT crawl, url_host_tld, subset, count(*) AS captures, sum(warc_record_length) AS bytes
FROM (SELECT DISTINCT ON (warc_filename, warc_record_offset) * FROM url_index) GROUP BY ALL
"""

TOP_TLDS_BY_VOLUME_SQL = """
SELECT crawl, position, tld, n FROM (
  SELECT crawl, url_host_tld AS tld, count(*) AS n,
         row_number() OVER (PARTITION BY crawl ORDER BY count(*) DESC, url_host_tld) AS position
  FROM url_index WHERE subset = 'warc' AND url_host_tld IS NOT NULL GROUP BY crawl, url_host_tld)
WHERE position <= 5
"""

TOP_DOMAINS_BY_PAGES_SQL = """
SELECT crawl, position, domain, urls FROM (
  SELECT crawl, url_host_registered_domain AS domain, count(DISTINCT url) AS urls,
         row_number() OVER (PARTITION BY crawl ORDER BY count(DISTINCT url) DESC, url_host_registered_domain) AS position
  FROM url_index WHERE subset = 'warc' AND url_host_registered_domain IS NOT NULL
  GROUP BY crawl, url_host_registered_domain)
WHERE position <= 10
"""

_CRAWLS = """crawls AS (SELECT crawl, lag(crawl) OVER (ORDER BY crawl) AS prev_crawl,
                        lead(crawl) OVER (ORDER BY crawl) AS next_crawl
           FROM (SELECT DISTINCT crawl FROM url_index))"""

DOMAIN_DYNAMICS_BY_CRAWL_SQL = f"""
WITH {_CRAWLS},
s AS (SELECT url_host_registered_domain AS domain, crawl, count(*) AS captures, count(DISTINCT url) AS urls
      FROM url_index WHERE subset = 'warc' AND url_host_registered_domain IS NOT NULL GROUP BY ALL)
SELECT s.domain, s.crawl, s.captures, s.urls,
  CASE WHEN c.prev_crawl IS NULL THEN NULL ELSE coalesce(p.urls, 0) END AS prev_urls,
  s.urls - CASE WHEN c.prev_crawl IS NULL THEN NULL ELSE coalesce(p.urls, 0) END AS growth
FROM s JOIN crawls c ON s.crawl = c.crawl
LEFT JOIN s p ON p.domain = s.domain AND p.crawl = c.prev_crawl
"""

NEW_AND_LOST_DOMAINS_SQL = f"""
WITH {_CRAWLS},
p AS (SELECT DISTINCT url_host_registered_domain AS domain, crawl FROM url_index
      WHERE subset = 'warc' AND url_host_registered_domain IS NOT NULL)
SELECT c.crawl, d.domain, 'new' AS status FROM p d JOIN crawls c ON d.crawl = c.crawl
WHERE c.prev_crawl IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p x WHERE x.domain = d.domain AND x.crawl = c.prev_crawl)
UNION ALL
SELECT c.next_crawl, d.domain, 'lost' FROM p d JOIN crawls c ON d.crawl = c.crawl
WHERE c.next_crawl IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p x WHERE x.domain = d.domain AND x.crawl = c.next_crawl)
"""

PAGE_CHANGE_BETWEEN_CRAWLS_SQL = f"""
WITH {_CRAWLS},
l AS (SELECT crawl, url, content_digest, url_host_registered_domain AS domain FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl, url ORDER BY fetch_time DESC, warc_filename, warc_record_offset) AS rn
        FROM url_index WHERE subset = 'warc') WHERE rn = 1 AND content_digest IS NOT NULL)
SELECT cur.domain, cur.crawl, count(*) AS n_both,
       sum(CASE WHEN cur.content_digest <> prev.content_digest THEN 1 ELSE 0 END)::BIGINT AS changed,
       sum(CASE WHEN cur.content_digest <> prev.content_digest THEN 1 ELSE 0 END) / count(*) AS change_rate
FROM l cur JOIN crawls c ON cur.crawl = c.crawl
JOIN l prev ON prev.crawl = c.prev_crawl AND prev.url = cur.url
GROUP BY cur.domain, cur.crawl
"""

REDIRECT_TARGETS_SQL = r"""
WITH RECURSIVE captures AS (
  SELECT crawl, url, fetch_status AS status, fetch_redirect AS redirect
  FROM url_index WHERE subset IN ('warc', 'crawldiagnostics')
  QUALIFY row_number() OVER (PARTITION BY crawl, url
                             ORDER BY fetch_time DESC, warc_filename, warc_record_offset) = 1),
walk AS (
  SELECT crawl, url, redirect AS target, 1 AS hops, [url] AS seen FROM captures WHERE redirect IS NOT NULL
  UNION ALL
  SELECT w.crawl, w.url, c.redirect, w.hops + 1, list_append(w.seen, w.target)
  FROM walk w JOIN captures c ON c.crawl = w.crawl AND c.url = w.target
  WHERE c.redirect IS NOT NULL AND NOT list_contains(w.seen, w.target)),
ends AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY crawl, url ORDER BY hops DESC) = 1)
SELECT e.crawl, e.url,
       CASE WHEN list_contains(seen, target) THEN 'loop' WHEN c.url IS NULL THEN 'not_captured' ELSE 'resolved' END AS outcome,
       CASE WHEN NOT list_contains(seen, target) THEN hops END AS hops,
       CASE WHEN NOT list_contains(seen, target) THEN target END AS final_url,
       CASE WHEN NOT list_contains(seen, target) THEN c.status END AS final_status
FROM ends e LEFT JOIN captures c ON c.crawl = e.crawl AND c.url = e.target
"""
