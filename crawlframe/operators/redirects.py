"""Redirect chains followed to their end by doubling the steps, so that long chains take few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import urls

#: The latest capture comes first; ties go to the first file and offset.
LATEST = ("-unix_micros(fetch_time)", "warc_filename", "warc_record_offset")


def latest_answers(index: DataFrame, subsets=("warc", "crawldiagnostics")) -> DataFrame:
    """The latest capture of every (crawl, url), as ``status`` and ``redirect``; ties go to the first file and offset."""
    order = F.struct(*map(F.expr, LATEST))
    answer = F.struct(F.col("fetch_status").cast("int").alias("status"), F.col("fetch_redirect").alias("redirect"))
    return (index.where(F.col("subset").isin(*subsets)).groupBy("crawl", "url")
            .agg(F.min_by(answer, order).alias("answer")).select("crawl", "url", "answer.*"))


def follow_redirects(answers: DataFrame) -> DataFrame:
    """Where each redirect of ``answers`` (crawl, url, status, redirect; one row per crawl and url) ends in its crawl.

    ``outcome`` is ``resolved`` (a capture that is no redirect), ``not_captured`` (a url without a capture) or ``loop``.
    In round n every open chain has advanced 2^n redirects, by taking over the steps of the redirect it has reached. A chain that ends has
    a later part that ends in the next round, so once a round ends none, all that is open runs in loops.
    """
    steps = answers.where(F.col("redirect").isNotNull())
    here = steps.select("crawl", F.col("url").alias("at"), F.lit(True).alias("more"))
    paths = (steps.select("crawl", "url", F.col("redirect").alias("at"), F.lit(1).alias("hops"))
             .join(here, ["crawl", "at"], "left")
             .select("crawl", "url", "at", "hops", F.col("more").isNull().alias("ended")).checkpoint())
    still_open = paths.where(~F.col("ended")).count()
    while still_open:
        ahead = paths.select("crawl", F.col("url").alias("at"), F.col("at").alias("next"), F.col("hops").alias("further"), F.col("ended").alias("ends"))
        advanced = (paths.where(~F.col("ended")).join(ahead, ["crawl", "at"])
                    .select("crawl", "url", F.col("next").alias("at"), (F.col("hops") + F.col("further")).alias("hops"), F.col("ends").alias("ended")))
        paths = paths.where("ended").unionByName(advanced).checkpoint()
        before, still_open = still_open, paths.where(~F.col("ended")).count()
        if still_open == before:
            break
    ends = answers.select("crawl", F.col("url").alias("at"), F.lit(True).alias("captured"), F.col("status").alias("final_status"))
    found = paths.where("ended").join(ends, ["crawl", "at"], "left").select(
        "crawl", "url", F.when(F.col("captured"), "resolved").otherwise("not_captured").alias("outcome"), "hops",
        F.col("at").alias("final_url"), "final_status")
    loops = paths.where(~F.col("ended")).select(
        "crawl", "url", F.lit("loop").alias("outcome"), F.lit(None).cast("int").alias("hops"),
        F.lit(None).cast("string").alias("final_url"), F.lit(None).cast("int").alias("final_status"))
    return found.unionByName(loops)


def check_links(links: DataFrame, captures: DataFrame) -> DataFrame:
    """What every different (url, dst_url) of ``links`` leads to by the ``captures`` of one crawl.

    A link's target is the latest capture whose address has the same canonical form, with redirects followed. ``state`` is
    ``loop``, ``dead`` (status 400 and over), ``live`` (200 to 299) or ``unknown``. Each different target is
    looked up once, however many pages link to it.
    """
    answers = latest_answers(captures).checkpoint()
    ends = follow_redirects(answers).select("url", "outcome", "final_url", "final_status")
    answer = F.struct("url", F.col("fetch_status").cast("int").alias("status"), F.col("fetch_redirect").alias("redirect"))
    captured = (captures.where(F.col("subset").isin("warc", "crawldiagnostics")).groupBy(urls.canonical_url("url").alias("canonical"))
                .agg(F.min_by(answer, F.struct(*map(F.expr, LATEST))).alias("answer")).select("canonical", "answer.*"))
    stays = F.col("redirect").isNull()
    targets = captured.join(ends, "url", "left").select(
        "canonical", "outcome", F.when(stays, F.col("url")).otherwise(F.col("final_url")).alias("final_url"),
        F.when(stays, F.col("status")).otherwise(F.col("final_status")).alias("final_status"))
    links = links.select("url", "dst_url").distinct()
    found = (links.select("dst_url").distinct().withColumn("canonical", urls.canonical_url("dst_url"))
             .join(targets, "canonical", "left").drop("canonical"))
    state = (F.when(F.col("outcome") == "loop", "loop").when(F.col("final_status") >= 400, "dead")
             .when(F.col("final_status").between(200, 299), "live").otherwise("unknown"))
    return links.join(found, "dst_url").select("url", "dst_url", state.alias("state"), "final_url", "final_status")
