"""Crawls replaced in one step, link counts that follow them, and stage names that follow code; rows are made up."""

import re

import pytest
from pyspark.sql import functions as F

from crawlframe import schemas
from crawlframe.operators import links
from crawlframe.sources import versions

PARTS = ["crawl", "tld", "lang"]


def pages(spark, crawl, *linked):
    rows = [(crawl, f"http://a.edu/{i}", "a.edu", "edu", "en", list(hosts)) for i, hosts in enumerate(linked)]
    given = spark.createDataFrame(rows, "crawl string, url string, domain string, tld string, lang string, outlinks array<string>")
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schemas.CURATED.fields])


def counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_readers_keep_the_rows_they_began_with_and_unfinished_writes_change_nothing(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    versions.replace_crawls(pages(spark, "A", ["http://x.org/"]), table, PARTS)
    before = versions.read(spark, table, schemas.CURATED)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.replace_crawls(pages(spark, "A", [], []), table, PARTS)
    assert versions.read(spark, table, schemas.CURATED).count() == 1
    versions.replace_crawls(pages(spark, "A", [], []), table, PARTS)
    assert (before.count(), versions.read(spark, table, schemas.CURATED).count()) == (1, 2)
    versions.replace_crawls(pages(spark, "A"), table, PARTS, ["A"])
    assert versions.read(spark, table, schemas.CURATED).count() == 0
