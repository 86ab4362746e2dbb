"""crawlframe: web-crawl analytics as Spark DataFrame jobs.

The package selects captures from a columnar crawl index or CDX result files,
reads their archived records by byte range, curates them into a Parquet table
of titles, main text, languages, digests and outlinks, and derives term
vectors, topic models, link graphs and quality reports from that table.

Layout:

* ``sources``   - readers of the input tables, the archive store and writers.
* ``functions`` - column expressions (URLs, hashes, tokens) and the small
  per-record helpers that run inside Arrow batches (WARC and HTML decoding).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, root)``.
* ``streaming`` - Structured Streaming variants of the ingest jobs.
"""

__version__ = "0.1.0"
