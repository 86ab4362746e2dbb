"""Pages read from archived records: titles, links, text blocks and main text, and curated rows made of them.

One Arrow pass decodes each record and parses its page, so that payloads never leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe import schemas
from crawlframe.functions import boilerplate, html, warc
from crawlframe.session import ship_package

#: What ``read_pages`` can add to a record.
PAGE_FIELDS = (
    "warc_type string, target_uri string, status int, content_type string, digest string, title string, outlinks array<string>, text string, "
    "blocks array<struct<text: string, heading: boolean, link_density: double>>, error string")
#: Records whose pages are held together.
PAGES_AT_ONCE = 64
#: Pointers are told from other records by a hash of this many values before records are shuffled.
POINTER_HASHES = 1 << 20
KEY = ("warc_filename", "offset", "length")


def _page(record: dict, base: str | None) -> dict:
    """The page in a decoded record, or why there is none."""
    found = {k: record[k] for k in ("warc_type", "target_uri", "status", "content_type")} | {"error": record["error"] and record["detail"]}
    payload = record["payload"]
    if (record["warc_type"] or "").lower() != "response" or not payload:
        return found
    found["digest"] = hashlib.sha1(payload).hexdigest()
    try:
        page = html.parse_page(html.decode_payload(payload, record["content_type"]))
    except (AssertionError, ValueError) as e:  # markup that the parser gives up on
        return found | {"title": "", "outlinks": [], "blocks": [], "error": f"parse: {type(e).__name__}: {e}"[:500]}
    return found | {"title": page.title or "", "outlinks": html.outlinks(page.hrefs, base or ""), "blocks": page.blocks}


def main_texts(pages: Iterable[list[html.Block]], stop_words: frozenset[str], limits: boilerplate.Limits) -> list[str]:
    """The main text of every page, its blocks joined by newlines."""
    pages = list(pages)
    blocks = [block for page in pages for block in page]

    def column(values, kind):
        return np.fromiter(values, kind, len(blocks))

    def stop_density(text: str) -> float:
        words = text.lower().split(" ")
        return sum(map(stop_words.__contains__, words)) / len(words)

    number = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    kept = boilerplate.is_main_text(boilerplate.Blocks(
        number, column((len(b.text) for b in blocks), int), column((b.heading for b in blocks), bool),
        column((b.linked for b in blocks), int), column((stop_density(b.text) for b in blocks), float),
        column(("\N{COPYRIGHT SIGN}" in b.text for b in blocks), bool)), limits)
    texts: list[list[str]] = [[] for _ in pages]
    for i in np.flatnonzero(kept):
        texts[number[i]].append(blocks[i].text)
    return ["\n".join(text) for text in texts]


def read_pages(records: DataFrame, fields: Sequence[str], base: str | None = None, stop_words: Sequence[str] = (),
               limits: boilerplate.Limits = boilerplate.Limits(), ranges: bool = False) -> DataFrame:
    """Replace ``record``, a stored WARC record, by ``fields`` of the page it holds.

    Links are resolved against the column ``base``, by default the record's own address. Page fields are null unless the record is
    a response with a payload; ``error`` says why a record or page can't be read. With
    ``ranges``, ``record`` is a byte range that may hold several records, and the first response counts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ship_package(records.sparkSession)
    kept = [c for c in records.columns if c != "record"]
    known = T.StructType.fromDDL(PAGE_FIELDS)
    schema = T.StructType([records.schema[c] for c in kept] + [known[f] for f in fields])
    arrow = to_arrow_schema(schema)
    decode, stops = warc.decode_range if ranges else warc.decode_record, frozenset(w.lower() for w in stop_words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = batch.slice(start, PAGES_AT_ONCE)
                found = []
                for i, raw in enumerate(rows.column("record")):
                    record = decode(raw.as_py())
                    found.append(_page(record, rows.column(base)[i].as_py() if base else record["target_uri"]))
                parsed = [page for page in found if "blocks" in page]
                if "text" in fields:
                    for page, text in zip(parsed, main_texts((p["blocks"] for p in parsed), stops, limits)):
                        page["text"] = text
                for page in parsed:
                    page["blocks"] = [{"text": b.text, "heading": b.heading, "link_density": b.linked / len(b.text)}
                                      for b in page["blocks"]] if "blocks" in fields else None
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), *(pa.array([p.get(f) for p in found], arrow.field(f).type) for f in fields)],
                    schema=arrow)

    return records.select(*kept, "record").mapInArrow(read, schema)


def text_blocks(records: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """One row per text block of every HTML page, with its ``position`` and its shares of link text and stop words."""
    pages = read_pages(records, ["content_type", "blocks"]).where(F.lower("content_type").startswith("text/html"))
    words = F.split(F.lower("text"), " ")
    stops = F.size(F.filter(words, lambda w: w.isin([w.lower() for w in stop_words])))
    kept = [c for c in records.columns if c != "record"]
    return (pages.select(*kept, F.posexplode("blocks").alias("position", "block")).select(*kept, "position", "block.*")
            .withColumn("stop_density", stops / F.size(words)))


# --- Curation ----------------------------------------------------------------------

#: What a curated row says about the page itself, whenever it was captured.
CONTENT = ("status", "lang", "title", "text", "outlinks", "digest")
SAME_PAGE = ["url", "content_digest"]


def changed(pointers: DataFrame, ready: DataFrame) -> DataFrame:
    """The ``pointers`` whose page, by ``url`` and ``content_digest``, is not among the ``ready`` curated rows."""
    return pointers.join(ready.select(SAME_PAGE), SAME_PAGE, "left_anti")


def unchanged(pointers: DataFrame, ready: DataFrame) -> DataFrame:
    """Curated rows of all other ``pointers``, taken from the latest row of the same page in ``ready``."""
    order = F.struct("timestamp", "warc_filename", "offset")
    latest = (ready.join(pointers.select(SAME_PAGE), SAME_PAGE, "left_semi")
              .groupBy(SAME_PAGE).agg(F.max_by(F.struct(*CONTENT), order).alias("page")))
    found = pointers.join(latest, SAME_PAGE).select(*pointers.columns, "page.*", F.lit(None).cast("string").alias("parse_errors"))
    return found.select(*schemas.CURATED_COLUMNS)


def selected(records: DataFrame, pointers: DataFrame) -> DataFrame:
    """The ``records`` that ``pointers`` may select, told by hashes of files and of places: at most ``POINTER_HASHES`` of each.

    With many pointers most hashes of places are taken, so files that no pointer names are left out first.
    """
    for columns in (KEY[:1], KEY):
        bucket = F.pmod(F.xxhash64(*columns), F.lit(POINTER_HASHES)).alias("bucket")
        taken = F.broadcast(pointers.select(bucket).distinct())
        records = records.withColumn("bucket", bucket).join(taken, "bucket", "left_semi").drop("bucket")
    return records


def with_records(pointers: DataFrame, records: DataFrame) -> DataFrame:
    """Every pointer with the ``record`` stored under exactly its file, offset and length, or null.

    Records that no pointer selects are dropped before the shuffle. The others are merged, as a broadcast would take them
    through Spark's driver.
    """
    stored = records.select("warc_filename", F.col("record_offset").alias("offset"), F.col("record_length").alias("length"), "record")
    return pointers.join(selected(stored, pointers).hint("merge"), list(KEY), "left").select(*pointers.columns, "record")


def curated_rows(fetched: DataFrame, stop_words: Sequence[str], limits: boilerplate.Limits = boilerplate.Limits(),
                 ranges: bool = False) -> DataFrame:
    """One curated row per fetched pointer, without its language; failures are rows with a message.

    ``fetched`` has the pointer columns, ``record`` and, where that is null, the reason in ``failure``.
    """
    fields = ["status", "digest", "title", "text", "outlinks", "error"]
    pages = read_pages(fetched, fields, "url", stop_words, limits, ranges)
    error = (F.when(F.col("offset").isNull() | F.col("length").isNull(), "missing offset/length")
             .otherwise(F.substring(F.coalesce("failure", "error"), 1, 500)))
    return pages.select(
        *(f.name for f in schemas.POINTERS.fields), "status", F.when(F.col("error").isNull(), F.col("digest")).alias("digest"), F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("outlinks", F.expr("CAST(array() AS array<string>)")).alias("outlinks"), error.alias("parse_errors"))


def curate(pointers: DataFrame, records: DataFrame, stop_words: Sequence[str],
           limits: boilerplate.Limits = boilerplate.Limits()) -> DataFrame:
    """Curated rows of ``pointers`` from staged ``records``.

    Records are small but take long to parse, so they are dealt evenly to tasks by number, not by bytes.
    """
    tasks = 2 * pointers.sparkSession.sparkContext.defaultParallelism
    found = with_records(pointers, records).repartition(tasks)
    missing = F.when(F.col("record").isNull(), "fetch: no record of this length at this place")
    return curated_rows(found.withColumn("failure", missing), stop_words, limits)
