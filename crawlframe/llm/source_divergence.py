"""How far the sources of a corpus differ in the words they use, language by language.

Every source has a column of term counts over its language's vocabulary. Most
counts are small and many are equal, so the vocabulary is reordered to bring
equal counts together and each column is kept as runs. Two sources are then compared
run by run: between the merged run ends both counts are constant, and a term's difference is taken once and
multiplied by the length. The vocabulary is cut into blocks that are compared apart and summed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm import corpus

#: Terms are runs of letters and of characters beyond ASCII; A-Z are folded.
TERMS = bytes(c + 32 if 65 <= c < 91 else c if 97 <= c < 123 or c > 127 else 32 for c in range(256))
#: A task passes its counts on when it holds this many.
HELD_COUNTS = 250_000
COUNTED = "lang string, source string, term string, n long, docs long"
COLUMNS = "array<struct<source: string, ends: array<int>, counts: array<long>>>"
RUNS = f"lang string, terms long, columns {COLUMNS}"
_RUNS = pa.schema({"lang": pa.string(), "terms": pa.int64(), "columns": pa.list_(pa.struct({
    "source": pa.string(), "ends": pa.list_(pa.int32()), "counts": pa.list_(pa.int64())}))})
PAIRS = "lang string, source string, item string, value long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source."""
    held, size = defaultdict(lambda: (Counter(), Counter())), 0

    def counted():
        for (lang, source), (n, docs) in held.items():
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(n)), pa.repeat(pa.scalar(source, pa.string()), len(n)), terms,
                 pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, n), pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            n, docs = held[lang, source]
            size -= len(n)
            words = text.encode().translate(TERMS).split()
            n.update(words)
            docs.update(set(words))
            size += len(n)
            if size > HELD_COUNTS:
                yield from counted()
                held.clear()
                size = 0
    yield from counted()


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Per language and term found in ``min_docs`` documents or more: its total and its count in each source that has it."""
    counted = docs.select("lang", "source", "text").mapInArrow(_count, COUNTED)
    by_source = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                 F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sources' columns of each batch of terms as runs: where each ends and the count it repeats."""
    for batch in batches:
        start = 0
        for lang, same in groupby(batch.column("lang").to_pylist()):
            size = len(list(same))
            lists = batch.column("counts").slice(start, size)
            start += size
            found = lists.flatten()
            at = np.repeat(np.arange(size), lists.value_lengths().to_numpy())
            sources = found.field("source").dictionary_encode()
            codes, n = sources.indices.to_numpy(), found.field("n").to_numpy()
            order = np.argsort(codes, kind="stable")
            edges = np.searchsorted(codes[order], np.arange(len(sources.dictionary) + 1))
            columns = []
            for source, first, last in zip(sources.dictionary.to_pylist(), edges, edges[1:]):
                column = np.zeros(size, np.int64)
                column[at[order[first:last]]] = n[order[first:last]]
                ends = np.append(np.flatnonzero(np.diff(column)) + 1, size)
                columns.append({"source": source, "ends": ends, "counts": column[ends - 1]})
            yield pa.RecordBatch.from_pylist([{"lang": lang, "terms": size, "columns": columns}], schema=_RUNS)


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), by long division, as the product may pass 64 bits."""
    rest, found = count + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + 2 * terms)
        found = found * 1000 + digits
    return found + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a block of terms adds to the distance of every pair of its language's sources."""
    for batch in batches:
        for block in batch.to_pylist():
            found = {c["source"]: (np.array(c["ends"]), np.array(c["counts"])) for c in block["columns"]}
            absent = np.array([block["terms"]]), np.zeros(1, np.int64)
            runs = []
            for group in block["groups"]:
                ends, counts = found.get(group["source"], absent)
                runs.append((group["source"], ends, share(counts, group["n"], block["vocabulary"]) if block["vocabulary"] else counts))
            out = []
            for (source, ends, p), (item, others, q) in combinations(runs, 2):
                cuts = np.union1d(ends, others)
                lengths = np.diff(cuts, prepend=0)
                value = difference(p[np.searchsorted(ends, cuts)], q[np.searchsorted(others, cuts)]) if cuts[-1] else lengths
                out.append((source, item, int((value * lengths).sum())))
            if out:
                sources, items, values = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(block["lang"], pa.string()), len(out)), pa.array(sources, pa.string()),
                     pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and each source's telling terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as '' and other columns are left out. A term's share in a group is
    ``share`` of its count, which every term of the vocabulary has, also at count 0; two shares p and q differ by
    floor((p - q)^2 / (p + q)). Rows of part ``pair`` hold the sum of differences to each other source. Rows of
    part ``term`` hold the ``top_terms`` terms that differ most from the whole language, of those that the source uses more.
    ``rank`` goes by value, then by ``item`` in byte order. A language without a vocabulary has pairs of distance 0, a language
    with a single source has no pairs, and an empty table gives no rows. A text is counted whole, in memory.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = corpus.saved(term_counts(docs, min_docs))
    uses = kept.select("lang", "term", "total", F.inline("counts"))
    groups = (uses.select("lang", "source", "n").unionByName(docs.select("lang", "source", F.lit(0).cast("long").alias("n")))
              .groupBy("lang", "source").agg(F.sum("n").alias("n")))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("vocabulary")).withColumnRenamed("lang", "_lang")
    langs = corpus.saved(
        groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("groups"), F.sum("n").alias("size"))
        .join(sizes, F.col("lang") == F.col("_lang"), "left")
        .select("lang", "groups", "size", F.coalesce("vocabulary", F.lit(0)).alias("vocabulary")))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = kept.repartitionByRange(parts, "lang", "total", "term").sortWithinPartitions("lang", "total", "counts")
    blocks = ordered.select("lang", "counts").mapInArrow(encode_runs, RUNS)
    none = langs.select("lang", F.lit(0).cast("long").alias("terms"), F.expr(f"CAST(array() AS {COLUMNS})").alias("columns"))
    pairs = (blocks.unionByName(none).join(langs, "lang").mapInArrow(_compare, PAIRS)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", F.inline(both), "value").withColumn("rank", F.row_number().over(by_value))

    def exact_share(count: str, total: str) -> F.Column:
        return F.expr(f"1 + CAST(1000000000 AS DECIMAL(10, 0)) * ({count} + 2) DIV ({total} + 2 * vocabulary)")

    one = langs.select("lang", "size", "vocabulary", F.inline("groups")).withColumnRenamed("n", "group_size")
    terms = (uses.join(one, ["lang", "source"]).withColumns({"p": exact_share("n", "group_size"), "q": exact_share("total", "size")})
             .where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select(*columns)))


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(corpus.table(spark, root, "documents"))
