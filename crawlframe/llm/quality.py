"""Quality rules for documents: fixed base rules and a learned decision list.

All measures are built-in column expressions over the whole text. The decision
list is learned by sequential covering from statistics that Spark aggregates
over all labelled documents: each rule is a conjunction of thresholds, grown on
two thirds of the rows and pruned on the rest, and the finished list is a chain
of ``when`` conditions that names the rule a document fails.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus

RUN = 5
#: Shares and means that rules may test, from the counts in ``text_measures``.
RATIOS = {
    "mean_word": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"), "dup_line_share": ("n_dup_lines", "n_words"),
    "upper_share": ("n_upper", "word_chars"), "distinct_share": ("n_distinct", "n_words"),
}


def _repeated_words(hashes: Column) -> Column:
    """Number of words inside runs of five words that the text holds twice or more."""
    windows = F.when(F.size(hashes) >= RUN, F.transform(
        F.sequence(F.lit(0), F.size(hashes) - RUN),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN)])))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = corpus.let(ordered, lambda s: F.filter(
            s, lambda x, k: (F.get(s, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(s, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        steps = corpus.let(starts, lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(RUN), F.coalesce(F.get(p, k + 1) - x, F.lit(RUN)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return corpus.let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def text_measures(text: Column) -> Column:
    """A struct of counts over one whole text. A null text counts as empty.

    Words are runs of characters other than space and tab to carriage return.
    """
    text = F.coalesce(text, F.lit(""))
    # splitting at one plain character is many times faster than at a pattern
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", text)
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            corpus.let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            corpus.let(hashes, lambda h: F.struct(
                _repeated_words(h).alias("repeated"), F.size(F.array_distinct(h)).alias("distinct"))).alias("h"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"))

    return corpus.let(words, counts)


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the counts of ``text_measures`` and the shares of ``RATIOS``."""
    # inline() keeps the optimizer from computing the struct anew for every field
    counted = docs.select("doc_id", F.inline(F.array(text_measures(F.col("text"))))).select(
        "*", F.col("h.repeated").cast("long").alias("n_repeat_words"),
        F.col("h.distinct").cast("long").alias("n_distinct")).drop("h")
    return counted.withColumns({
        name: F.col(over) / F.greatest(F.col(under), F.lit(1)) for name, (over, under) in RATIOS.items()})


@dataclass(frozen=True)
class Test:
    """One threshold: the measure is at most, or above, the cut."""

    measure: str
    above: bool
    cut: float

    def column(self) -> Column:
        return F.col(self.measure) > self.cut if self.above else F.col(self.measure) <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.6g}"


def _all(tests: Sequence[Test]) -> Column:
    return reduce(lambda a, b: a & b, [t.column() for t in tests], F.lit(True))


def _best_test(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Test | None, float]:
    """The threshold with the largest gain in rejected rows found, from one aggregation."""
    names = list(cuts)
    bins = [F.struct(F.lit(i).alias("measure"), sum((F.col(m) > c).cast("int") for c in cuts[m]).alias("bin"))
            for i, m in enumerate(names) if cuts[m]]
    if not bins:
        return None, 0.0
    table = (rows.select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.measure", "b.bin")
             .agg(F.sum("bad").alias("bad"), F.count("*").alias("rows")).collect())
    best, gain = None, 0.0
    for i, name in enumerate(names):
        mine = {r["bin"]: (r["bad"], r["rows"]) for r in table if r["measure"] == i}
        bad, count = (sum(v[k] for v in mine.values()) for k in (0, 1))
        if not bad:
            return None, 0.0
        low_bad = low_rows = 0
        for j, cut in enumerate(cuts[name]):
            low_bad += mine.get(j, (0, 0))[0]
            low_rows += mine.get(j, (0, 0))[1]
            for above, b, n in ((False, low_bad, low_rows), (True, bad - low_bad, count - low_rows)):
                if b and n < count:
                    now = b * (math.log2(b / n) - math.log2(bad / count))
                    if now > gain:
                        best, gain = Test(name, above, cut), now
    return best, gain


def learn_rules(rows: DataFrame, measures: Sequence[str], max_rules: int = 8, max_tests: int = 3,
                min_precision: float = 0.97, bins: int = 24) -> list[tuple[Test, ...]]:
    """An ordered list of conjunctions that pick out rows whose ``bad`` is 1.

    ``rows`` holds ``bad`` (0 or 1), ``prune`` (true for the rows that prune) and the
    measures. Rules are added until one would be right less often than
    ``min_precision`` on the pruning rows. Without any bad row the list is empty.
    """
    steps = F.array(*[F.lit(i / bins) for i in range(bins + 1)])
    found = rows.where(~F.col("prune")).groupBy("bad").agg(*[
        F.percentile_approx(m, steps, 1000).alias(m) for m in measures]).collect()
    cuts = {}
    for m in measures:  # halfway between the values seen, so that rules keep a margin on both sides
        values = sorted({v for r in found for v in r[m] or []})
        cuts[m] = [(a + b) / 2 for a, b in zip(values, values[1:])]
    rules: list[tuple[Test, ...]] = []
    left = rows
    while len(rules) < max_rules:
        tests: list[Test] = []
        while len(tests) < max_tests:
            best, gain = _best_test(left.where(~F.col("prune") & _all(tests)), cuts)
            if best is None or gain < 1:
                break
            tests.append(best)
        if not tests:
            break
        # prune: keep the leading tests that serve the held-back rows best
        prefixes = [tests[:n] for n in range(1, len(tests) + 1)]
        worth = left.where("prune").agg(*[
            F.struct(F.sum(F.when(_all(p), F.col("bad"))).alias("bad"), F.count(F.when(_all(p), 1)).alias("rows"))
            for p in prefixes]).first()
        scored = [((w["bad"] or 0) / w["rows"], (w["bad"] or 0), -n) for n, w in enumerate(worth) if w["rows"]]
        right = [s for s in scored if s[0] >= min_precision]
        if not right:
            break
        rules.append(tuple(prefixes[-max(right, key=lambda s: (s[1], s[0], s[2]))[2]]))
        left = left.where(~_all(rules[-1]))
    return rules


def failed_rule(rules: Sequence[Sequence[Test]]) -> Column:
    """The first rule of the list that holds for a row, as text; null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(_all(rule), " and ".join(map(str, rule))).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every document, ``base_failed``, ``rule`` (the learned rule it fails) and ``kept``.

    ``labels`` gives ``doc_id`` and ``quality`` (0 is bad); rows with nulls are not learned
    from. A null or empty text has no words and fails the base rules. Repeated
    rows each get their verdict. Without labels only the base rules apply.
    """
    rows = corpus.saved(measured(docs))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumn("base_failed", base)
    known = labels.where("quality is not null").select(
        "doc_id", (F.col("quality") == 0).cast("int").alias("bad")).dropDuplicates(["doc_id"])
    learn = corpus.saved(rows.where(~F.col("base_failed")).join(known, "doc_id").select(
        "bad", (corpus.fold("doc_id", 3) == 0).alias("prune"), *RATIOS))
    rule = failed_rule(learn_rules(learn, list(RATIOS)))
    return rows.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all documents, learned from their quality labels."""
    judged = judge_documents(corpus.table(spark, root, "documents"), corpus.table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")
