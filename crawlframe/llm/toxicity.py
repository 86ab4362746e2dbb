"""Toxicity of texts by their nearest labelled examples.

Examples and texts are compared by the exact cosine of their TF-IDF weights over all terms of the
examples; those that set toxic examples apart weigh more. An inverted
index lists the examples of each term, so a text costs only the terms that it shares with them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus, tokens
from crawlframe.llm.decontamination import shingle_hashes
from crawlframe.llm.language_id import labelled_sample

#: Words also count by their first bytes, which groups the forms of a word.
START = 4
#: Texts that are scored together.
BLOCK = 64
#: A term of more than one in so many examples is a column.
COMMON = 8
#: How much more a term that tells toxic examples apart weighs.
TELLING = 4.0
_TABLE = bytes(int(c) or 32 for c in tokens.ALPHANUMERIC)


def term_counts(text: str | None) -> Counter:
    """How often each word, and each start of a longer word, stands in a text."""
    words = Counter((text or "").encode().translate(_TABLE).split())
    for word, n in list(words.items()):
        if len(word) > START + 1:
            words[word[:START] + b"*"] += n
    return words


def known_starts(terms: dict[bytes, int]) -> dict[bytes, int]:
    """The starts of words among ``terms``, with their places."""
    return {term[:-1]: place for term, place in terms.items() if term.endswith(b"*")}


def known_counts(text: str | None, terms: dict[bytes, int], starts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text's known terms and their ``term_counts``, without a step of Python for every word."""
    words = Counter((text or "").encode().translate(_TABLE).split())

    def column(values, kind=np.int64) -> np.ndarray:
        return np.fromiter(values, kind, len(words))

    at, counts = column(map(terms.get, words, repeat(-1))), column(words.values(), np.float64)
    of = column(map(starts.get, map(itemgetter(slice(START)), words), repeat(-1)))
    begun: Counter = Counter()
    for i in np.flatnonzero((of >= 0) & (column(map(len, words)) > START + 1)):
        begun[int(of[i])] += counts[i]
    known = at >= 0
    return (np.concatenate([at[known], np.fromiter(begun, np.int64, len(begun))]),
            np.concatenate([counts[known], np.fromiter(begun.values(), np.float64, len(begun))]))


def without_near_copies(texts: pa.Array, labels: np.ndarray, similarity: float = 0.8) -> list[int]:
    """Rows of ``texts`` without those that nearly repeat an earlier row of the same label.

    Copies of one toxic text would make its ordinary words look telling. Rows are compared by the
    Jaccard similarity of their five-word shingles. Two sets that are similar enough share one of their
    rarest shingles, so only rows that do are compared, and common passages cost little.
    """
    sets = [np.unique(shingle_hashes(hashes[edges[i]:edges[i + 1]], 5))
            for _, hashes, edges in tokens.spans(texts, tokens.ALPHANUMERIC) for i in range(len(edges) - 1)]
    known, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
    keep, holders = [], defaultdict(list)
    for row, (shingles, label) in enumerate(zip(sets, labels)):
        rarest = shingles[np.argsort(counts[np.searchsorted(known, shingles)], kind="stable")]
        rarest = [(label, s) for s in rarest[:int((1 - similarity) * len(shingles) + 1e-9) + 1].tolist()]
        for other in {r for s in rarest for r in holders.get(s, ())}:
            both = len(np.intersect1d(shingles, sets[other], assume_unique=True))
            if both >= similarity * (len(shingles) + len(sets[other]) - both):
                break
        else:
            keep.append(row)
            for s in rarest:
                holders[s].append(row)
    return keep


def telling_terms(texts: list[Counter], toxic: np.ndarray, least: float = 24.0) -> list[bytes]:
    """Terms found in more toxic texts than chance explains (likelihood ratio above ``least``)."""
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for terms, label in zip(texts, toxic):
        seen[bool(label)].update(terms.keys())
    ones, all_ = float(toxic.sum()), float(len(toxic))
    found = []
    for term, hits in seen[True].items():
        total = hits + seen[False][term]
        if hits < 3 or hits / total < 2 * ones / all_ and hits / total < 0.8:
            continue
        ratio = 0.0
        for part, whole in ((total, hits), (all_ - total, ones - hits)):
            for n, share in ((whole, ones / all_), (part - whole, 1 - ones / all_)):
                if n:
                    ratio += 2 * n * np.log(n / (part * share))
        if ratio >= least:
            found.append(term)
    return sorted(found)


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to its end, and which run each belongs to."""
    lengths = ends - starts
    run = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(run)) - (np.cumsum(lengths) - lengths - starts)[run], run


@dataclass
class Examples:
    """Labelled examples in an inverted index.

    ``terms`` gives every term's place and ``idf`` its weight. ``rows`` and ``values`` hold the examples of each term and its weight in
    them; ``cuts`` says where a term's begin. Terms of many
    examples are columns of ``common`` instead, at the place that ``column`` gives; it is -1 for all others.
    """

    terms: dict[bytes, int]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    cuts: np.ndarray
    common: np.ndarray
    column: np.ndarray

    def weights(self, terms: Counter) -> dict[bytes, float]:
        """TF-IDF weights of a text, of length one."""
        found, _, weights = _weights(terms, self.terms, self.idf)
        return dict(zip(found, weights.tolist()))

    @classmethod
    def build(cls, idf: dict[bytes, float], ids: list, toxic: np.ndarray, texts: list[Counter]) -> Examples:
        places, weights = {t: i for i, t in enumerate(idf)}, np.fromiter(idf.values(), np.float64, len(idf))
        vectors = [(dict(zip(*_weights(t, places, weights)[::2])), i, y) for t, i, y in zip(texts, ids, toxic)]
        # examples with the same heaviest term are neighbours
        vectors = sorted((v for v in vectors if v[0]), key=lambda v: max(v[0].items(), key=lambda x: (x[1], x[0]))[0])
        sizes = np.fromiter((len(v[0]) for v in vectors), np.int64, len(vectors))
        term = np.fromiter((places[t] for v in vectors for t in v[0]), np.int32, sizes.sum())
        value = np.fromiter((w for v in vectors for w in v[0].values()), np.float32, len(term))
        order = np.argsort(term, kind="stable")
        row, term, value = np.repeat(np.arange(len(vectors), dtype=np.int32), sizes)[order], term[order], value[order]
        column = np.full(len(idf), -1)
        often = np.flatnonzero(np.bincount(term, minlength=len(idf)) * COMMON > len(vectors))
        column[often] = np.arange(len(often))
        common, in_column = np.zeros((len(often), len(vectors)), np.float32), column[term] >= 0
        common[column[term[in_column]], row[in_column]] = value[in_column]
        row, term, value = row[~in_column], term[~in_column], value[~in_column]
        return cls(places, weights, np.array([v[1] for v in vectors]), np.array([v[2] for v in vectors], float),
                   row, value, np.searchsorted(term, np.arange(len(idf) + 1)), common, column)

    def nearest(self, query: dict[bytes, float], k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` most similar examples, exactly."""
        at = np.fromiter(map(self.terms.__getitem__, query), np.int64, len(query))
        return next(self.nearest_of([(at, np.fromiter(query.values(), np.float64, len(query)))], k, skip))

    def nearest_of(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, skip: int = -1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for several texts, each given by its terms' places and weights; common terms are scored together."""
        often = np.zeros((len(queries), len(self.common)), np.float32)
        for i, (at, given) in enumerate(queries):
            column = self.column[at]
            often[i, column[column >= 0]] = given[column >= 0]
        for (at, given), scores in zip(queries, often @ self.common):
            yield self._best(at, given, scores.astype(float), k, skip)

    def _best(self, at: np.ndarray, given: np.ndarray, scores: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the other terms to the ``scores`` of the common ones."""
        if not len(at) or not len(scores):
            return np.zeros(0, np.int64), np.zeros(0)
        posting, of = _runs(self.cuts[at], self.cuts[at + 1])
        scores += np.bincount(self.rows[posting], given[of] * self.values[posting], len(scores))
        if skip >= 0:
            scores[skip] = 0
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        best = np.flatnonzero(scores >= max(least, 1e-12))
        best = best[np.argsort(-scores[best], kind="stable")[:k]]
        return best, scores[best]


def _weights(terms: Counter, places: dict[bytes, int], idf: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The known terms of a text, their places, and their weights, of length one."""
    found = [t for t in terms if t in places]
    counts = np.fromiter(map(terms.__getitem__, found), np.float64, len(found))
    at = np.fromiter(map(places.__getitem__, found), np.int64, len(found))
    return found, at, _scaled(at, counts, idf)


def _scaled(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of length one."""
    raw = (1 + np.log(counts)) * idf[at]
    return raw / np.sqrt(max(raw @ raw, 1e-300))


@dataclass
class ToxicityModel:
    examples: Examples
    k: int
    slope: tuple[float, float]
    silent: float  # for texts without any known term: the share of toxic examples

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Votes for toxic less votes against of the nearest examples, each weighted by closeness, of at most one."""
        closeness = 1 / (1.05 - np.minimum(cosines, 1))
        votes = closeness @ (2 * self.examples.toxic[rows] - 1) / (closeness.sum() + 1)
        return float(votes)

    def scores(self, texts: pa.Array) -> Iterator[tuple[float, list[dict]]]:
        """The probability of the label for every text, and its nearest examples as evidence."""
        examples, starts = self.examples, known_starts(self.examples.terms)
        for start in range(0, len(texts), BLOCK):
            counted = (known_counts(t.as_py(), examples.terms, starts) for t in texts[start:start + BLOCK])
            queries = [(at, _scaled(at, counts, examples.idf)) for at, counts in counted]
            for (at, _), (rows, cosines) in zip(queries, examples.nearest_of(queries, self.k)):
                if not len(at):
                    yield self.silent, []
                    continue
                evidence = [{"doc_id": int(examples.ids[r]), "cosine": float(c), "toxic": int(examples.toxic[r])}
                            for r, c in zip(rows[:3], cosines)]
                yield float(1 / (1 + np.exp(-self.slope[0] * self.vote(rows, cosines) - self.slope[1]))), evidence


def _calibrate(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from votes to probabilities."""
    x, w = np.stack([votes, np.ones(len(votes))], 1), np.array([4.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.02 * np.eye(2), x.T @ (p - toxic) + 0.02 * (w - [4.0, 0.0]))
    return float(w[0]), float(w[1])


def _document_frequency(batches: Iterator[pa.RecordBatch], terms: list[bytes]):
    """How many texts of a task hold each term, and last how many texts there are, in parts."""
    place, counts, texts = {t: i for i, t in enumerate(terms)}, np.zeros(len(terms) + 1), 0
    starts = known_starts(place)
    for batch in batches:
        for text in batch.column("text"):
            counts[known_counts(text.as_py(), place, starts)[0]] += 1
            texts += 1
    counts[-1] = texts
    yield from corpus.vector_parts(counts).to_batches()


def fit_examples(ids: list, texts: pa.Array, toxic: np.ndarray, frequency: Callable[[list[bytes]], np.ndarray], k: int = 15) -> ToxicityModel:
    """Learn from labelled ``texts``; ``frequency`` tells how many documents hold each term and, last, how many there are."""
    counted = [term_counts(t.as_py()) for t in texts]
    different = without_near_copies(texts, toxic)
    telling = set(telling_terms([counted[i] for i in different], toxic[different]))
    terms = sorted(telling.union(*([t for t in c if not t.endswith(b"*")] for c in counted)))
    found = frequency(terms)
    idf = np.log((1 + found[-1]) / (1 + found[:-1])) + 1
    weights = {t: float(w) * (TELLING if t in telling else 1.0) for t, w in zip(terms, idf)}
    examples = Examples.build(weights, ids, toxic, counted)
    model = ToxicityModel(examples, k, (4.0, 0.0), (toxic.sum() + 0.01) / (len(toxic) + 1))
    by_id = dict(zip(ids, counted))
    votes = [model.vote(*examples.nearest(examples.weights(by_id[i]), k, skip=n)) for n, i in enumerate(examples.ids.tolist())]
    model.slope = _calibrate(np.array(votes), examples.toxic) if votes else model.slope
    return model


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, k: int = 15) -> ToxicityModel:
    """Learn from about ``per_label`` labelled texts of either kind; weights come from all texts."""
    known = docs.where("text is not null").select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id")
    chosen = labelled_sample(known, "toxic", "doc_id", per_label)  # a bounded number of rows, without their texts
    sample = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen.distinct()), "doc_id").toArrow().sort_by("doc_id")

    def frequency(terms: list[bytes]) -> np.ndarray:
        parts = docs.select("text").mapInArrow(lambda b: _document_frequency(b, terms), corpus.PARTS)
        return corpus.summed_vector(parts, len(terms) + 1)

    toxic = np.array([bool(y) for y in sample.column("toxic").to_pylist()], float)
    return fit_examples(sample.column("doc_id").to_pylist(), sample.column("text"), toxic, frequency, k)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """``score`` and ``evidence`` of a text column, as a struct."""
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct(
        [("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))])

    @F.arrow_udf("struct<score:double,evidence:array<struct<doc_id:bigint,cosine:double,toxic:int>>>")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("score", "evidence"), found)) for found in model.scores(texts)], kind)

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, per_label: int = 3000) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``evidence``.

    ``labels`` holds ``doc_id`` and ``toxic`` of the rows to learn from; null labels and null
    texts are left out. Texts without any term of the examples, empty and null texts get the share of toxic
    examples. Without labels every text scores near 0. Columns of ``docs``
    with the names of results are replaced; repeated rows get equal results.
    """
    model = fit(docs, labels, per_label)
    docs = docs.drop("score", "predicted", "evidence")
    return docs.withColumn("_found", toxicity_of(F.col("text"), model)).select(
        *[F.col(f"`{c}`") for c in docs.columns], "_found.score",
        (F.col("_found.score") >= threshold).cast("int").alias("predicted"), "_found.evidence")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; a third of them is held out of learning."""
    docs = corpus.table(spark, root, "documents").select("doc_id", "text")
    labels = corpus.table(spark, root, "labels").where(corpus.fold("doc_id", 3) != 1)
    return score_toxicity(docs, labels).select(
        "doc_id", (corpus.fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "evidence")
