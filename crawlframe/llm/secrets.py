"""Secrets in texts: fixed patterns, and a character network for those the patterns miss.

Every string that could be a secret is a candidate. Candidates that a pattern
finds are labelled findings; a small convolutional network learns from them, with
the text around them, and scores all other candidates. It starts from a few of them and then learns from
all, in parts that Spark deals to tasks. The threshold is the highest one that
still finds the demanded share of all held-back findings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus
from crawlframe.llm.language_id import labelled_sample

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings from which the network picks.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}+")
#: The network sees this many characters before a candidate, within it, and after its end.
BEFORE, INSIDE, AFTER = 20, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
#: A filter sees this many characters; it slides over longer candidates in views that share one less.
REACH = 5
#: Candidates from which one task learns at a time.
PART_ROWS = 20_000
#: Outputs of the network are counted in steps of one part in so many.
STEPS = 100
_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789+/_.=-:\"'@ \n"
_CODES = {c: i + 2 for i, c in enumerate(_SYMBOLS)}  # 0 is no character, 1 any other
N_CODES = len(_SYMBOLS) + 3  # the last marks upper case
_EMPTY: list = []


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every finding of the fixed patterns, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def surroundings(text: str, start: int, end: int) -> bytes:
    """A candidate and the text around it as character codes: one view of ``WIDTH``, or several that cover a longer candidate."""
    def codes(part: str) -> bytes:
        return bytes(_CODES.get(c) or (N_CODES - 1 if "A" <= c <= "Z" else 1) for c in part)

    before = codes(text[max(0, start - BEFORE):start]).rjust(BEFORE, b"\0")
    after = codes(text[end:end + AFTER]).ljust(AFTER, b"\0")
    shared = REACH - 1
    return b"".join(before + codes(text[at:min(end, at + INSIDE)]).ljust(INSIDE, b"\0") + after
                    for at in range(start, max(end - shared, start + 1), INSIDE - shared))


def _scan(batches: Iterator[pa.RecordBatch]):
    """Pattern findings and candidates of every text."""
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    maybe = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("found", pa.int32()), ("codes", pa.binary())]))
    for batch in batches:
        found, others = [], []
        for text in batch.column("text").to_pylist():
            fixed = pattern_spans(text or "")
            found.append([{"start": s, "kind": k, "end": e} for s, k, e in fixed])
            row = []
            starts, last_end = [s for s, _, _ in fixed], list(accumulate((e for _, _, e in fixed), max))
            for m in CANDIDATE.finditer(text or ""):
                start, end = m.span()
                earlier = bisect_left(starts, end)
                hit = earlier > 0 and last_end[earlier - 1] > start
                row.append({"start": start, "end": end, "found": int(hit), "codes": surroundings(text, start, end)})
            others.append(row)
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(found, spans),
                                          pa.array(others, maybe)], [*rest, "fixed", "candidates"])


@dataclass
class CharacterNetwork:
    """One convolution over character codes, the largest response of each filter, one output."""

    filters: np.ndarray  # (position, code, filter)
    bias: np.ndarray
    out: np.ndarray  # the last weight is the offset
    scale: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(cls, codes: np.ndarray, found: np.ndarray, filters: int = 24, reach: int = REACH, rounds: int = 12, seed: int = 3):
        draw = np.random.default_rng(seed)
        net = cls(draw.normal(0, 0.2, (reach, N_CODES, filters)), np.zeros(filters), np.zeros(2 * filters + 1))
        net.learn(codes, found, draw, rounds)
        return net

    def learn(self, codes: np.ndarray, found: np.ndarray, draw: np.random.Generator, rounds: int) -> None:
        """Go through all rows ``rounds`` times and change the weights."""
        weights = [self.filters, self.bias, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(rounds):
            order = draw.permutation(len(codes))
            for at in range(0, len(codes), 64):
                step += 1
                for w, g, m, v in zip(weights, self._slopes(codes[order[at:at + 64]], found[order[at:at + 64]]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def weights(self) -> np.ndarray:
        return np.concatenate([self.filters.ravel(), self.bias, self.out])

    def with_weights(self, weights: np.ndarray) -> CharacterNetwork:
        """A network of the same shape."""
        filters, bias, out = np.split(weights.astype(float), np.cumsum([self.filters.size, self.bias.size]))
        return CharacterNetwork(filters.reshape(self.filters.shape).copy(), bias.copy(), out.copy(), self.scale)

    def _respond(self, codes: np.ndarray):
        """The largest response of every filter around and inside the candidate, and where it was."""
        reach = len(self.filters)
        places = codes.shape[1] - reach + 1
        response = sum(self.filters[k][codes[:, k:k + places]] for k in range(reach)) + self.bias
        rows = np.arange(len(codes))[:, None], np.arange(response.shape[2])[None, :]
        before = response[:, :BEFORE].argmax(1)
        inside = response[:, BEFORE:].argmax(1) + BEFORE
        top = np.concatenate([response[rows[0], p, rows[1]] for p in (before, inside)], 1)
        return np.maximum(top, 0), np.concatenate([before, inside], 1)

    def _slopes(self, codes: np.ndarray, found: np.ndarray):
        top, where = self._respond(codes)
        miss = (1 / (1 + np.exp(-(top @ self.out[:-1] + self.out[-1]))) - found) / len(codes)
        out = np.append(miss @ top, miss.sum()) + 1e-4 * self.out
        if not self.out.any():  # let the filters learn from the first step on
            self.out[:-1] = np.tile([0.1, -0.1], len(self.out) // 2)
        back = miss[:, None] * self.out[:-1] * (top > 0)
        filters, count = np.zeros_like(self.filters), len(self.bias)
        of = np.tile(np.arange(count), 2)[None, :]
        for k in range(len(self.filters)):
            np.add.at(filters[k], (codes[np.arange(len(codes))[:, None], where + k], np.broadcast_to(of, where.shape)), back)
        return filters, back[:, :count].sum(0) + back[:, count:].sum(0), out

    def raw(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._respond(codes[i:i + 2048])[0] @ self.out[:-1] for i in range(0, len(codes), 2048)]
        return np.concatenate(parts) + self.out[-1] if parts else np.zeros(0)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.raw(codes) + self.scale[1], -30, 30)))

    def calibrate(self, raw: np.ndarray, found: np.ndarray, rows: np.ndarray | float = 1.0) -> None:
        """Fit a logistic curve to the ``raw`` outputs of held-back rows, so that outputs are probabilities; ``rows`` is how many have each."""
        x = np.stack([raw, np.ones(len(raw))], 1)
        w = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w = w - np.linalg.solve((x.T * (rows * p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (rows * (p - found)) + 0.1 * (w - [1.0, 0.0]))
        self.scale = float(w[0]), float(w[1])


def fit(codes: list[bytes], found: list[int], recall: float = 0.95) -> tuple[CharacterNetwork | None, float]:
    """A calibrated network and its threshold; no network without findings of both kinds."""
    x, y = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, WIDTH), np.array(found, float)
    held = np.arange(len(y)) % 4 == 0
    if min(y[held].sum(), (1 - y[held]).sum(), y[~held].sum(), (1 - y[~held]).sum()) < 20:
        return None, 1.0
    network = CharacterNetwork.fit(x[~held], y[~held])
    network.calibrate(network.raw(x[held]), y[held])
    return network, float(np.quantile(network.probabilities(x[held & (y == 1)]), 1 - recall, method="lower"))


def learn_from_all(network: CharacterNetwork, rows: DataFrame, rounds: int = 2) -> CharacterNetwork:
    """``network`` after learning from all ``rows`` (``codes`` and ``found``), ``rounds`` times.

    In every round each part of the rows goes on from the same weights, and the results are averaged.
    """
    parts = F.lit(max(1, -(-rows.count() // PART_ROWS)))
    dealt = rows.groupBy(F.pmod(F.xxhash64("codes"), parts).alias("part"))
    for _ in range(rounds):
        def learn(part: pa.Table) -> pa.Table:
            part = part.sort_by([("codes", "ascending"), ("found", "ascending")])
            codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint8).reshape(-1, WIDTH)
            found = part.column("found").to_numpy()
            kinds = [np.flatnonzero(found == k) for k in (0, 1)]
            # the rarer kind is repeated, so that both count alike
            order = np.concatenate([np.resize(k, max(map(len, kinds))) for k in kinds if len(k)])
            learned = network.with_weights(network.weights())
            learned.learn(codes[order], found[order].astype(float), np.random.default_rng(3), 1)
            return corpus.vector_parts(np.append(learned.weights(), 1.0))

        total = corpus.summed_vector(dealt.applyInArrow(learn, corpus.PARTS), len(network.weights()) + 1)
        network = network.with_weights(total[:-1] / total[-1])
    return network


def set_threshold(network: CharacterNetwork, held: DataFrame, recall: float) -> float:
    """Calibrate ``network`` with all held-back rows, and the highest threshold that finds ``recall`` of the findings among them."""
    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, WIDTH)
            steps = np.floor(np.clip(network.raw(codes), -100, 100) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("found")], ["step", "found"])

    # a bounded number of steps, however many rows there are
    counted = held.select("codes", "found").mapInArrow(outputs, "step long, found int").groupBy("step", "found").count().toArrow().sort_by("step")
    raw, found, rows = (counted.column(c).to_numpy().astype(float) for c in ("step", "found", "count"))
    raw /= STEPS
    shares = rows / np.where(found == 1, rows[found == 1].sum(), rows[found == 0].sum())
    network.calibrate(raw, found, shares * rows.sum() / 2)
    reached = np.cumsum(shares[found == 1][::-1])[::-1]
    least = raw[found == 1][np.flatnonzero(reached >= recall - 1e-12)[-1]]
    return float(1 / (1 + np.exp(-np.clip(network.scale[0] * least + network.scale[1], -30, 30))))


def _add_learned(batches: Iterator[pa.RecordBatch], network: CharacterNetwork | None, threshold: float):
    """All spans of every row: the fixed ones and the candidates that pass the threshold."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    for batch in batches:
        fixed, others = batch.column("fixed").to_pylist(), batch.column("candidates").to_pylist()
        open_ = [(i, c) for i, row in enumerate(others) for c in row if not c["found"]]
        picked: dict[int, list] = {}
        if network and open_:
            codes = np.frombuffer(b"".join(c["codes"] for _, c in open_), np.uint8).reshape(-1, WIDTH)
            views = np.cumsum([0] + [len(c["codes"]) // WIDTH for _, c in open_[:-1]])
            for (i, c), p in zip(open_, np.maximum.reduceat(network.probabilities(codes), views)):
                if p >= threshold:
                    picked.setdefault(i, []).append((c["start"], 3, c["end"]))
        spans = [sorted([(s["start"], s["kind"], s["end"]) for s in row] + picked.get(i, _EMPTY)) for i, row in enumerate(fixed)]
        rest = [n for n in batch.schema.names if n not in ("fixed", "candidates")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in rest),
             pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in row] for row in spans], kind)], [*rest, "spans"])


def find_secrets(docs: DataFrame, per_kind: int = 2500, recall: float = 0.95) -> DataFrame:
    """``docs`` without ``text``, with ``spans``: start, kind and end of every secret in code points.

    Kinds are ``assign`` (a value given to a password-like name), ``access`` (access key
    ids), ``hex`` (long hexadecimal strings) and ``learned``. The network starts from the first view of about ``per_kind``
    findings and as many other candidates, then learns from those of all candidates but a quarter. It must find ``recall`` of all
    findings in that quarter. It judges the whole of every candidate by its most telling view.
    Null and empty texts have no spans. Repeated rows get equal results. A column named
    ``spans`` is replaced. Few findings mean no network: the patterns alone decide.
    """
    docs = docs.drop("spans", "fixed", "candidates")
    rest = docs.drop("text").schema
    scanned = corpus.saved(docs.mapInArrow(_scan, corpus.extended(
        rest, "fixed array<struct<start:int,kind:int,end:int>>, "
              "candidates array<struct<start:int,end:int,found:int,codes:binary>>")))
    candidates = corpus.saved(scanned.select(F.explode("candidates").alias("c")).select(
        "c.found", F.substring("c.codes", 1, WIDTH).alias("codes")).distinct())
    held = F.pmod(F.xxhash64(F.lit(5), "codes"), F.lit(4)) == 0
    sample = labelled_sample(candidates.where(~held), "found", "codes", per_kind).toArrow().sort_by("codes")
    network, threshold = fit(sample.column("codes").to_pylist(), sample.column("found").to_pylist(), recall)
    if network and candidates.where(held).select("found").distinct().count() == 2:
        network = learn_from_all(network, candidates.where(~held))
        threshold = set_threshold(network, candidates.where(held), recall)
    return scanned.mapInArrow(lambda b: _add_learned(b, network, threshold), corpus.extended(
        rest, "spans array<struct<start:int,kind:string,end:int>>"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents: counts by pattern and the places of all findings."""
    found = find_secrets(corpus.table(spark, root, "documents").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["kind"] != "learned")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
