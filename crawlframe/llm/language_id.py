"""Language of a text: first its family, then the language within the family.

Texts are described by how often each hashed three-byte sequence occurs. Linear
support vector machines decide between every two families, and between every two
languages of one family; their margins are turned into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus

#: Families of ISO 639-1 codes. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv", "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk", "baltic": "lt lv", "uralic": "et fi hu",
    "celtic": "br cy ga gd", "turkic": "az kk tr uz", "semitic": "ar he mt", "indic": "bn gu hi mr ne pa ur",
}
UNKNOWN = "und"
BUCKETS = 4096
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


def profile(text: bytes) -> np.ndarray:
    """Share of each hashed three-byte sequence; everything but letters counts as a space."""
    codes = _LETTERS[np.frombuffer(b" " + text + b"  ", np.uint8)]
    codes = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    codes = codes[codes != 0x202020]
    slots = (codes * np.uint32(2654435761)) >> np.uint32(20)
    return np.bincount(slots, minlength=BUCKETS).astype(np.float32) / max(1, len(slots))


def _fit_svm(x: np.ndarray, y: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Weights (the last is the offset) of a squared-hinge support vector machine; y is -1 or 1."""
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    step = 1 / (2 * (np.square(x).sum(1).max() + 1) + 1e-4)
    for n in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * balance * y
        slope = 1e-4 * ahead
        slope[:-1] -= 2 * slack @ x
        slope[-1] -= 2 * slack.sum()
        now = (ahead - step * slope).astype(np.float32)
        w, ahead = now, now + n / (n + 3) * (now - w)
    return w


@dataclass
class Duels:
    """One support vector machine for every two classes."""

    classes: list[str]
    weights: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Duels:
        duels = cls(sorted(set(y)))
        for i, j in combinations(range(len(duels.classes)), 2):
            rows = (y == duels.classes[i]) | (y == duels.classes[j])
            duels.weights[i, j] = _fit_svm(x[rows], np.where(y[rows] == duels.classes[i], 1, -1))
        return duels

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of every class: the product of its duels, as shares of one."""
        logs = np.zeros(len(self.classes))
        for (i, j), w in self.weights.items():
            margin = 4 * float(x @ w[:-1] + w[-1])  # at the margin of the machine the odds are e^4 to 1
            logs[i] -= np.logaddexp(0, -margin)
            logs[j] -= np.logaddexp(0, margin)
        shares = np.exp(logs - logs.max())
        return shares / shares.sum()


@dataclass
class LanguageModel:
    scale: np.ndarray
    families: Duels
    languages: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        x = profile(text.encode()) * self.scale
        of_family = self.families.probabilities(x)
        family = int(of_family.argmax())
        within = self.languages[self.families.classes[family]]
        of_language = within.probabilities(x)
        best = int(of_language.argmax())
        return within.classes[best], float(of_family[family] * of_language[best])


def fit(texts: list[str], languages: list[str], seed: int = 1) -> LanguageModel:
    """Learn from labelled texts; each also gives a short passage, so that short texts are known too."""
    draw = np.random.default_rng(seed)
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    rows, y = [], []
    for text, language in zip(texts, languages):
        words = text.split()
        start = int(draw.integers(0, max(1, len(words) - 12)))
        for part in (text, " ".join(words[start:start + 12])):
            if any(map(str.isalpha, part)):
                rows.append(profile(part.encode()))
                y.append(language)
    if not rows:
        return LanguageModel(np.ones(BUCKETS, np.float32), Duels([]), {})
    x, y = np.stack(rows), np.array(y)
    scale = (1 / np.sqrt(x.mean(0) + 1 / BUCKETS)).astype(np.float32)
    x *= scale
    families = np.array([family_of.get(language, language) for language in y])
    return LanguageModel(scale, Duels.fit(x, families), {
        f: Duels.fit(x[families == f], y[families == f]) for f in sorted(set(families))})


def labelled_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of every value of ``label``, picked by a hash of ``key``; all rows of rarer values."""
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().withColumnRenamed(label, "_label")  # a row per value
    share = F.pmod(F.xxhash64(F.lit(17), key), F.lit(1 << 20)) / (1 << 20)
    return (rows.join(F.broadcast(counts), F.col(label) == F.col("_label"))
            .where(share < size / F.col("count")).drop("_label", "count"))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""
    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return predict(text)


def identify(docs: DataFrame, per_language: int = 400, learn: Column | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for the whole ``text``.

    Learned from about ``per_language`` rows of every language in ``lang``, among those where
    ``learn`` is true. Null texts and texts without a letter give ``und`` and 0, as do all
    rows if nothing is labelled. Repeated rows get equal results. Columns named
    ``lang_pred`` or ``score`` are replaced.
    """
    learn = corpus.fold("doc_id", 5) != 0 if learn is None else learn
    sample = labelled_sample(docs.where(learn).select("lang", "doc_id", "text"), "lang", "doc_id", per_language)
    rows = sample.where("text is not null").select("text", "lang").toArrow()
    model = fit(rows.column("text").to_pylist(), rows.column("lang").to_pylist())
    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_found", language_of(F.col("text"), model)).select(
        *[F.col(f"`{c}`") for c in docs.columns], "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents; a fifth of them is held out of learning."""
    docs = corpus.table(spark, root, "documents").select("doc_id", "text", "lang")
    return identify(docs).select("doc_id", (corpus.fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
