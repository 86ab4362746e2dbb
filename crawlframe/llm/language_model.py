"""Probability of texts under a lattice of subword pieces.

The pieces of an existing vocabulary and their scores span a lattice over each
word: every way to cut the word into pieces is a path, and the word's
probability is the sum over all paths, computed by a forward recursion in log
space. The vocabulary's scores are fitted to the training texts by expectation
maximisation over their distinct words. Words seen in training are also arcs of their own lattice, with
absolutely discounted counts; the discounted mass goes to the pieces.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import corpus, tokens, word_table

#: Words are worked through in parts of about this many bytes.
PART_BYTES = 1 << 18
DISCOUNT = 0.75
_SLOTS = 20


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


class Pieces:
    """A vocabulary of byte strings with natural-log weights; a space marks the start of a word."""

    def __init__(self, weights: dict[bytes, float]):
        floor = min(weights.values(), default=0.0) - 1
        weights = {**{bytes([b]): floor for b in range(256)}, **weights}  # so that every text has a path
        self.strings = sorted(weights)
        self.log_p = np.array([weights[p] for p in self.strings])
        self.log_p -= np.logaddexp.reduce(self.log_p)
        self.longest = max(map(len, self.strings))
        up, _ = tokens.Powers.upto(self.longest)
        sums = np.array([np.sum(np.frombuffer(p, np.uint8) * up[:len(p)], dtype=np.uint64) for p in self.strings])
        hashes = self._key(sums, np.fromiter(map(len, self.strings), np.uint64, len(sums)))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[self.hashes >> np.uint64(64 - _SLOTS)] = True

    @staticmethod
    def _key(total: np.ndarray, length: np.ndarray) -> np.ndarray:
        return tokens.mix(total + length * np.uint64(0xD6E8FEB86659FD93))

    def arcs(self, data: np.ndarray, word_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first byte, byte after the last, piece) of every piece inside a word of ``data``."""
        up, down = tokens.Powers.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * up[:len(data)], out=sums[1:])
        found = []
        for n in range(1, min(self.longest, len(data)) + 1):
            keys = self._key((sums[n:] - sums[:-n]) * down[:len(data) + 1 - n], np.array([n], np.uint64))
            at = np.flatnonzero(self.slots[keys >> np.uint64(64 - _SLOTS)] & (word_of[:len(keys)] == word_of[n - 1:]))
            place = np.minimum(np.searchsorted(self.hashes, keys[at]), len(self.hashes) - 1)
            ok = self.hashes[place] == keys[at]
            found.append((at[ok], at[ok] + n, self.order[place[ok]]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _sweep(values: np.ndarray, source: np.ndarray, target: np.ndarray, level: np.ndarray, log_p: np.ndarray) -> None:
    """Fill ``values[target]`` with the log sum over arcs of ``values[source] + log_p``, level by level."""
    order = np.lexsort((target, level))
    source, target, level, log_p = source[order], target[order], level[order], log_p[order]
    bounds = np.flatnonzero(np.diff(level, prepend=-1, append=np.iinfo(level.dtype).max))
    for low, high in zip(bounds[:-1], bounds[1:]):
        terms = values[source[low:high]] + log_p[low:high]
        starts = np.flatnonzero(np.diff(target[low:high], prepend=-1))
        top = np.maximum.reduceat(terms, starts)
        runs = np.diff(starts, append=high - low)
        values[target[low + starts]] = top + np.log(np.add.reduceat(np.exp(terms - np.repeat(top, runs)), starts))


def word_likelihoods(pieces: Pieces, words: list[bytes], counts: np.ndarray | None = None):
    """Natural-log marginal probability of every word; with ``counts`` also the expected uses of every piece.

    Words of like length share a part, as the recursion takes one step for every byte of a part's longest word.
    """
    log_p, expected = np.zeros(len(words)), np.zeros(len(pieces.strings))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    by_length = np.argsort(lengths, kind="stable")
    part_of = np.cumsum(lengths[by_length]) // PART_BYTES
    for part in np.split(by_length, np.flatnonzero(np.diff(part_of)) + 1) if len(words) else []:
        sizes = lengths[part]
        begin, nth = np.cumsum(sizes) - sizes, np.arange(len(part))
        word_of = np.repeat(nth, sizes)
        low, high, piece = pieces.arcs(np.frombuffer(b"".join(b" " + words[i] for i in part), np.uint8), word_of)
        # a word of n bytes has n + 1 places, so places run ahead of bytes by one per word
        word = word_of[low]
        source, target, used = low + word, high + word, pieces.log_p[piece]
        forward = np.full(sizes.sum() + len(part), -np.inf)
        forward[begin + nth] = 0
        _sweep(forward, source, target, high - begin[word], used)
        ends = begin + sizes + nth
        log_p[part] = forward[ends]
        if counts is not None:
            backward = np.full(len(forward), -np.inf)
            backward[ends] = 0
            _sweep(backward, target, source, begin[word] + sizes[word] - low, used)
            share = np.exp(forward[source] + used + backward[target] - forward[ends][word])
            expected += np.bincount(piece, share * counts[part[word]], len(expected))
    return (log_p, expected) if counts is not None else log_p


def read_pieces(path: str) -> dict[bytes, float]:
    """Pieces and log weights of a SentencePiece vocabulary file.

    A vocabulary of merges scores a piece by its negated rank; its weight is then
    one over the rank, as in Zipf's law. Other scores are log probabilities.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            scores[model.id_to_piece(i).replace("▁", " ").encode()] = model.get_score(i)
    if all(s <= 0 and s == int(s) for s in scores.values()):
        return {p: -float(np.log(2 - s)) for p, s in scores.items()}
    return scores


def _expect(requests: pa.Table, pieces: Pieces) -> pa.Table:
    words, counts, _ = word_table.bucket_words(requests)
    seen = np.flatnonzero(counts)
    _, expected = word_likelihoods(pieces, [words[i] for i in seen], counts[seen])
    return corpus.vector_parts(np.append(expected, [counts.sum(), len(seen)]))


def _answer(requests: pa.Table, pieces: Pieces, total: int, distinct: int) -> pa.Table:
    words, counts, places = word_table.bucket_words(requests)
    log_p = word_likelihoods(pieces, words)
    if total:
        with np.errstate(divide="ignore"):
            own = np.log(np.maximum(counts - DISCOUNT, 0) / total)
        log_p = np.logaddexp(own, np.log(DISCOUNT * distinct / total) + log_p)
    packed = [word_table.pack(counts[at].tobytes() + log_p[at].tobytes()) for at in places]
    return pa.table({"block": requests.column("block"), "bucket": requests.column("bucket"),
                     "values": pa.array(packed, pa.binary())})


def _score(rows: pa.Table, index: dict[bytes, int], values: list[tuple[int, bytes]],
           total: int, distinct: int, ends: int) -> pa.Table:
    counts = [np.zeros(0, np.int64)] + [np.frombuffer(packed[:8 * n], np.int64) for n, packed in values]
    log_p = [np.zeros(0)] + [np.frombuffer(packed[8 * n:], np.float64) for n, packed in values]
    count, log_p = np.concatenate(counts), np.concatenate(log_p)
    scale = total + ends + 0.5 * (distinct + (ends > 0) + 1)
    base = np.log10((count + 0.5) / scale)
    # one more token ends every text; other tokens share the rest of the probability
    end = (ends + 0.5) / (total + ends + 1)
    model = (log_p + np.log1p(-end)) / np.log(10)
    out = []
    for text in rows.column("text").to_pylist():
        words = split_words((text or "").encode())
        at = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
        out.append((len(at) + 1, int((count[at] > 0).sum()) + (ends > 0),
                    float(base[at].sum() + np.log10((ends + 0.5) / scale)), float(model[at].sum() + np.log10(end))))
    columns = list(zip(*out)) or [[]] * 4
    scored = rows.drop_columns(["text"])
    for name, values, kind in zip(("n_tokens", "n_known", "base_score", "score"), columns,
                                  (pa.int64(), pa.int64(), pa.float64(), pa.float64())):
        scored = scored.append_column(name, pa.array(values, kind))
    return scored.append_column("train_tokens", pa.array([total + ends] * len(out), pa.int64()))


def score_texts(docs: DataFrame, held_out: str, weights: dict[bytes, float], rounds: int = 2) -> DataFrame:
    """Log10 probability of every text, learned from the rows whose ``held_out`` column is false.

    Returns the columns of ``docs`` without ``text``, and ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``base_score`` (half-smoothed word counts), ``score``
    (the lattice model) and ``train_tokens``. ``weights`` gives the vocabulary's pieces and log weights,
    fitted in ``rounds`` passes. Null texts are empty: one end token. Rows with a null ``held_out`` are
    not learned from. Without training rows the vocabulary's own weights score. Columns of ``docs`` with
    the names of results are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "score", "train_tokens")
    counted = F.coalesce(~F.col(held_out), F.lit(False))
    ends = docs.where(counted).count()
    table = word_table.WordTable(docs, split_words, counted)
    asked = corpus.saved(table.requests())
    total = distinct = 0
    for _ in range(max(1, rounds)):
        pieces = Pieces(weights)
        *uses, total, distinct = corpus.summed_vector(
            table.once(asked, lambda t: _expect(t, pieces), corpus.PARTS), len(pieces.strings) + 2)
        total, distinct = int(total), int(distinct)
        if total and rounds:
            prior = np.exp(pieces.log_p) * len(pieces.strings) * 0.01
            weights = dict(zip(pieces.strings, np.log(prior + uses).tolist()))
    pieces = Pieces(weights)
    answers = table.once(asked, lambda t: _answer(t, pieces, total, distinct),
                         "block long, bucket int, values binary")
    schema = corpus.extended(docs.drop("text").schema, "n_tokens long, n_known long, base_score double, "
                                                       "score double, train_tokens long")
    return table.read(answers, lambda *block: _score(*block, total, distinct, ends), schema)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out of training."""
    docs = corpus.table(spark, root, "documents").select(
        "doc_id", "text", (corpus.fold("doc_id", 5) == 1).alias("held_out"))
    weights = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return score_texts(docs, "held_out", weights).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
