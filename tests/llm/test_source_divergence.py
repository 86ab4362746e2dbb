"""Divergence of sources against exact sums over the whole vocabulary, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from crawlframe.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(docs, min_docs):
    counts, found = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in docs):
        words = [folded(w) for w in TERM.findall(text)]
        counts[lang, source].update(words)
        counts[lang].update(words)
        found[lang].update(set(words))
        sources[lang].add(source)
    rows = set()
    for lang, names in sources.items():
        kept = [w for w, n in found[lang].items() if n >= min_docs]

        def shares(group):
            total = sum(counts[group][w] for w in kept)
            return {w: 1 + 10**9 * (counts[group][w] + 2) // (total + 2 * len(kept)) for w in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        whole, each = shares(lang), {s: shares((lang, s)) for s in names}
        for s in names:
            pairs = [(t, sum(f(each[s][w], each[t][w]) for w in kept)) for t in names - {s}]
            terms = [(w, f(each[s][w], whole[w])) for w in kept if counts[lang, s][w] and each[s][w] > whole[w]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                rows |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])}
    return rows


def test_distances_and_terms_match_sums_over_all_terms(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "Tok éa zu ño the MIX".split() for b in "ab er ion ß K".split()]
    docs = [(" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 40))) + rng.choice(["", "!a1b", "\x85x"]),
             rng.choice(["en", "en", "de", None]), rng.choice(["web", "news", "books", None, ""])) for _ in range(300)]
    docs += [(None, "en", "silent"), ("", "fr", "one"), (None, "fr", "two"), ("alone alone", "it", "single")] + [("same text again", "en", "web")] * 30
    frame = spark.createDataFrame([(None, *d, "x", 1) for d in docs], SCHEMA).repartition(5)
    got = [tuple(r) for r in sd.source_divergence(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(docs, 10)
    assert sd.source_divergence(frame.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    counts, total, terms = np.array([0, 1, 10**14, 4 * 10**14 - 3]), 5 * 10**14, 10**7
    assert sd.share(counts, total, terms).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 2 * terms) for c in counts]
