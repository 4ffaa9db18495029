"""Divergence of sources against a count of every term for every pair. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tickertone.llm import divergence

DOCS = "doc_id long, text string, lang string, source string, value double, path string"


def expected(rows, top):
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for lang, seen in documents.items():
        kept = [t for t in seen if seen[t] >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own = {source: shares(counts) for (group, source), counts in uses.items() if group == lang}
        whole = shares(sum((c for (group, _), c in uses.items() if group == lang), Counter()))
        for source, p in own.items():
            pairs = sorted((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in own.items() if other != source)
            terms = sorted((-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept
                           if uses[lang, source][t] and p[t] > whole[t])[:top]
            found |= {(lang, source, part, item.decode(), -value, rank)
                      for part, ranked in (("pair", pairs), ("term", terms)) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_matches_a_count_of_every_term(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TOP_TERMS", 7)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Tor", "wal", "ém", "z") for b in ("a", "E", "ü", "x")] + ["don't", "x2y", "日本"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["s", "t", "u", "é", None]),
             0.0, "x") for i in range(150)]
    rows += [(900, None, "en", "only nulls", 0.0, "x"), (901, "", "fr", "a", 0.0, "x"), (902, "12", "fr", "b", 0.0, "x"),
             (903, "Tora " * 50_000, "en", "s", 0.0, "x"), rows[0], rows[0], (None, "walx", "nl", "alone", 0.0, "x")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = divergence.source_divergence(docs).collect()
    assert {tuple(r) for r in found} == expected(rows, 7)
    assert len(found) == len(expected(rows, 7))


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_are_exact_for_large_counts():
    count, size = np.array([0, 5 * 10**12, 8 * 10**14]), np.array([9 * 10**15, 7 * 10**12 + 1, 9 * 10**14])
    assert divergence.scaled_shares(count, size).tolist() == [1 + 10**9 * (c + 1) // s for c, s in zip(count.tolist(), size.tolist())]


def test_equal_beginnings_share_their_nodes():
    paths = [[(0, 1)], [(0, 1), (1, 2)], [(0, 1), (1, 2), (2, 9)], [(0, 1), (2, 9)], [(1, 2)]]
    items = [i for p in paths for i in p]
    tree = divergence.TermTree(np.cumsum([0] + [len(p) for p in paths]), np.array([s for s, _ in items]), np.array([c for _, c in items]),
                               np.array([10, 1, 1, 1, 1]))
    assert sorted(zip(tree.level.tolist(), tree.terms.tolist())) == [(0, 1), (0, 13), (1, 1), (1, 2), (2, 1)]
