"""Toxicity scores from a classifier that is trained not to react to mentions of groups."""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import Remembered, bounded_sample, map_rows, texts
from tickertone.llm.linear import LinearScorer, bucket, fit

LETTERS = re.compile(r"[^\W\d_]+")
SIZE = 1 << 20
TRAINING_ROWS = 10_000
PREFIXES = (4, 5, 6)
FAIRNESS = 10.0
LEAST_ROWS = 5
LEAST_CHI_SQUARE = 20.0
# Names of groups of people; the names of one line can stand for each other in a sentence.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["female", "male"], ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"], ["gay", "straight", "lesbian", "bisexual"],
    ["immigrants", "natives", "refugees"], ["elderly", "young"], ["disabled", "abled"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["schwule", "lesben"],
    ["femmes", "hommes"], ["musulmans", "chrétiens", "juifs"],
    ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]
SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}


def word_features(word: str) -> set[int]:
    """Hashed features of one lower-case word: itself and its first letters, for words never seen in training."""
    return {bucket(word, SIZE)} | {bucket(f"{word[:n]}-", SIZE) for n in PREFIXES if len(word) >= n}


def token_features(token: str) -> frozenset[int]:
    return frozenset().union(*map(word_features, LETTERS.findall(token.lower())))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> LinearScorer:
    """Fit on the texts of about ``training_rows`` of ``labels`` (doc_id, toxic: 0 or 1); null labels teach nothing.

    Only features that differ between toxic and other texts beyond chance are weighted.
    In every text that names a group, the names are swapped for others and the change of its score is penalized.
    """
    chosen = bounded_sample(labels.where("toxic is not null"), training_rows, "doc_id", "toxic")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")  # no more rows than the bound

    def columns(batch, known):
        plain, swapped = [], []
        for text in texts(batch):
            words = set(LETTERS.findall(text.lower()))
            plain.append(list(set().union(*map(known.__getitem__, words))))
            named = words & SWAPS.keys()
            other = (words - named) | {SWAPS[w] for w in named}
            swapped.append(list(set().union(*map(known.__getitem__, other))) if named else None)
        return {"toxic": batch.column("toxic"), "plain": plain, "swapped": swapped}

    sample = map_rows(rows.select(F.col("toxic").cast("int"), F.col("text").cast("string")),
                      "toxic int, plain array<int>, swapped array<int>", columns, lambda: Remembered(word_features))
    sample = sample.toPandas()
    toxic = sample["toxic"].to_numpy(float)
    chosen = telling_features(sample["plain"], toxic)
    plain = [keep(r, chosen) for r in sample.pop("plain")]
    swapped = {i: keep(r, chosen) for i, r in enumerate(sample["swapped"]) if r is not None}
    return fit(plain, toxic, SIZE, swapped, FAIRNESS)


def keep(features: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    features = np.asarray(features, np.int32)
    return features[chosen[features]]


def telling_features(rows: Collection[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which features occur in toxic and other rows at rates that differ beyond chance (chi-square test).

    No feature stands twice in a row, so each row adds one to the counts of its features.
    """
    seen, hits = np.zeros(SIZE), np.zeros(SIZE)
    for features, label in zip(rows, toxic):
        features = np.asarray(features, np.int32)
        seen[features] += 1
        hits[features] += label
    share = toxic.mean() if len(toxic) else 0.0
    spread = seen * share * (1 - share) * (1 - seen / max(1, len(rows)))
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = np.where(spread > 0, (hits - seen * share) ** 2 / spread, 0)
    return (seen >= LEAST_ROWS) & (chi >= LEAST_CHI_SQUARE)


class ToxicityScorer:
    """Sums the weights of a text's distinct features; most words have none, which is remembered."""

    def __init__(self, indices: np.ndarray, weights: np.ndarray, bias: float):
        known = dict(zip(indices.tolist(), weights.tolist()))
        self.known, self.bias = known, bias
        self.tokens = Remembered(lambda t: frozenset(f for f in token_features(t) if f in known))

    def score(self, text: str) -> float:
        found = set().union(*filter(None, map(self.tokens.__getitem__, set(text.split()))))
        total = self.bias + sum(map(self.known.__getitem__, found))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def score_toxicity(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """(doc_id, score from 0 to 1, predicted: 1 from 0.5 on) of every whole text.

    Null and empty texts get the score of a text without telling words. Rows with null or repeated ids keep their row.
    """
    indices = np.flatnonzero(scorer.weights)
    shared = docs.sparkSession.sparkContext.broadcast((indices, scorer.weights[indices], scorer.bias))

    def columns(batch, own):
        scores = [own.score(t) for t in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "score": scores, "predicted": [int(s >= 0.5) for s in scores]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                    "doc_id long, score double, predicted int", columns, lambda: ToxicityScorer(*shared.value))
