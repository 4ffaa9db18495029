"""Document quality from heuristic labellers whose accuracies are estimated, not assumed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import Remembered, bounded_sample, map_rows, texts
from tickertone.llm.linear import LinearScorer, bucket, fit

SIZE = 1 << 16
TRAINING_ROWS = 10_000
FEW_WORDS = 20
KEPT = "quality_score >= 0.5"
FLAGS = CAPITALS, SYMBOLS, MARKS, ENDS, UNUSUAL = 1, 2, 4, 8, 16
PROSE = re.compile(r"[(\"'“„«¿¡]*[^\W\d_]+(['’-][^\W\d_]+)*[\"'”“»)]*[.,;:!?]?[\"'”“»)]*|[$€£]?\d[\d.,:%]*")
SYMBOL_RUN = re.compile(r"[^\w\s.]{2,}|\.{4,}")
RUNS = re.compile(r"(.)\1+")


def word_shape(word: str) -> int:
    """Flags of one word, and above them the hash of its pattern of letters, digits and other characters."""
    body, end = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
    if body.isalpha() and (body.islower() or body.istitle()):  # most words: only their form matters
        return shape_of("x" + end if body.islower() else "Xx"[:len(body)] + end)
    return shape_of.__wrapped__(word)


@cache
def shape_of(word: str) -> int:
    flags = (CAPITALS * (len(word) > 1 and word.isupper()) | SYMBOLS * bool(SYMBOL_RUN.search(word))
             | MARKS * (not any(map(str.isalnum, word))) | ENDS * (word[-1] in ".!?。।؟"))
    flags |= UNUSUAL * bool(flags & CAPITALS or not PROSE.fullmatch(word))
    pattern = "".join("X" if c.isupper() else "x" if c.isalpha() else "9" if c.isdigit() else c for c in word[:64])
    return bucket(RUNS.sub(r"\1", pattern)[:12], SIZE) << len(FLAGS) | flags


def measures(words: list[str], shapes: np.ndarray) -> np.ndarray:
    """Shares of a text's words: repeats of the word before, variety, capitals, symbols, marks, ends.

    The last one overlaps with most others: words of unusual form, or repeated.
    """
    n = len(words)
    repeats = sum(map(str.__eq__, words, words[1:])) / max(1, n - 1)
    variety = len(set(words)) / n ** 0.5
    *shares, unusual = (np.count_nonzero(shapes & f) / n for f in FLAGS)
    return np.array([repeats, variety, *shares, unusual + repeats])


# For each measure, the value beyond which its labeller calls a text bad, and the one up to which it calls it good.
BAD_ABOVE = np.array([0.2, np.inf, 0.5, 0.25, 0.08, 0.6, 0.3])
GOOD_BELOW = np.array([0.1, np.inf, 0.25, 0.1, 0.04, 0.4, 0.15])
VARIETY = 1
BAD_VARIETY, GOOD_VARIETY = 2.0, 3.0
STEPS = np.array([0.0, 0.01, 0.03, 0.1, 0.2, 0.4, 0.7, 1.5, 3.0, 6.0])


def votes(values: np.ndarray, words: int) -> str:
    """One letter per labeller: ``b`` bad, ``g`` good, ``-`` no opinion. Repetition is not judged in short texts."""
    letters = np.where(values > BAD_ABOVE, "b", np.where(values <= GOOD_BELOW, "g", "-"))
    letters[VARIETY] = "b" if values[VARIETY] < BAD_VARIETY else "g" if values[VARIETY] > GOOD_VARIETY else "-"
    if words < FEW_WORDS:
        letters[:2] = "-"
        letters[2 + FLAGS.index(ENDS)] = "-"
    return "".join(letters)


def profile(text: str, shapes: Remembered) -> tuple[str, np.ndarray]:
    """A text's votes and the hashed features of the linear scorer: binned measures and binned shares of word shapes."""
    words = text.split()
    if not words:
        return "-" * len(BAD_ABOVE), np.zeros(0, np.int64)
    found = np.fromiter(map(shapes.__getitem__, words), np.int64, len(words))
    values = measures(words, found)
    kinds, counts = np.unique(found >> len(FLAGS), return_counts=True)
    binned = np.searchsorted(STEPS, counts / len(words))
    features = np.concatenate([np.searchsorted(STEPS, values) + 16 * np.arange(len(values)),
                               (kinds * 31 + binned * 8191) % (SIZE - 256) + 256])
    return votes(values, len(words)), np.unique(features)


@dataclass
class LabelModel:
    """Share of good texts, and each labeller's probability of each vote for bad (0) and good (1) texts."""

    good: float
    accuracy: np.ndarray  # labeller, truth, vote (bad, good)

    def posterior(self, pattern: str) -> float:
        """Probability that a text with these votes is good; labellers without an opinion don't count."""
        odds = np.log([1 - self.good, self.good])
        for labeller, vote in enumerate(pattern):
            if vote != "-":
                odds = odds + np.log(self.accuracy[labeller, :, int(vote == "g")])
        return float(1 / (1 + np.exp(odds[0] - odds[1])))


def fit_label_model(patterns: dict[str, int], steps: int = 50) -> LabelModel:
    """Expectation-maximization over the counts of vote patterns; starts from trusting every bad vote."""
    labellers = len(BAD_ABOVE)
    model = LabelModel(0.8, np.tile([[0.4, 0.6], [0.02, 0.98]], (labellers, 1, 1)))
    for _ in range(steps if patterns else 0):
        counts = np.ones((labellers, 2, 2)) * [[1, 2], [0.1, 10]]
        totals = np.ones(2)
        for pattern, n in patterns.items():
            good = model.posterior(pattern)
            totals += np.array([1 - good, good]) * n
            for labeller, vote in enumerate(pattern):
                if vote != "-":
                    counts[labeller, :, int(vote == "g")] += np.array([1 - good, good]) * n
        model = LabelModel(float(totals[1] / totals.sum()), counts / counts.sum(2, keepdims=True))
    return model


def fit_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[LabelModel, LinearScorer]:
    """The label model from the votes on all documents, and a scorer trained on its posteriors for a sample of them."""
    def count(batch, shapes):
        counts = Counter(profile(t, shapes)[0] for t in texts(batch))
        return {"votes": list(counts), "n": list(counts.values())}

    def features(batch, shapes):
        found = [profile(t, shapes) for t in texts(batch)]
        return {"votes": [f[0] for f in found], "features": [f[1] for f in found]}

    def setup():
        return Remembered(word_shape)

    whole = docs.select(F.col("text").cast("string"))
    counted = map_rows(whole, "votes string, n long", count, setup).groupBy("votes").agg(F.sum("n").alias("n"))
    labels = fit_label_model({r.votes: r.n for r in counted.collect()})
    sample = map_rows(bounded_sample(docs, training_rows, "text", "doc_id").select(F.col("text").cast("string")),
                      "votes string, features array<int>", features, setup).toPandas()
    good = {v: labels.posterior(v) for v in sample["votes"].unique()}
    rows = [np.asarray(f, np.int64) for f in sample["features"]]
    return labels, fit(rows, sample["votes"].map(good).to_numpy(float), SIZE)


def quality_scores(docs: DataFrame, scorer: LinearScorer) -> DataFrame:
    """``docs`` with a column quality_score, from 0 to 1, of each whole text.

    A column of that name is replaced; the others, and rows with nulls, stay as they are. Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes, own = Remembered(word_shape), shared.value
        for column in columns:
            found = (profile(text or "", shapes)[1] for text in column)
            yield pd.Series([own.score(f) if len(f) else 0.0 for f in found], dtype=float)

    return docs.withColumn("quality_score", score(F.col("text").cast("string")))
