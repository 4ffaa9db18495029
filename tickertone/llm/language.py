"""Language identification by known words, backing off to character n-grams for unseen ones."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.common import Remembered, bounded_sample, map_rows, texts

LETTERS = regex.compile(r"\p{L}+")
LONGEST_GRAM = 5
TRAINING_ROWS = 20_000
MAX_WORDS = 10_000  # of each language
SMOOTHING = 0.1
UNDETERMINED = "und"


def grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: a row of ``table`` for each known word and character n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        """The word's log frequencies, or the mean of its longest known n-grams', or zeros."""
        if word in self.words:
            return self.table[self.words[word]]
        for n in range(LONGEST_GRAM, 0, -1):
            rows = [self.grams[g] for g in grams(word, n) if g in self.grams]
            if rows:
                return self.table[rows].mean(0)
        return np.zeros(len(self.languages), np.float32)


def log_frequencies(counts: list[Counter]) -> tuple[list[str], np.ndarray]:
    """The counted keys, and their smoothed log frequencies by language."""
    keys = sorted(set().union(*counts))
    table = np.array([[c[k] for c in counts] for k in keys], float).reshape(len(keys), len(counts)) + SMOOTHING
    return keys, np.log(table / (table.sum(0) + SMOOTHING))


def fit_language_model(labelled: DataFrame, training_rows: int = TRAINING_ROWS,
                       max_words: int = MAX_WORDS) -> LanguageModel:
    """Learn from text and lang of a sample of about ``training_rows`` rows; null langs teach nothing.

    The ``max_words`` most frequent words of each language are kept, so a common language takes no room from a
    rare one. N-grams
    count once for each such word that has them, since unseen words are rare ones.
    """
    rows = bounded_sample(labelled.where("lang is not null"), training_rows, "text", "doc_id")

    def columns(batch):
        counts = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
            counts[lang].update(LETTERS.findall(text.lower()))
        flat = [(lang, word, n) for lang, c in counts.items() for word, n in c.items()]
        return dict(zip(("lang", "word", "n"), zip(*flat))) if flat else None

    counted = (map_rows(rows.select(F.col("lang").cast("string"), F.col("text").cast("string")),
                        "lang string, word string, n long", columns)
               .groupBy("word", "lang").agg(F.sum("n").alias("n"))
               .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
               .groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"),
                                    F.min("rank").alias("rank"))
               .where(F.col("rank") <= max_words).collect())
    languages = sorted({lang for r in counted for lang in r.by_lang})
    words = [Counter({r.word: n for r in counted if (n := r.by_lang.get(lang))}) for lang in languages]
    known, table = log_frequencies(words)
    found, tables = [], [table]
    for n in range(1, LONGEST_GRAM + 1):
        keys, table = log_frequencies([Counter(g for w in own for g in grams(w, n)) for own in words])
        found += keys
        tables.append(table)
    return LanguageModel(languages, {w: i for i, w in enumerate(known)},
                         {g: i for i, g in enumerate(found, len(known))}, np.concatenate(tables).astype(np.float32))


class LanguageScorer:
    """Sums the scores of a text's words; the scores of tokens seen before come from one table."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, Remembered(self.row, most=1 << 62)
        self.table = np.zeros((1 << 12, len(model.languages) + 1), np.float32)

    def row(self, token: str) -> int:
        at, words = len(self.rows), LETTERS.findall(token.lower())
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[at, :-1] = sum(map(self.model.word_scores, words), np.zeros(len(self.model.languages)))
        self.table[at, -1] = len(words)
        return at

    def identify(self, text: str) -> tuple[str, float]:
        if len(self.rows) > 250_000:
            self.rows.clear()
        tokens = text.split()
        rows = np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))
        total = self.table[rows].sum(0, dtype=np.float64)
        if not total[-1] or not self.model.languages:
            return UNDETERMINED, 0.0
        scores = total[:-1] / np.sqrt(total[-1])
        shares = np.exp(scores - scores.max())
        best = int(scores.argmax())
        return self.model.languages[best], float(shares[best] / shares.sum())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text alone.

    score is the language's share of the evidence, tempered by the text's length, from 0
    to 1. Null texts and texts without a letter give ``und`` and 0; ties go to the first
    language in alphabetical order. Rows with null or repeated ids keep their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def columns(batch, scorer):
        found = [scorer.identify(t) for t in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                    "doc_id long, lang_pred string, score double", columns, lambda: LanguageScorer(shared.value))
