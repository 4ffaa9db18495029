"""Word-level language model with Katz backoff and Good-Turing discounts, learned from a whole corpus."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.common import Remembered, map_rows, raw_texts, stored

HEAD_WORDS = 1 << 16
HEAD_PAIRS = 1 << 17
DISCOUNTED = 5
END = b"\n"  # no word holds white space, so this stands for the end of a text


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def word_code(word: bytes) -> int:
    h = xxhash.xxh64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def good_turing(with_count: dict[int, int]) -> np.ndarray:
    """Factors for counts 0 to DISCOUNTED (then 1) that free the mass of unseen events.

    ``with_count`` says how many events have each count. Where it is too sparse for
    the Good-Turing estimate, half an occurrence is taken off instead.
    """
    n = [with_count.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        estimate = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        factors[r] = estimate if 0 < estimate < 1 else (r - 0.5) / r
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, DISCOUNTED + 1)]


def pair_codes(codes: np.ndarray) -> np.ndarray:
    """Code of each word of a text with the one before it; the text's end stands before its first word."""
    turned = codes.view(np.uint64)
    turned = (turned << np.uint64(1) | turned >> np.uint64(63)).view(np.int64)
    return np.append(codes[-1:], codes[:-1]) ^ turned


def discounted_column(n: Column, factors: np.ndarray) -> Column:
    place = F.least(n, F.lit(DISCOUNTED + 1)).cast("int") + 1
    return n * F.element_at(F.array(*map(F.lit, factors.tolist())), place)


@dataclass
class KatzModel:
    """Totals of the model, and the values of its most frequent words and pairs, which need no lookup in its tables.

    Words and pairs stand by code, in order of the codes.
    """

    tokens: int
    distinct: int
    factors: np.ndarray
    unseen: float  # probability of all unknown words together
    known_mass: float = 1.0
    words: np.ndarray = None
    word_counts: np.ndarray = None
    backoff: np.ndarray = None
    pairs: np.ndarray = None
    gains: np.ndarray = None

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Probability, without context, of a word with each training count."""
        known = discounted(counts, self.factors) / max(1, self.tokens)
        return np.where(counts > 0, known * self.scale, self.unseen)

    def single_column(self, n: Column) -> Column:
        """The same for a column of counts; null for unknown words."""
        known = discounted_column(F.coalesce(n, F.lit(1)), self.factors) * (self.scale / max(1, self.tokens))
        return F.when(n.isNull(), F.lit(self.unseen)).otherwise(known)

    @property
    def scale(self) -> float:
        """Fits the known words into the mass that the unseen leave."""
        return (1 - self.unseen) / self.known_mass if self.known_mass else 0.0


class KatzTables(NamedTuple):
    """Values of all words and pairs of the training texts.

    ``words`` has (word, code, n, backoff), where backoff is log10 of the weight that makes the probabilities
    after the word sum to one. ``pairs`` has (pair, n, gain), where gain is how much log10 P(word | word before)
    exceeds the backoff weight times the probability without context.
    """

    words: DataFrame
    pairs: DataFrame


def count_words(training: DataFrame) -> DataFrame:
    """(word, code, n) of every distinct word of the training texts, and of the end of a text."""
    def columns(batch):
        counts = Counter({END: batch.num_rows})
        for text in raw_texts(batch):
            counts.update(words_of(text))
        return {"word": list(counts), "code": list(map(word_code, counts)), "n": list(counts.values())}

    rows = map_rows(training.select(F.col("text").cast("string")), "word binary, code long, n long", columns)
    return stored(rows.groupBy("word", "code").agg(F.sum("n").alias("n")), "word-counts")


def count_pairs(training: DataFrame) -> DataFrame:
    """(context, follower, n) of every distinct pair of neighbouring words, by code, ends of texts included."""
    def columns(batch, known):
        context, follower, pair = [], [], []
        for text in raw_texts(batch):
            codes = np.array([*map(known.__getitem__, words_of(text)), known[END]], np.int64)
            context.append(np.append(codes[-1:], codes[:-1]))
            follower.append(codes)
            pair.append(pair_codes(codes))
        _, first, counts = np.unique(np.concatenate(pair), return_index=True, return_counts=True)
        return {"context": np.concatenate(context)[first], "follower": np.concatenate(follower)[first], "n": counts}

    rows = map_rows(training.select(F.col("text").cast("string")), "context long, follower long, n long", columns,
                    lambda: Remembered(word_code))
    return rows.groupBy("context", "follower").agg(F.sum("n").alias("n"))


def counts_of_counts(counts: DataFrame) -> dict[int, int]:
    """How many rows have each of the counts that are discounted, and the next one."""
    return {r.n: r.rows for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n")
            .agg(F.count("*").alias("rows")).collect()}


def fit_katz(training: DataFrame, head_words: int = HEAD_WORDS,
             head_pairs: int = HEAD_PAIRS) -> tuple[KatzModel, KatzTables]:
    """The model of all words and all pairs of neighbouring words of every training text.

    Every task holds the ``head_words`` and ``head_pairs`` most frequent ones; the others are looked up in the tables.
    """
    counts = count_words(training)
    with_count = counts_of_counts(counts)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    factors = good_turing(with_count)
    lost = sum(r * with_count.get(r, 0) * (1 - factors[r]) for r in range(1, DISCOUNTED + 1))
    unseen = min(0.5, max(lost, 0.5) / tokens) if tokens else 1.0
    model = KatzModel(tokens, distinct, factors, unseen, 1 - lost / max(1, tokens))
    tables = weigh_pairs(model, counts, count_pairs(training))
    top = tables.words.orderBy(F.desc("n"), "code").limit(head_words).select("code", "n", "backoff").toPandas()
    top = top.sort_values("code")
    model.words, model.word_counts, model.backoff = (top[c].to_numpy() for c in ("code", "n", "backoff"))
    top = tables.pairs.orderBy(F.desc("n"), "pair").limit(head_pairs).select("pair", "gain").toPandas()
    top = top.sort_values("pair")
    model.pairs, model.gains = (top[c].to_numpy() for c in ("pair", "gain"))
    return model, tables


def weigh_pairs(model: KatzModel, counts: DataFrame, pairs: DataFrame) -> KatzTables:
    """Discounted probabilities of the seen pairs, and the backoff weights that complete each context to one."""
    followers = counts.select(F.col("code").alias("follower"), F.col("n").alias("follower_n"))
    turned = F.shiftleft("follower", 1).bitwiseOR(F.shiftrightunsigned("follower", 63))
    pairs = stored(pairs.join(followers, "follower").select(
        "context", F.col("context").bitwiseXOR(turned).alias("pair"), "n", "follower_n"), "word-pairs")
    seen = discounted_column(F.col("n"), good_turing(counts_of_counts(pairs)))
    single = model.single_column(F.col("follower_n"))
    # at least half an occurrence stays for followers not seen
    allowed = F.least(F.col("seen") / F.col("total"), 1 - 0.5 / F.col("total"))
    contexts = stored(
        pairs.groupBy("context").agg(F.sum("n").alias("total"), F.sum(seen).alias("seen"), F.sum(single).alias("lower"))
        .select("context", (allowed / F.col("seen")).alias("share"),
                F.log10((1 - allowed) / (1 - F.col("lower"))).alias("backoff")), "word-contexts")
    words = counts.join(contexts.withColumnRenamed("context", "code"), "code").select("word", "code", "n", "backoff")
    gains = pairs.join(contexts, "context").select(
        "pair", "n", (F.log10(seen * F.col("share") / single) - F.col("backoff")).cast("float").alias("gain"))
    return KatzTables(stored(words, "word-values"), stored(gains, "pair-values"))


def score_texts(docs: DataFrame, model: KatzModel, tables: KatzTables) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every whole text, its end included.

    score is the model's log10 probability: a seen pair's own probability, else the backoff weight of the word before times
    the probability without context. base_score adds half to every count and ignores context. Words and pairs outside
    the model's head are looked up in ``tables`` by joins. Null and empty texts are just an end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def columns(batch, scorer):
        return {"doc_id": batch.column("doc_id"), **dict(zip(
            ("n_tokens", "n_known", "base_score", "score", "words", "pairs"), zip(*map(scorer.score, raw_texts(batch)))))}

    parts = stored(map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                            "doc_id long, n_tokens long, n_known long, base_score double, score double, "
                            "words array<long>, pairs array<long>", columns, lambda: TextScorer(shared.value))
                   .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    base = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
    words = (parts.select("row", F.explode("words").alias("code"))
             .join(tables.words.select("code", "n", "backoff"), "code", "left")
             .select("row", F.when(F.col("n").isNotNull(), 1).otherwise(0).alias("known"), base.alias("base"),
                     (F.log10(model.single_column(F.col("n"))) + F.coalesce("backoff", F.lit(0.0))).alias("more")))
    pairs = (parts.select("row", F.explode("pairs").alias("pair")).join(tables.pairs.select("pair", "gain"), "pair")
             .select("row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.col("gain").alias("more")))
    rest = words.union(pairs).groupBy("row").agg(
        F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("more").alias("more_score"))

    def plus(column: str, more: str):
        return (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)

    return parts.drop("words", "pairs").join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), plus("base_score", "more_base"), plus("score", "more_score"))


def found_in(codes: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the codes that stand in ``ordered``, and which codes do not."""
    if not len(ordered):
        return np.zeros(0, np.int64), np.ones(len(codes), bool)
    places = np.minimum(np.searchsorted(ordered, codes), len(ordered) - 1)
    missing = ordered[places] != codes
    return places[~missing], missing


class TextScorer:
    """Scores the words and pairs of the model's head in place and hands on the codes of the others."""

    def __init__(self, model: KatzModel):
        self.model, self.codes = model, Remembered(word_code)
        self.base = np.log10((model.word_counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        self.single = np.log10(model.single(model.word_counts)) + model.backoff  # every word is followed by another or the end

    def score(self, text: bytes) -> tuple[int, int, float, float, np.ndarray, np.ndarray]:
        codes = np.array([*map(self.codes.__getitem__, words_of(text)), self.codes[END]], np.int64)
        pairs = pair_codes(codes)
        words, rare = found_in(codes, self.model.words)
        seen, other = found_in(pairs, self.model.pairs)
        score = self.single[words].sum() + self.model.gains[seen].sum()
        return len(codes), len(words), self.base[words].sum(), score, codes[rare], pairs[other]
