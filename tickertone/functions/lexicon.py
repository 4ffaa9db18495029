"""Title classifiers mapping a post title to positive, negative or neutral.

A classifier is any object with a ``label(title: Column) -> Column`` method.
Two are provided:

* ``LexiconClassifier`` -- a finance word list evaluated with native Spark
  expressions (no Python on executors). It is the default stand-in for a
  pretrained financial-news model: it exercises the whole pipeline and is
  deterministic, but it does not reproduce a neural model's labels.
* ``ModelClassifier`` -- wraps any batch model through
  ``pyspark.ml.functions.predict_batch_udf`` (Arrow batches, the model is
  loaded once per Python worker). Because inference is costly it labels each
  distinct title once and joins the labels back.

Equal titles always get equal labels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Finance words counted as positive by the stand-in lexicon.
POSITIVE_WORDS = (
    "beat", "beats", "breakout", "bullish", "buyback", "dividend", "expand", "gain",
    "gains", "growth", "jump", "jumps", "moon", "outperform", "profit", "rally",
    "raises", "record", "rocket", "rose", "soar", "soars", "surge", "tendies",
    "upgraded", "upside", "wins",
)

# Finance words counted as negative by the stand-in lexicon.
NEGATIVE_WORDS = (
    "bearish", "crash", "cuts", "debt", "downgraded", "downside", "drop", "falls",
    "fraud", "lawsuit", "layoffs", "loss", "miss", "misses", "plunge", "probe",
    "recalls", "recession", "resigns", "risk", "tariff",
)

# Splits lower-cased text into words: runs of letters and digits.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"

LABELS = ("positive", "negative", "neutral")


class LexiconClassifier:
    """Label = sign of (positive word hits - negative word hits); ties are neutral.

    Words are runs of letters and digits of the lower-cased title; each
    occurrence counts. A null title gets a null label.
    """

    expensive = False

    def __init__(self, positive: Sequence[str] = POSITIVE_WORDS,
                 negative: Sequence[str] = NEGATIVE_WORDS):
        self.positive = tuple(w.lower() for w in positive)
        self.negative = tuple(w.lower() for w in negative)

    def polarity(self, title: Column) -> Column:
        words = F.split(F.lower(title), TOKEN_SPLIT)
        pos = F.array(*[F.lit(w) for w in self.positive])
        neg = F.array(*[F.lit(w) for w in self.negative])
        return F.aggregate(
            words, F.lit(0),
            lambda acc, w: acc
            + F.when(F.array_contains(pos, w), 1).otherwise(0)
            - F.when(F.array_contains(neg, w), 1).otherwise(0),
        )

    def label(self, title: Column) -> Column:
        p = self.polarity(title)
        return (F.when(title.isNull(), F.lit(None).cast("string"))
                .when(p > 0, "positive").when(p < 0, "negative").otherwise("neutral"))

    def python_label(self, title: str | None) -> str | None:
        """The same rule in plain Python, used as the batch function of a model wrapper."""
        import regex

        if title is None:
            return None
        score = 0
        for w in regex.split(TOKEN_SPLIT, title.lower()):
            score += (w in self.positive) - (w in self.negative)
        return "positive" if score > 0 else "negative" if score < 0 else "neutral"


class ModelClassifier:
    """Batched model inference through ``predict_batch_udf``.

    ``make_predict_fn`` is called once per Python worker and returns a function
    mapping a numpy array of titles to a numpy array of labels.
    """

    expensive = True

    def __init__(self, make_predict_fn: Callable, batch_size: int = 64):
        from pyspark.ml.functions import predict_batch_udf
        from pyspark.sql import types as T

        self._udf = predict_batch_udf(make_predict_fn, return_type=T.StringType(),
                                      batch_size=batch_size)

    def label(self, title: Column) -> Column:
        return F.when(title.isNotNull(), self._udf(F.coalesce(title, F.lit(""))))


def default_classifier() -> LexiconClassifier:
    return LexiconClassifier()


def with_labels(df: DataFrame, classifier, title_col: str = "title",
                label_col: str = "sentiment") -> DataFrame:
    """Add a label column. Costly classifiers label each distinct title once."""
    classifier = classifier or default_classifier()
    if not getattr(classifier, "expensive", False):
        return df.withColumn(label_col, classifier.label(F.col(title_col)))
    titles = (df.select(title_col).where(F.col(title_col).isNotNull()).distinct()
              .withColumn(label_col, classifier.label(F.col(title_col))))
    return df.join(titles, on=title_col, how="left")


def lexicon_label_sql(title: str, classifier: LexiconClassifier | None = None) -> str:
    """The lexicon rule as a DuckDB SQL expression over ``title``, for expected-result queries."""
    c = classifier or default_classifier()

    def hits(words):
        lst = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
        return (f"len(list_filter(string_split_regex(lower({title}), '{TOKEN_SPLIT}'), "
                f"lambda w: list_contains([{lst}], w)))")

    pol = f"({hits(c.positive)} - {hits(c.negative)})"
    return (f"(CASE WHEN {title} IS NULL THEN NULL WHEN {pol} > 0 THEN 'positive' "
            f"WHEN {pol} < 0 THEN 'negative' ELSE 'neutral' END)")
