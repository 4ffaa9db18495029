"""The batched model path labels like the native lexicon when given the same rule."""

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tickertone.functions import lexicon
from tickertone.functions.lexicon import LexiconClassifier, ModelClassifier, with_labels
from tickertone.sources.tables import read_table


def make_lexicon_predict_fn():
    clf = lexicon.LexiconClassifier()

    def predict(titles):
        import numpy as np

        return np.array([clf.python_label(str(t)) for t in titles], dtype=object)

    return predict


def test_model_classifier_matches_lexicon(spark, odd):
    cloudpickle.register_pickle_by_value(lexicon)
    subs = read_table(spark, odd, "submissions").select("id", "title").dropDuplicates(["id"])
    native = with_labels(subs, LexiconClassifier()).select("id", F.col("sentiment").alias("a"))
    batched = with_labels(subs, ModelClassifier(make_lexicon_predict_fn, batch_size=32)).select(
        "id", F.col("sentiment").alias("b"))
    diff = native.join(batched, "id").where(~F.col("a").eqNullSafe(F.col("b")))
    assert diff.count() == 0
    assert batched.where(F.col("b").isNotNull()).count() > 0
