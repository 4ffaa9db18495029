"""Model inputs: per-ticker min-max scaling, feature pairs and 30-row windows.

Every window is partitioned by ticker and ordered by day, so frames count
trading days. One ticker's history is bounded by the calendar (a few
thousand rows), not by data volume, so a ticker's frames fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_LENGTH = 30


def scaler_bounds(facts: DataFrame) -> DataFrame:
    """Per ticker minimum and maximum of close and sentiment_index."""
    return facts.groupBy("ticker").agg(
        F.min("close").alias("close_min"), F.max("close").alias("close_max"),
        F.min("sentiment_index").alias("sentiment_min"),
        F.max("sentiment_index").alias("sentiment_max"))


def _scale(x, lo, hi):
    """(x - lo) / (hi - lo), and 0 when the range is empty."""
    rng = F.col(hi) - F.col(lo)
    return F.when(rng == 0, F.lit(0.0)).otherwise((F.col(x) - F.col(lo)) / rng)


def minmax_scale(facts: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Scale close and sentiment to [0, 1] per ticker; ``bounds`` defaults to all of ``facts``.

    Pass bounds fitted on training rows (or stored with a model) to scale new
    rows the way the model saw its inputs. The bounds table has one row per
    ticker; the join lets Catalyst broadcast it when its estimate is small.
    """
    b = bounds if bounds is not None else scaler_bounds(facts)
    return (facts.join(b, "ticker")
            .select("ticker", "day",
                    _scale("close", "close_min", "close_max").alias("close_scaled"),
                    _scale("sentiment_index", "sentiment_min", "sentiment_max").alias("sentiment_scaled"),
                    "close_min", "close_max"))


def unscale_close(scaled: DataFrame, scaled_col: str = "close_scaled", out: str = "close") -> DataFrame:
    """Back to price units: scaled * (close_max - close_min) + close_min."""
    return scaled.withColumn(
        out, F.col(scaled_col) * (F.col("close_max") - F.col("close_min")) + F.col("close_min"))


def assemble_features(scaled: DataFrame) -> DataFrame:
    """The model's pair per day: [sentiment_scaled, close_scaled]; index 1 is the target."""
    return scaled.withColumn("features", F.array("sentiment_scaled", "close_scaled"))


def _by_ticker():
    return Window.partitionBy("ticker").orderBy("day")


def training_windows(scaled: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """x = the previous ``length`` pairs, oldest first; y = this row's scaled close.

    A ticker with n rows gives max(n - length, 0) windows; no window holds its target.
    """
    feats = assemble_features(scaled)
    frame = _by_ticker().rowsBetween(-length, -1)
    return (feats.withColumn("x", F.collect_list("features").over(frame))
            .where(F.size("x") == length)
            .select("ticker", "day", "x", F.col("close_scaled").alias("y")))


def inference_windows(scaled: DataFrame, length: int = WINDOW_LENGTH) -> DataFrame:
    """The frames of ``training_windows`` without targets, dated by the day after the frame."""
    return training_windows(scaled, length).drop("y")


def chronological_split(windows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The first floor(fraction * m) of each ticker's m windows are 'train'; the rest 'test'."""
    w = _by_ticker()
    m = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    rn = F.row_number().over(w)
    return windows.withColumn(
        "split", F.when(rn <= F.floor(F.lit(fraction) * m), "train").otherwise("test"))


def latest_window(scaled: DataFrame, length: int = WINDOW_LENGTH, include_last: bool = True) -> DataFrame:
    """Each ticker's final frame, dated by its last day.

    ``include_last`` ends the frame on the latest row (the input for the next
    session); otherwise it ends on the row before, as the training frames do.
    """
    feats = assemble_features(scaled)
    lo, hi = (-(length - 1), 0) if include_last else (-length, -1)
    frame = _by_ticker().rowsBetween(lo, hi)
    newest = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("day")))
    return (feats.withColumn("x", F.collect_list("features").over(frame))
            .withColumn("_newest", newest)
            .where((F.col("_newest") == 1) & (F.size("x") == length))
            .select("ticker", "day", "x"))
