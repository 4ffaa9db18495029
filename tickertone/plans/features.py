"""Jobs producing the forecaster's inputs from the daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import features as FE
from tickertone.plans.sentiment import facts_frame


def scaled_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.minmax_scale(facts_frame(spark, tables_dir))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's close and sentiment scaled to [0, 1] with the close bounds."""
    return scaled_facts(spark, tables_dir)


def unscale_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled closes mapped back to price units (gives back the facts' closes)."""
    return FE.unscale_close(scaled_facts(spark, tables_dir)).select("ticker", "day", "close")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's two features per ticker and day."""
    return FE.assemble_features(scaled_facts(spark, tables_dir)).select("ticker", "day", "features")


def training_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day windows with the next day's scaled close as target."""
    return FE.training_windows(scaled_facts(spark, tables_dir))


def inference_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day windows without targets, dated by the day after the frame."""
    return FE.inference_windows(scaled_facts(spark, tables_dir))


def chronological_split(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Train/test label of each training window, by time."""
    return FE.chronological_split(training_windows(spark, tables_dir), fraction).select(
        "ticker", "day", "split")


def latest_window(spark: SparkSession, tables_dir: str, include_last: bool = True) -> DataFrame:
    """Each ticker's final 30-day frame."""
    return FE.latest_window(scaled_facts(spark, tables_dir), include_last=include_last)
