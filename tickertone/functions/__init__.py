"""Column expressions shared by batch and streaming jobs.

Every function here maps Columns to a Column built from native Spark
expressions, so it stays inside whole-stage code generation.
"""

from tickertone.functions.columns import (
    award_coins,
    bar_day,
    day_text,
    engagement_historical,
    engagement_live,
    epoch_to_day,
    parse_day,
    signed_historical,
    signed_live,
    squash,
)
from tickertone.functions.lexicon import LexiconClassifier, ModelClassifier, default_classifier

__all__ = [
    "award_coins", "bar_day", "day_text", "engagement_historical", "engagement_live",
    "epoch_to_day", "parse_day", "signed_historical", "signed_live", "squash",
    "LexiconClassifier", "ModelClassifier", "default_classifier",
]
