"""Batch jobs over the landed live post topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import live as L
from tickertone.operators import sentiment as S
from tickertone.sources.tables import read_table


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "post_messages")


def parse_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post message bytes to flat post columns, one row per JSON-object record."""
    return L.parse_post_messages(_messages(spark, tables_dir), keep=())


def engagement_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving-time engagement of each valid post record."""
    scored = S.signed_live_scores(L.valid_posts(_messages(spark, tables_dir), keep=()))
    return scored.select("partition", "offset", "engagement")


def signed_score_live(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """Serving-time label and signed score of each valid post record."""
    scored = S.signed_live_scores(L.valid_posts(_messages(spark, tables_dir), keep=()), classifier)
    return scored.select("partition", "offset", "sentiment", "signed_score")


def global_mean_score(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """One ungrouped mean of the live signed score over all valid records, and their count."""
    scored = S.signed_live_scores(L.valid_posts(_messages(spark, tables_dir), keep=()), classifier)
    return S.global_mean_score(scored)
