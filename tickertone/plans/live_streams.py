"""Streaming jobs run over landed topic tables, each draining its topic and returning its table.

Each job keeps its outputs and checkpoints in ``out_dir`` (by default a new
folder below the session's checkpoint root). Running a job again with the
same ``out_dir`` resumes from its checkpoints and adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.prices import daily_closes, with_sound_closes
from tickertone.plans.sentiment import apply_scores
from tickertone.session import run_folder
from tickertone.sources.messages import read_messages
from tickertone.sources.tables import read_table, table_path
from tickertone.streaming import posts as SP
from tickertone.streaming import prices as SPR
from tickertone.streaming.compact import compact_stores

COMPACTED_AT = dt.datetime(2023, 11, 1, tzinfo=dt.timezone.utc)


def _topic(spark, tables_dir, name, max_files_per_trigger=None):
    return read_messages(spark, table_path(tables_dir, name), "parquet",
                         max_files_per_trigger=max_files_per_trigger)


def read_message_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every post record's position and UTF-8 text, landed exactly once."""
    out = out_dir or run_folder(spark, "read_message_stream")
    SP.record_stream(spark, _topic(spark, tables_dir, "post_messages"), out)
    return spark.read.parquet(f"{out}/records")


def append_price_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every usable bar of every price record, repeats kept, appended exactly once."""
    out = out_dir or run_folder(spark, "append_price_stream")
    SPR.append_price_stream(spark, _topic(spark, tables_dir, "price_messages"), out)
    return spark.read.parquet(f"{out}/bars")


def live_price_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One close per ticker and day from the price topic, the last delivery winning."""
    out = out_dir or run_folder(spark, "live_price_ingest")
    SPR.ingest_prices(spark, _topic(spark, tables_dir, "price_messages"), out)
    return SPR.read_daily_closes(spark, out).select("ticker", "day", "close")


def stream_running_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             classifier=None) -> DataFrame:
    """Running squashed mean of the live signed score over every post record seen."""
    out = out_dir or run_folder(spark, "stream_running_sentiment")
    SP.running_sentiment(spark, _topic(spark, tables_dir, "post_messages"), out, classifier)
    return SP.read_running_sentiment(spark, out)


def stream_daily_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           classifier=None, lateness: str | None = None) -> DataFrame:
    """Live daily sentiment per ticker and event day from the post topic."""
    out = out_dir or run_folder(spark, "stream_daily_sentiment")
    SP.daily_sentiment(spark, _topic(spark, tables_dir, "post_messages"),
                       read_table(spark, tables_dir, "keywords"), out, classifier, lateness)
    return SP.read_daily_sentiment(spark, out)


def live_sentiment_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          classifier=None) -> DataFrame:
    """Daily facts from the price topic with the live daily sentiment set on matching rows."""
    out = out_dir or run_folder(spark, "live_sentiment_update")
    _update_facts(spark, tables_dir, out, classifier)
    return read_daily_facts(spark, out)


def _update_facts(spark, tables_dir, out, classifier=None, records="true"):
    """Take the chosen records of both topics into the store ``out``."""
    SPR.ingest_prices(spark, _topic(spark, tables_dir, "price_messages").where(records), out)
    SP.score_updates(spark, _topic(spark, tables_dir, "post_messages").where(records),
                     read_table(spark, tables_dir, "keywords"), out, classifier)


def compact_stream_stores(spark: SparkSession, tables_dir: str, at: dt.datetime = COMPACTED_AT,
                          out_dir: str | None = None, classifier=None) -> DataFrame:
    """Daily facts from stores that were compacted when all records before ``at`` had arrived.

    The stores as they were stay in ``out_dir/first``; both streams go on in ``out_dir/compacted``.
    """
    out = out_dir or run_folder(spark, "compact_stream_stores")
    first, compacted = f"{out}/first", f"{out}/compacted"
    _update_facts(spark, tables_dir, first, classifier, F.col("timestamp") < F.lit(at))
    compact_stores(spark, first, compacted)
    _update_facts(spark, tables_dir, compacted, classifier, F.col("timestamp") >= F.lit(at))
    return read_daily_facts(spark, compacted)


def read_daily_facts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Scan the daily-facts store written by the price and post streams.

    The price writer stores closes and the post writer stores score sums;
    the scan resolves each to one row per (ticker, day) and keeps day, close
    and sentiment for rows that have a close. A score without a price row
    inserts nothing.
    """
    closes = SPR.read_daily_closes(spark, store_dir)
    scores = SP.read_daily_scores(spark, store_dir)
    return apply_scores(closes, scores)


def read_daily_facts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill a store from both topics, then scan it."""
    out = out_dir or run_folder(spark, "read_daily_facts")
    live_sentiment_update(spark, tables_dir, out)
    return read_daily_facts(spark, out)


def land_live_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The post topic as a table that holds each post once, in its latest state."""
    out = out_dir or run_folder(spark, "land_live_posts")
    SP.land_posts(spark, _topic(spark, tables_dir, "post_messages"), out)
    return SP.read_posts(spark, out)


def backfill_daily_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streamed daily facts completed from the landed bar history, with both closes and how they compare."""
    out = out_dir or run_folder(spark, "backfill_daily_facts")
    SPR.ingest_prices(spark, _topic(spark, tables_dir, "price_messages"), out)
    closes = daily_closes(with_sound_closes(read_table(spark, tables_dir, "price_bars")))
    SPR.backfill_closes(spark, closes, out)
    return SPR.compare_closes(spark, closes, out)
