"""Jobs over the crawled post dump: dedup, filters, shaping, search and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.columns import award_coins, day_text, engagement_historical, epoch_to_day
from tickertone.operators import ordering as O
from tickertone.operators import posts as P
from tickertone.session import run_folder
from tickertone.sources.messages import publish_messages as publish
from tickertone.sources.messages import to_messages
from tickertone.sources.tables import read_table



def preview_order():
    """Dump order for previews: created, then id, then retrieved_on, all ascending."""
    return [F.asc("created"), F.asc("id"), F.asc("retrieved_on")]


def _subs(spark, tables_dir):
    return read_table(spark, tables_dir, "submissions")


def _keywords(spark, tables_dir):
    return read_table(spark, tables_dir, "keywords")


def latest_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The re-crawled dump reduced to one current row per post id."""
    return P.latest_submissions(_subs(spark, tables_dir))


def filter_flair(spark: SparkSession, tables_dir: str, flair: str = "News") -> DataFrame:
    """Dump rows of one flair, exact and case-sensitive."""
    return P.filter_flair(_subs(spark, tables_dir), flair)


def filter_awarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows with at least one award entry."""
    return P.filter_awarded(_subs(spark, tables_dir))


def filter_positive_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows whose awards are worth a positive number of coins, with that value."""
    return P.filter_positive_coins(_subs(spark, tables_dir))


def select_submission_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's analysis fields plus the award coin value."""
    return P.select_submission_fields(_subs(spark, tables_dir))


def to_post_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows shaped as live post messages."""
    return P.to_post_message(_subs(spark, tables_dir))


def award_coins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin value of each dump row's awards."""
    return _subs(spark, tables_dir).select("id", award_coins("all_awardings").alias("sum_coin"))


def epoch_to_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time of each dump row as a UTC day and as ``YYYY-MM-DD`` text."""
    day = epoch_to_day("created")
    return _subs(spark, tables_dir).select("id", "created", day.alias("day"),
                                           day_text(day).alias("created_format"))


def engagement_historical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-time engagement of each dump row."""
    e = engagement_historical("score", award_coins("all_awardings"), "num_comments")
    return _subs(spark, tables_dir).select("id", e.alias("engagement"))


def extract_mentions(spark: SparkSession, tables_dir: str, name: str = "Quorvane",
                     code: str = "QRVN") -> DataFrame:
    """News posts naming one company by name or symbol, ignoring case."""
    return P.extract_mentions(_subs(spark, tables_dir), name, code)


def search_posts(spark: SparkSession, tables_dir: str,
                 subreddits: Sequence[str] = P.DEFAULT_SUBREDDITS, limit: int = 50) -> DataFrame:
    """The best ``limit`` keyword hits per forum and keyword."""
    return P.search_posts(_subs(spark, tables_dir), _keywords(spark, tables_dir), subreddits, limit)


def route_to_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits folded into companies: one row per (ticker, id)."""
    kw = _keywords(spark, tables_dir)
    return P.route_to_tickers(P.search_posts(_subs(spark, tables_dir), kw), kw)


def collect_posts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                  subreddits: Sequence[str] = P.DEFAULT_SUBREDDITS, limit: int = 50,
                  sink_format: str = "text", sink_options: dict | None = None) -> DataFrame:
    """Search the landed corpus, route hits to companies, publish one message per (ticker, id)."""
    rows = P.collect_posts(_subs(spark, tables_dir), _keywords(spark, tables_dir), subreddits, limit)
    out = output_dir or run_folder(spark, "collect_posts")
    publish(rows, f"{out}/post_messages", sink_format, sink_options, key_col="ticker")
    return rows


def rank_by_upvotes(spark: SparkSession, tables_dir: str, flair: str = "DD",
                    k: int | None = None) -> DataFrame:
    """Posts of one flair ranked by upvotes, highest first."""
    return P.rank_by_upvotes(_subs(spark, tables_dir), flair, k)


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` dump rows by (created, id, retrieved_on), numbered from 0."""
    first = O.top_rows(_subs(spark, tables_dir), preview_order(), n, "_rn")
    return first.select((F.col("_rn") - 1).cast("int").alias("pos"), "id", "title", "created")


def row_at(spark: SparkSession, tables_dir: str, position: int = 242) -> DataFrame:
    """The dump row at a zero-based position in (created, id, retrieved_on) order."""
    row = O.row_at(_subs(spark, tables_dir).select("id", "permalink", "created", "retrieved_on"),
                   preview_order(), position)
    return row.select(F.lit(position).cast("int").alias("position"), "id", "permalink")


def publish_messages(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     sink_format: str = "text", sink_options: dict | None = None) -> DataFrame:
    """Serialise each post-message row as one JSON message (nulls kept) and publish it.

    With the text sink the messages land as lines of a folder, which is read
    back as the result; other sinks (such as Kafka) return the serialised rows.
    """
    rows = P.to_post_message(_subs(spark, tables_dir))
    if sink_format != "text":
        publish(rows, "post_messages", sink_format, sink_options)
        return to_messages(rows)
    out = output_dir or run_folder(spark, "publish_messages")
    publish(rows, f"{out}/post_messages", "text")
    return spark.read.text(f"{out}/post_messages")
