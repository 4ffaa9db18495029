"""Sentiment scoring, daily aggregation, calendar filling and summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import (
    award_coins,
    engagement_historical,
    engagement_live,
    epoch_to_day,
    signed_historical,
    signed_live,
    squash,
)
from tickertone.functions.lexicon import with_labels
from tickertone.operators.posts import filter_flair, latest_submissions, match_tickers

DEFAULT_START = dt.date(2021, 2, 3)
DEFAULT_END = dt.date(2023, 12, 31)

# What scoring needs of a crawled post.
SCORED_FIELDS = ("id", "title", "link_flair_text", "created", "retrieved_on", "score", "num_comments", "all_awardings",
                 "subreddit")


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _epoch(d: dt.date) -> int:
    return (d - dt.date(1970, 1, 1)).days * 86400


def classify_posts(subs: DataFrame, classifier=None) -> DataFrame:
    """One label per post id (latest crawl) whose title is not null."""
    posts = latest_submissions(subs.select("id", "title", "retrieved_on", "score", "num_comments"))
    posts = posts.where(F.col("title").isNotNull())
    return with_labels(posts, classifier).select("id", "sentiment")


def scored_news(subs: DataFrame, keywords: DataFrame, classifier=None,
                start=None, end=None) -> DataFrame:
    """News posts routed to companies, labelled, with their training-time signed score.

    Columns: ticker, id, day, sentiment, engagement, signed_score. A post
    counts by its latest crawl: flair and (optional) date range are tested after older
    crawls drop. Each post is labelled once, before it fans out to the companies it names.
    """
    posts = latest_submissions(subs.select(*SCORED_FIELDS))
    if start is not None:
        posts = posts.where(F.col("created") >= _epoch(_as_date(start)))
    if end is not None:
        posts = posts.where(F.col("created") < _epoch(_as_date(end) + dt.timedelta(days=1)))
    return score_news(posts, keywords, classifier)


def score_news(posts: DataFrame, keywords: DataFrame, classifier=None, keep: Sequence[str] = ()) -> DataFrame:
    """``scored_news`` for posts that are already current; ``keep`` names further columns to carry along."""
    labelled = with_labels(
        filter_flair(posts, "News").select(
            "id", *keep, "title", epoch_to_day("created").alias("day"),
            engagement_historical("score", award_coins("all_awardings"), "num_comments").alias("engagement")),
        classifier)
    # The few scored columns ride along through the keyword match, so the
    # deduplicated posts are computed once and never joined back.
    carried = ["id", *keep, "day", "sentiment", "engagement"]
    return (match_tickers(labelled, keywords, carried)
            .select("ticker", *carried,
                    signed_historical("engagement", "sentiment").alias("signed_score")))


def daily_mean_score(scored: DataFrame, score_col: str = "signed_score") -> DataFrame:
    """Mean signed score per (ticker, day) and the number of posts behind it.

    Partial aggregation runs before the shuffle, so a company named in a large
    share of posts adds one partial row per map task, not all its posts.
    """
    return (scored.groupBy("ticker", "day")
            .agg(F.avg(score_col).alias("overall_score"), F.count(F.lit(1)).alias("posts")))


def squash_daily(daily: DataFrame) -> DataFrame:
    """Add sentiment_index = 2/(1+exp(-overall_score)) - 1, applied after the mean."""
    return daily.select("ticker", "day", "overall_score",
                        squash("overall_score").alias("sentiment_index"))


def fill_calendar(daily: DataFrame, start=None, end=None, tickers: DataFrame | None = None) -> DataFrame:
    """Zero-filled daily index: one row per ticker and calendar day.

    With bounds, every ticker gets [start, end] and days outside drop; without,
    each ticker runs from its own first to last day. ``tickers`` (a one-column
    frame) fixes the set of companies; by default it is those in ``daily``.
    Calendar rows are generated per ticker with ``sequence``; no cross join.
    """
    if (start is None) != (end is None):
        raise ValueError("give both calendar bounds or neither")
    if start is not None and _as_date(start) > _as_date(end):
        raise ValueError("calendar start is after its end")
    names = (tickers if tickers is not None else daily).select("ticker").distinct()
    if start is None:
        spans = daily.groupBy("ticker").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
        days = spans.select("ticker", F.explode(F.sequence("_lo", "_hi")).alias("day"))
        if tickers is not None:
            days = days.join(names, "ticker", "left_semi")
    else:
        days = names.select("ticker", F.explode(F.sequence(
            F.lit(_as_date(start)), F.lit(_as_date(end)))).alias("day"))
        daily = daily.where(F.col("day").between(F.lit(_as_date(start)), F.lit(_as_date(end))))
    filled = (days.join(daily.select("ticker", "day", "overall_score"), ["ticker", "day"], "left")
              .select("ticker", "day", F.coalesce("overall_score", F.lit(0.0)).alias("overall_score")))
    return squash_daily(filled)


def historical_index(subs: DataFrame, keywords: DataFrame, classifier=None,
                     start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Zero-filled daily sentiment index for every company in ``keywords`` over [start, end]."""
    scored = scored_news(subs, keywords, classifier, start, end)
    daily = daily_mean_score(scored)
    return fill_calendar(daily, start, end, tickers=keywords.select("ticker"))


def label_counts(labelled: DataFrame) -> DataFrame:
    """Posts per (ticker, label) that occurs."""
    return (labelled.where(F.col("sentiment").isNotNull())
            .groupBy("ticker", "sentiment").agg(F.count(F.lit(1)).alias("posts")))


def zero_score_share(index: DataFrame) -> DataFrame:
    """Percent of each ticker's calendar days whose daily score is exactly zero."""
    return index.groupBy("ticker").agg(
        (F.lit(100.0) * F.count_if(F.col("overall_score") == 0.0)
         / F.count(F.lit(1))).alias("zero_share"))


def signed_live_scores(posts: DataFrame, classifier=None) -> DataFrame:
    """Add sentiment, engagement and the serving-time signed score to parsed post messages."""
    labelled = with_labels(posts, classifier)
    return (labelled.withColumn("engagement", engagement_live("ups", "sum_coin", "score"))
            .withColumn("signed_score", signed_live("engagement", "sentiment")))


def global_mean_score(scored: DataFrame) -> DataFrame:
    """One row: the mean signed score over all records (null when none) and their count."""
    return scored.agg(F.avg("signed_score").alias("overall_score"),
                      F.count(F.lit(1)).alias("records"))
