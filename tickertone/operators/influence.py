"""What company sentiment rests on: single authors, and the formula that scores the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import engagement_historical, engagement_live, signed_historical, signed_live, squash
from tickertone.functions.lexicon import with_labels

REMOVED_AUTHOR = "[deleted]"


def author_influence(news: DataFrame) -> DataFrame:
    """Share of each author in a company's news posts and in their weight: (ticker, author, posts,
    active_days, post_share, weight_share).

    ``news`` has one row per company and post, with its author. A post weighs the absolute value of its
    engagement. Posts of removed or unknown authors count in the company's totals only. Posts are
    added up by day and author before anything is compared, so a busy account or company is spread over tasks.
    """
    author = F.when(F.col("author") != REMOVED_AUTHOR, F.col("author"))
    days = (news.groupBy("ticker", author.alias("author"), "day")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.abs(engagement_historical())).alias("weight")))
    authors = days.groupBy("ticker", "author").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("active_days"), F.sum("weight").alias("weight"))
    totals = authors.groupBy("ticker").agg(F.sum("posts").alias("all_posts"), F.sum("weight").alias("all_weight"))
    return (authors.where(F.col("author").isNotNull()).join(totals, "ticker")
            .select("ticker", "author", "posts", "active_days", (F.col("posts") / F.col("all_posts")).alias("post_share"),
                    F.when(F.col("all_weight") != 0, F.col("weight") / F.col("all_weight")).alias("weight_share")))


def scoring_skew(news: DataFrame, classifier=None) -> DataFrame:
    """How far the serving formula moves a company's daily index from the training formula, over the same posts.

    ``news`` has one row per company and post, with total_awards_received. Returns ticker, posts, days, the
    mean and largest absolute difference of the two indexes over the days with posts, and the days on
    which their signs are opposite.
    """
    trained = signed_historical(engagement_historical(), "sentiment")
    served = signed_live(engagement_live("ups", "total_awards_received", "score"), "sentiment")
    daily = (with_labels(news, classifier).groupBy("ticker", "day")
             .agg(F.count(F.lit(1)).alias("posts"), squash(F.avg(trained)).alias("trained"), squash(F.avg(served)).alias("served")))
    gap = F.abs(F.col("trained") - F.col("served"))
    opposite = F.signum("trained") * F.signum("served") < 0
    return daily.groupBy("ticker").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("days"), F.avg(gap).alias("mean_gap"),
        F.max(gap).alias("max_gap"), F.count_if(opposite).alias("opposite_days"))
