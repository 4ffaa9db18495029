"""Sentiment and prices by trading session: news carried to the next session, and moves around sentiment peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.columns import squash


def carry_to_sessions(scored: DataFrame, closes: DataFrame) -> DataFrame:
    """Daily facts in which a post counts on its company's first session on or after its day.

    ``scored`` has one row per company and post (ticker, day, signed_score), ``closes`` one per company and session
    (ticker, day, close). Posts before the first session and after the last drop. Returns ticker,
    day, close, posts, carried_posts (those from days before the session), overall_score (the mean over posts, 0
    without any) and sentiment_index.

    Posts are added up by day first. Each day then takes the next session from a window over the
    company's days, whose number the calendar bounds, so no post meets every session.
    """
    daily = scored.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("signed_score").alias("total"))
    both = daily.join(closes, ["ticker", "day"], "full")
    onwards = Window.partitionBy("ticker").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    before = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    session_day = F.when(F.col("close").isNotNull(), F.col("day"))
    placed = (both.withColumns({"session": F.first(session_day, ignorenulls=True).over(onwards),
                                "opened": F.count(session_day).over(before) > 0})
              .where(F.col("session").isNotNull() & (F.col("opened"))))
    facts = placed.groupBy("ticker", F.col("session").alias("day")).agg(
        F.max("close").alias("close"), F.coalesce(F.sum("n"), F.lit(0)).alias("posts"),
        F.coalesce(F.sum(F.when(F.col("day") < F.col("session"), F.col("n"))), F.lit(0)).alias("carried_posts"),
        F.sum("total").alias("total"))
    overall = F.when(F.col("posts") > 0, F.col("total") / F.col("posts")).otherwise(0.0)
    return facts.select("ticker", "day", "close", "posts", "carried_posts", overall.alias("overall_score"),
                        squash(overall).alias("sentiment_index"))


def moves_around_peaks(facts: DataFrame, reach: int = 5, deviations: float = 2.0) -> DataFrame:
    """Mean price move before and after sessions of unusual sentiment: (ticker, direction, offset, peaks, mean_move, usual_move).

    ``facts`` has one row per company and session (ticker, day, overall_score, close). A session is a peak when its
    score lies more than ``deviations`` sample standard deviations from the company's mean. Its move
    at an offset of sessions is the close there over the close before the peak, less 1; ``usual_move`` is the mean at
    that offset over all the company's sessions. Neighbouring sessions are read from a window, not joined.
    """
    whole = Window.partitionBy("ticker")
    ordered = whole.orderBy("day")
    start = F.lag("close").over(ordered)
    score, mean, spread = F.col("overall_score"), F.avg("overall_score").over(whole), F.stddev_samp("overall_score").over(whole)
    direction = F.when(score > mean + deviations * spread, "up").when(score < mean - deviations * spread, "down")
    moves = F.array(*[F.struct(F.lit(k).alias("offset"), F.lead("close", k).over(ordered).alias("then")) for k in range(-reach, reach + 1)])
    each = (facts.select("ticker", direction.alias("direction"), start.alias("start"), moves.alias("moves"))
            .where(F.col("start") != 0)
            .select("ticker", "direction", "start", F.inline("moves")).where(F.col("then").isNotNull())
            .withColumn("move", F.col("then") / F.col("start") - 1))
    sums = (each.groupBy("ticker", "offset", "direction").agg(F.count(F.lit(1)).alias("n"), F.sum("move").alias("total")))
    usual = sums.groupBy("ticker", "offset").agg((F.sum("total") / F.sum("n")).alias("usual_move"))
    return (sums.where(F.col("direction").isNotNull()).join(usual, ["ticker", "offset"])
            .select("ticker", "direction", "offset", F.col("n").alias("peaks"), (F.col("total") / F.col("n")).alias("mean_move"),
                    "usual_move"))
