"""The daily sentiment index under repeated crawls: a ledger of what each crawl adds and takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.functions.columns import epoch_to_day, squash
from tickertone.operators.posts import latest_submissions
from tickertone.operators.sentiment import SCORED_FIELDS, score_news

# One entry per post, company and change: ``tenths`` and ``posts`` are added to the company's day on ``crawl_day``.
LEDGER = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("crawl_day", T.DateType()),
    T.StructField("tenths", T.LongType()), T.StructField("posts", T.LongType()),
])


def crawl_entries(subs: DataFrame, keywords: DataFrame, earlier: DataFrame, classifier=None) -> DataFrame:
    """Ledger entries of newly crawled rows, given the ledger of all ``earlier`` crawl days.

    A post's last crawl of a day adds its signed score to each company it names. Its next crawl takes
    exactly that back, whatever became of the title or the flair. Scores are whole numbers of tenths, so
    sums that give and take never drift.
    """
    crawls = latest_submissions(subs.select(*SCORED_FIELDS, epoch_to_day("retrieved_on").alias("crawl_day")), ["id", "crawl_day"])
    following = F.lead("crawl_day").over(Window.partitionBy("id").orderBy("crawl_day"))
    scored = score_news(crawls.withColumn("replaced_on", following), keywords, classifier, ["crawl_day", "replaced_on"])
    tenths = F.round(F.col("signed_score") * 10).cast("long")
    given = scored.select("id", "ticker", "day", "crawl_day", "replaced_on", tenths.alias("tenths"), F.lit(1).alias("posts"))
    standing = earlier.groupBy("id", "ticker", "day").agg(F.sum("tenths").alias("tenths"), F.sum("posts").alias("posts"))
    replaced = crawls.groupBy("id").agg(F.min("crawl_day").alias("replaced_on"))
    taken = (given.where(F.col("replaced_on").isNotNull()).drop("crawl_day")
             .unionByName(standing.where(F.col("posts") > 0).join(replaced, "id"))
             .select("id", "ticker", "day", F.col("replaced_on").alias("crawl_day"),
                     (-F.col("tenths")).alias("tenths"), (-F.col("posts")).alias("posts")))
    return given.drop("replaced_on").unionByName(taken).select(*[F.col(f.name).cast(f.dataType) for f in LEDGER])


def index_revisions(ledger: DataFrame) -> DataFrame:
    """Every state of each company's day: (ticker, day, crawl_day, posts, overall_score, sentiment_index, latest).

    Entries are summed per crawl day before the running totals, so a window holds one row per crawl day.
    A day that lost all its posts has zeros.
    """
    days = Window.partitionBy("ticker", "day")
    so_far = days.orderBy("crawl_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = ledger.groupBy("ticker", "day", "crawl_day").agg(F.sum("tenths").alias("tenths"), F.sum("posts").alias("posts"))
    states = changes.select("ticker", "day", "crawl_day", F.sum("posts").over(so_far).alias("posts"),
                            F.sum("tenths").over(so_far).alias("tenths"), F.max("crawl_day").over(days).alias("last"))
    overall = F.when(F.col("posts") > 0, F.col("tenths") / 10 / F.col("posts")).otherwise(0.0)
    return states.select("ticker", "day", "crawl_day", "posts", overall.alias("overall_score"),
                         squash(overall).alias("sentiment_index"), (F.col("crawl_day") == F.col("last")).alias("latest"))
