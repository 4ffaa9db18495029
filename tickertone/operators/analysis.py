"""Does the sentiment index lead prices? Lagged correlation with next-session returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sentiment_return_correlation(facts: DataFrame, max_lag: int = 5) -> DataFrame:
    """Per ticker and lag L in 0..max_lag, the Pearson correlation between the sentiment
    index L trading days before a session and that session's next close-to-close return.

    Rows count trading days (the facts' days). Pairs need both values, and a close of 0 has no return; the
    correlation is null when either side is constant or fewer than two pairs
    exist. A ticker's history is one window partition, bounded by the calendar.
    """
    w = Window.partitionBy("ticker").orderBy("day")
    ret = F.try_divide(F.lead("close").over(w), F.col("close")) - 1.0
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), F.lag("sentiment_index", k).over(w).alias("s"))
                     for k in range(max_lag + 1)])
    pairs = (facts.select("ticker", "day", ret.alias("ret"), lags.alias("_l"))
             .select("ticker", "ret", F.explode("_l").alias("_p"))
             .select("ticker", F.col("_p.lag").alias("lag"), F.col("_p.s").alias("s"), "ret")
             .where(F.col("s").isNotNull() & F.col("ret").isNotNull()))
    stats = pairs.groupBy("ticker", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_samp("s", "ret").alias("_c"),
        F.stddev_samp("s").alias("_ss"), F.stddev_samp("ret").alias("_sr"))
    # F.corr divides by zero when a side is constant, as the index of a company without news is.
    usable = (F.col("pairs") >= 2) & (F.col("_ss") > 0) & (F.col("_sr") > 0)
    correlation = F.try_divide("_c", F.col("_ss") * F.col("_sr"))
    return stats.select("ticker", F.col("lag").cast("int"), "pairs",
                        F.when(usable, correlation).alias("correlation"))
