"""Jobs over landed daily bars and the price topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.columns import bar_day, parse_day as parse_day_col
from tickertone.operators import prices as PR
from tickertone.schemas import BAR_MEASURES
from tickertone.session import run_folder
from tickertone.sources.tables import read_table


def _bars(spark, tables_dir):
    return read_table(spark, tables_dir, "price_bars")


def select_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar narrowed to ticker, day and close."""
    return PR.select_close(_bars(spark, tables_dir))


def parse_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's date text with its day key; unreadable text gives null."""
    return _bars(spark, tables_dir).select("ticker", "date", parse_day_col("date").alias("day"))


def price_history(spark: SparkSession, tables_dir: str, start=None, end=None,
                  tickers: Sequence[str] | None = None) -> DataFrame:
    """Distinct bars of the chosen tickers (default all) with day in [start, end]; open without bounds."""
    return PR.price_history(_bars(spark, tables_dir), start, end, tickers)


def lookback_bounds(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1095) -> DataFrame:
    """Start and end day of the price lookback; ``as_of`` defaults to the latest bar day."""
    return PR.lookback_frame(_bars(spark, tables_dir), as_of, days)


def order_by_day(spark: SparkSession, tables_dir: str, ascending: bool = True) -> DataFrame:
    """Each ticker's daily closes numbered in day order."""
    return PR.order_by_day(PR.daily_closes(_bars(spark, tables_dir)), ascending)


def daily_price_fetch(spark: SparkSession, tables_dir: str, as_of=None, days: int = 1095,
                      tickers: Sequence[str] | None = None, output_dir: str | None = None,
                      sink_format: str = "parquet", sink_options: dict | None = None) -> DataFrame:
    """Bars over the lookback, published as one JSON-array message per ticker and day, keyed by ticker.

    With a file sink the messages land in ``output_dir/price_messages``; with
    ``sink_format="kafka"`` they go to the ``price_messages`` topic.
    """
    rows = PR.fetch_bars(_bars(spark, tables_dir), as_of, days, tickers)
    bar = F.struct("date", *BAR_MEASURES)
    messages = (rows.groupBy("ticker", bar_day("date").alias("day"))
                .agg(F.sort_array(F.collect_list(bar)).alias("bars")))
    value = messages.select(F.col("ticker").cast("binary").alias("key"),
                            F.to_json("bars", {"ignoreNullFields": "false"}).cast("binary").alias("value"))
    if sink_format == "kafka":
        (value.write.format("kafka").options(**(sink_options or {}))
         .option("topic", "price_messages").save())
    else:
        out = output_dir or run_folder(spark, "daily_price_fetch")
        value.write.mode("append").format(sink_format).save(f"{out}/price_messages")
    return rows


def parse_price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price message bytes to one typed row per bar."""
    return PR.parse_price_messages(read_table(spark, tables_dir, "price_messages"), keep=())


def split_adjusted_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily close restated for the stock splits after it."""
    return PR.split_adjusted_closes(_bars(spark, tables_dir))


def audit_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and conflicting closes, splits and short histories, before a forecaster is trained on them."""
    return PR.audit_bars(_bars(spark, tables_dir))
