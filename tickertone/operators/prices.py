"""Operators over daily price bars and price messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.columns import bar_day, json_kind, json_value
from tickertone.schemas import BAR, BAR_MEASURES


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def select_close(bars: DataFrame) -> DataFrame:
    """Narrow bars to ticker, day and close; every row kept."""
    return bars.select("ticker", bar_day("date").alias("day"), "close")


def with_sound_closes(bars: DataFrame) -> DataFrame:
    """Bars whose close is null where it was not a number."""
    return bars.withColumn("close", F.when(~F.isnan("close"), F.col("close")))


def daily_closes(bars: DataFrame) -> DataFrame:
    """One close per ticker and day: null closes drop; several different closes take the largest."""
    return (select_close(bars)
            .where(F.col("close").isNotNull() & F.col("day").isNotNull())
            .groupBy("ticker", "day").agg(F.max("close").alias("close")))


def _date_text_range(bars: DataFrame, start, end) -> DataFrame:
    """Restrict bars to days in [start, end]; a bound of None is open. The text comparison reaches the
    Parquet scan; the exact day test then drops anything the text range let through."""
    day = bar_day("date")
    if start is not None:
        bars = bars.where((F.col("date") >= as_date(start).isoformat()) & (day >= F.lit(as_date(start))))
    if end is not None:
        after = (as_date(end) + dt.timedelta(days=1)).isoformat()
        bars = bars.where((F.col("date") < after) & (day <= F.lit(as_date(end))))
    return bars


def price_history(bars: DataFrame, start=None, end=None, tickers: Sequence[str] | None = None) -> DataFrame:
    """Distinct bars of the chosen tickers with day in [start, end], with their day key."""
    if tickers is not None:
        bars = bars.where(F.col("ticker").isin(list(tickers)))
    rows = _date_text_range(bars, start, end).dropDuplicates()
    return rows.select("ticker", bar_day("date").alias("day"), *BAR_MEASURES)


def lookback_bounds(as_of, days: int = 1095) -> tuple[dt.date, dt.date]:
    """Start and end day of a lookback of ``days`` calendar days ending at ``as_of``."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def latest_bar_day(bars: DataFrame) -> DataFrame:
    """One row holding the latest readable bar day."""
    return bars.agg(F.max(bar_day("date")).alias("as_of"))


def lookback_frame(bars: DataFrame, as_of=None, days: int = 1095) -> DataFrame:
    """One row: start_day and end_day of the lookback; ``as_of`` defaults to the latest bar day."""
    base = latest_bar_day(bars) if as_of is None else bars.sparkSession.range(1).select(
        F.lit(as_date(as_of)).alias("as_of"))
    return base.select(F.date_sub("as_of", days).alias("start_day"), F.col("as_of").alias("end_day"))


def fetch_bars(bars: DataFrame, as_of=None, days: int = 1095,
               tickers: Sequence[str] | None = None) -> DataFrame:
    """Bars with day in the lookback ending at ``as_of``, all source fields, exact repeats once."""
    if tickers is not None:
        bars = bars.where(F.col("ticker").isin(list(tickers)))
    if as_of is not None:
        start, end = lookback_bounds(as_of, days)
        rows = _date_text_range(bars, start, end)
    else:
        bounds = lookback_frame(bars, None, days)
        day = bar_day("date")
        rows = (bars.join(F.broadcast(bounds), day.between(F.col("start_day"), F.col("end_day")))
                .select(*bars.columns))
    return rows.dropDuplicates().select("ticker", "date", *BAR_MEASURES)


def order_by_day(closes: DataFrame, ascending: bool = True) -> DataFrame:
    """Number each ticker's days 1, 2, ... from the oldest (or newest) as ``seq``."""
    order = F.asc("day") if ascending else F.desc("day")
    w = Window.partitionBy("ticker").orderBy(order)
    return closes.withColumn("seq", F.row_number().over(w).cast("int"))


def exploded_bars(messages: DataFrame, *columns) -> DataFrame:
    """``columns`` with position and bar of every element of the messages' JSON arrays; a bare object is position 0.

    An element that is no bar object gives a bar of nulls, so it does not take its neighbours along.
    """
    held = messages.select(*columns, json_value().alias("_held"))
    elements = F.when(json_kind("_held").startswith("OBJECT"), F.array("_held")).otherwise(
        F.try_variant_get("_held", "$", "array<variant>"))
    names = [c for c in held.columns if c != "_held"]
    return (held.select(*names, F.posexplode(elements).alias("position", "_element"))
            .select(*names, F.col("position").cast("int"), F.from_json(F.to_json("_element"), BAR).alias("bar")))


def parse_price_messages(messages: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Price message bytes to one row per bar.

    A value may hold a JSON array of bars or one bare bar object; ``[]``, broken and
    empty values give no row. ``ticker`` is the message key as text, ``position``
    the bar's index in its message. ``keep`` names message columns carried along
    (such as the send time).
    """
    extra = [c for c in keep if c in messages.columns]
    return (exploded_bars(messages, "partition", "offset", *extra, F.col("key").cast("string").alias("ticker"))
            .select("partition", "offset", "position", "ticker", *extra, F.col("bar.date").alias("date"),
                    *[F.col("bar")[m].alias(m) for m in BAR_MEASURES]))


def split_adjusted_closes(bars: DataFrame) -> DataFrame:
    """Closes restated for later stock splits: (ticker, day, close, later_factor, adjusted_close).

    A day's close is divided by the split factors of all later days of the ticker. A day's factor is the
    largest positive one of its bars, also of bars without a close, and 1 without any, so
    repeated bars count once. The day of a split already trades at the new price.
    """
    factor = F.when((F.col("splitFactor") > 0) & ~F.isnan("splitFactor"), F.col("splitFactor"))
    days = (with_sound_closes(bars).select("ticker", bar_day("date").alias("day"), "close", factor.alias("factor"))
            .where(F.col("day").isNotNull()).groupBy("ticker", "day")
            .agg(F.max("close").alias("close"), F.coalesce(F.max("factor"), F.lit(1.0)).alias("factor")))
    later = Window.partitionBy("ticker").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("later_factor", F.coalesce(F.product("factor").over(later), F.lit(1.0)))
            .where(F.col("close").isNotNull())
            .select("ticker", "day", "close", "later_factor", (F.col("close") / F.col("later_factor")).alias("adjusted_close")))


SHORTEST_HISTORY = 31  # days with a close: a window of 30 and its target


def audit_bars(bars: DataFrame, shortest: int = SHORTEST_HISTORY) -> DataFrame:
    """What would spoil a ticker's price series: (ticker, day, problem, close, previous_close), no rows for sound days.

    * missing_close: a session between the ticker's first and last bar day without a close. Sessions are
      the days on which any ticker has a bar;
    * conflicting_close: a day with several different closes;
    * split: a day with a split factor other than 1;
    * short_history: fewer than ``shortest`` days with a close, told on the last bar day.

    ``close`` is the day's largest, ``previous_close`` that of the latest earlier day with one. Missing sessions
    are made only where two neighbouring bar days leave a gap, so the work grows with the bars and the gaps.
    """
    days = (with_sound_closes(bars).select("ticker", bar_day("date").alias("day"), "close", "splitFactor")
            .where(F.col("day").isNotNull()).groupBy("ticker", "day")
            .agg(F.max("close").alias("close"), (F.min("close") < F.max("close")).alias("conflicting"),
                 F.coalesce(F.bool_or(F.col("splitFactor") != 1), F.lit(False)).alias("split")))
    whole = Window.partitionBy("ticker")
    ordered = whole.orderBy("day")
    days = (days.withColumns({
        "previous_close": F.last("close", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)),
        "next_day": F.lead("day").over(ordered),
        "closes": F.count("close").over(whole)}))
    problems = F.array_compact(F.array(
        F.when(F.col("close").isNull(), "missing_close"), F.when(F.col("conflicting"), "conflicting_close"),
        F.when(F.col("split"), "split"),
        F.when(F.col("next_day").isNull() & (F.col("closes") < shortest), "short_history")))
    told = days.select("ticker", "day", F.explode(problems).alias("problem"), "close", "previous_close")
    between = F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))
    gaps = (days.where(F.datediff("next_day", "day") > 1)
            .select("ticker", F.explode(between).alias("day"), F.lit("missing_close").alias("problem"),
                    F.lit(None).cast("double").alias("close"), F.coalesce("close", "previous_close").alias("previous_close")))
    sessions = days.select("day").distinct()
    return told.unionByName(gaps.join(sessions, "day", "left_semi").select(*told.columns))
