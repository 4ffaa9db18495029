"""Jobs building the historical sentiment index and the model's daily facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.columns import engagement_historical, epoch_to_day, signed_historical
from tickertone.functions.lexicon import with_labels
from tickertone.operators import posts as P
from tickertone.operators import prices as PR
from tickertone.operators import sentiment as S
from tickertone.operators.revisions import LEDGER, crawl_entries, index_revisions
from tickertone.session import run_folder
from tickertone.sources.files import read_ticker_csv as read_csv_sets
from tickertone.sources.files import write_ticker_csv as write_csv_sets
from tickertone.sources.tables import read_table
from tickertone.streaming.store import ensure_log, read_log, write_batch


def _subs(spark, tables_dir):
    return read_table(spark, tables_dir, "submissions")


def _keywords(spark, tables_dir):
    return read_table(spark, tables_dir, "keywords")


def historical_sentiment_index(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                               classifier=None, start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """Zero-filled daily sentiment index per ticker over a fixed calendar.

    Writes ``daily_sentiment`` (Parquet, sorted by ticker and day) and one
    headered CSV set per ticker below ``output_dir``, and returns the written
    table, so later steps start from stored rows rather than the lineage.
    """
    index = S.historical_index(_subs(spark, tables_dir), _keywords(spark, tables_dir),
                               classifier, start, end)
    out = output_dir or run_folder(spark, "historical_sentiment_index")
    index.sortWithinPartitions("ticker", "day").write.parquet(f"{out}/daily_sentiment")
    daily = spark.read.schema(schemas.DAILY_SENTIMENT).parquet(f"{out}/daily_sentiment")
    write_csv_sets(daily, f"{out}/daily_sentiment_csv", sort_cols=["day"])
    return daily


def facts_frame(spark: SparkSession, tables_dir: str, classifier=None,
                start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """Daily facts: the historical index inner-joined with daily closes on (ticker, day)."""
    index = S.historical_index(_subs(spark, tables_dir), _keywords(spark, tables_dir),
                               classifier, start, end)
    closes = PR.daily_closes(read_table(spark, tables_dir, "price_bars"))
    return index.join(closes, ["ticker", "day"]).select("ticker", "day", "close", "sentiment_index")


def sentiment_price_facts(spark: SparkSession, tables_dir: str, classifier=None,
                          start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """For each ticker and trading day, the news sentiment index and the close."""
    return facts_frame(spark, tables_dir, classifier, start, end)


def company_news_extract(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """News posts per company they name, exported as one headered CSV set per ticker, newest first."""
    news = P.company_news(_subs(spark, tables_dir), _keywords(spark, tables_dir))
    out = output_dir or run_folder(spark, "company_news_extract")
    write_csv_sets(news, f"{out}/company_news_csv", sort_cols=[F.desc("day"), "id"])
    return news


def daily_mean_score(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """Mean signed engagement per company and day over news posts, with the post count."""
    scored = S.scored_news(_subs(spark, tables_dir), _keywords(spark, tables_dir), classifier)
    return S.daily_mean_score(scored)


def sentiment_revisions(spark: SparkSession, tables_dir: str, output_dir: str | None = None, classifier=None,
                        through: dt.date | None = None) -> DataFrame:
    """The daily sentiment index after every crawl day that changed it, so a backtest sees only what was known then.

    Posts crawled up to the day ``through`` (by default all) are taken in. ``output_dir`` keeps a ledger of changes: a later
    run with the same folder scores only rows of later crawl days. Give whole crawl days, and a new folder
    when keywords or classifier change.
    """
    ledger = f"{output_dir or run_folder(spark, 'sentiment_revisions')}/ledger"
    ensure_log(spark, ledger, LEDGER)
    earlier = read_log(spark, ledger, LEDGER)
    crawl_day = epoch_to_day("retrieved_on")
    taken = earlier.agg(F.max("crawl_day")).first()[0]
    subs = _subs(spark, tables_dir)
    for bound in [crawl_day > taken] * (taken is not None) + [crawl_day <= through] * (through is not None):
        subs = subs.where(bound)
    write_batch(crawl_entries(subs, _keywords(spark, tables_dir), earlier, classifier), ledger)
    return index_revisions(read_log(spark, ledger, LEDGER))


def squash_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mean score squashed into (-1, 1)."""
    return S.squash_daily(daily_mean_score(spark, tables_dir))


def fill_calendar(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Daily scores zero-filled over each ticker's own first-to-last active day."""
    return S.fill_calendar(daily_mean_score(spark, tables_dir), start, end)


def zero_score_share(spark: SparkSession, tables_dir: str, classifier=None,
                     start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """Percent of calendar days whose daily score is zero, per company."""
    index = S.historical_index(_subs(spark, tables_dir), _keywords(spark, tables_dir),
                               classifier, start, end)
    return S.zero_score_share(index)


def classify_sentiment(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """One label per post id (latest crawl) with a non-null title."""
    return S.classify_posts(_subs(spark, tables_dir), classifier)


def signed_score_historical(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """Per (ticker, id) of the company news export: label and training-time signed score."""
    news = P.company_news(_subs(spark, tables_dir), _keywords(spark, tables_dir))
    labelled = with_labels(news, classifier)
    e = engagement_historical("score", "sum_coin", "num_comments")
    return labelled.select("ticker", "id", "sentiment",
                           signed_historical(e, F.col("sentiment")).alias("signed_score"))


def label_counts(spark: SparkSession, tables_dir: str, classifier=None) -> DataFrame:
    """Posts per company and sentiment label, over the company news export."""
    news = P.company_news(_subs(spark, tables_dir), _keywords(spark, tables_dir))
    return S.label_counts(with_labels(news, classifier))


def update_matched_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closes with the sentiment of the same ticker-day set where a score exists.

    A left join keeps every fact row and inserts none; rerunning gives the same rows.
    """
    facts = PR.daily_closes(read_table(spark, tables_dir, "price_bars"))
    scores = S.squash_daily(daily_mean_score(spark, tables_dir))
    return apply_scores(facts, scores)


def apply_scores(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Set ``sentiment_index`` on existing (ticker, day) rows of ``facts``; never insert."""
    base = facts.drop("sentiment_index") if "sentiment_index" in facts.columns else facts
    return (base.join(scores.select("ticker", "day", "sentiment_index"), ["ticker", "day"], "left")
            .select("ticker", "day", "close", "sentiment_index"))



def write_ticker_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     classifier=None, start=S.DEFAULT_START, end=S.DEFAULT_END) -> DataFrame:
    """Write the daily sentiment index as one headered CSV set per ticker and read the sets back."""
    index = S.historical_index(_subs(spark, tables_dir), _keywords(spark, tables_dir),
                               classifier, start, end)
    out = output_dir or run_folder(spark, "write_ticker_csv")
    write_csv_sets(index, f"{out}/daily_sentiment_csv", sort_cols=["day"])
    return read_csv_sets(spark, f"{out}/daily_sentiment_csv", schemas.DAILY_SENTIMENT)
