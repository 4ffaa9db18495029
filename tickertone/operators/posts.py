"""Operators over the crawled post dump: dedup, filters, field shaping, keyword matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.columns import award_coins, day_text, epoch_to_day
from tickertone.schemas import SUBMISSION

SUBMISSION_FIELDS = [f.name for f in SUBMISSION.fields]
DEFAULT_SUBREDDITS = ("stocks", "investing", "wallstreetbets", "finance")


# Which crawl of a post is current: the greatest retrieved_on, then score, then
# comments. Copies tied on all three prefer non-null and greater values of the
# remaining fields, in this order, so the choice is the same on every run.
# Jobs that deduplicate a projection keep a prefix of this order, so they pick
# the same copy as a full-row dedup would.
DEDUP_PRIORITY = ("retrieved_on", "score", "num_comments", "title", "link_flair_text",
                  "all_awardings", "subreddit", "created", "ups", "total_awards_received",
                  "upvote_ratio", "is_video", "selftext", "author", "permalink", "downs")

# The fields search and message shaping need, a prefix-closed projection for dedup.
SEARCH_FIELDS = ("id",) + DEDUP_PRIORITY[:10]


def latest_submissions(subs: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row per post id (or other ``keys``): the latest crawl (greatest retrieved_on, then score, then comments).

    The row itself, its columns in order of priority, is the maximum; Spark combines copies map-side
    before the shuffle, so a post crawled many times moves once per partition.
    """
    cols = subs.columns
    first = [c for c in DEDUP_PRIORITY if c in cols]
    row = F.struct(*first, *[c for c in cols if c not in first])
    return (subs.groupBy(*keys).agg(F.max(row).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in cols]))


def filter_flair(posts: DataFrame, flair: str = "News") -> DataFrame:
    """Posts whose flair equals ``flair`` exactly (case and spaces count); null never matches."""
    return posts.where(F.col("link_flair_text") == F.lit(flair))


def filter_awarded(subs: DataFrame) -> DataFrame:
    """Posts with at least one award entry, even a free one; empty and null lists drop."""
    return subs.where(F.size("all_awardings") > 0)


def with_award_coins(subs: DataFrame, name: str = "sum_coin") -> DataFrame:
    return subs.withColumn(name, award_coins("all_awardings"))


def filter_positive_coins(subs: DataFrame) -> DataFrame:
    """Posts whose awards are worth a positive number of coins, with that value as ``sum_coin``."""
    return with_award_coins(subs).where(F.col("sum_coin") > 0)


def select_submission_fields(subs: DataFrame) -> DataFrame:
    """The analysis fields of the dump (no ``retrieved_on``) plus the award coin value."""
    keep = [c for c in SUBMISSION_FIELDS if c != "retrieved_on"]
    return subs.select(*keep, award_coins("all_awardings").alias("sum_coin"))


def to_post_message(subs: DataFrame) -> DataFrame:
    """Dump rows shaped as live post messages; ``sum_coin`` is the award *count* here."""
    return subs.select(
        "id", "title",
        day_text(epoch_to_day("created")).alias("created_date"),
        "ups", "link_flair_text",
        F.col("total_awards_received").alias("sum_coin"),
        "score",
    )


def news_columns(posts: DataFrame, ticker, keep: Sequence[str] = ()) -> DataFrame:
    """The per-company export layout: ticker, id, title, day, votes, flair, coins, score, comments."""
    return posts.select(
        F.lit(ticker).alias("ticker") if isinstance(ticker, str) else ticker.alias("ticker"),
        "id", "title",
        epoch_to_day("created").alias("day"),
        "ups", "link_flair_text",
        award_coins("all_awardings").alias("sum_coin"),
        "score", "num_comments", *keep,
    )


def extract_mentions(subs: DataFrame, name: str, code: str) -> DataFrame:
    """News posts whose title contains ``name`` or ``code`` ignoring case, with no word boundary.

    Repeated crawls are kept, as in the raw export.
    """
    title = F.lower(F.col("title"))
    hit = title.contains(name.lower()) | title.contains(code.lower())
    return news_columns(filter_flair(subs, "News").where(hit), code)


# Keyword tables up to this many rows (a few tens of bytes each) are broadcast
# to every task; larger ones are joined with a shuffle instead.
KEYWORD_BROADCAST_ROWS = 1_000_000


def keyword_profile(keywords: DataFrame) -> tuple[int, list[int]]:
    """Number of non-empty keywords and their distinct lower-cased lengths (a handful of integers)."""
    row = (keywords.select(F.length(F.lower("keyword")).alias("n")).where(F.col("n") > 0)
           .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("n")).alias("lengths"))
           .first())
    return int(row["rows"]), list(row["lengths"] or [])


def keyword_lengths(keywords: DataFrame) -> list[int]:
    """Distinct lengths of the lower-cased keywords."""
    return keyword_profile(keywords)[1]


def _keyword_side(kw: DataFrame, rows: int) -> DataFrame:
    """Broadcast the keyword side when its row count is within the limit."""
    return F.broadcast(kw) if rows <= KEYWORD_BROADCAST_ROWS else kw


def _title_grams(df: DataFrame, keys: Sequence[str], lengths: Sequence[int], title_col: str) -> DataFrame:
    """(keys..., _t, _p, _gram): every substring of the lower-cased title at the given lengths.

    Plain generators over positions and lengths stay in generated code; a
    substring that would run past the end of the title is null and never
    joins. Repeats of a keyword in one title are removed after the join by
    keeping only its first position, so nothing is shuffled to de-duplicate
    and the step is stateless on a stream.
    """
    t = F.lower(F.col(title_col))
    grams = [F.when(F.col("_p") <= F.length("_t") - n + 1, F.substring(F.col("_t"), F.col("_p"), n))
             for n in lengths]
    return (df.select(*keys, t.alias("_t")).where(F.length("_t") > 0)
            .select(*keys, "_t", F.explode(F.sequence(F.lit(1), F.length("_t"))).alias("_p"))
            .select(*keys, "_t", "_p", F.explode(F.array(*grams)).alias("_gram")))


def _first_occurrence():
    """True on the joined row of a keyword's first position in the title."""
    return F.col("_p") == F.instr(F.col("_t"), F.col("_gram"))


def match_keywords(df: DataFrame, keywords: DataFrame, keys: Sequence[str],
                   title_col: str = "title", profile: tuple[int, list[int]] | None = None) -> DataFrame:
    """Pairs (keys..., keyword, ticker), one per keyword the lower-cased title contains.

    Matching is a substring test with no word boundary ('Arc' matches
    'search'). Rather than testing every title against every keyword, each
    title is cut into its substrings at the distinct keyword lengths and
    equi-joined to the lower-cased keywords: work grows with the text, not
    with text times keywords. The keyword side is broadcast when its row
    count is within ``KEYWORD_BROADCAST_ROWS`` and shuffle-joined beyond it.
    ``keys`` are the columns carried to the output; ``profile`` may pass a
    ``keyword_profile`` computed earlier (a stream computes it once).
    """
    keys = list(keys)
    rows, lengths = profile or keyword_profile(keywords)
    kw = (keywords.select(F.lower("keyword").alias("_gram"), "keyword", "ticker")
          .where(F.length("_gram") > 0))
    if not lengths:
        return df.select(*keys, F.lit(None).cast("string").alias("keyword"),
                         F.lit(None).cast("string").alias("ticker")).where(F.lit(False))
    return (_title_grams(df, keys, lengths, title_col).join(_keyword_side(kw, rows), "_gram")
            .where(_first_occurrence())
            .select(*keys, "keyword", "ticker"))


def match_tickers(df: DataFrame, keywords: DataFrame, keys: Sequence[str],
                  title_col: str = "title", profile: tuple[int, list[int]] | None = None) -> DataFrame:
    """(keys..., ticker), one row per company the title names, however many of its keywords match.

    A (row, keyword) match is kept only when the keyword is the smallest of
    that company's keywords found in the title, so a post naming a company by
    both name and symbol counts once, without a de-duplicating shuffle. Each
    company has a handful of keywords, so the check is a short per-row scan.
    """
    keys = list(keys)
    rows, lengths = profile or keyword_profile(keywords)
    kw = (keywords.select(F.lower("keyword").alias("_gram"), "ticker")
          .where(F.length("_gram") > 0).distinct())
    if not lengths:
        return df.select(*keys, F.lit(None).cast("string").alias("ticker")).where(F.lit(False))
    names = kw.groupBy("ticker").agg(F.array_sort(F.collect_set("_gram")).alias("_names"))
    kw = kw.join(names, "ticker")
    first_found = F.element_at(F.filter("_names", lambda n: F.col("_t").contains(n)), 1)
    return (_title_grams(df, keys, lengths, title_col).join(_keyword_side(kw, rows), "_gram")
            .where(_first_occurrence() & (F.col("_gram") == first_found))
            .select(*keys, "ticker"))


def company_news(subs: DataFrame, keywords: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """News posts routed to each company they name: one row per (ticker, id), latest crawl.

    ``keep`` names further columns of the post to carry along. The posts' few columns ride through the
    keyword match, so the dump is read and deduplicated once.
    """
    fields = [*SEARCH_FIELDS, *[c for c in keep if c not in SEARCH_FIELDS]]
    news = filter_flair(latest_submissions(subs.select(*fields)), "News")
    shaped = news_columns(news, F.lit(None).cast("string"), keep).drop("ticker")
    return match_tickers(shaped, keywords, shaped.columns).select("ticker", *shaped.columns)


def _current_posts(subs: DataFrame, subreddits: Sequence[str]) -> DataFrame:
    """The current crawl of every post (over the whole dump), then only the listed forums."""
    latest = latest_submissions(subs.select(*SEARCH_FIELDS))
    return latest.where(F.col("subreddit").isin(list(subreddits)))


def search_posts(subs: DataFrame, keywords: DataFrame,
                 subreddits: Sequence[str] = DEFAULT_SUBREDDITS, limit: int = 50,
                 current: DataFrame | None = None) -> DataFrame:
    """For each listed forum and keyword, the ``limit`` best hits by score, ties by smallest id.

    The rank filter lets Spark keep only ``limit`` rows per group on each map
    task before the shuffle, so a keyword named in a third of all titles never
    sends its whole group to one task.
    """
    posts = current if current is not None else _current_posts(subs, subreddits)
    hits = match_keywords(posts, keywords, ["id", "subreddit", "title", "score"])
    w = Window.partitionBy("subreddit", "keyword").orderBy(F.desc("score"), F.asc("id"))
    return (hits.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit)
            .select("subreddit", "keyword", "id", "title", "score", "rank"))


def route_to_tickers(hits: DataFrame, keywords: DataFrame) -> DataFrame:
    """Fold keyword hits into companies: one row per distinct (ticker, id)."""
    return hits.join(keywords.select("keyword", "ticker"), "keyword").select("ticker", "id").distinct()


def collect_posts(subs: DataFrame, keywords: DataFrame,
                  subreddits: Sequence[str] = DEFAULT_SUBREDDITS, limit: int = 50) -> DataFrame:
    """Search, route to companies, and shape one live post message per (ticker, id)."""
    posts = _current_posts(subs, subreddits)
    routed = route_to_tickers(search_posts(subs, keywords, subreddits, limit, current=posts), keywords)
    return (routed.join(to_post_message(posts), "id")
            .select("ticker", "id", "title", "created_date", "ups", "link_flair_text",
                    "sum_coin", "score"))


def rank_by_upvotes(subs: DataFrame, flair: str = "DD", k: int | None = None) -> DataFrame:
    """Posts of one flair ranked by upvotes (nulls last), ties by id; optionally the top ``k``."""
    from tickertone.operators.ordering import global_row_number, top_rows

    posts = filter_flair(latest_submissions(subs.select(*SEARCH_FIELDS)), flair).select(
        "id", "title", epoch_to_day("created").alias("day"), "ups",
        award_coins("all_awardings").alias("sum_coin"))
    order = [F.desc_nulls_last("ups"), F.asc("id")]
    if k is not None:
        ranked = top_rows(posts, order, k, "rank")
    else:
        ranked = global_row_number(posts, order, "rank")
    return ranked.select(F.col("rank").cast("int"), "id", "title", "day", "ups", "sum_coin")
