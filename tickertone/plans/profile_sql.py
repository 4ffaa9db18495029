"""Expected-result SQL (DuckDB dialect) for the profiling jobs, used by the tests."""

from tickertone.plans.sentiment_sql import COINS, DAY

NUMERIC_COLUMNS = ("created", "retrieved_on", "score", "ups", "downs", "upvote_ratio",
                   "num_comments", "total_awards_received", "sum_coin")
TEXT_COLUMNS = ("id", "author", "title", "selftext", "subreddit", "permalink", "link_flair_text",
                "is_video")

_NUM = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(v)::BIGINT AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM (SELECT CAST({c if c != 'sum_coin' else COINS} AS DOUBLE) AS v FROM submissions)"""
    for c in NUMERIC_COLUMNS)

DESCRIBE_NUMERIC_SQL = _NUM

_TXT = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", sum(n)::BIGINT AS count, count(*)::BIGINT AS "unique",
       arg_min(v, (-n, v)) AS top, max(n)::BIGINT AS freq
FROM (SELECT v, count(*) AS n FROM (SELECT CAST({c} AS VARCHAR) AS v FROM submissions)
      WHERE v IS NOT NULL GROUP BY v)"""
    for c in TEXT_COLUMNS)

DESCRIBE_ALL_SQL = f"""SELECT *, NULL::BIGINT AS "unique", NULL::VARCHAR AS top, NULL::BIGINT AS freq
FROM ({_NUM})
UNION ALL
SELECT "column", count, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, "unique", top, freq FROM ({_TXT})"""

TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 17::BIGINT AS columns FROM submissions"

DATE_BOUNDS_SQL = f"SELECT min({DAY}) AS first_day, max({DAY}) AS last_day FROM submissions"

DISTINCT_FLAIRS_SQL = "SELECT DISTINCT link_flair_text FROM submissions"
