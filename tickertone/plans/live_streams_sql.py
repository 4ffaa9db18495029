"""Expected-result SQL (DuckDB dialect) for the streaming jobs' final tables, used by the tests."""

from tickertone.plans.prices_sql import POSTS_PARSED, PRICE_BARS_PARSED, SOUND_BARS

READ_MESSAGE_STREAM_SQL = """SELECT topic, "partition", "offset",
  timezone('UTC', "timestamp") AS "timestamp", decode(value) AS value FROM post_messages"""

PRICE_CANDIDATES = PRICE_BARS_PARSED + """,
cands AS (SELECT ticker, try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS day, close,
                 "timestamp", "partition", "offset"
          FROM parsed WHERE ticker IS NOT NULL AND close IS NOT NULL
            AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL),
facts AS (SELECT ticker, day, arg_max(close, ("timestamp", "partition", "offset")) AS close
          FROM cands GROUP BY ticker, day)"""

APPEND_PRICE_STREAM_SQL = f'WITH {PRICE_CANDIDATES} SELECT ticker, day, close, "partition", "offset" FROM cands'

LIVE_PRICE_INGEST_SQL = f"WITH {PRICE_CANDIDATES} SELECT ticker, day, close FROM facts"

STREAM_RUNNING_SENTIMENT_SQL = f"""WITH {POSTS_PARSED}
SELECT avg(signed_score) AS overall_score, 2 / (1 + exp(-avg(signed_score))) - 1 AS sentiment_index,
       count(*)::BIGINT AS records FROM live"""

ROUTED_LIVE = POSTS_PARSED + """,
dated AS (SELECT *, try_strptime(created_date, '%Y-%m-%d')::DATE AS day FROM live),
routed AS (
  SELECT ticker, day, signed_score FROM dated WHERE ticker IS NOT NULL AND day IS NOT NULL
  UNION ALL
  SELECT m.ticker, d.day, d.signed_score FROM dated d
  JOIN (SELECT DISTINCT d2."partition", d2."offset", k.ticker FROM dated d2 JOIN keywords k
        ON d2.ticker IS NULL AND length(k.keyword) > 0
           AND contains(lower(d2.title), lower(k.keyword))) m
    ON d."partition" = m."partition" AND d."offset" = m."offset"
  WHERE d.ticker IS NULL AND d.day IS NOT NULL),
daily AS (SELECT ticker, day, avg(signed_score) AS overall_score, count(*)::BIGINT AS records
          FROM routed GROUP BY ticker, day)"""

STREAM_DAILY_SENTIMENT_SQL = f"""WITH {ROUTED_LIVE}
SELECT ticker, day, overall_score, 2 / (1 + exp(-overall_score)) - 1 AS sentiment_index, records
FROM daily"""

LIVE_SENTIMENT_UPDATE_SQL = f"""WITH {PRICE_CANDIDATES}, {ROUTED_LIVE}
SELECT f.ticker, f.day, f.close, 2 / (1 + exp(-d.overall_score)) - 1 AS sentiment_index
FROM facts f LEFT JOIN daily d USING (ticker, day)"""

LAND_LIVE_POSTS_SQL = f"""WITH {POSTS_PARSED},
named AS (SELECT *, CASE WHEN id IS NULL THEN title END AS t, CASE WHEN id IS NULL THEN created_date END AS d,
                 ("timestamp", "partition", "offset") AS place FROM valid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, t, d ORDER BY place DESC) AS last,
                  row_number() OVER (PARTITION BY id, t, d ORDER BY place) AS first FROM named)
SELECT id, max(title) FILTER (last = 1) AS title, max(created_date) FILTER (last = 1) AS created_date,
       max(ups) FILTER (last = 1) AS ups, max(link_flair_text) FILTER (last = 1) AS link_flair_text,
       max(sum_coin) FILTER (last = 1) AS sum_coin, max(score) FILTER (last = 1) AS score, max(ups) FILTER (first = 1) AS first_ups,
       timezone('UTC', min("timestamp")) AS first_seen, timezone('UTC', max("timestamp")) AS last_seen, count(*)::BIGINT AS deliveries
FROM ranked GROUP BY id, t, d"""

BACKFILL_DAILY_FACTS_SQL = f"""WITH {PRICE_CANDIDATES}, {SOUND_BARS},
landed AS (SELECT ticker, day, max(close) AS bar_close FROM bars WHERE close IS NOT NULL GROUP BY 1, 2),
live AS (SELECT ticker, day, close AS live_close FROM facts)
SELECT ticker, day, coalesce(live_close, bar_close) AS close, live_close, bar_close,
       CASE WHEN live_close IS NULL THEN 'bar_only' WHEN bar_close IS NULL THEN 'live_only'
            WHEN live_close = bar_close THEN 'equal' ELSE 'differs' END AS status
FROM live FULL JOIN landed USING (ticker, day)"""
