"""Expected-result SQL (DuckDB dialect) for the price and live-topic jobs, used by the tests."""

from tickertone.functions.lexicon import lexicon_label_sql

BAR_DAY = "try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE"
MEASURES = ("close, high, low, open, volume, adjClose, adjHigh, adjLow, adjOpen, adjVolume, "
            "divCash, splitFactor")

SELECT_CLOSE_SQL = f"SELECT ticker, {BAR_DAY} AS day, close FROM price_bars"

PARSE_DAY_SQL = f"SELECT ticker, date, {BAR_DAY} AS day FROM price_bars"

PRICE_HISTORY_SQL = f"""SELECT ticker, {BAR_DAY} AS day, {MEASURES} FROM (
  SELECT DISTINCT * FROM price_bars) WHERE {BAR_DAY} BETWEEN DATE '2021-02-03' AND DATE '2023-12-31'"""

LOOKBACK_BOUNDS_SQL = f"""SELECT (max({BAR_DAY}) - INTERVAL 1095 DAY)::DATE AS start_day,
  max({BAR_DAY}) AS end_day FROM price_bars"""

DAILY_PRICE_FETCH_SQL = f"""WITH b AS (SELECT max({BAR_DAY}) AS as_of FROM price_bars)
SELECT DISTINCT ticker, date, {MEASURES} FROM price_bars, b
WHERE {BAR_DAY} BETWEEN (b.as_of - INTERVAL 1095 DAY)::DATE AND b.as_of"""

ORDER_BY_DAY_SQL = f"""SELECT ticker, day, close,
  row_number() OVER (PARTITION BY ticker ORDER BY day)::INTEGER AS seq FROM (
  SELECT ticker, {BAR_DAY} AS day, max(close) AS close FROM price_bars
  WHERE close IS NOT NULL AND {BAR_DAY} IS NOT NULL GROUP BY 1, 2)"""

_BAR_JSON = ('{"date":"VARCHAR","close":"DOUBLE","high":"DOUBLE","low":"DOUBLE","open":"DOUBLE",'
             '"volume":"DOUBLE","adjClose":"DOUBLE","adjHigh":"DOUBLE","adjLow":"DOUBLE",'
             '"adjOpen":"DOUBLE","adjVolume":"DOUBLE","divCash":"DOUBLE","splitFactor":"DOUBLE"}')

PRICE_BARS_PARSED = f"""
m AS (SELECT "partition", "offset", "timestamp", decode(key) AS ticker, decode(value) AS v
      FROM price_messages),
a AS (SELECT "partition", "offset", "timestamp", ticker,
             json_transform(CASE WHEN json_type(v) = 'ARRAY' THEN v ELSE '[' || v || ']' END,
                            '[{_BAR_JSON}]') AS bars
      FROM m WHERE json_valid(v) AND json_type(v) IN ('ARRAY', 'OBJECT')),
parsed AS (SELECT "partition", "offset", "timestamp", i::INTEGER AS position, ticker,
                  bars[i + 1].date AS date, bars[i + 1].close AS close, bars[i + 1].high AS high,
                  bars[i + 1].low AS low, bars[i + 1].open AS open, bars[i + 1].volume AS volume,
                  bars[i + 1].adjClose AS adjClose, bars[i + 1].adjHigh AS adjHigh,
                  bars[i + 1].adjLow AS adjLow, bars[i + 1].adjOpen AS adjOpen,
                  bars[i + 1].adjVolume AS adjVolume, bars[i + 1].divCash AS divCash,
                  bars[i + 1].splitFactor AS splitFactor
           FROM a, range(len(a.bars)) r(i))"""

PARSE_PRICE_MESSAGES_SQL = f"""WITH {PRICE_BARS_PARSED}
SELECT "partition", "offset", position, ticker, date, {MEASURES} FROM parsed"""

_INT = "CASE WHEN json_type(v, '$.{f}') IN ('BIGINT', 'UBIGINT') THEN json_extract(v, '$.{f}')::BIGINT END"
_TXT = "CASE WHEN json_type(v, '$.{f}') = 'VARCHAR' THEN json_extract_string(v, '$.{f}') END"

POSTS_PARSED = f"""
pm AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM post_messages),
posts AS (SELECT "partition", "offset", "timestamp",
                 {_TXT.format(f='title')} AS title, {_TXT.format(f='created_date')} AS created_date,
                 {_INT.format(f='ups')} AS ups, {_TXT.format(f='link_flair_text')} AS link_flair_text,
                 {_INT.format(f='sum_coin')} AS sum_coin, {_INT.format(f='score')} AS score,
                 {_TXT.format(f='id')} AS id, {_TXT.format(f='ticker')} AS ticker
          FROM pm WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
valid AS (SELECT *,
                 0.4::DOUBLE * coalesce(ups, 0) + 0.3::DOUBLE * coalesce(sum_coin, 0)
                 + 0.3::DOUBLE * coalesce(score, 0) AS engagement,
                 {lexicon_label_sql('title')} AS sentiment
          FROM posts WHERE title IS NOT NULL),
live AS (SELECT *, CASE sentiment WHEN 'negative' THEN -engagement WHEN 'neutral' THEN 0.0
                        ELSE engagement END AS signed_score FROM valid)"""

PARSE_POST_MESSAGES_SQL = f"""WITH {POSTS_PARSED}
SELECT "partition", "offset", title, created_date, ups, link_flair_text, sum_coin, score, id, ticker
FROM posts"""

ENGAGEMENT_LIVE_SQL = f'WITH {POSTS_PARSED} SELECT "partition", "offset", engagement FROM live'

SIGNED_SCORE_LIVE_SQL = f'WITH {POSTS_PARSED} SELECT "partition", "offset", sentiment, signed_score FROM live'

GLOBAL_MEAN_SCORE_SQL = f"""WITH {POSTS_PARSED}
SELECT avg(signed_score) AS overall_score, count(*)::BIGINT AS records FROM live"""

SOUND_BARS = f"""bars AS (SELECT ticker, {BAR_DAY} AS day, CASE WHEN NOT isnan(close) THEN close END AS close, splitFactor
                  FROM price_bars WHERE {BAR_DAY} IS NOT NULL)"""

SPLIT_ADJUSTED_CLOSES_SQL = f"""WITH {SOUND_BARS},
days AS (SELECT ticker, day, max(close) AS close,
                coalesce(max(splitFactor) FILTER (splitFactor > 0 AND NOT isnan(splitFactor)), 1) AS factor
         FROM bars GROUP BY 1, 2),
later AS (SELECT *, coalesce(product(factor) OVER (PARTITION BY ticker ORDER BY day DESC
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS later_factor FROM days)
SELECT ticker, day, close, later_factor, close / later_factor AS adjusted_close FROM later WHERE close IS NOT NULL"""

AUDIT_PRICE_BARS_SQL = f"""WITH {SOUND_BARS},
days AS (SELECT ticker, day, max(close) AS close, count(DISTINCT close) AS closes,
                bool_or(splitFactor IS NOT NULL AND splitFactor <> 1) AS split FROM bars GROUP BY 1, 2),
spans AS (SELECT ticker, min(day) AS lo, max(day) AS hi, count(close) AS n FROM days GROUP BY ticker),
told AS (
  SELECT s.ticker, d.day, 'missing_close' AS problem FROM spans s JOIN (SELECT DISTINCT day FROM days) d ON d.day BETWEEN lo AND hi
  WHERE NOT EXISTS (SELECT 1 FROM days c WHERE c.ticker = s.ticker AND c.day = d.day AND c.close IS NOT NULL)
  UNION ALL SELECT ticker, day, 'conflicting_close' FROM days WHERE closes > 1
  UNION ALL SELECT ticker, day, 'split' FROM days WHERE split
  UNION ALL SELECT ticker, hi, 'short_history' FROM spans WHERE n < 31)
SELECT t.ticker, t.day, problem, d.close,
       (SELECT arg_max(e.close, e.day) FROM days e WHERE e.ticker = t.ticker AND e.day < t.day AND e.close IS NOT NULL) AS previous_close
FROM told t LEFT JOIN days d ON d.ticker = t.ticker AND d.day = t.day"""
