"""Expected-result SQL (DuckDB dialect) for the sentiment jobs, used by the tests.

Each constant states what one job returns, over views named after the input
tables. The default lexicon classifier is inlined as a SQL expression.
"""

from tickertone.functions.lexicon import lexicon_label_sql
from tickertone.operators.posts import DEDUP_PRIORITY

# Award coin value, UTC day of ``created`` and training-time engagement.
COINS = "coalesce(list_sum(list_transform(all_awardings, lambda a: a.coin_price * a.count)), 0)"
DAY = "(DATE '1970-01-01' + CAST(floor(created / 86400) AS INTEGER))"
ENGAGEMENT = f"(0.4::DOUBLE * score + 0.3::DOUBLE * {COINS} + 0.3::DOUBLE * num_comments)"
LABEL = lexicon_label_sql("title")
# The current crawl of a post: greatest first on each field, nulls smallest.
DEDUP_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in DEDUP_PRIORITY)

LATEST_NEWS = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY {DEDUP_ORDER}) AS rn
    FROM submissions) WHERE rn = 1 AND link_flair_text = 'News'),
routed AS (
  SELECT DISTINCT k.ticker, p.id FROM latest p
  JOIN keywords k ON length(k.keyword) > 0 AND contains(lower(p.title), lower(k.keyword)))"""

SCORED_NEWS = LATEST_NEWS + f""",
scored AS (
  SELECT r.ticker, l.id, l.day, l.sentiment, l.e AS engagement,
         CASE WHEN l.sentiment = 'negative' THEN -l.e ELSE l.e END AS signed_score
  FROM (SELECT id, {DAY} AS day, {ENGAGEMENT} AS e, {LABEL} AS sentiment FROM latest) l
  JOIN routed r USING (id))"""

DAILY_MEAN_SCORE_SQL = f"""WITH {SCORED_NEWS}
SELECT ticker, day, avg(signed_score) AS overall_score, count(*)::BIGINT AS posts
FROM scored GROUP BY ticker, day"""

SQUASH_SCORE_SQL = f"""WITH {SCORED_NEWS}
SELECT ticker, day, avg(signed_score) AS overall_score,
       2 / (1 + exp(-avg(signed_score))) - 1 AS sentiment_index
FROM scored GROUP BY ticker, day"""

HISTORICAL_INDEX = SCORED_NEWS + """,
daily AS (SELECT ticker, day, avg(signed_score) AS s FROM scored
          WHERE day BETWEEN DATE '2021-02-03' AND DATE '2023-12-31' GROUP BY ticker, day),
cal AS (SELECT t.ticker, CAST(r.d AS DATE) AS day
        FROM (SELECT DISTINCT ticker FROM keywords) t,
             range(DATE '2021-02-03', DATE '2024-01-01', INTERVAL 1 DAY) r(d)),
idx AS (SELECT c.ticker, c.day, coalesce(d.s, 0.0) AS overall_score,
               2 / (1 + exp(-coalesce(d.s, 0.0))) - 1 AS sentiment_index
        FROM cal c LEFT JOIN daily d USING (ticker, day))"""

HISTORICAL_SENTIMENT_INDEX_SQL = f"WITH {HISTORICAL_INDEX} SELECT * FROM idx"

ZERO_SCORE_SHARE_SQL = f"""WITH {HISTORICAL_INDEX}
SELECT ticker, 100.0 * count_if(overall_score = 0) / count(*) AS zero_share FROM idx GROUP BY ticker"""

DAILY_CLOSES = """
closes AS (
  SELECT ticker, try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE AS day, max(close) AS close
  FROM price_bars WHERE close IS NOT NULL
    AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
  GROUP BY 1, 2)"""

SENTIMENT_PRICE_FACTS_SQL = f"""WITH {HISTORICAL_INDEX}, {DAILY_CLOSES}
SELECT i.ticker, i.day, c.close, i.sentiment_index FROM idx i JOIN closes c USING (ticker, day)"""

COMPANY_NEWS_EXTRACT_SQL = f"""WITH {LATEST_NEWS}
SELECT r.ticker, l.id, l.title, {DAY} AS day, l.ups, l.link_flair_text,
       {COINS}::BIGINT AS sum_coin, l.score, l.num_comments
FROM latest l JOIN routed r USING (id)"""

FILL_CALENDAR_SQL = f"""WITH {SCORED_NEWS},
daily AS (SELECT ticker, day, avg(signed_score) AS s FROM scored GROUP BY ticker, day),
spans AS (SELECT ticker, min(day) AS lo, max(day) AS hi FROM daily GROUP BY ticker),
cal AS (SELECT ticker, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
        FROM spans)
SELECT c.ticker, c.day, coalesce(d.s, 0.0) AS overall_score,
       2 / (1 + exp(-coalesce(d.s, 0.0))) - 1 AS sentiment_index
FROM cal c LEFT JOIN daily d USING (ticker, day)"""

CLASSIFY_SENTIMENT_SQL = f"""
SELECT id, {LABEL} AS sentiment FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY {DEDUP_ORDER}) AS rn
  FROM submissions) WHERE rn = 1 AND title IS NOT NULL"""

SIGNED_SCORE_HISTORICAL_SQL = f"""WITH {LATEST_NEWS}
SELECT r.ticker, l.id, {LABEL} AS sentiment,
       CASE WHEN {LABEL} = 'negative' THEN -{ENGAGEMENT} ELSE {ENGAGEMENT} END AS signed_score
FROM latest l JOIN routed r USING (id)"""

LABEL_COUNTS_SQL = f"""WITH {LATEST_NEWS}
SELECT r.ticker, {LABEL} AS sentiment, count(*)::BIGINT AS posts
FROM latest l JOIN routed r USING (id) GROUP BY 1, 2"""

UPDATE_MATCHED_SCORES_SQL = f"""WITH {SCORED_NEWS}, {DAILY_CLOSES},
daily AS (SELECT ticker, day, 2 / (1 + exp(-avg(signed_score))) - 1 AS si
          FROM scored GROUP BY ticker, day)
SELECT c.ticker, c.day, c.close, d.si AS sentiment_index
FROM closes c LEFT JOIN daily d USING (ticker, day)"""

# Builds the whole state after every crawl day anew; the job only adds and takes back what changed.
SENTIMENT_REVISIONS_SQL = f"""WITH crawls AS (
  SELECT id, crawl_day, title, link_flair_text = 'News' AS news, {DAY} AS day,
         CASE WHEN {LABEL} = 'negative' THEN -{ENGAGEMENT} ELSE {ENGAGEMENT} END AS e
  FROM (SELECT *, DATE '1970-01-01' + CAST(floor(retrieved_on / 86400) AS INTEGER) AS crawl_day FROM submissions)
  QUALIFY row_number() OVER (PARTITION BY id, crawl_day ORDER BY {DEDUP_ORDER}) = 1),
counted AS (SELECT DISTINCT c.id, c.crawl_day, c.day, c.e, k.ticker FROM crawls c
            JOIN keywords k ON c.news AND length(k.keyword) > 0 AND contains(lower(c.title), lower(k.keyword))),
states AS (SELECT d.crawl_day AS after, c.id, max(c.crawl_day) AS crawl_day
           FROM (SELECT DISTINCT crawl_day FROM crawls) d JOIN crawls c ON c.crawl_day <= d.crawl_day GROUP BY ALL),
totals AS (SELECT s.after AS crawl_day, c.ticker, c.day, count(*) AS posts, avg(c.e) AS score
           FROM states s JOIN counted c USING (id, crawl_day) GROUP BY ALL),
arrivals AS (SELECT id, crawl_day, lag(crawl_day) OVER (PARTITION BY id ORDER BY crawl_day) AS before FROM crawls),
touched AS (SELECT DISTINCT c.ticker, c.day, a.crawl_day FROM arrivals a
            JOIN counted c ON c.id = a.id AND c.crawl_day IN (a.crawl_day, a.before))
SELECT ticker, day, crawl_day, coalesce(posts, 0)::BIGINT AS posts, coalesce(score, 0) AS overall_score,
       2 / (1 + exp(-coalesce(score, 0))) - 1 AS sentiment_index,
       crawl_day = max(crawl_day) OVER (PARTITION BY ticker, day) AS latest
FROM touched LEFT JOIN totals USING (ticker, day, crawl_day)"""
