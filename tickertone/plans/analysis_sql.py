"""Expected-result SQL (DuckDB dialect) for the analysis jobs, used by the tests."""

from tickertone.plans.prices_sql import SPLIT_ADJUSTED_CLOSES_SQL
from tickertone.plans.sentiment_sql import (
    DAILY_CLOSES,
    DAY,
    ENGAGEMENT,
    HISTORICAL_INDEX,
    LABEL,
    LATEST_NEWS,
    SCORED_NEWS,
)

SENTIMENT_RETURN_CORRELATION_SQL = f"""WITH {HISTORICAL_INDEX}, {DAILY_CLOSES},
facts AS (SELECT i.ticker, i.day, c.close, i.sentiment_index FROM idx i JOIN closes c USING (ticker, day)),
seq AS (SELECT ticker, day, lead(close) OVER w / nullif(close, 0) - 1.0 AS ret,
               [lag(sentiment_index, 0) OVER w, lag(sentiment_index, 1) OVER w,
                lag(sentiment_index, 2) OVER w, lag(sentiment_index, 3) OVER w,
                lag(sentiment_index, 4) OVER w, lag(sentiment_index, 5) OVER w] AS s
        FROM facts WINDOW w AS (PARTITION BY ticker ORDER BY day)),
pairs AS (SELECT ticker, (g.k)::INTEGER AS lag, s[g.k + 1] AS s, ret
          FROM seq, range(6) g(k) WHERE s[g.k + 1] IS NOT NULL AND ret IS NOT NULL)
SELECT ticker, lag, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(s) > 0 AND stddev_samp(ret) > 0 THEN corr(s, ret) END
         AS correlation
FROM pairs GROUP BY ticker, lag"""


AUTHOR_INFLUENCE_SQL = f"""WITH {LATEST_NEWS},
news AS (SELECT r.ticker, l.id, {DAY} AS day, nullif(l.author, '[deleted]') AS author, abs({ENGAGEMENT}) AS weight
         FROM latest l JOIN routed r USING (id)),
totals AS (SELECT ticker, count(*) AS n, sum(weight) AS w FROM news GROUP BY ticker)
SELECT ticker, author, count(*)::BIGINT AS posts, count(DISTINCT day)::BIGINT AS active_days,
       count(*) / any_value(n) AS post_share, CASE WHEN any_value(w) <> 0 THEN sum(weight) / any_value(w) END AS weight_share
FROM news JOIN totals USING (ticker) WHERE author IS NOT NULL GROUP BY ticker, author"""

TRAINING_SERVING_SKEW_SQL = f"""WITH {LATEST_NEWS},
news AS (SELECT r.ticker, {DAY} AS day, {LABEL} AS label, {ENGAGEMENT} AS trained,
                0.4::DOUBLE * coalesce(ups, 0) + 0.3::DOUBLE * coalesce(total_awards_received, 0)
                + 0.3::DOUBLE * coalesce(score, 0) AS served
         FROM latest l JOIN routed r USING (id)),
days AS (SELECT ticker, day, count(*) AS posts,
                tanh(avg(CASE label WHEN 'negative' THEN -trained ELSE trained END) / 2) AS t,
                tanh(avg(CASE label WHEN 'negative' THEN -served WHEN 'neutral' THEN 0 ELSE served END) / 2) AS s
         FROM news GROUP BY ticker, day)
SELECT ticker, sum(posts)::BIGINT AS posts, count(*)::BIGINT AS days, avg(abs(t - s)) AS mean_gap, max(abs(t - s)) AS max_gap,
       count_if(t > 0 AND s < 0 OR t < 0 AND s > 0)::BIGINT AS opposite_days
FROM days GROUP BY ticker"""

# Every post is compared with every session of its company here; the job avoids that.
SESSION_SENTIMENT_FACTS_SQL = f"""WITH {SCORED_NEWS}, {DAILY_CLOSES},
sessions AS (SELECT ticker, day, close FROM closes WHERE ticker IN (SELECT ticker FROM keywords)),
placed AS (SELECT p.ticker, p.day AS posted, p.signed_score,
                  (SELECT min(s.day) FROM sessions s WHERE s.ticker = p.ticker AND s.day >= p.day) AS day
           FROM scored p WHERE p.day >= (SELECT min(s.day) FROM sessions s WHERE s.ticker = p.ticker))
SELECT s.ticker, s.day, s.close, count(p.posted)::BIGINT AS posts, (count(*) FILTER (p.posted < s.day))::BIGINT AS carried_posts,
       coalesce(avg(p.signed_score), 0) AS overall_score, 2 / (1 + exp(-coalesce(avg(p.signed_score), 0))) - 1 AS sentiment_index
FROM sessions s LEFT JOIN placed p USING (ticker, day) GROUP BY s.ticker, s.day, s.close"""

PRICE_MOVES_AROUND_PEAKS_SQL = f"""WITH {HISTORICAL_INDEX}, {DAILY_CLOSES}, adjusted AS ({SPLIT_ADJUSTED_CLOSES_SQL}),
sessions AS (SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY day) AS i, overall_score AS s, adjusted_close AS c
             FROM idx JOIN closes USING (ticker, day) LEFT JOIN adjusted USING (ticker, day)),
spread AS (SELECT ticker, avg(s) AS m, stddev_samp(s) AS d FROM sessions GROUP BY ticker),
moves AS (SELECT p.ticker, (t.i - p.i)::INTEGER AS "offset", t.c / b.c - 1 AS move,
                 CASE WHEN p.s > m + 2 * d THEN 'up' WHEN p.s < m - 2 * d THEN 'down' END AS direction
          FROM sessions p JOIN spread USING (ticker) JOIN sessions b ON b.ticker = p.ticker AND b.i = p.i - 1 AND b.c <> 0
          JOIN sessions t ON t.ticker = p.ticker AND t.i BETWEEN p.i - 5 AND p.i + 5 AND t.c IS NOT NULL),
usual AS (SELECT ticker, "offset", avg(move) AS usual_move FROM moves GROUP BY 1, 2)
SELECT ticker, direction, "offset", count(*)::BIGINT AS peaks, avg(move) AS mean_move, any_value(usual_move) AS usual_move
FROM moves JOIN usual USING (ticker, "offset") WHERE direction IS NOT NULL GROUP BY 1, 2, 3"""

AUDIT_KEYWORDS_SQL = f"""WITH {LATEST_NEWS},
hits AS (SELECT k.keyword, k.ticker, l.id, abs({ENGAGEMENT}) AS weight,
                regexp_matches(lower(l.title), '(^|[^\\p{{L}}\\p{{M}}\\p{{Nd}}])' || regexp_escape(lower(k.keyword))
                                               || '($|[^\\p{{L}}\\p{{M}}\\p{{Nd}}])') AS whole
         FROM latest l JOIN keywords k ON length(k.keyword) > 0 AND contains(lower(l.title), lower(k.keyword))),
judged AS (SELECT *, NOT bool_or(whole) OVER (PARTITION BY id, ticker) AS wrong FROM hits),
totals AS (SELECT ticker, sum(weight) AS total FROM (SELECT DISTINCT ticker, id, weight FROM hits) GROUP BY ticker)
SELECT k.keyword, k.ticker, count(j.id)::BIGINT AS posts, count_if(NOT j.whole)::BIGINT AS inside_posts,
       count_if(j.wrong)::BIGINT AS false_posts,
       CASE WHEN any_value(t.total) <> 0 THEN coalesce(sum(j.weight) FILTER (j.wrong), 0) / any_value(t.total) END AS false_share
FROM keywords k LEFT JOIN judged j USING (keyword, ticker) LEFT JOIN totals t ON t.ticker = k.ticker
GROUP BY k.keyword, k.ticker"""
