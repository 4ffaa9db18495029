"""Expected-result SQL (DuckDB dialect) for the post dump jobs, used by the tests."""

from tickertone.plans.sentiment_sql import COINS, DAY, DEDUP_ORDER, ENGAGEMENT

SUBMISSION_COLUMNS = ("id, author, title, selftext, subreddit, permalink, link_flair_text, is_video, "
                      "created, retrieved_on, score, ups, downs, upvote_ratio, num_comments, "
                      "total_awards_received, all_awardings")

LATEST = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id
                               ORDER BY {DEDUP_ORDER}) AS rn
  FROM submissions {where}) WHERE rn = 1)""".replace("{DEDUP_ORDER}", DEDUP_ORDER)

LATEST_SUBMISSIONS_SQL = f"SELECT {SUBMISSION_COLUMNS} FROM {LATEST.format(where='')}"

FILTER_FLAIR_SQL = f"SELECT {SUBMISSION_COLUMNS} FROM submissions WHERE link_flair_text = 'News'"

FILTER_AWARDED_SQL = f"SELECT {SUBMISSION_COLUMNS} FROM submissions WHERE len(all_awardings) > 0"

FILTER_POSITIVE_COINS_SQL = f"""SELECT {SUBMISSION_COLUMNS}, {COINS}::BIGINT AS sum_coin
FROM submissions WHERE {COINS} > 0"""

SELECT_SUBMISSION_FIELDS_SQL = f"""SELECT id, author, title, selftext, subreddit, permalink,
  link_flair_text, is_video, created, score, ups, downs, upvote_ratio, num_comments,
  total_awards_received, all_awardings, {COINS}::BIGINT AS sum_coin FROM submissions"""

TO_POST_MESSAGE_SQL = f"""SELECT id, title, strftime({DAY}, '%Y-%m-%d') AS created_date, ups,
  link_flair_text, total_awards_received AS sum_coin, score FROM submissions"""

AWARD_COINS_SQL = f"SELECT id, {COINS}::BIGINT AS sum_coin FROM submissions"

EPOCH_TO_DAY_SQL = f"""SELECT id, created, {DAY} AS day, strftime({DAY}, '%Y-%m-%d') AS created_format
FROM submissions"""

ENGAGEMENT_HISTORICAL_SQL = f"SELECT id, {ENGAGEMENT} AS engagement FROM submissions"

EXTRACT_MENTIONS_SQL = f"""SELECT 'QRVN' AS ticker, id, title, {DAY} AS day, ups, link_flair_text,
  {COINS}::BIGINT AS sum_coin, score, num_comments
FROM submissions WHERE link_flair_text = 'News'
  AND (contains(lower(title), 'quorvane') OR contains(lower(title), 'qrvn'))"""

SEARCH_HITS = """hits AS (
  SELECT * FROM (
    SELECT p.subreddit, k.keyword, p.id, p.title, p.score,
           row_number() OVER (PARTITION BY p.subreddit, k.keyword ORDER BY p.score DESC, p.id) AS rank
    FROM """ + LATEST.format(where="") + """ p
    JOIN keywords k ON length(k.keyword) > 0 AND contains(lower(p.title), lower(k.keyword))
    WHERE p.subreddit IN ('stocks', 'investing', 'wallstreetbets', 'finance'))
  WHERE rank <= 50)"""

SEARCH_POSTS_SQL = f"WITH {SEARCH_HITS} SELECT subreddit, keyword, id, title, score, rank::INTEGER AS rank FROM hits"

ROUTE_TO_TICKERS_SQL = f"""WITH {SEARCH_HITS}
SELECT DISTINCT k.ticker, h.id FROM hits h JOIN keywords k USING (keyword)"""

COLLECT_POSTS_SQL = f"""WITH {SEARCH_HITS},
routed AS (SELECT DISTINCT k.ticker, h.id FROM hits h JOIN keywords k USING (keyword))
SELECT r.ticker, p.id, p.title, strftime({DAY}, '%Y-%m-%d') AS created_date, p.ups,
       p.link_flair_text, p.total_awards_received AS sum_coin, p.score
FROM routed r JOIN {LATEST.format(where='')} p USING (id)"""

RANK_BY_UPVOTES_SQL = f"""SELECT row_number() OVER (ORDER BY ups DESC NULLS LAST, id)::INTEGER AS rank,
  id, title, {DAY} AS day, ups, {COINS}::BIGINT AS sum_coin
FROM {LATEST.format(where="")} WHERE link_flair_text = 'DD'"""

PREVIEW_SQL = """SELECT (row_number() OVER (ORDER BY created, id, retrieved_on) - 1)::INTEGER AS pos,
  id, title, created FROM submissions ORDER BY created, id, retrieved_on LIMIT 5"""

ROW_AT_SQL = """SELECT 242 AS position, id, permalink FROM submissions
ORDER BY created, id, retrieved_on LIMIT 1 OFFSET 242"""
