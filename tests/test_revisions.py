"""The index under repeated crawls: hand-worked states, and the same rows however the crawl days are taken in."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import normalized
from tickertone.operators.revisions import LEDGER, crawl_entries, index_revisions
from tickertone.plans import sentiment as SEJ
from tickertone.schemas import SUBMISSION

DAY = 86400


def _crawls(spark, rows):
    """Made-up crawls of posts: (id, crawl day, title, flair, score)."""
    empty = dict.fromkeys(f.name for f in SUBMISSION.fields)
    return spark.createDataFrame([
        empty | {"id": i, "retrieved_on": day * DAY, "title": title, "link_flair_text": flair, "score": score,
                 "created": 0, "num_comments": 0} for i, day, title, flair, score in rows], SUBMISSION)


def test_recrawled_posts_replace_their_earlier_state(spark):
    subs = _crawls(spark, [("a", 1, "Acme opens", "News", 10), ("b", 1, "Acme opens", "News", 20),
                           ("a", 2, "Acme opens", "News", 40), ("b", 3, "Acme opens", "Meme", 20),
                           ("a", 5, "Other title", "News", 40), ("c", 4, "Nothing named", "News", 1)])
    keywords = spark.createDataFrame([("Acme", "ACM")], "keyword string, ticker string")
    entries = crawl_entries(subs, keywords, spark.createDataFrame([], LEDGER))
    got = index_revisions(entries).orderBy("crawl_day").collect()
    start = dt.date(1970, 1, 1)
    assert [((r.crawl_day - start).days, r.posts, round(r.overall_score, 9), r.latest) for r in got] == [
        (1, 2, 6.0, False), (2, 2, 12.0, False), (3, 1, 16.0, False), (5, 0, 0.0, True)]


def test_one_run_or_many_give_the_same_revisions(spark, small, scratch):
    whole = SEJ.sentiment_revisions(spark, small)
    for through in (dt.date(2022, 1, 15), dt.date(2022, 1, 15), dt.date(2022, 9, 1), None, None):
        parts = SEJ.sentiment_revisions(spark, small, scratch, through=through)
    assert normalized(parts.collect()) == normalized(whole.collect())
    latest = whole.where(F.col("latest") & (F.col("posts") > 0)).select("ticker", "day", "overall_score", "posts")
    assert normalized(latest.collect()) == normalized(SEJ.daily_mean_score(spark, small).collect())
