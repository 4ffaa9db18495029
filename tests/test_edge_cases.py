"""Hand-worked cases for the column functions and small operators."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.functions.columns import (
    award_coins,
    engagement_historical,
    engagement_live,
    epoch_to_day,
    signed_historical,
    signed_live,
    squash,
)
from tickertone.functions.lexicon import LexiconClassifier
from tickertone.operators import features as FE
from tickertone.operators import posts as P
from tickertone.operators import prices as PR
from tickertone.operators import profile as PF
from tickertone.operators import sentiment as S
from tickertone.plans.sentiment import apply_scores

D = dt.date


def test_award_coins(spark):
    df = spark.createDataFrame(
        [([(100, 2), (500, 1)],), ([],), (None,), ([(0, 3)],)],
        "all_awardings array<struct<coin_price:bigint,count:bigint>>")
    assert [r[0] for r in df.select(award_coins()).collect()] == [700, 0, 0, 0]


def test_awarded_versus_positive_coins(spark):
    rows = [("a", [(0, 1)]), ("b", [(100, 1)]), ("c", []), ("d", None)]
    df = spark.createDataFrame(rows, "id string, all_awardings array<struct<coin_price:bigint,count:bigint>>")
    assert sorted(r.id for r in P.filter_awarded(df).collect()) == ["a", "b"]
    assert [r.id for r in P.filter_positive_coins(df).collect()] == ["b"]


def test_epoch_to_day_is_utc(spark):
    df = spark.createDataFrame([(1704067199,), (1704067200,)], "created bigint")
    assert [r[0] for r in df.select(epoch_to_day("created")).collect()] == [D(2023, 12, 31), D(2024, 1, 1)]


def test_engagement_and_signs(spark):
    df = spark.createDataFrame(
        [(5, 2, 1, 3, lab) for lab in ("positive", "negative", "neutral")],
        "score bigint, ups bigint, sum_coin bigint, num_comments bigint, label string")
    hist = engagement_historical("score", "sum_coin", "num_comments")
    live = engagement_live("ups", "sum_coin", "score")
    out = df.select(signed_historical(hist, F.col("label")).alias("h"),
                    signed_live(live, F.col("label")).alias("l")).collect()
    assert [round(r.h, 6) for r in out] == [3.2, -3.2, 3.2]
    assert [round(r.l, 6) for r in out] == [2.6, -2.6, 0.0]


def test_live_engagement_treats_missing_as_zero(spark):
    df = spark.createDataFrame([(None, None, 10)], "ups bigint, sum_coin bigint, score bigint")
    assert df.select(engagement_live()).first()[0] == pytest.approx(3.0)


def test_daily_mean_then_squash(spark):
    rows = [("T", D(2024, 1, 1), v) for v in (3.2, -3.2, 3.2)]
    scored = spark.createDataFrame(rows, "ticker string, day date, signed_score double")
    r = S.squash_daily(S.daily_mean_score(scored)).first()
    assert r.overall_score == pytest.approx(1.066667, abs=1e-6)
    assert r.sentiment_index == pytest.approx(0.487925, abs=1e-6)


def test_squash_extremes(spark):
    df = spark.createDataFrame([(-10000.0,), (0.0,), (10.0,)], "x double")
    got = [r[0] for r in df.select(squash("x")).collect()]
    assert got[0] == -1.0 and got[1] == 0.0 and got[2] == pytest.approx(0.999909, abs=1e-6)


def test_fill_calendar_zero_fills_and_drops_outside(spark):
    daily = spark.createDataFrame([("T", D(2024, 1, 2), 1.5), ("T", D(2024, 1, 9), 2.0)],
                                  "ticker string, day date, overall_score double")
    filled = S.fill_calendar(daily, D(2024, 1, 1), D(2024, 1, 4))
    rows = sorted(filled.collect(), key=lambda r: r.day)
    assert [r.day for r in rows] == [D(2024, 1, d) for d in (1, 2, 3, 4)]
    assert [r.overall_score for r in rows] == [0.0, 1.5, 0.0, 0.0]
    share = S.zero_score_share(filled).first()
    assert share.zero_share == 75.0


def test_fill_calendar_default_span_per_ticker(spark):
    daily = spark.createDataFrame([("A", D(2024, 1, 1), 1.0), ("A", D(2024, 1, 3), 1.0),
                                   ("B", D(2024, 2, 1), 2.0)],
                                  "ticker string, day date, overall_score double")
    counts = {r.ticker: r["count"] for r in S.fill_calendar(daily).groupBy("ticker").count().collect()}
    assert counts == {"A": 3, "B": 1}


def test_fill_calendar_rejects_reversed_bounds(spark):
    daily = spark.createDataFrame([("A", D(2024, 1, 1), 1.0)], "ticker string, day date, overall_score double")
    with pytest.raises(ValueError):
        S.fill_calendar(daily, D(2024, 1, 5), D(2024, 1, 1))


def test_scores_never_insert_and_are_idempotent(spark):
    facts = spark.createDataFrame([("T", D(2024, 1, 5), 10.0)], "ticker string, day date, close double")
    scores = spark.createDataFrame([("T", D(2024, 1, 5), 0.5), ("T", D(2024, 1, 6), 0.9)],
                                   "ticker string, day date, sentiment_index double")
    once = apply_scores(facts, scores)
    twice = apply_scores(once, scores)
    assert once.collect() == twice.collect() == [Row(ticker="T", day=D(2024, 1, 5), close=10.0,
                                                     sentiment_index=0.5)]


def test_price_message_shapes(spark):
    # Made-up price records: one object, an array of two, an empty array, broken text.
    values = ['{"date": "2024-01-02T00:00:00.000Z", "close": 1}',
              '[{"date": "2024-01-02T00:00:00.000Z", "close": 1}, {"date": "2024-01-03", "close": 2}]',
              "[]", "{x"]
    msgs = spark.createDataFrame([(b"T", v.encode(), i, i) for i, v in enumerate(values)],
                                 "key binary, value binary, partition int, offset bigint")
    counts = {r.offset: r["count"] for r in PR.parse_price_messages(msgs, keep=()).groupBy("offset").count().collect()}
    assert counts == {0: 1, 1: 2}


def test_mentions_match_substrings_and_drop_null_titles(spark):
    rows = [("1", "$aapl up"), ("2", "Pineapple"), ("3", None), ("4", "nothing here")]
    subs = spark.createDataFrame(
        [(i, t, "News", 0, 0, 0, 0, []) for i, t in rows],
        "id string, title string, link_flair_text string, created bigint, ups bigint, score bigint, "
        "num_comments bigint, all_awardings array<struct<coin_price:bigint,count:bigint>>")
    got = sorted(r.id for r in P.extract_mentions(subs, "Apple", "AAPL").collect())
    assert got == ["1", "2"]


def test_routing_counts_a_company_once(spark):
    kw = spark.createDataFrame([("Tesla", "TSLA"), ("TSLA", "TSLA"), ("Nvidia", "NVDA"), ("NVDA", "NVDA"),
                                ("Apple", "AAPL"), ("AAPL", "AAPL")], schemas.KEYWORDS)
    posts = spark.createDataFrame([("a", "Tesla (TSLA)"), ("b", "NVDA and AAPL"), ("c", None), ("d", "")],
                                  "id string, title string")
    got = sorted((r.id, r.ticker) for r in P.match_tickers(posts, kw, ["id"]).collect())
    assert got == [("a", "TSLA"), ("b", "AAPL"), ("b", "NVDA")]


def test_match_tickers_equals_brute_force(spark, small):
    from tickertone.sources.tables import read_table

    subs = P.latest_submissions(read_table(spark, small, "submissions"))
    kw = read_table(spark, small, "keywords")
    got = sorted((r.id, r.ticker) for r in P.match_tickers(subs, kw, ["id"]).collect())
    pairs = [(k.keyword.lower(), k.ticker) for k in kw.collect()]
    want = sorted({(p.id, t) for p in subs.select("id", "title").collect() if p.title
                   for k, t in pairs if k in p.title.lower()})
    assert got == want


def test_lexicon_labels(spark):
    clf = LexiconClassifier()
    df = spark.createDataFrame([("profit rose",), ("reports loss",), ("holds meeting",), (None,),
                                ("Profit, but LOSS and lawsuit",)], "title string")
    got = [r[0] for r in df.select(clf.label(F.col("title"))).collect()]
    assert got == ["positive", "negative", "neutral", None, "negative"]
    assert [clf.python_label(t) for t in ("profit rose", "reports loss", None)] == ["positive", "negative", None]


def test_minmax_scale_and_unscale(spark):
    facts = spark.createDataFrame(
        [("A", D(2024, 1, d), c, 0.5) for d, c in ((1, 10.0), (2, 20.0), (3, 30.0))]
        + [("B", D(2024, 1, d), 7.0, 0.1) for d in (1, 2)],
        "ticker string, day date, close double, sentiment_index double")
    scaled = FE.minmax_scale(facts)
    got = {(r.ticker, r.day.day): (r.close_scaled, r.sentiment_scaled) for r in scaled.collect()}
    assert [got[("A", d)][0] for d in (1, 2, 3)] == [0.0, 0.5, 1.0]
    assert [got[("B", d)] for d in (1, 2)] == [(0.0, 0.0), (0.0, 0.0)]
    back = {(r.ticker, r.day): r.close for r in FE.unscale_close(scaled).collect()}
    assert back == {(r.ticker, r.day): r.close for r in facts.collect()}


def _series(spark, n, ticker="T"):
    start = D(2024, 1, 1)
    return spark.createDataFrame(
        [(ticker, start + dt.timedelta(days=i), float(i + 1), 0.0) for i in range(n)],
        "ticker string, day date, close double, sentiment_index double")


@pytest.mark.parametrize("n,windows,train,test", [(30, 0, 0, 0), (31, 1, 0, 1), (40, 10, 8, 2)])
def test_windows_and_split(spark, n, windows, train, test):
    scaled = FE.minmax_scale(_series(spark, n))
    w = FE.training_windows(scaled)
    assert w.count() == windows
    split = {r.split: r["count"] for r in FE.chronological_split(w).groupBy("split").count().collect()}
    assert split.get("train", 0) == train and split.get("test", 0) == test
    for r in w.collect():
        assert r.y not in [p[1] for p in r.x]


def test_latest_window_frames(spark):
    facts = _series(spark, 40)
    scaled = FE.minmax_scale(facts)
    closes = {r.day: r.close_scaled for r in scaled.collect()}
    days = sorted(closes)
    last = FE.latest_window(scaled).first()
    assert [p[1] for p in last.x] == [closes[d] for d in days[10:40]] and last.day == days[-1]
    prior = FE.latest_window(scaled, include_last=False).first()
    assert [p[1] for p in prior.x] == [closes[d] for d in days[9:39]] and prior.day == days[-1]


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v long")
    r = PF.describe_numeric(df, ["v"]).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)
    assert r.std == pytest.approx(math.sqrt(5 / 3))


def test_no_keywords_match_nothing(spark):
    kw = spark.createDataFrame([], schemas.KEYWORDS)
    posts = spark.createDataFrame([("a", "Tesla (TSLA)")], "id string, title string")
    assert P.match_tickers(posts, kw, ["id"]).count() == 0
    assert P.match_keywords(posts, kw, ["id"]).columns == ["id", "keyword", "ticker"]


def test_price_history_keeps_distinct_rows_only(spark):
    cols = ", ".join(f"{m} double" for m in schemas.BAR_MEASURES)
    base = [1.0] * len(schemas.BAR_MEASURES)
    rows = [("T", "2024-01-02T00:00:00.000Z", *base), ("T", "2024-01-02T00:00:00.000Z", *base),
            ("T", "2024-01-02", *base), ("T", "2024-01-09T00:00:00.000Z", *base), ("U", "2024-01-02", *base)]
    bars = spark.createDataFrame(rows, f"ticker string, date string, {cols}")
    got = PR.price_history(bars, D(2024, 1, 1), D(2024, 1, 5), tickers=["T"])
    assert got.count() == 2 and {r.day for r in got.collect()} == {D(2024, 1, 2)}


def test_correlation_is_null_for_a_company_without_news(spark):
    from tickertone.operators.analysis import sentiment_return_correlation

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    rows = [("QUIET", d, float(c), 0.0) for d, c in zip(days, (1, 2, 3, 5, 8, 13))]
    rows += [("STILL", d, 7.0, float(s)) for d, s in zip(days, (0, 1, 0, 1, 1, 0))]
    rows += [("ZERO", d, float(c), float(s)) for d, c, s in zip(days, (4, 0, 2, 3, 6, 9), (1, 1, 1, 0, 2, 1))]
    facts = spark.createDataFrame(rows, "ticker string, day date, close double, sentiment_index double")
    got = {r.ticker: r for r in sentiment_return_correlation(facts, max_lag=0).collect()}
    assert (got["QUIET"].pairs, got["QUIET"].correlation) == (5, None)
    assert (got["STILL"].pairs, got["STILL"].correlation) == (5, None)
    # The return from a close of 0 is left out: returns -1, 0.5, 1, 0.5 against sentiment 1, 1, 0, 2.
    assert got["ZERO"].pairs == 4
    assert got["ZERO"].correlation == pytest.approx(np.corrcoef([1, 1, 0, 2], [-1, 0.5, 1, 0.5])[0, 1])


def test_correlation_finds_a_perfect_lead(spark):
    from tickertone.operators.analysis import sentiment_return_correlation

    closes = [100.0]
    for i in range(40):
        closes.append(closes[-1] * (1.0 + 0.01 * ((i * 7) % 5 - 2)))
    rows = []
    for i in range(40):
        ret = closes[i + 1] / closes[i] - 1.0
        rows.append(("T", D(2024, 1, 1) + dt.timedelta(days=i), closes[i], ret))
    facts = spark.createDataFrame(rows, "ticker string, day date, close double, sentiment_index double")
    got = {r.lag: r for r in sentiment_return_correlation(facts, max_lag=2).collect()}
    assert got[0].correlation == pytest.approx(1.0) and got[0].pairs == 39
    assert got[1].pairs == 38 and abs(got[1].correlation) < 1.0


def test_order_by_day_both_directions(spark):
    closes = spark.createDataFrame(
        [("T", D(2024, 1, d), float(d)) for d in (3, 1, 2)] + [("U", D(2024, 1, 5), 9.0)],
        "ticker string, day date, close double")
    up = {(r.ticker, r.day.day): r.seq for r in PR.order_by_day(closes).collect()}
    down = {(r.ticker, r.day.day): r.seq for r in PR.order_by_day(closes, ascending=False).collect()}
    assert up == {("T", 1): 1, ("T", 2): 2, ("T", 3): 3, ("U", 5): 1}
    assert down == {("T", 1): 3, ("T", 2): 2, ("T", 3): 1, ("U", 5): 1}


def test_rank_top_k_is_the_head_of_the_full_ranking(spark, small):
    from tickertone.sources.tables import read_table

    subs = read_table(spark, small, "submissions")
    full = sorted(P.rank_by_upvotes(subs).collect(), key=lambda r: r["rank"])
    top = sorted(P.rank_by_upvotes(subs, k=7).collect(), key=lambda r: r["rank"])
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:7]]
    assert [r["rank"] for r in full] == list(range(1, len(full) + 1))


def test_daily_fetch_is_a_zero_day_lookback(spark, small):
    from tickertone.sources.tables import read_table

    bars = read_table(spark, small, "price_bars")
    bounds = PR.lookback_frame(bars, "2023-06-01", days=0).first()
    assert bounds.start_day == bounds.end_day == D(2023, 6, 1)
    fetched = PR.fetch_bars(bars, as_of="2023-06-01", days=0)
    assert {r.date[:10] for r in fetched.collect()} <= {"2023-06-01"}
    assert fetched.count() == bars.where("date LIKE '2023-06-01%'").dropDuplicates().count()


def test_flair_match_is_exact(spark):
    flairs = ["News", "news", "News ", "DD", "DD 📊", None]
    df = spark.createDataFrame([(str(i), f) for i, f in enumerate(flairs)], "id string, link_flair_text string")
    assert [r.id for r in P.filter_flair(df).collect()] == ["0"]
    assert [r.id for r in P.filter_flair(df, "DD").collect()] == ["3"]


def test_label_counts_add_up_to_the_export(spark, small):
    from tickertone.functions.lexicon import with_labels
    from tickertone.sources.tables import read_table

    news = P.company_news(read_table(spark, small, "submissions"), read_table(spark, small, "keywords"))
    labelled = with_labels(news, None)
    counts = S.label_counts(labelled).collect()
    assert sum(r.posts for r in counts) == labelled.where("sentiment IS NOT NULL").count()
    assert {r.sentiment for r in counts} <= {"positive", "negative", "neutral"}


def test_post_message_fields_fail_alone(spark):
    from tickertone.operators.live import parse_post_messages, valid_posts

    # Made-up post records: a string-typed ups, a null title, broken JSON, an empty value, an array.
    values = ['{"title": "a", "ups": "5", "score": 3, "sum_coin": 1, "created_date": "2024-01-02"}',
              '{"title": null, "ups": 1}', '{"title": "b", "ups": 2', "", "[1]"]
    msgs = spark.createDataFrame([(v.encode(), i, i) for i, v in enumerate(values)],
                                 "value binary, partition int, offset bigint")
    parsed = {r.offset: r for r in parse_post_messages(msgs, keep=()).collect()}
    assert sorted(parsed) == [0, 1]
    assert (parsed[0].title, parsed[0].ups, parsed[0].score, parsed[0].sum_coin) == ("a", None, 3, 1)
    assert [r.offset for r in valid_posts(msgs, keep=()).collect()] == [0]


def test_messages_parse_strictly(spark):
    """Bytes made up for the test: wrong types, trailing text, invalid UTF-8, a bad array element."""
    from tickertone.operators.live import parse_post_messages
    from tickertone.operators.prices import parse_price_messages

    values = [b'{"title": 123, "ups": 5}', b'{"title": "x"} trailing', b'{"title": "\xff"}', b'{"title": "x"}, {}', b'[]', b'']
    frame = spark.createDataFrame([(0, i, None, bytearray(v)) for i, v in enumerate(values)],
                                  "partition int, offset long, key binary, value binary")
    assert [(r.offset, r.title, r.ups) for r in parse_post_messages(frame).collect()] == [(0, None, 5)]
    bars = [b'[1, {"close": 2.5}]', b'{"close": 3.0}', b'[{"close": 2.5}] more', b'[{"date": "\xff"}]', b'[]']
    frame = spark.createDataFrame([(0, i, None, bytearray(v)) for i, v in enumerate(bars)],
                                  "partition int, offset long, key binary, value binary")
    got = sorted((r.offset, r.position, r.close) for r in parse_price_messages(frame).where("close is not null").collect())
    assert got == [(0, 1, 2.5), (1, 0, 3.0)]


def test_days_with_trailing_text_are_unreadable(spark):
    from tickertone.functions.columns import parse_day

    texts = ["2024-01-02", "2024-01-02T00:00:00.000Z", "2024-01-02T23:30:00-05:00", "2024-01-02garbage", "2024-02-30", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "date string").select(parse_day("date")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-01-02"] * 3 + [None] * 3


def test_current_crawl_decides_flair_and_day(spark):
    """Crawls made up for the test: the later one changed the flair or the day."""
    from tickertone.operators.posts import rank_by_upvotes

    columns = ("id string, retrieved_on long, score long, num_comments long, title string, link_flair_text string, "
               "all_awardings array<struct<coin_price: bigint, count: bigint>>, subreddit string, created long, ups long, "
               "total_awards_received long")
    rows = [("a", at, 1, 0, "t", flair, [], "s", 0, 1, 0) for at, flair in ((1, "DD"), (2, "News"))]
    rows += [("b", at, 1, 0, "t", flair, [], "s", 0, 1, 0) for at, flair in ((1, "News"), (2, "DD"))]
    assert [r.id for r in rank_by_upvotes(spark.createDataFrame(rows, columns)).collect()] == ["b"]
