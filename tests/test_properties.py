"""Properties checked on generated inputs."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickertone.operators import features as FE
from tickertone.operators import ordering as O
from tickertone.operators import profile as PF
from tickertone.operators import sentiment as S

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)


@SETTINGS
@given(st.lists(finite, min_size=1, max_size=30))
def test_squash_is_odd_monotone_bounded(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", S.squash("x").alias("s"), S.squash(-F.col("x")).alias("n")).collect()
    for r in rows:
        assert -1.0 <= r.s <= 1.0 and r.s == -r.n
    ordered = sorted(rows, key=lambda r: r.x)
    assert all(a.s <= b.s for a, b in zip(ordered, ordered[1:]))


@SETTINGS
@given(st.lists(st.floats(min_value=0.01, max_value=1e4, allow_nan=False), min_size=1, max_size=20))
def test_unscale_inverts_scale(spark, closes):
    facts = spark.createDataFrame(
        [("T", dt.date(2024, 1, 1) + dt.timedelta(days=i), c, 0.0) for i, c in enumerate(closes)],
        "ticker string, day date, close double, sentiment_index double")
    back = sorted(r.close for r in FE.unscale_close(FE.minmax_scale(facts)).collect())
    lo, hi = min(closes), max(closes)
    want = sorted(closes) if hi > lo else [lo] * len(closes)
    assert np.allclose(back, want, rtol=1e-12, atol=1e-9)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-5, 5), st.text(min_size=1, max_size=3)), min_size=1, max_size=60,
                unique_by=lambda t: t[1]))
def test_global_row_number_is_a_sort(spark, rows):
    df = spark.createDataFrame(rows, "v int, k string")
    got = O.global_row_number(df, [F.desc("v"), F.asc("k")], "rn", partitions=4).collect()
    want = sorted(rows, key=lambda r: (-r[0], r[1].encode("utf-8")))
    assert [(r.v, r.k) for r in sorted(got, key=lambda r: r.rn)] == want
    assert sorted(r.rn for r in got) == list(range(1, len(rows) + 1))


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=80))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    r = PF.describe_numeric(df, ["x"]).first()
    want = np.quantile(np.array(values, dtype=float), [0.25, 0.5, 0.75])
    assert np.allclose([r.p25, r.p50, r.p75], want)
    assert r["count"] == len(values) and r["min"] == min(values) and r["max"] == max(values)


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=80))
def test_approx_quantiles_occur_within_rank(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    r = PF.describe_numeric(df, ["x"], approximate=True).first()
    srt = sorted(values)
    n = len(values)
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert got in values
        ranks = [i for i, v in enumerate(srt) if v == got]
        assert min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


@SETTINGS
@given(st.integers(1, 6), st.integers(0, 3))
def test_fill_calendar_is_idempotent(spark, days, gap):
    start = dt.date(2024, 1, 1)
    daily = spark.createDataFrame([("T", start + dt.timedelta(days=i * (gap + 1)), float(i)) for i in range(days)],
                                  "ticker string, day date, overall_score double")
    once = S.fill_calendar(daily)
    twice = S.fill_calendar(once.select("ticker", "day", "overall_score"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_results_do_not_depend_on_partitioning(spark, small):
    from tickertone.operators.posts import company_news
    from tickertone.sources.tables import read_table

    subs = read_table(spark, small, "submissions")
    kw = read_table(spark, small, "keywords")
    a = sorted(company_news(subs, kw).collect())
    b = sorted(company_news(subs.repartition(7), kw.repartition(3)).collect())
    assert a == b


def test_row_at_both_paths_agree(spark, small, monkeypatch):
    from tickertone.sources.tables import read_table

    subs = read_table(spark, small, "submissions").select("id", "created", "retrieved_on")
    order = [F.asc("created"), F.asc("id"), F.asc("retrieved_on")]
    want = sorted(subs.collect(), key=lambda r: (r.created, r.id, r.retrieved_on))
    for position in (0, 7, len(want) - 1, len(want)):
        direct = O.row_at(subs, order, position).collect()
        monkeypatch.setattr(O, "DIRECT_POSITION_LIMIT", 0)
        numbered = O.row_at(subs, order, position).collect()
        monkeypatch.undo()
        expected = [want[position]] if position < len(want) else []
        assert [tuple(r) for r in direct] == [tuple(r) for r in numbered] == [tuple(r) for r in expected]


_alphabet = st.sampled_from(list("abcAB É é-$ ("))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(titles=st.lists(st.one_of(st.none(), st.text(_alphabet, max_size=12)), min_size=1, max_size=12),
       names=st.lists(st.text(_alphabet, min_size=1, max_size=3), min_size=1, max_size=6, unique=True))
def test_keyword_matching_equals_brute_force(spark, titles, names):
    from tickertone.operators.posts import match_keywords, match_tickers

    # Made-up keywords: each maps to one of two companies, so several keywords share a company.
    kw_rows = [(k, "T" + str(i % 2)) for i, k in enumerate(names)]
    kw = spark.createDataFrame(kw_rows, "keyword string, ticker string")
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "id string, title string")
    got_t = sorted((r.id, r.ticker) for r in match_tickers(posts, kw, ["id"]).collect())
    got_k = sorted((r.id, r.keyword) for r in match_keywords(posts, kw, ["id"]).collect())
    want_k = sorted((str(i), k) for i, t in enumerate(titles) if t
                    for k, _ in kw_rows if k.lower() in t.lower())
    want_t = sorted({(str(i), tk) for i, t in enumerate(titles) if t
                     for k, tk in kw_rows if k.lower() in t.lower()})
    assert got_k == want_k
    assert got_t == want_t
