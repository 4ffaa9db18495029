"""Streams: several micro-batches equal the batch answer, and a restart adds nothing twice."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, duck_for, normalized
from tickertone.plans import live_streams as SJ
from tickertone.plans import live_streams_sql as SS
from tickertone.sources.messages import read_messages
from tickertone.sources.tables import read_table
from tickertone.streaming import posts as SP
from tickertone.streaming import prices as SPR


@pytest.fixture(scope="module")
def split_topics(spark, small, tmp_path_factory):
    """The small topics rewritten as several files, so a stream reads them in several batches."""
    root = str(tmp_path_factory.mktemp("topics"))
    for name in ("post_messages", "price_messages"):
        read_table(spark, small, name).repartition(5).write.parquet(os.path.join(root, name))
    return root


def _stream(spark, root, name):
    return read_messages(spark, os.path.join(root, name) + "/", "parquet", max_files_per_trigger=1)


def test_price_upsert_over_batches_and_restart(spark, small, split_topics, scratch):
    con = duck_for(small)
    for _ in range(2):  # the second run resumes from the checkpoint and must add nothing
        SPR.ingest_prices(spark, _stream(spark, split_topics, "price_messages"), scratch)
    facts = SPR.read_daily_closes(spark, scratch).select("ticker", "day", "close")
    assert_same_rows(facts, con, SS.LIVE_PRICE_INGEST_SQL)
    log_writes = spark.read.parquet(f"{scratch}/daily_facts").select("written").distinct().count()
    assert log_writes >= 5
    assert SPR.read_quarantine(spark, scratch).count() > 0


def test_price_append_keeps_every_delivery_once(spark, small, split_topics, scratch):
    con = duck_for(small)
    for _ in range(2):
        SPR.append_price_stream(spark, _stream(spark, split_topics, "price_messages"), scratch)
    assert_same_rows(spark.read.parquet(f"{scratch}/bars"), con, SS.APPEND_PRICE_STREAM_SQL)


def test_daily_sentiment_over_batches_equals_batch(spark, small, split_topics, scratch):
    con = duck_for(small)
    kw = read_table(spark, small, "keywords")
    for _ in range(2):
        SP.daily_sentiment(spark, _stream(spark, split_topics, "post_messages"), kw, scratch)
    assert_same_rows(SP.read_daily_sentiment(spark, scratch), con, SS.STREAM_DAILY_SENTIMENT_SQL)


def test_running_sentiment_over_batches_equals_batch(spark, small, split_topics, scratch):
    con = duck_for(small)
    SP.running_sentiment(spark, _stream(spark, split_topics, "post_messages"), scratch)
    assert_same_rows(SP.read_running_sentiment(spark, scratch), con, SS.STREAM_RUNNING_SENTIMENT_SQL)


def test_running_sentiment_before_any_record(spark, scratch):
    SP.ensure_log(spark, f"{scratch}/running", SP.RUNNING)
    row = SP.read_running_sentiment(spark, scratch).first()
    assert (row.overall_score, row.sentiment_index, row.records) == (None, None, 0)


def test_score_updates_over_batches_equal_batch(spark, small, split_topics, scratch):
    con = duck_for(small)
    kw = read_table(spark, small, "keywords")
    SPR.ingest_prices(spark, _stream(spark, split_topics, "price_messages"), scratch)
    for _ in range(2):
        SP.score_updates(spark, _stream(spark, split_topics, "post_messages"), kw, scratch)
    assert_same_rows(SJ.read_daily_facts(spark, scratch), con, SS.LIVE_SENTIMENT_UPDATE_SQL)


def test_record_landing_restart(spark, small, split_topics, scratch):
    for _ in range(2):
        SP.record_stream(spark, _stream(spark, split_topics, "post_messages"), scratch)
    got = spark.read.parquet(f"{scratch}/records")
    assert got.count() == read_table(spark, small, "post_messages").count()
    assert got.select("partition", "offset").distinct().count() == got.count()
    assert normalized(got.collect()) == normalized(
        duck_for(small).execute(SS.READ_MESSAGE_STREAM_SQL).fetchall())


def test_later_deliveries_equal_batch(spark, small, scratch, tmp_path):
    from pyspark.sql import functions as F

    con = duck_for(small)
    kw = read_table(spark, small, "keywords")
    topics = str(tmp_path)
    halves = {}
    for name in ("price_messages", "post_messages"):
        table = read_table(spark, small, name)
        # Split each topic in two deliveries by offset parity, only to simulate records arriving later.
        halves[name] = (table.where(F.col("offset") % 2 == 0), table.where(F.col("offset") % 2 == 1))
        halves[name][0].repartition(3).write.parquet(os.path.join(topics, name))
    SPR.ingest_prices(spark, _stream(spark, topics, "price_messages"), scratch)
    SP.score_updates(spark, _stream(spark, topics, "post_messages"), kw, scratch)
    SP.daily_sentiment(spark, _stream(spark, topics, "post_messages"), kw, scratch)
    for name in ("price_messages", "post_messages"):
        halves[name][1].repartition(2).write.mode("append").parquet(os.path.join(topics, name))
    SPR.ingest_prices(spark, _stream(spark, topics, "price_messages"), scratch)
    SP.score_updates(spark, _stream(spark, topics, "post_messages"), kw, scratch)
    SP.daily_sentiment(spark, _stream(spark, topics, "post_messages"), kw, scratch)
    assert_same_rows(SPR.read_daily_closes(spark, scratch), con, SS.LIVE_PRICE_INGEST_SQL)
    assert_same_rows(SJ.read_daily_facts(spark, scratch), con, SS.LIVE_SENTIMENT_UPDATE_SQL)
    assert_same_rows(SP.read_daily_sentiment(spark, scratch), con, SS.STREAM_DAILY_SENTIMENT_SQL)


def test_daily_sentiment_with_wide_lateness_drops_nothing(spark, small, split_topics, scratch):
    con = duck_for(small)
    kw = read_table(spark, small, "keywords")
    SP.daily_sentiment(spark, _stream(spark, split_topics, "post_messages"), kw, scratch,
                       lateness="3650 days")
    assert_same_rows(SP.read_daily_sentiment(spark, scratch), con, SS.STREAM_DAILY_SENTIMENT_SQL)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=st.integers(1, 6), per_batch=st.integers(1, 3))
def test_any_batching_equals_batch(spark, small, files, per_batch):
    import tempfile

    con = duck_for(small)
    root = tempfile.mkdtemp(prefix="topic-")
    read_table(spark, small, "post_messages").repartition(files).write.parquet(os.path.join(root, "t"))
    out = tempfile.mkdtemp(prefix="run-")
    stream = read_messages(spark, os.path.join(root, "t") + "/", "parquet", max_files_per_trigger=per_batch)
    SP.daily_sentiment(spark, stream, read_table(spark, small, "keywords"), out)
    assert_same_rows(SP.read_daily_sentiment(spark, out), con, SS.STREAM_DAILY_SENTIMENT_SQL)


def test_replayed_topics_leave_the_same_rows(spark, small, split_topics, scratch, tmp_path):
    """A replay reads every record again, from other files and without the old checkpoint."""
    from pyspark.sql import functions as F

    con = duck_for(small)
    kw = read_table(spark, small, "keywords")
    SPR.ingest_prices(spark, _stream(spark, split_topics, "price_messages"), scratch)
    SP.score_updates(spark, _stream(spark, split_topics, "post_messages"), kw, scratch)
    for files in (1, 5):
        topics = str(tmp_path / str(files))
        for name in ("price_messages", "post_messages"):
            read_table(spark, small, name).repartition(files, F.rand(files)).write.parquet(os.path.join(topics, name))
        os.rename(f"{scratch}/_checkpoints", f"{scratch}/_old_checkpoints_{files}")
        SPR.ingest_prices(spark, _stream(spark, topics, "price_messages"), scratch)
        SP.score_updates(spark, _stream(spark, topics, "post_messages"), kw, scratch)
        # A write that never committed leaves only temporary files.
        os.makedirs(f"{scratch}/daily_facts/written=9/_temporary/0", exist_ok=True)
        assert_same_rows(SPR.read_daily_closes(spark, scratch), con, SS.LIVE_PRICE_INGEST_SQL)
        assert_same_rows(SJ.read_daily_facts(spark, scratch), con, SS.LIVE_SENTIMENT_UPDATE_SQL)


def test_posts_land_once_over_batches_restart_and_replay(spark, small, split_topics, scratch, tmp_path):
    from pyspark.sql import functions as F

    con = duck_for(small)
    for _ in range(2):
        SP.land_posts(spark, _stream(spark, split_topics, "post_messages"), scratch)
    assert_same_rows(SP.read_posts(spark, scratch), con, SS.LAND_LIVE_POSTS_SQL)
    read_table(spark, small, "post_messages").repartition(3, F.rand(3)).write.parquet(str(tmp_path / "post_messages"))
    # The same table fed by a second reader of the topic, which has a checkpoint of its own.
    os.rename(f"{scratch}/_checkpoints", f"{scratch}/_old_checkpoints")
    SP.land_posts(spark, _stream(spark, str(tmp_path), "post_messages"), scratch)
    assert_same_rows(SP.read_posts(spark, scratch), con, SS.LAND_LIVE_POSTS_SQL)


def test_posts_are_told_apart_by_id_or_else_by_title_and_date(spark):
    import datetime as dt

    def record(offset, post, title, date, ups, minute):
        return "t", 0, offset, dt.datetime(2024, 1, 1, 0, minute), title, date, ups, None, None, None, post

    # Made-up deliveries: a renamed post, one sent twice, and two without an id that share a title.
    rows = [record(1, "a", "Old name", "2024-01-01", 1, 5), record(2, "a", "New name", None, None, 9), record(2, "a", "New name", None, None, 9),
            record(3, None, "New name", "2024-01-01", 7, 1), record(4, None, "New name", "2024-01-02", 8, 1),
            record(5, None, "New name", "2024-01-01", 9, 1)]
    found = SP.merge_posts(spark.createDataFrame(rows, SP.LANDED)).collect()
    assert sorted((r.id or "", r.title, r.created_date or "", r.ups, r.first_ups, r.deliveries) for r in found) == [
        ("", "New name", "2024-01-01", 9, 7, 2), ("", "New name", "2024-01-02", 8, 8, 1), ("a", "New name", "", None, 1, 2)]


def test_backfill_inserts_missing_days_only(spark, small, split_topics, scratch):
    from tickertone.operators.prices import daily_closes

    topic = lambda: _stream(spark, split_topics, "price_messages")
    kw = read_table(spark, small, "keywords")
    SPR.ingest_prices(spark, topic(), scratch)
    SP.score_updates(spark, _stream(spark, split_topics, "post_messages"), kw, scratch)
    before = set(SJ.read_daily_facts(spark, scratch).collect())
    closes = daily_closes(read_table(spark, small, "price_bars"))
    SPR.backfill_closes(spark, closes, scratch)
    once = sorted(SJ.read_daily_facts(spark, scratch).select("ticker", "day", "close").collect())
    assert before <= set(SJ.read_daily_facts(spark, scratch).collect())
    assert len(once) > len(before)
    SPR.backfill_closes(spark, closes.withColumn("close", closes["close"] + 1), scratch)
    assert sorted(SJ.read_daily_facts(spark, scratch).select("ticker", "day", "close").collect()) == once


def test_live_close_takes_over_a_backfilled_one(spark, small, split_topics, scratch):
    closes = read_table(spark, small, "price_bars").selectExpr("ticker", "to_date(substring(date, 1, 10)) as day", "-1d as close").distinct()
    SPR.backfill_closes(spark, closes, scratch)
    SPR.ingest_prices(spark, _stream(spark, split_topics, "price_messages"), scratch)
    con = duck_for(small)
    assert_same_rows(SPR.read_daily_closes(spark, scratch).where("close <> -1"), con, SS.LIVE_PRICE_INGEST_SQL)


def test_compaction_keeps_facts_and_tolerates_replays(spark, small, split_topics, scratch):
    """Two compactions in a row; the streams go on from their old read position, then read both topics again."""
    from tickertone.streaming.compact import compact_stores

    con = duck_for(small)
    kw = read_table(spark, small, "keywords")

    def take_in(store, checkpoints):
        SPR.ingest_prices(spark, _stream(spark, split_topics, "price_messages"), store, checkpoints=checkpoints)
        SP.score_updates(spark, _stream(spark, split_topics, "post_messages"), kw, store, checkpoints=checkpoints)

    first, second, third = (f"{scratch}/{name}" for name in ("first", "second", "third"))
    take_in(first, f"{scratch}/position")
    compact_stores(spark, first, second)
    take_in(second, f"{scratch}/position")
    compact_stores(spark, second, third)
    logs = ("daily_facts", "record_scores", "quarantine")
    assert all(spark.read.parquet(f"{third}/{log}").select("written").distinct().count() == 1 for log in logs)
    assert_same_rows(SJ.read_daily_facts(spark, third), con, SS.LIVE_SENTIMENT_UPDATE_SQL)
    take_in(third, f"{scratch}/replay")
    for store in (first, third):
        assert_same_rows(SJ.read_daily_facts(spark, store), con, SS.LIVE_SENTIMENT_UPDATE_SQL)
