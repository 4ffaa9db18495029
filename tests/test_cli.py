"""The command-line launcher lists the jobs and runs one."""

import os

from tickertone.__main__ import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    for expected in ("historical_sentiment_index", "sentiment_price_facts", "live_price_ingest",
                     "evaluate_forecasters", "describe_all", "award_coins", "read_daily_facts"):
        assert expected in names


def test_runs_a_job(spark, small, scratch):
    out = os.path.join(scratch, "bounds")
    main(["date_bounds", "--tables", small, "--out", out])
    row = spark.read.parquet(out).first()
    assert row.first_day <= row.last_day
