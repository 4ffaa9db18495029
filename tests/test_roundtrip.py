"""Writers and readers give back what they were given."""

import datetime as dt

from pyspark.sql import functions as F

from tickertone import schemas
from tickertone.operators.posts import to_post_message
from tickertone.sources.files import read_submissions, read_ticker_csv, write_json_lines, write_ticker_csv
from tickertone.sources.messages import to_messages
from tickertone.sources.tables import read_table
from tickertone.schemas import POST_MESSAGE


def test_json_dump_round_trip(spark, odd, scratch):
    subs = read_table(spark, odd, "submissions")
    write_json_lines(subs.repartition(3), f"{scratch}/dump")
    back = read_submissions(spark, f"{scratch}/dump")
    assert back.exceptAll(subs).count() == 0 and subs.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up titles with commas, quotes, newlines, spaces, emoji and an empty string.
    titles = ['a, "quoted" title', "two\nlines", "  padded  ", "emoji 🚀 é", "", None]
    rows = [("T" if i % 2 else "U", str(i), t, dt.date(2024, 1, 1 + i), i, "News", i, i, i)
            for i, t in enumerate(titles)]
    df = spark.createDataFrame(rows, schemas.COMPANY_NEWS)
    write_ticker_csv(df, f"{scratch}/csv", sort_cols=[F.desc("day")])
    back = read_ticker_csv(spark, f"{scratch}/csv", schemas.COMPANY_NEWS)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_messages_parse_back_to_rows(spark, odd):
    rows = to_post_message(read_table(spark, odd, "submissions"))
    msgs = to_messages(rows)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POST_MESSAGE.fields
                       if f.name in rows.columns)
    back = msgs.select(F.from_json("value", schema).alias("m")).select(
        *[F.col("m")[c].alias(c) for c in rows.columns])
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert msgs.where(F.col("value").contains('"link_flair_text":null')).count() > 0


def test_price_messages_round_trip(spark, small, scratch):
    from tickertone.operators.prices import parse_price_messages
    from tickertone.plans.prices import daily_price_fetch
    from tickertone.schemas import BAR_MEASURES

    rows = daily_price_fetch(spark, small, output_dir=scratch)
    msgs = (spark.read.parquet(f"{scratch}/price_messages")
            .withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint")))
    back = parse_price_messages(msgs, keep=()).select("ticker", "date", *BAR_MEASURES)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_collected_posts_publish_and_parse_back(spark, small, scratch):
    from tickertone.plans.posts import collect_posts

    rows = collect_posts(spark, small, output_dir=scratch)
    lines = spark.read.text(f"{scratch}/post_messages")
    schema = ("ticker string, id string, title string, created_date string, ups bigint, "
              "link_flair_text string, sum_coin bigint, score bigint")
    back = lines.select(F.from_json("value", schema).alias("m")).select("m.*")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_profile_has_every_section(spark, small, scratch):
    from tickertone.plans.profile import profile_submissions

    prof = profile_submissions(spark, small, output_dir=scratch)
    sections = {r.section for r in prof.select("section").distinct().collect()}
    assert sections == {"shape", "date_bounds", "flairs", "columns"}
    shape = {r.statistic: r.number for r in prof.where("section = 'shape'").collect()}
    assert shape == {"rows": float(read_table(spark, small, "submissions").count()), "columns": 17.0}


def test_company_export_is_newest_first_per_ticker(spark, small, scratch):
    import csv
    import glob

    from tickertone.plans.sentiment import company_news_extract

    company_news_extract(spark, small, output_dir=scratch)
    folders = sorted(glob.glob(f"{scratch}/company_news_csv/ticker=*"))
    assert folders
    for folder in folders:
        days = []
        for part in sorted(glob.glob(f"{folder}/part-*.csv")):
            with open(part, newline="", encoding="utf-8") as fh:
                rows = list(csv.reader(fh))
            assert rows[0][:2] == ["id", "title"]
            days += [r[2] for r in rows[1:]]
        assert days == sorted(days, reverse=True)


def test_historical_index_stores_table_and_csv_sets(spark, small, scratch):
    import glob

    from tickertone.plans.sentiment import historical_sentiment_index

    index = historical_sentiment_index(spark, small, output_dir=scratch)
    tickers = {r.ticker for r in read_table(spark, small, "keywords").select("ticker").distinct().collect()}
    assert {r.ticker for r in index.select("ticker").distinct().collect()} == tickers
    folders = {p.split("ticker=")[1] for p in glob.glob(f"{scratch}/daily_sentiment_csv/ticker=*")}
    assert folders == tickers
    first = sorted(glob.glob(f"{scratch}/daily_sentiment_csv/ticker=*/part-*.csv"))[0]
    with open(first, encoding="utf-8") as fh:
        assert fh.readline().strip() == "day,overall_score,sentiment_index"
