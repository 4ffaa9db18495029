"""Post topic streams: raw records, running and daily sentiment, and updates of daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.functions.columns import engagement_live, signed_live, squash
from tickertone.functions.lexicon import default_classifier
from tickertone.operators.live import valid_posts
from tickertone.operators.posts import keyword_profile, match_tickers
from tickertone.schemas import POST_MESSAGE
from tickertone.sources.messages import decode_messages
from tickertone.streaming.store import ensure_log, read_log, run_stream, write_batch

RECORD_KEYS = ["topic", "partition", "offset"]

RUNNING = T.StructType([
    T.StructField("score_sum", T.DoubleType()), T.StructField("records", T.LongType()),
])

SCORE_LOG = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("signed_score", T.DoubleType()),
])

LANDED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    *[f for f in POST_MESSAGE.fields if f.name != "ticker"],
])

DAILY = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("records", T.LongType()),
])


def record_stream(spark: SparkSession, messages: DataFrame, out_dir: str, trigger: dict | None = None):
    """Land each record's position and text in a Parquet table; the checkpoint holds the read position."""
    writer = (decode_messages(messages).writeStream.format("parquet")
              .option("path", f"{out_dir}/records").outputMode("append"))
    return run_stream(writer, f"{out_dir}/_checkpoints/records", trigger)


def scored_posts(messages: DataFrame, classifier=None) -> DataFrame:
    """Valid post records with label and serving-time signed score (row-wise, stream-safe)."""
    classifier = classifier or default_classifier()
    posts = valid_posts(messages, keep=("topic", "timestamp"))
    return (posts.withColumn("sentiment", classifier.label(F.col("title")))
            .withColumn("signed_score", signed_live(engagement_live("ups", "sum_coin", "score"),
                                                    "sentiment")))


def routed_posts(scored: DataFrame, keywords: DataFrame, profile=None) -> DataFrame:
    """(topic, partition, offset, ticker, day, signed_score) per record and company: the record's own ticker, or else
    each company whose keyword its title contains. Records with unreadable days drop."""
    day = F.try_to_date(F.col("created_date"), "yyyy-MM-dd")
    base = scored.select(*RECORD_KEYS, "title", "ticker", day.alias("day"), "signed_score")
    base = base.where(F.col("day").isNotNull())
    own = base.where(F.col("ticker").isNotNull()).select(*SCORE_LOG.fieldNames())
    untagged = base.where(F.col("ticker").isNull()).drop("ticker")
    matched = match_tickers(untagged, keywords, RECORD_KEYS + ["day", "signed_score"],
                            profile=profile).select(
        *SCORE_LOG.fieldNames())
    return own.unionByName(matched)


def running_sentiment(spark: SparkSession, messages: DataFrame, out_dir: str, classifier=None,
                      trigger: dict | None = None):
    """Running mean of the signed score over every valid record, re-emitted whole each batch.

    A global streaming aggregation in complete mode; its sum and count live in
    the checkpointed state store. Each batch's result lands in its own attempt folder.
    """
    log = f"{out_dir}/running"
    ensure_log(spark, log, RUNNING)
    totals = scored_posts(messages, classifier).agg(
        F.sum("signed_score").alias("score_sum"), F.count(F.lit(1)).alias("records"))
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda df, batch_id: write_batch(df, log))
    return run_stream(writer, f"{out_dir}/_checkpoints/running", trigger)


def read_running_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running result; before any record, one row of nulls and a zero count."""
    log = read_log(spark, f"{out_dir}/running", RUNNING)
    start = spark.range(1).select(F.lit(None).cast("double").alias("score_sum"),
                                  F.lit(0).cast("bigint").alias("records"),
                                  F.lit("").alias("written"))
    last = log.unionByName(start).agg(F.max_by(F.struct("score_sum", "records"), "written").alias("r"))
    overall = F.when(F.col("r.records") > 0, F.col("r.score_sum") / F.col("r.records"))
    return last.select(overall.alias("overall_score"), squash(overall).alias("sentiment_index"),
                       F.col("r.records").alias("records"))


def daily_sentiment(spark: SparkSession, messages: DataFrame, keywords: DataFrame, out_dir: str,
                    classifier=None, lateness: str | None = None, trigger: dict | None = None):
    """Per (ticker, event day) running sums and counts; each batch emits the ticker-days it changed.

    A streaming aggregation in update mode keeps the sums and counts in the
    checkpointed state store. With ``lateness`` (e.g. "30 days") a watermark on
    the event day bounds the state and drops older records; by default
    nothing is dropped, since posts can be found long after they were made.
    """
    log = f"{out_dir}/daily"
    ensure_log(spark, log, DAILY)
    routed = routed_posts(scored_posts(messages, classifier), keywords)
    if lateness:
        routed = (routed.withColumn("_event", F.col("day").cast("timestamp"))
                  .withWatermark("_event", lateness)
                  .groupBy("ticker", "day", "_event"))
    else:
        routed = routed.groupBy("ticker", "day")
    sums = routed.agg(F.sum("signed_score").alias("score_sum"), F.count(F.lit(1)).alias("records"))
    writer = sums.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df.select("ticker", "day", "score_sum", "records"), log))
    return run_stream(writer, f"{out_dir}/_checkpoints/daily", trigger)


def read_daily_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest totals per (ticker, day) as mean, squashed index and record count."""
    log = read_log(spark, f"{out_dir}/daily", DAILY)
    last = log.groupBy("ticker", "day").agg(
        F.max_by(F.struct("score_sum", "records"), "written").alias("r"))
    overall = F.col("r.score_sum") / F.col("r.records")
    return last.select("ticker", "day", overall.alias("overall_score"),
                       squash(overall).alias("sentiment_index"), F.col("r.records").alias("records"))


def score_updates(spark: SparkSession, messages: DataFrame, keywords: DataFrame, out_dir: str,
                  classifier=None, trigger: dict | None = None, checkpoints: str | None = None):
    """Store the score of every record and company with the record's position in the topic.

    A record counts once however often it is stored, so neither a restart nor a replay of the topic changes the scores.
    ``checkpoints`` names the folder that holds the read position, if not below ``out_dir``.
    """
    log = f"{out_dir}/record_scores"
    ensure_log(spark, log, SCORE_LOG)
    profile = keyword_profile(keywords)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(routed_posts(scored_posts(batch, classifier), keywords, profile), log)

    writer = messages.writeStream.foreachBatch(store)
    return run_stream(writer, f"{checkpoints or out_dir + '/_checkpoints'}/record_scores", trigger)


def read_record_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored scores, one row per record, company and day."""
    return read_log(spark, f"{out_dir}/record_scores", SCORE_LOG).dropDuplicates([*RECORD_KEYS, "ticker", "day"])


def read_daily_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily sentiment of all stored records: (ticker, day, overall_score, sentiment_index)."""
    overall = F.avg("signed_score")
    return read_record_scores(spark, out_dir).groupBy("ticker", "day").agg(overall.alias("overall_score"), squash(overall).alias("sentiment_index"))


def land_posts(spark: SparkSession, messages: DataFrame, out_dir: str, trigger: dict | None = None):
    """Store every valid post record with its position; ``read_posts`` makes the table of posts from them.

    A stored record is never changed, so a batch that is written again or a topic that is read again
    only repeats positions that the log already holds.
    """
    log = f"{out_dir}/post_records"
    ensure_log(spark, log, LANDED)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(valid_posts(batch, keep=("topic", "timestamp")).select(*LANDED.fieldNames()), log)

    return run_stream(messages.writeStream.foreachBatch(store), f"{out_dir}/_checkpoints/post_records", trigger)


def merge_posts(records: DataFrame) -> DataFrame:
    """Each post once, in its latest state, from all its deliveries.

    Records with the same id are one post; records without an id are one post when title and
    created_date agree. The record delivered last (by timestamp, partition and offset) gives the fields,
    the first one ``first_ups``. Each record counts once however often it is given. Grouping
    combines deliveries before the shuffle, so a post that is sent very often does not burden one task.
    """
    order = F.struct("timestamp", "partition", "offset")
    state = ["title", "created_date", "ups", "link_flair_text", "sum_coin", "score"]
    nameless = F.col("id").isNull()
    posts = (records.dropDuplicates(RECORD_KEYS)
             .groupBy("id", F.when(nameless, F.col("title")).alias("_title"),
                      F.when(nameless, F.col("created_date")).alias("_created"))
             .agg(F.max_by(F.struct(*state), order).alias("last"), F.min_by(F.struct("ups"), order).alias("first"),
                  F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                  F.count(F.lit(1)).alias("deliveries")))
    return posts.select("id", *[F.col(f"last.{c}") for c in state], F.col("first.ups").alias("first_ups"),
                        "first_seen", "last_seen", "deliveries")


def read_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table of posts that the stream has landed so far."""
    return merge_posts(read_log(spark, f"{out_dir}/post_records", LANDED))
