"""Price topic streams: keep every delivery, and upsert one close per ticker and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.functions.columns import bar_day, json_kind, json_value
from tickertone.operators.prices import exploded_bars
from tickertone.streaming.store import ensure_log, latest_by, read_log, run_stream, write_batch

FACT_LOG = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


def bar_candidates(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split price records into usable bars and rejected records.

    Usable: a non-null key and a value holding a JSON array of bars or one
    bar object; a bar also needs a readable date and a close. Returns
    ``(bars, rejected)``; bars carry ticker, day, close and the record's
    position (timestamp, partition, offset, position). ``[]`` is neither.
    """
    record = ["topic", "partition", "offset"]
    ticker = F.col("key").cast("string")
    readable = json_kind(json_value()).rlike("^(OBJECT|ARRAY)")
    bad_records = messages.where(ticker.isNull() | ~F.coalesce(readable, F.lit(False))).select(
        *record, F.lit(None).cast("int").alias("position"),
        F.when(ticker.isNull(), "null key").otherwise("unreadable value").alias("reason"))
    bars = (exploded_bars(messages.where(ticker.isNotNull()), *record, "timestamp", ticker.alias("ticker"))
            .select(*record, "timestamp", "ticker", "position", bar_day("bar.date").alias("day"),
                    F.col("bar.close").alias("close")))
    bad_bars = bars.where(F.col("day").isNull() | F.col("close").isNull()).select(
        "topic", "partition", "offset", "position",
        F.when(F.col("day").isNull(), "unreadable date").otherwise("null close").alias("reason"))
    good = bars.where(F.col("day").isNotNull() & F.col("close").isNotNull())
    return good, bad_records.unionByName(bad_bars)


def append_price_stream(spark: SparkSession, messages: DataFrame, out_dir: str,
                        trigger: dict | None = None):
    """Append every usable bar of each micro-batch to a Parquet table, repeats included.

    The file sink records each committed batch in its own log, so a restart
    adds no row twice.
    """
    good, _ = bar_candidates(messages)
    rows = good.select("ticker", "day", "close", "partition", "offset")
    writer = rows.writeStream.format("parquet").option("path", f"{out_dir}/bars").outputMode("append")
    return run_stream(writer, f"{out_dir}/_checkpoints/bars", trigger)


def ingest_prices(spark: SparkSession, messages: DataFrame, out_dir: str, trigger: dict | None = None,
                  checkpoints: str | None = None):
    """Upsert daily closes into ``daily_facts``, quarantining rejected records.

    Each micro-batch keeps, per (ticker, day), its last delivery (greatest
    timestamp, then partition, then offset); ``read_daily_closes`` resolves the
    whole log the same way, so replayed records change nothing. Rejected records
    go to ``quarantine`` with their topic, partition and offset. ``checkpoints`` names the folder that holds the
    read position, if not below ``out_dir``.
    """
    facts_log, quarantine = f"{out_dir}/daily_facts", f"{out_dir}/quarantine"
    ensure_log(spark, facts_log, FACT_LOG)
    ensure_log(spark, quarantine, QUARANTINE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, rejected = bar_candidates(batch)
        write_batch(_last_deliveries(good), facts_log)
        write_batch(rejected, quarantine)
        batch.unpersist()

    writer = messages.writeStream.foreachBatch(upsert)
    return run_stream(writer, f"{checkpoints or out_dir + '/_checkpoints'}/daily_facts", trigger)


def _last_deliveries(bars: DataFrame) -> DataFrame:
    order = ["timestamp", "partition", "offset"]
    return latest_by(bars, ["ticker", "day"], order, ["close", *order]).select(*FACT_LOG.fieldNames())


def read_last_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last delivery of each (ticker, day) with its place in the topic."""
    return _last_deliveries(read_log(spark, f"{out_dir}/daily_facts", FACT_LOG))


def read_daily_closes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The upserted table: one close per (ticker, day), from the last delivery."""
    return read_last_deliveries(spark, out_dir).select("ticker", "day", "close")


def backfill_closes(spark: SparkSession, closes: DataFrame, out_dir: str) -> None:
    """Insert the ticker-days of ``closes`` (ticker, day, close) that ``daily_facts`` lacks.

    Inserted rows have no place in the topic, which ranks below every delivery: a live close that arrives
    later still takes over. Existing rows, and the sentiment kept beside them, stay as they are, and a
    second run finds nothing to insert.
    """
    log = f"{out_dir}/daily_facts"
    ensure_log(spark, log, FACT_LOG)
    missing = closes.join(read_daily_closes(spark, out_dir), ["ticker", "day"], "left_anti")
    unplaced = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_LOG.fields[3:]]
    write_batch(missing.select("ticker", "day", "close", *unplaced), log)


def compare_closes(spark: SparkSession, closes: DataFrame, out_dir: str) -> DataFrame:
    """The stored closes beside those of ``closes``: (ticker, day, close, live_close, bar_close, status).

    ``live_close`` is null where the stored row was inserted by ``backfill_closes``. Closes compare exactly.
    """
    stored = read_last_deliveries(spark, out_dir).select(
        "ticker", "day", "close", F.when(F.col("timestamp").isNotNull(), F.col("close")).alias("live_close"))
    both = stored.join(closes.withColumnRenamed("close", "bar_close"), ["ticker", "day"], "left")
    status = (F.when(F.col("live_close").isNull(), "bar_only").when(F.col("bar_close").isNull(), "live_only")
              .when(F.col("live_close") == F.col("bar_close"), "equal").otherwise("differs"))
    return both.select("ticker", "day", "close", "live_close", "bar_close", status.alias("status"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected records and bars, each once."""
    return read_log(spark, f"{out_dir}/quarantine", QUARANTINE).drop("written").distinct()
