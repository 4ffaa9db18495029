"""Jobs profiling the post dump: shape, summaries, date bounds and flair values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.columns import award_coins, epoch_to_day
from tickertone.operators import profile as PF
from tickertone.session import run_folder
from tickertone.sources.tables import read_table

NUMERIC = ["created", "retrieved_on", "score", "ups", "downs", "upvote_ratio", "num_comments",
           "total_awards_received", "sum_coin"]
TEXT = ["id", "author", "title", "selftext", "subreddit", "permalink", "link_flair_text", "is_video"]


def _with_coins(spark, tables_dir):
    subs = read_table(spark, tables_dir, "submissions")
    return subs.withColumn("sum_coin", award_coins("all_awardings"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count, mean, std, extremes and interpolated quartiles of each numeric column."""
    return PF.describe_numeric(_with_coins(spark, tables_dir), NUMERIC)


def approx_describe_numeric(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """The same summary with quartiles from a mergeable sketch (rank error ~ 1/accuracy)."""
    return PF.describe_numeric(_with_coins(spark, tables_dir), NUMERIC, approximate=True,
                               accuracy=accuracy)


def describe_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summaries plus count, distinct values, most frequent value and its count."""
    return PF.describe_all(_with_coins(spark, tables_dir), NUMERIC, TEXT)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw dump."""
    return PF.table_shape(read_table(spark, tables_dir, "submissions"))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last UTC creation day in the dump."""
    day = epoch_to_day("created")
    return read_table(spark, tables_dir, "submissions").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def distinct_flairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct flair values, compared exactly, null included."""
    return read_table(spark, tables_dir, "submissions").select("link_flair_text").distinct()


def profile_submissions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Full profile of the dump in one long table (section, column, statistic, number, text).

    Each section (shape, date bounds, flair values, column summaries) is also
    written as its own Parquet table below ``output_dir``.
    """
    out = output_dir or run_folder(spark, "profile_submissions")
    sections = {
        "shape": table_shape(spark, tables_dir),
        "date_bounds": date_bounds(spark, tables_dir),
        "flairs": distinct_flairs(spark, tables_dir),
        "columns": describe_all(spark, tables_dir),
    }
    for name, df in sections.items():
        df.write.parquet(f"{out}/{name}")
    read = {name: spark.read.parquet(f"{out}/{name}") for name in sections}

    def long(df, section, key_col, stats):
        return df.select(
            F.lit(section).alias("section"),
            (F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")).alias("column"),
            F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"),
                                         F.col(s).cast("double").alias("number"),
                                         F.col(s).cast("string").alias("text")) for s in stats]))
            .alias("_s")).select("section", "column", "_s.*")

    parts = [
        long(read["shape"], "shape", None, ["rows", "columns"]),
        read["date_bounds"].select(
            F.lit("date_bounds").alias("section"), F.lit(None).cast("string").alias("column"),
            F.explode(F.array(
                F.struct(F.lit("first_day").alias("statistic"), F.lit(None).cast("double").alias("number"),
                         F.col("first_day").cast("string").alias("text")),
                F.struct(F.lit("last_day").alias("statistic"), F.lit(None).cast("double").alias("number"),
                         F.col("last_day").cast("string").alias("text")))).alias("_s"))
        .select("section", "column", "_s.*"),
        read["flairs"].select(F.lit("flairs").alias("section"),
                              F.lit("link_flair_text").alias("column"),
                              F.lit("value").alias("statistic"),
                              F.lit(None).cast("double").alias("number"),
                              F.col("link_flair_text").alias("text")),
        long(read["columns"], "columns", "column",
             ["count", "mean", "std", "min", "p25", "p50", "p75", "max", "unique", "freq"]),
        read["columns"].select(F.lit("columns").alias("section"), "column",
                               F.lit("top").alias("statistic"),
                               F.lit(None).cast("double").alias("number"),
                               F.col("top").alias("text")),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def frequent_text_values(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Distinct values of the dump's text columns, and values so frequent that they point at bots, spam or dirty tags."""
    return PF.frequent_values(read_table(spark, tables_dir, "submissions"), [c for c in TEXT if c != "is_video"], share)
