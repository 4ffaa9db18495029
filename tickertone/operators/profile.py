"""Table profiling: shape, numeric and categorical summaries, exact and approximate quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.session import checkpoint_root

QUARTILES = (0.25, 0.5, 0.75)


def unpivot_values(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    """Long form (column, value) of the given columns, null values dropped."""
    long = df.select(*[F.col(c).cast(cast).alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value")
    return long.where(F.col("value").isNotNull())


def _cumulative_counts(counts: DataFrame, partitions: int) -> DataFrame:
    """For distinct (column, value, c) rows, add ``cum``: the running total of ``c`` within
    each column in value order, computed without sending a column to one task.

    Rows are range-partitioned on (column, value); each partition gets its own
    running sums, and per-(partition, column) totals (a table with one row per
    partition and column) supply the offsets.
    """
    checkpoint_root(counts.sparkSession)
    placed = (counts.repartitionByRange(partitions, "column", "value")
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_pid", "column").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_run", F.sum("c").over(local))
    totals = placed.groupBy("column", "_pid").agg(F.sum("c").alias("_t"))
    before = Window.partitionBy("column").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column", "_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    return (placed.join(F.broadcast(offsets), ["column", "_pid"])
            .select("column", "value", "c", (F.col("_off") + F.col("_run")).alias("cum")))


def exact_quantiles(long: DataFrame, qs: Sequence[float] = QUARTILES,
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles per column by linear interpolation at position q*(n-1), 0-based.

    Returns (column, q, quantile). Values are first reduced to distinct
    (column, value, count) rows, so repeated values cost nothing extra.
    """
    spark = long.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    cum = _cumulative_counts(counts, n_parts)
    sizes = counts.groupBy("column").agg(F.sum("c").alias("n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    targets = (sizes.select("column", F.explode(qarr).alias("q"), "n")
               .withColumn("pos", F.col("q") * (F.col("n") - 1))
               .select("column", "q", "pos",
                       F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("k"))
               .distinct())
    # One target row per (column, quantile, neighbour rank): at most six per column.
    targets = targets.withColumnRenamed("column", "_tcol")
    found = cum.join(F.broadcast(targets),
                     (F.col("column") == F.col("_tcol"))
                     & (F.col("cum") - F.col("c") <= F.col("k")) & (F.col("k") < F.col("cum")))
    found = found.select("column", "q", "pos", "k", "value")
    return (found.groupBy("column", "q", "pos")
            .agg(F.min_by("value", "k").alias("lo"), F.max_by("value", "k").alias("hi"))
            .select("column", "q",
                    (F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo")))
                    .alias("quantile")))


def describe_numeric(df: DataFrame, columns: Sequence[str], approximate: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per numeric column (nulls skipped)."""
    long = unpivot_values(df, columns, "double")
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"),
        *([F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q")] if approximate else []))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    if approximate:
        quart = stats.select("column", *[F.col("_q")[i].alias(f"p{int(q * 100)}")
                                         for i, q in enumerate(QUARTILES)])
    else:
        quart = (exact_quantiles(long).groupBy("column").pivot("q", list(QUARTILES))
                 .agg(F.first("quantile")))
        quart = quart.select("column", *[F.col(f"`{q}`").alias(f"p{int(q * 100)}")
                                         for q in QUARTILES])
    out = (names.join(stats.drop("_q"), "column", "left").join(quart, "column", "left")
           .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                   F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                   "p25", "p50", "p75", "max"))
    return out


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, unique, top (most frequent; ties to the smallest value) and freq per column."""
    long = unpivot_values(df, columns, "string")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    stats = counts.groupBy("column").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("c")).alias("nc"), F.col("value"))).alias("top"),
        F.max("c").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(stats, "column", "left")
            .select("column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"), "top",
                    F.col("freq").cast("bigint").alias("freq")))


def describe_all(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Numeric statistics for ``numeric`` columns and value counts for ``text`` columns."""
    num = describe_numeric(df, numeric).select(
        "*", F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"))
    txt = describe_text(df, text).select(
        "column", "count", *[F.lit(None).cast("double").alias(c)
                             for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        "unique", "top", "freq")
    return num.unionByName(txt)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("bigint").alias("columns"))


# Values that the frequency sketch of a column holds; its counts are off by at most 3.5 in as many rows.
SKETCH_VALUES = 65_536


def frequent_values(df: DataFrame, columns: Sequence[str], share: float = 0.001) -> DataFrame:
    """Distinct values of each text column, about, and its frequent ones: (column, value, count, unique, freq).

    A value is listed when it makes up at least ``share`` of the column's non-null values. Mergeable sketches
    of 64-bit hashes count the distinct values and find the candidates, so no text is shuffled for
    them. A second scan counts only the candidates' texts, which makes the listed frequencies exact. A column
    without a frequent value gives one row with a null value.
    """
    if not 50 / SKETCH_VALUES <= share <= 1:
        raise ValueError(f"share must be between {50 / SKETCH_VALUES:.5f} and 1")
    long = unpivot_values(df, columns, "string").where(F.col("value").isNotNull()).withColumn("hash", F.xxhash64("value"))
    most = min(SKETCH_VALUES, int(2 / share) + 1)
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.approx_count_distinct("hash", 0.01).alias("unique"),
        F.expr(f"approx_top_k(hash, {most}, {SKETCH_VALUES})").alias("top"))
    stats = df.sparkSession.createDataFrame(
        stats.select("column", "count", "unique", F.filter("top", lambda t: t["count"] >= 0.9 * share * F.col("count")).alias("top"))
        .collect(), "column string, count long, unique long, top array<struct<item:bigint,count:bigint>>")
    candidates = stats.select("column", F.explode("top.item").alias("hash"))
    found = (long.join(F.broadcast(candidates), ["column", "hash"], "left_semi").groupBy("column", "value")
             .agg(F.count(F.lit(1)).alias("freq")))
    listed = (found.join(F.broadcast(stats.select("column", "count")), "column").where(F.col("freq") >= share * F.col("count"))
              .select("column", "value", "freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(stats, "column", "left").join(listed, "column", "left")
            .select("column", "value", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("count", "unique")], "freq"))
