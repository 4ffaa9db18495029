"""Append-only logs of what the streams' micro-batches wrote, and helpers to run a stream.

Each write of a micro-batch lands in a new folder, named by its time, which appears whole
when its job commits; nothing is ever deleted. A batch written twice, or a whole topic
replayed with a new checkpoint, only adds rows that the log already holds. Readers
resolve them by what the rows say: their position in the topic, or the time of writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.session import new_version


def ensure_log(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty log so readers work before the first batch lands."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def write_batch(df: DataFrame, log: str) -> None:
    """Write one micro-batch's rows to a new folder whose name sorts after all earlier ones."""
    df.write.parquet(f"{log}/written={new_version()}")


def read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    """All rows ever written, with ``written``, which is greater for later writes."""
    full = T.StructType([*schema.fields, T.StructField("written", T.StringType())])
    return spark.read.schema(full).parquet(log)


def run_stream(writer, checkpoint: str, trigger: dict | None = None):
    """Start a stream with a checkpoint; with the default trigger, drain what is available and stop."""
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if trig.get("availableNow") or trig.get("once"):
        query.awaitTermination()
    return query


def latest_by(df: DataFrame, keys, order_cols, value_cols) -> DataFrame:
    """One row per key: the values of the row greatest in ``order_cols``."""
    order = F.struct(*order_cols)
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in value_cols])
