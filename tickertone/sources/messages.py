"""Message topics: publishing rows as JSON messages and subscribing to a topic as a stream.

In production the topic is a Kafka topic (``format="kafka"`` plus the usual
``kafka.*`` options, with the connector on the classpath). A landed copy of a
topic -- files holding Kafka's record columns -- streams through the file
source with the same columns, which is how jobs run without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.schemas import MESSAGE


def to_messages(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Serialise each row as one JSON object in ``value``; null fields are written as null."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    cols = [value.alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def publish_messages(df: DataFrame, path_or_topic: str, sink_format: str = "text",
                     options: dict | None = None, key_col: str | None = None) -> None:
    """Write one message per row.

    ``text`` appends one JSON value per line to a folder; other file formats
    (``parquet``, ``json``) append ``key`` and ``value`` columns, the layout a
    Kafka writer takes; ``kafka`` sends them to the topic ``path_or_topic``.
    """
    msgs = to_messages(df, key_col)
    if sink_format == "text":
        msgs.select("value").write.mode("append").text(path_or_topic)
    elif sink_format == "kafka":
        (msgs.write.format("kafka").options(**(options or {}))
         .option("topic", path_or_topic).save())
    else:
        msgs.write.mode("append").format(sink_format).options(**(options or {})).save(path_or_topic)


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet",
                  options: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of records (key, value, topic, partition, offset, timestamp).

    ``fmt="kafka"`` subscribes to a broker topic named by ``options``; any file
    format reads a landed copy at ``source`` (a folder or a glob).
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(MESSAGE).load(_stream_path(source))


def _stream_path(source: str) -> str:
    """A file stream needs a folder or a glob; a single landed file becomes a one-file glob."""
    if source.endswith("/") or any(ch in source for ch in "*?["):
        return source
    return source[:-1] + "[" + source[-1] + "]"


def decode_messages(records: DataFrame) -> DataFrame:
    """Each record's position and its value as UTF-8 text (empty bytes give an empty string)."""
    return records.select("topic", "partition", "offset", "timestamp",
                          F.col("value").cast("string").alias("value"))
