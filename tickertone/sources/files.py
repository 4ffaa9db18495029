"""File readers and writers: JSON-lines dumps and one headered CSV set per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.schemas import SUBMISSION

# CSV options that round-trip free text: quoted fields may hold commas, quotes
# and newlines, and leading or trailing spaces are kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def read_submissions(spark: SparkSession, path: str, schema: T.StructType = SUBMISSION) -> DataFrame:
    """Scan a JSON-lines post dump with a declared nested schema (no inference pass)."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines, keeping null fields as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_ticker_csv(df: DataFrame, path: str, mode: str = "errorifexists",
                     sort_cols=None) -> None:
    """One headered CSV set per ticker (folder ``ticker=SYM``); the ticker is not a column.

    ``sort_cols`` orders each set (for example newest day first): rows are
    range-partitioned on (ticker, *sort_cols), so a busy ticker is split over
    several tasks whose files follow each other in name order.
    """
    out = df
    if sort_cols:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartitionByRange(n, "ticker", *sort_cols).sortWithinPartitions("ticker", *sort_cols)
    out.write.mode(mode).options(**CSV_OPTIONS).partitionBy("ticker").csv(path)


def read_ticker_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read per-ticker CSV sets back into one table; ``ticker`` comes from each set's folder.

    ``schema`` lists the file columns plus ``ticker``; declared types apply to both.
    """
    file_schema = T.StructType([f for f in schema.fields if f.name != "ticker"])
    full = T.StructType(list(file_schema.fields) + [T.StructField("ticker", T.StringType())])
    # Nulls are written as empty fields and empty strings as "": a null marker
    # that never occurs in text keeps the two apart when reading back.
    df = spark.read.schema(full).options(**CSV_OPTIONS).option("nullValue", "\u0000").csv(path)
    return df.select(*[F.col(f.name) for f in schema.fields])
