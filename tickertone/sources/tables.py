"""Landed Parquet tables, read by name from a folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas

DECLARED = {
    "submissions": schemas.SUBMISSION,
    "keywords": schemas.KEYWORDS,
    "post_messages": schemas.MESSAGE,
    "price_messages": schemas.MESSAGE,
    "price_bars": schemas.PRICE_BAR,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, with the declared schema when the table has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))
