"""Operators over live post messages: parsing, validity and serving-time scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import json_kind, json_value
from tickertone.schemas import POST_MESSAGE

POST_FIELDS = [f.name for f in POST_MESSAGE.fields]
TEXT_FIELDS = [f.name for f in POST_MESSAGE.fields if f.dataType.simpleString() == "string"]


def parse_post_messages(messages: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Post message bytes to flat columns.

    A field that is missing, JSON null or of the wrong JSON type (``ups`` sent
    as a string, ``title`` as a number) is null on its own; other fields keep
    their values. A record whose value is not one JSON object in UTF-8 (broken,
    empty, an array, followed by other text) gives no row.
    """
    extra = [c for c in keep if c in messages.columns]
    held = messages.select("partition", "offset", *extra, "value", json_value().alias("_held"))
    objects = held.where(json_kind("_held").startswith("OBJECT")).withColumn(
        "_m", F.from_json(F.col("value").cast("string"), POST_MESSAGE))

    def field(name: str):
        value = F.col("_m")[name]
        if name in TEXT_FIELDS:
            value = F.when(json_kind(F.try_variant_get("_held", f"$.{name}", "variant")) == "STRING", value)
        return value.alias(name)

    return objects.select("partition", "offset", *extra, *map(field, POST_FIELDS))


def valid_posts(messages: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Records whose value is a JSON object with a non-null title: the ones that count."""
    return parse_post_messages(messages, keep).where(F.col("title").isNotNull())
