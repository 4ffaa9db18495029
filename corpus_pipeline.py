"""Prepares a document table for training: filter, deduplicate, decontaminate, pack.

Every stage takes (spark, docs, sf_dir), works on all that the stage before kept, and
returns a DataFrame that is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import decontaminate, lines, packing, quality, simhash
from tickertone.llm.common import stored
from tickertone.llm.jobs import tokenizer_file
from tickertone.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    _, scorer = quality.fit_quality(docs)
    return quality.quality_scores(docs, scorer).where(quality.KEPT).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand earlier in the corpus, and documents of which nothing is left."""
    return lines.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark items."""
    leaks = decontaminate.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    found = leaks.select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["leaking_id"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and assign it to training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
