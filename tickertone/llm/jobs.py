"""Jobs that apply the text operators to whole landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import (decontaminate, divergence, katz, language, licenses, lines, neighbours, packing, quality,
                            simhash, toxicity, urls)
from tickertone.llm.common import id_fold
from tickertone.sources.tables import read_table

QUERY_EVERY = 100
TOKENIZER_FILE = "byte_bpe_50k.json"

# Hosts and starts of paths with their verdicts.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the byte-level tokenizer, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(folds: int, fold: int):
    """Whether a document stays out of training, by the checksum of its id; false for a null id."""
    return F.coalesce(id_fold("doc_id", folds) == fold, F.lit(False)).alias("held_out")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = language.fit_language_model(docs.where(~held_out(4, 2)))
    return language.identify_languages(docs, model).select("doc_id", held_out(4, 2), "lang_pred", "score")


def document_line_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document that stand earlier in the corpus, exactly or nearly, each with its class and first place."""
    docs = read_table(spark, tables, "documents")
    found = lines.repeated_lines(docs)
    none = F.array().cast(found.schema["repeats"].dataType)
    return (docs.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("repeats", none).alias("repeats"))
            .select("doc_id", F.col("repeats.line").alias("line_numbers"),
                    F.array_sort(F.array_distinct("repeats.first_doc_id")).alias("first_doc_ids"), "repeats"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    known = labels.where(~held_out(5, 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    scorer = toxicity.fit_toxicity(docs.select("doc_id", "text"), known)
    return toxicity.score_toxicity(docs, scorer).select("doc_id", held_out(5, 0), "score", "predicted")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = read_table(spark, tables, "documents")
    _, scorer = quality.fit_quality(docs)
    return quality.quality_scores(docs, scorer).select("doc_id", "quality_score", F.expr(quality.KEPT).alias("kept"))


def document_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontaminate.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(read_table(spark, tables, "documents"))


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, tokenized and packed into training sequences."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file())


def document_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a backoff model learned from four fifths of them."""
    docs = read_table(spark, tables, "documents")
    model, tables = katz.fit_katz(docs.where(~held_out(5, 1)))
    return katz.score_texts(docs, model, tables).select(
        "doc_id", held_out(5, 1), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the word use of each source lies from the other sources and from the whole of its language."""
    return divergence.source_divergence(read_table(spark, tables, "documents"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the site rules allow or block the address of every page."""
    return urls.judge_urls(read_table(spark, tables, "pages"), urls.build_url_list(spark, SITE_RULES))
