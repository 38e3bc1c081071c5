"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.decontamination import flag_contamination
from marketframe.llm.embedding_dedup import group_similar_embeddings
from marketframe.llm.language_model import score_texts, train_language_model
from marketframe.llm.license_scan import scan_licenses
from marketframe.llm.line_dedup import remove_repeated_chunks
from marketframe.llm.mixing import (
    Mix,
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    summarize_sampled_words,
)
from marketframe.llm.simhash import simhash_groups
from marketframe.llm.substring_dedup import remove_repeated_substrings
from marketframe.llm.toxicity import ToxicityModel, score_toxicity
from marketframe.llm.toxicity_training import train_toxicity

# The number of folds and the index of the fold held out from training.
LANGUAGE_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (3, 1)

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null IDs are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out(*TOXICITY_FOLD)))


def build_training_mix(docs: DataFrame) -> Mix:
    """Mix the sources of ``docs`` with the production weights, budget and epoch cap."""
    doc_sizes = compute_document_sizes(docs)
    return mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE),
        budget=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license names and notices found in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line sequences that appear earlier in the corpus."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    return summarize_sampled_words(
        build_training_mix(read_corpus_table(spark, data_dir, "documents"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of the corpus's seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(*LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return each document's removal counts and output checksum."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )
