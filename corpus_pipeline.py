"""Training data pipeline: toxicity filtering, line and near-duplicate deduplication, decontamination and mixing.

Each stage takes the session, the previous stage's output and the input table directory.
Extra columns pass through unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.decontamination import drop_contaminated
from marketframe.llm.line_dedup import drop_repeated_lines
from marketframe.llm.mixing import sample_documents
from marketframe.llm.queries import (
    read_corpus_table,
    train_toxicity_model,
    build_training_mix,
)
from marketframe.llm.shuffles import reliable_checkpoint
from marketframe.llm.simhash import drop_near_duplicates
from marketframe.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like any text with no matches."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become empty. Null and empty input texts are kept."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each SimHash cluster. Texts with no words share a cluster, as do duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per sampled occurrence. Texts with no words are never sampled."""
    return _recompute_n_chars(sample_documents(docs, build_training_mix(docs)))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
