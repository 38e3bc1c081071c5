"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end-of-text token.
No n-grams are pruned. Counts are stored in sorted hash arrays that workers memory-map and share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.arrays import slice_batches
from marketframe.llm.documents import with_doc_key
from marketframe.llm.hash_arrays import HashArrays
from marketframe.llm.ngram_counts import (
    COUNT,
    END,
    FOLLOWER_KINDS,
    FOLLOWER_TOTAL,
    START,
    NgramCounts,
    count_ngrams,
    hash_ngrams,
    encode_texts,
)
from marketframe.sources.scratch import new_scratch_path

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: n-gram ``counts``, per-order ``discounts`` and the count row of the empty (unigram) context."""

    counts: NgramCounts
    discounts: Sequence[tuple[float, float, float]]
    empty_context: tuple[int, ...]

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's probability given the preceding tokens. Out-of-vocabulary words share one extra type."""
        encoded = pa.array(tokens).dictionary_encode()
        counts = self.counts.ngrams[0].lookup(
            hash_ngrams([encoded.dictionary.to_numpy()])
        )
        probs = self._interpolated(
            1, counts, np.array([self.empty_context]), 1 / (self.counts.n_types + 1)
        )
        counts = counts.take(encoded.indices, axis=0)
        probs = probs.take(encoded.indices)
        for order, table in enumerate(self.counts.ngrams[1:], 2):
            n_ngrams = max(len(tokens) - order + 1, 0)
            contexts = counts[:-1]
            counts = table.lookup(
                hash_ngrams(tokens[offset:][:n_ngrams] for offset in range(order))
            )
            probs[order - 1 :] = self._interpolated(
                order, counts, contexts, probs[order - 1 :]
            )
        return probs

    def _interpolated(
        self,
        order: int,
        ngrams: np.ndarray,
        contexts: np.ndarray,
        lower_order_probs: ArrayLike,
    ) -> np.ndarray:
        """Interpolate each n-gram's discounted probability with ``lower_order_probs``, weighted by the discounted mass."""
        discounts = np.array([0, *self.discounts[order - 1]])
        count = ngrams[:, COUNT]
        total = contexts[:, FOLLOWER_TOTAL]
        backoff_mass = sum(
            discount * n_types
            for discount, n_types in zip(discounts[1:], contexts[:, FOLLOWER_KINDS].T)
        )
        smoothed_counts = (
            count
            - discounts.take(count, mode="clip")
            + backoff_mass * lower_order_probs
        )
        return np.where(
            total > 0, smoothed_counts / np.maximum(total, 1), lower_order_probs
        )


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Train a model on all texts in ``docs`` and store it in ``folder`` (default: the shared checkpoint folder).

    A null text is treated as empty and still gets an end-of-text token. Duplicate rows are counted each time.
    A model trained on an empty corpus assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    counts = count_ngrams(
        with_doc_key(docs), order, folder or new_scratch_path(spark, "language-model")
    )
    histograms = _counts_of_counts(spark, counts.ngrams)
    _, n1, n2, n3, n4, n5_plus, total = histograms[0].tolist()
    discounts = [estimate_discounts(*row[1:5].tolist()) for row in histograms]
    return LanguageModel(
        counts, discounts, empty_context=(0, total, n1, n2, n3 + n4 + n5_plus)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` under add-one smoothed
    unigrams. Null and empty texts contain only the end-of-text token. Rows are scored independently, without a shuffle.
    """
    corpus = model.counts

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, row_indices, counts = encode_texts(
            batch["text"], corpus.vocabulary, padding=len(corpus.ngrams) - 1
        )
        counts[tokens == END] = corpus.n_texts
        non_padding = tokens != START
        row_indices = row_indices[non_padding]
        counts = counts[non_padding]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.bincount(row_indices),
                "n_known": np.bincount(row_indices, counts > 0).astype(np.int64),
                "base_score": np.bincount(
                    row_indices,
                    np.log10((counts + 1) / (corpus.n_tokens + corpus.n_types + 1)),
                ),
                "score": np.bincount(
                    row_indices, np.log10(model.probabilities(tokens)[non_padding])
                ),
            }
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = (
        with_doc_key(docs)
        .select("doc_id", "text")
        .mapInArrow(lambda batches: map(score_batch, slice_batches(batches)), schema)
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the three discounts for one order from the number of n-grams with counts 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _counts_of_counts(spark: SparkSession, ngrams: Sequence[HashArrays]) -> np.ndarray:
    """Return, for each order, the number of n-grams with counts 0 to 4 and 5+, followed by the sum of all counts."""

    def read_shard_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            shard, table_index = divmod(task_id, len(ngrams))
            if shard < ngrams[table_index].n_shards:
                rows, freqs = ngrams[table_index].census(shard)
                yield pa.record_batch(
                    {
                        "table": np.full(len(freqs), table_index),
                        "count": rows[:, COUNT],
                        "uses": freqs,
                    }
                )

    tasks = spark.range(len(ngrams) * max(table.n_shards for table in ngrams))
    shard_histograms = tasks.mapInArrow(
        read_shard_histograms, "table long, count long, uses long"
    )
    bins = shard_histograms.groupBy("table", F.expr("least(count, 5)")).agg(
        F.sum("uses"), F.expr("sum(uses * count)")
    )
    totals = np.zeros((len(ngrams), 7), np.int64)
    for table_index, count, freq, total in bins.collect():
        totals[table_index, [count, -1]] += freq, total
    return totals
