"""Tests for the Kneser-Ney model against a reference implementation, and for its hash array storage."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketframe.llm import hash_arrays, ngram_counts
from marketframe.llm.hash_arrays import HashArrays
from marketframe.llm.language_model import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    score_texts,
    train_language_model,
)
from marketframe.llm.queries import language_model_scores
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)

START, END = object(), object()


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(
                    *(counts_of_counts[count] for count in (1, 2, 3, 4))
                ),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + text.encode().lower().split() + [END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (next_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize(
    ("order", "shard_rows"), [(1, 2**19), (2, 10), (3, 2**19), (4, 200)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, shard_rows):
    monkeypatch.setattr(ngram_counts, "SHARD_ROWS", shard_rows)
    train_texts = [
        generate_text(seed, seed, vocabulary=3 + seed * seed // 8) for seed in range(50)
    ]
    texts = [*train_texts, generate_text(99, 80, vocabulary=600), "KA Le\tunheard", ""]
    model = train_language_model(documents(spark, train_texts), order)
    reference = ReferenceLanguageModel(train_texts, order)
    rows = collect_by_id(score_texts(documents(spark, texts), model))
    assert [rows[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_conditional_probabilities_sum_to_one(spark):
    model = train_language_model(
        documents(spark, [generate_text(seed, 60, vocabulary=25) for seed in range(30)])
    )
    word_ids = range(ngram_counts.FIRST_WORD, ngram_counts.FIRST_WORD + 25)
    for context in [
        (ngram_counts.START,) * 2,
        (word_ids[0], word_ids[1]),
        (ngram_counts.UNKNOWN, word_ids[3]),
    ]:
        tokens = np.array(
            [
                (*context, word_id)
                for word_id in (*word_ids, ngram_counts.END, ngram_counts.UNKNOWN)
            ]
        )
        assert model.probabilities(tokens.ravel())[2::3].sum() == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(100, 0, 0, 0)
        == estimate_discounts(100, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_held_out_text_has_lower_perplexity_than_reversed_text(spark, monkeypatch):
    # Also covers the code path for unmounted storage, where each executor fetches the model.
    monkeypatch.setattr(hash_arrays, "MOUNTED_SCHEME", "none:")
    train_texts = [
        " ".join(map(str, range(start, start + 30))) for start in range(0, 200, 5)
    ]
    held_out = [
        " ".join(map(str, numbers)) for numbers in (range(17, 99), range(98, 16, -1))
    ]
    rows = collect_by_id(
        score_texts(
            documents(spark, held_out),
            train_language_model(documents(spark, train_texts)),
        )
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].perplexity * 20 < rows[1].perplexity


def test_sample_corpus_scores_exclude_held_out_documents_from_training(
    spark, small_dir
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    tokens_by_id = {
        doc.doc_id: [*doc.text.encode().lower().split(), END] for doc in docs
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    rows = collect_by_id(language_model_scores(spark, small_dir))
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert rows[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    model = train_language_model(docs)
    rows = collect_edge_case_results(score_texts(docs, model))
    assert [rows[doc_id].n_tokens for doc_id in (1, 2, 3, 4, -9)] == [
        1,
        1,
        1,
        120_001,
        7,
    ]
    assert all(
        row.n_known == row.n_tokens and -math.inf < row.score < 0
        for row in rows.values()
    )
    assert score_texts(empty_df, model).collect() == []
    untrained_rows = score_texts(docs, train_language_model(empty_df)).collect()
    assert {(row.n_known, row.base_score, row.score) for row in untrained_rows} == {
        (0, 0, 0)
    }


def test_hash_arrays_return_stored_counts_and_zeros_for_missing_keys(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    hashes = np.unique(rng.integers(0, 2**64, 40_000, np.uint64))
    counts = (
        rng.integers(1, 10**6, (len(hashes), 2)) * (np.arange(len(hashes)) % 2)[:, None]
    )
    monkeypatch.setattr(hash_arrays, "SHARDS_PER_VOLUME", 2)
    with HashArrays.building(
        spark, f"{tmp_path}/my counts", n_shards=3, n_hashes=20_000, width=2
    ) as table:
        for shard in range(3):
            shard_mask = (hashes % 3 == shard) & counts.any(axis=1)
            table.write(shard, hashes[shard_mask], counts[shard_mask])
    assert np.array_equal(table.lookup(hashes), counts)
