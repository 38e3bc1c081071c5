"""Train the toxicity lexicon and model coefficients on labelled documents.

Spark counts every word and stem in the examples by label. From the terms overrepresented in toxic texts, a
greedy set cover selects a small subset that covers those texts, which excludes words that merely co-occur.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketframe.llm.arrays import run_starts, slice_batches
from marketframe.llm.documents import non_null_text
from marketframe.llm.lexicon import Lexicon, Term
from marketframe.llm.shuffles import reliable_checkpoint
from marketframe.llm.toxicity import (
    ToxicityModel,
    TokenizedTexts,
    extract_features,
    logistic,
)

STEM_LENGTHS = range(3, 8)
WORD_END = " "

# Within a text, a stem is counted once per distinct word that starts with it, up to this cap.
MAX_OCCURRENCES_PER_TEXT = 6

# A toxic text with this many hits is fully covered and adds no support for further terms.
HITS_PER_TEXT = 8

# Minimum support: a term's counts are unreliable if it appears in fewer texts.
MIN_TEXTS = 3

# Significance threshold for selecting a term. About one term in a million reaches it by chance.
MIN_LOG_LIKELIHOOD_RATIO = 13.0

# Limits on model size, which also bound the data collected to the driver for fitting.
MAX_CANDIDATES = 5000
MAX_HARMLESS_WORDS = 20_000

PRIOR_STRENGTH = 0.05


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Extend ``base_model`` by training on ``docs`` and their ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Uses at most ``max_examples`` labelled texts, sampled by hash. Null labels and ids are ignored,
    near-duplicates count once, and an id with conflicting labels is treated as toxic. Returns
    ``base_model`` unchanged unless both classes are present.
    """
    examples = _sample_examples(docs, labels, max_examples)
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_label) < 2:
        return base_model
    toxic_share = bytes_by_label[True] / (bytes_by_label[True] + bytes_by_label[False])
    counts = reliable_checkpoint(_term_counts(examples))
    learned_terms = _learn_terms(examples, counts, toxic_share)
    terms = tuple(
        {
            (term.text, term.is_stem): term
            for term in (*_reweight_terms(base_model.terms, counts), *learned_terms)
        }.values()
    )
    model = replace(
        base_model,
        terms=terms,
        harmless=base_model.harmless
        | _learn_harmless_words(counts, terms, toxic_share),
    )
    return replace(model, coefficients=_fit_coefficients(examples, model))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg(F.expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(
        "doc_id", F.make_valid_utf8(non_null_text("text")).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "words", F.split("text", " ")
    )
    # Near-duplicates usually share a word-trigram MinHash. Counting each would make all their words look significant.
    min_hash = F.expr(
        "array_min(transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2))))"
    )
    duplicate_groups = labelled.groupBy(
        F.xxhash64(min_hash, "toxic").alias("example"), "toxic"
    )
    deduplicated = reliable_checkpoint(
        duplicate_groups.agg(F.min("text").alias("text"))
    )
    # Apply the limit again, since one id can map to any number of texts.
    max_example_id = (
        deduplicated.select("example")
        .orderBy("example")
        .limit(max_examples)
        .agg(F.max("example"))
        .first()[0]
    )
    return deduplicated.filter(F.col("example") <= F.lit(max_example_id))


def _term_occurrences(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (distinct terms, term indices, row indices, capped counts) for whole words and for each stem length."""
    tokens = TokenizedTexts.of(batch["text"])
    row_token_keys = np.sort(tokens.rows * len(tokens.spellings) + tokens.indices)
    rows, indices = np.divmod(
        row_token_keys[run_starts(row_token_keys)], max(len(tokens.spellings), 1)
    )
    spellings = tokens.spellings.cast(pa.string())
    word_lengths = pc.if_else(
        pc.utf8_is_alpha(spellings), pc.utf8_length(spellings), 0
    ).to_numpy()[indices]
    stems = [
        (pc.utf8_slice_codeunits(spellings, 0, length), length)
        for length in STEM_LENGTHS
    ]
    for form, length in [
        (pc.binary_join_element_wise(spellings, WORD_END, ""), 1),
        *stems,
    ]:
        terms = form.dictionary_encode()
        is_eligible = word_lengths >= length
        term_row_keys = (
            terms.indices.to_numpy().astype(np.int64)[indices[is_eligible]] * len(batch)
            + rows[is_eligible]
        )
        term_row_keys, counts = np.unique(term_row_keys, return_counts=True)
        yield terms.dictionary, *np.divmod(term_row_keys, len(batch)), np.minimum(
            counts, MAX_OCCURRENCES_PER_TEXT
        )


def _term_counts(examples: DataFrame) -> DataFrame:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2**22):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for terms, term_indices, rows, occurrences in _term_occurrences(batch):
                metrics = (
                    occurrences * is_toxic[rows],
                    occurrences * ~is_toxic[rows],
                    is_toxic[rows],
                )
                sums = [
                    np.bincount(term_indices, metric, len(terms)).astype(np.int32)
                    for metric in metrics
                ]
                yield pa.record_batch([terms, *sums], ["term", *count_columns])

    count_columns = ["toxic_uses", "clean_uses", "toxic_texts"]
    partial_counts = examples.mapInArrow(
        count_terms, "term string, toxic_uses int, clean_uses int, toxic_texts int"
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _learn_terms(
    examples: DataFrame, counts: DataFrame, toxic_share: float
) -> list[Term]:
    total_count = F.col("toxic_uses") + F.col("clean_uses")
    overrepresented = counts.filter(F.col("toxic_texts") >= MIN_TEXTS)
    overrepresented = overrepresented.filter(
        F.col("toxic_uses") >= _min_precision(toxic_share) * total_count
    )
    association_score = (F.col("toxic_uses") - toxic_share * total_count) / F.sqrt(
        total_count
    )
    candidates = {
        row.term: row
        for row in overrepresented.orderBy(association_score.desc(), "term").take(
            MAX_CANDIDATES
        )
    }
    candidate_terms = pa.array(list(candidates), pa.string())

    def find_candidate_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for terms, term_indices, rows, occurrences in _term_occurrences(batch):
                columns = [
                    pc.index_in(terms, candidate_terms).take(term_indices),
                    batch["example"].take(rows),
                    occurrences,
                ]
                yield pa.record_batch(columns, ["term", "example", "uses"]).drop_null()

    matches = (
        examples.filter("toxic")
        .mapInArrow(find_candidate_matches, "term int, example long, uses long")
        .toArrow()
    )
    return [
        _to_weighted_term(row)
        for row in _greedy_cover(
            list(candidates.values()), matches.sort_by("term"), toxic_share
        )
    ]


def _greedy_cover(
    candidates: Sequence[Row], matches: pa.Table, toxic_share: float
) -> Iterator[Row]:
    """Repeatedly yield the candidate with the highest log-likelihood ratio on the hits still needed to cover toxic texts."""
    term_bounds = np.searchsorted(
        matches["term"].to_numpy(), np.arange(1, len(candidates))
    )
    example_ids, text_indices = np.unique(
        matches["example"].to_numpy(), return_inverse=True
    )
    text_indices = np.split(text_indices, term_bounds)
    occurrences = np.split(matches["uses"].to_numpy(), term_bounds)
    remaining_hits = np.full(len(example_ids), HITS_PER_TEXT)
    # Lazy greedy: scores never increase, so a stale score is an upper bound. Ties go to the longer, more specific term.
    heap = sorted(
        (-math.inf, -len(row.term), index) for index, row in enumerate(candidates)
    )
    while heap:
        _, neg_length, index = heapq.heappop(heap)
        covered_hits = np.minimum(
            occurrences[index], remaining_hits[text_indices[index]]
        )
        score = _log_likelihood_ratio(
            int(covered_hits.sum()), candidates[index].clean_uses, toxic_share
        )
        if (
            score < MIN_LOG_LIKELIHOOD_RATIO
            or np.count_nonzero(covered_hits) < MIN_TEXTS
        ):
            continue
        if heap and (-score, neg_length, index) > heap[0]:
            heapq.heappush(heap, (-score, neg_length, index))
            continue
        selected_term = candidates[index].term
        remaining_hits[text_indices[index]] -= covered_hits
        selected_counts = np.bincount(
            text_indices[index], occurrences[index], len(example_ids)
        ).astype(np.int64)
        # Avoid counting the same words again for prefixes or extensions of the selected term.
        for other_index, row in enumerate(candidates):
            if row.term.startswith(selected_term) or selected_term.startswith(row.term):
                occurrences[other_index] = np.maximum(
                    occurrences[other_index]
                    - selected_counts[text_indices[other_index]],
                    0,
                )
        yield candidates[index]


def _min_precision(toxic_share: float) -> float:
    """Return the precision of a term that is eight times as frequent in toxic texts as in clean texts."""
    return 8 * toxic_share / (1 + 7 * toxic_share)


def _log_likelihood_ratio(
    toxic_count: int, clean_count: int, toxic_share: float
) -> float:
    total_count = toxic_count + clean_count
    if toxic_count < _min_precision(toxic_share) * total_count:
        return 0.0
    class_stats = (toxic_count, toxic_share), (clean_count, 1 - toxic_share)
    return sum(
        count * math.log(count / total_count / expected_share)
        for count, expected_share in class_stats
        if count
    )


def _to_weighted_term(counts: Row) -> Term:
    """Build a term weighted by its precision (share of occurrences in toxic texts), smoothed to penalise rare terms."""
    precision = counts.toxic_uses / (counts.toxic_uses + counts.clean_uses + 0.25)
    return Term(
        counts.term.removesuffix(WORD_END),
        precision,
        is_stem=not counts.term.endswith(WORD_END),
    )


def _reweight_terms(terms: Sequence[Term], counts: DataFrame) -> list[Term]:
    """Return ``terms``, with weights re-estimated for those that occur often enough in clean examples."""
    terms_by_key = {term.text + WORD_END * (not term.is_stem): term for term in terms}
    ambiguous_terms = counts.filter(
        F.col("term").isin(list(terms_by_key)) & (F.col("clean_uses") >= MIN_TEXTS)
    )
    return list(
        (
            terms_by_key
            | {row.term: _to_weighted_term(row) for row in ambiguous_terms.collect()}
        ).values()
    )


def _learn_harmless_words(
    counts: DataFrame, terms: Sequence[Term], toxic_share: float
) -> frozenset[str]:
    """Build an allowlist of words that fuzzy-match a term but occur repeatedly in clean texts.

    Words seen only once are left out as a proxy for unseen words.
    """

    @F.arrow_udf("boolean")
    def is_fuzzy_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for words in batches:
            yield pa.array(
                [
                    bool(match and match[1])
                    for match in map(lexicon.match, words.to_pylist())
                ],
                pa.bool_(),
            )

    has_low_precision = F.col("toxic_uses") < _min_precision(toxic_share) * (
        F.col("toxic_uses") + F.col("clean_uses")
    )
    words = counts.filter(
        F.col("term").endswith(WORD_END) & (F.col("clean_uses") > 1) & has_low_precision
    )
    words = words.withColumn("word", F.rtrim("term")).filter(is_fuzzy_match("word"))
    return frozenset(
        row.word
        for row in words.orderBy(F.desc("clean_uses"), "word").take(MAX_HARMLESS_WORDS)
    )


def _fit_coefficients(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularisation towards the model's current coefficients.

    Features absent from the examples keep their current coefficients.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms, model.harmless)
        for batch in batches:
            features = pa.array(
                extract_features(batch["text"], lexicon).tolist(),
                pa.list_(pa.float64()),
            )
            yield batch.select(["example", "toxic"]).append_column("inputs", features)

    training_data = examples.mapInArrow(
        featurise, "example long, toxic boolean, inputs array<double>"
    )
    table = training_data.toArrow().sort_by("example")
    features = pc.list_flatten(table["inputs"]).to_numpy().reshape(len(table), -1)
    labels = table["toxic"].to_numpy()
    coefficients = prior = np.array(model.coefficients)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + PRIOR_STRENGTH / 2 * ((weights - prior) ** 2).sum()

    # Newton's method with step halving. The loss is strictly convex, so this converges.
    while True:
        probabilities = logistic(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probabilities)
            - PRIOR_STRENGTH * (coefficients - prior),
        )
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        if loss(coefficients) - loss(coefficients + step) < 1e-9:
            return tuple(coefficients.tolist())
        coefficients = coefficients + step
