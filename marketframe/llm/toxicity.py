"""Toxicity scoring based on lexicon matches and their context.

Every word is matched against the lexicon, allowing for misspellings. The context window around a hit determines
whether the term is used directly, aimed at the reader, or only quoted or reported. A logistic regression
model combines these features into a score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import concat_bytes, split_words, text_slices
from marketframe.llm.documents import non_null_text
from marketframe.llm.lexicon import Lexicon, Term

THRESHOLD = 0.7

# Common English insults that seed the lexicon before it is trained on labels.
SEED_TERMS = "asshole bastard bitch cretin dumbass idiot imbecile loser moron scumbag stupid".split()

# Context cues: words that address the reader, and words that introduce reported speech.
SECOND_PERSON_WORDS = "you your yours yourself u ur".split()
REPORTING_WORDS = "said says wrote writes called quoted quote word words term terms phrase insult slur".split()

QUOTATION_MARKS = '"“”„«»‹›'

# Terms below this weight are low confidence: they also appear in clean texts, especially long ones.
HIGH_CONFIDENCE_WEIGHT = 0.95

# Context window sizes, in words, for cue words and quotation marks.
CUE_WINDOW_WORDS = 4
QUOTATION_WINDOW_WORDS = 20

# Logistic regression features and their default coefficients, which also serve as the prior during training.
FEATURES = (
    "constant",
    "sure",
    "doubtful",
    "misspelled",
    "aimed",
    "quoted",
    "doubtful_in_long_text",
)
PRIOR_COEFFICIENTS = (-4.0, 8.0, 6.0, 5.0, 4.0, 0.5, 0.0)

# Split words on ASCII punctuation, except for quotation marks and symbols used to obfuscate letters.
_SEPARATORS = string.punctuation.translate(str.maketrans("", "", '"@$*')).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and one coefficient per entry in ``FEATURES``. The defaults require no labelled data."""

    terms: tuple[Term, ...] = tuple(map(Term, SEED_TERMS))
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. ``indices`` maps each token to its entry in the other arrays, ``rows`` to its text."""

    spellings: pa.Array
    opens_quotation: np.ndarray
    closes_quotation: np.ndarray
    indices: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, offsets = concat_bytes(pc.ascii_lower(texts))
        normalised = data.tobytes().translate(_SEPARATORS_TO_SPACES)
        tokens, indices, rows = split_words(
            pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(offsets), pa.py_buffer(normalised)
            )
        )
        spellings = pc.utf8_ltrim(
            pc.utf8_rtrim(pc.utf8_lower(tokens), f"{QUOTATION_MARKS}@$*"),
            f"{QUOTATION_MARKS}*",
        )
        opens_quotation, closes_quotation = (
            pc.match_substring_regex(tokens, pattern).to_numpy(zero_copy_only=False)
            for pattern in (f"^[{QUOTATION_MARKS}].", f"[{QUOTATION_MARKS}]$")
        )
        return cls(spellings, opens_quotation, closes_quotation, indices, rows)

    def among(self, words: list[str]) -> np.ndarray:
        return pc.is_in(self.spellings, pa.array(words, self.spellings.type)).to_numpy(
            zero_copy_only=False
        )

    def distance(
        self, flags: np.ndarray, positions: np.ndarray, offsets: range
    ) -> np.ndarray:
        """Return each position's distance to the nearest flagged token in the same text within ``offsets``, or infinity."""
        distances = np.full(len(positions), np.inf)
        for offset in reversed(offsets):
            neighbours = np.clip(positions + offset, 0, len(self.rows) - 1)
            in_same_text = (neighbours == positions + offset) & (
                self.rows[neighbours] == self.rows[positions]
            )
            distances[in_same_text & flags[self.indices[neighbours]]] = abs(offset)
        return distances


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and ``predicted`` (1 if the score is at least 0.7) for each input row.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts score the
    same as any short text with no lexicon hits. Requires no shuffle.
    """
    scores = docs.select(F.col("doc_id").cast("long"), _score(model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    return docs.filter(_score(model) < THRESHOLD)


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    slice_features = [
        _extract_slice_features(texts[rows], lexicon)
        for rows in text_slices(texts, 2**22)
    ]
    return np.concatenate([np.empty((0, len(FEATURES))), *slice_features])


def logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _score(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(model.terms, model.harmless)
        return (
            pa.array(logistic(extract_features(texts, lexicon) @ model.coefficients))
            for texts in batches
        )

    return score(F.make_valid_utf8(non_null_text("text")))


def _extract_slice_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    tokens = TokenizedTexts.of(texts)
    weights = np.zeros(len(tokens.spellings))
    edit_distances = np.zeros(len(tokens.spellings))
    for index, match in enumerate(
        map(lexicon.match, tokens.spellings.to_numpy(zero_copy_only=False))
    ):
        if match:
            weights[index], edit_distances[index] = match[0].weight, match[1]
    hits = np.flatnonzero((weights > 0)[tokens.indices])
    hit_rows = tokens.rows[hits]
    hit_weights = weights[tokens.indices[hits]]
    is_exact = edit_distances[tokens.indices[hits]] == 0
    is_targeted, is_quoted = _classify_hit_contexts(tokens, hits)

    is_high_confidence = hit_weights >= HIGH_CONFIDENCE_WEIGHT
    feature_masks = (
        is_exact & is_high_confidence & ~is_quoted,
        is_exact & ~is_high_confidence & ~is_quoted,
        ~is_exact & ~is_quoted,
        is_targeted & ~is_quoted,
        is_quoted,
    )
    hit_features = [
        np.log1p(np.bincount(hit_rows, hit_weights * mask, len(texts)))
        for mask in feature_masks
    ]
    log_length = np.log1p(np.bincount(tokens.rows, minlength=len(texts)) / 500)
    return np.column_stack(
        [np.ones(len(texts)), *hit_features, hit_features[1] * log_length]
    )


def _classify_hit_contexts(
    tokens: TokenizedTexts, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hits aimed at the reader, and hits in quotations or reported speech."""
    backward = range(-1, -CUE_WINDOW_WORDS - 1, -1)
    forward = range(1, CUE_WINDOW_WORDS + 1)
    is_second_person = tokens.among(SECOND_PERSON_WORDS)
    second_person_distance = np.minimum(
        tokens.distance(is_second_person, hits, backward),
        tokens.distance(is_second_person, hits, forward),
    )
    is_reported = (
        tokens.distance(tokens.among(REPORTING_WORDS), hits, backward)
        < second_person_distance
    )

    backward = range(0, -QUOTATION_WINDOW_WORDS, -1)
    forward = range(QUOTATION_WINDOW_WORDS)
    opens_quotation = tokens.opens_quotation
    closes_quotation = tokens.closes_quotation
    has_opening_quote = tokens.distance(
        opens_quotation, hits, backward
    ) < tokens.distance(closes_quotation, hits, backward[1:])
    has_closing_quote = tokens.distance(
        closes_quotation, hits, forward
    ) < tokens.distance(opens_quotation, hits, forward[1:])
    return np.isfinite(second_person_distance), is_reported | (
        has_opening_quote & has_closing_quote
    )
