"""Detection of license names and notices in documents by diagonal voting.

Each word n-gram in a document is hashed and joined to the template n-grams with the same hash.
Each match votes for its diagonal: its position in the document minus its position in the template. A
verbatim notice puts all votes on one diagonal. Inserted or deleted words shift later votes to a
neighbouring diagonal, so nearby diagonals are merged before the span's words are verified.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.documents import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    with_doc_key,
    join_annotations,
)
from marketframe.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate

# Matches runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Words per n-gram. Notices use longer n-grams so that their common bigrams don't match throughout the corpus.
PHRASE_GRAM_WORDS = 2
NOTICE_GRAM_WORDS = 4

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 500_000


def scan_licenses(
    docs: DataFrame,
    base: Sequence[LicenseTemplate] = BASE_PHRASES,
    extra: Sequence[LicenseTemplate] = NOTICES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected licenses for each input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize the ``base`` matches and their start
    positions. ``labels``, ``spans`` and ``score`` (the highest verified fraction of any template) also
    cover ``extra`` templates. When nothing matches, as for null and empty texts, counts and score
    are 0, labels and spans are empty and word positions are null. Duplicate rows get identical results.
    """
    base_start = F.when(F.col("template") < len(base), F.col("first_word"))
    matches = (
        find_license_spans(docs, [*base, *extra])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct_labels(
                F.when(base_start.isNotNull(), F.col("label"))
            ).alias("base_labels"),
            _concat_distinct_labels(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
            F.sort_array(
                F.collect_list(F.struct("first_word", "n_words", "label", "score"))
            ).alias("spans"),
        )
    )
    word_counts = with_doc_key(docs).select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    scanned = (
        join_annotations(word_counts, matches)
        .drop(*DOC_KEY_COLUMNS)
        .withColumn("spans", F.coalesce("spans", F.array()))
    )
    return scanned.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    *,
    max_shift: int = 6,
    min_score: float = 0.6,
) -> DataFrame:
    """Return one row per template match in a document, ignoring punctuation and ASCII case.

    Columns: the document key and ``doc_id``, ``template`` (its index), ``label``, ``first_word``
    (zero-based), ``n_words`` and ``score``, the fraction of the template's words that matched. Exact
    templates require a score of 1 on a single diagonal. For other templates, diagonals at most
    ``max_shift`` words apart are merged and the score must be at least ``min_score``.
    """
    spans = _merge_diagonals(
        _group_by_diagonal(_match_ngrams(with_doc_key(docs), templates)), max_shift
    )
    score = F.size("verified_words") / F.col("template_words")
    return spans.filter(
        score >= F.when(F.col("exact"), 1.0).otherwise(min_score)
    ).select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "template",
        "label",
        F.col("first_word").cast("long"),
        (F.col("end_word") - F.col("first_word")).cast("long").alias("n_words"),
        score.alias("score"),
    )


_MATCH_COLUMNS = [
    *DOC_KEY_COLUMNS,
    "doc_id",
    "template",
    "label",
    "exact",
    "template_words",
]


def _ngram_size(template: LicenseTemplate) -> int:
    return PHRASE_GRAM_WORDS if template.exact else NOTICE_GRAM_WORDS


def _template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    word_counts = [
        len(re.findall(WORD_PATTERN, template.text)) for template in templates
    ]
    if not 0 < sum(word_counts) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates must have between 1 and {MAX_TEMPLATE_WORDS} words in all"
        )
    if any(
        n_words < _ngram_size(template)
        for template, n_words in zip(templates, word_counts)
    ):
        raise ValueError(
            f"a phrase needs {PHRASE_GRAM_WORDS} words and a notice {NOTICE_GRAM_WORDS}"
        )
    rows = [
        F.struct(
            *(
                F.lit(value)
                for value in (
                    index,
                    template.label,
                    template.exact,
                    _ngram_size(template),
                    template.text,
                )
            )
        )
        for index, template in enumerate(templates)
    ]
    texts = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.array(*rows)))
        .toDF("template", "label", "exact", "k", "text")
    )
    return (
        _grams(texts, {_ngram_size(template) for template in templates})
        .filter("gram_words = k AND place + k <= size(words)")
        .selectExpr(
            "gram",
            "template",
            "label",
            "exact",
            "size(words) AS template_words",
            "place AS template_place",
            "slice(words, place + 1, k) AS expected",
        )
    )


def _grams(texts: DataFrame, sizes: set[int]) -> DataFrame:
    """Return one row per word position (``place``) and n-gram size. All rows of a text share its ``words`` array."""
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(ascii_lower("text"), F.lit(WORD_PATTERN), 0)
    )
    exploded = tokenized.select("*", F.posexplode_outer("words").alias("place", "word"))
    ngram_words = [
        F.get("words", F.col("place") + offset) for offset in range(max(sizes))
    ]
    hashes = [
        column
        for size in sorted(sizes)
        for column in (F.lit(size), F.xxhash64(F.lit(size), *ngram_words[:size]))
    ]
    return exploded.select(
        "*", F.stack(F.lit(len(sizes)), *hashes).alias("gram_words", "gram")
    )


def _match_ngrams(texts: DataFrame, templates: Sequence[LicenseTemplate]) -> DataFrame:
    template_ngrams = F.broadcast(_template_ngrams(texts.sparkSession, templates))
    matches = _grams(texts, {_ngram_size(template) for template in templates}).join(
        template_ngrams, "gram"
    )
    return matches.selectExpr(
        *_MATCH_COLUMNS,
        "place - template_place AS diagonal",
        "place AS first_word",
        "place + gram_words AS end_word",
        "struct(template_place, expected, slice(words, place + 1, gram_words) AS found) AS vote",
    )


def _group_by_diagonal(votes: DataFrame) -> DataFrame:
    return votes.groupBy(*_MATCH_COLUMNS, "diagonal").agg(
        *_span_bounds(), F.collect_set("vote").alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Merge neighbouring diagonals into spans and collect the verified template word positions for each span."""
    window = Window.partitionBy(*DOC_KEY_COLUMNS, "template").orderBy("diagonal")
    continues_span = ~F.col("exact") & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= max_shift
    )
    flagged = diagonals.withColumn("opens", F.when(continues_span, 0).otherwise(1))
    spans = flagged.withColumn("span", F.sum("opens").over(window)).groupBy(
        *_MATCH_COLUMNS, "span"
    )
    spans = spans.agg(
        *_span_bounds(), F.flatten(F.collect_list("votes")).alias("votes")
    )
    verified_votes = F.filter("votes", lambda vote: vote.found == vote.expected)
    positions = F.transform(
        verified_votes,
        lambda vote: F.transform(
            vote.found, lambda _, offset: vote.template_place + offset
        ),
    )
    return spans.withColumn("verified_words", F.array_distinct(F.flatten(positions)))


def _span_bounds() -> list[Column]:
    return [
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
    ]


def _concat_distinct_labels(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")
