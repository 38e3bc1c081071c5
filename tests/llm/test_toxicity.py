"""Tests for fuzzy lexicon matching against edit distance, and for toxicity scoring. All abusive text is synthetic."""

from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm.lexicon import Lexicon, Term
from marketframe.llm.queries import (
    TOXICITY_FOLD,
    is_held_out,
    train_toxicity_model,
    toxicity_scores,
)
from marketframe.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from marketframe.llm.toxicity_training import train_toxicity
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edit_distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost,
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=3, max_size=11), max_size=8),
    st.lists(st.text("abc", max_size=12), max_size=30),
)
def test_lexicon_matches_closest_term_within_max_edits(texts, words):
    terms = [Term(text) for text in texts]
    lexicon = Lexicon(terms)
    for word in [
        *words,
        *(text[1:] for text in texts),
        *(f"c{text[:-1]}" for text in texts),
    ]:
        distances = [
            distance
            for term in terms
            if (distance := edit_distance(word, term.text)) <= term.max_edits
        ]
        match = lexicon.match(word)
        assert (match and match[1]) == min(distances, default=None)


def test_lexicon_handles_stems_leetspeak_and_allowlist():
    stem = Term("grob", is_stem=True)
    word = Term("moron")
    lexicon = Lexicon([stem, word], harmless=["boron"])
    matches = [
        lexicon.match(text) for text in ("grobnitzen", "gro", "m0r0n", "mor*n", "boron")
    ]
    assert matches == [(stem, 0), None, (word, 0), (word, 1), None]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You idiot!",
        "an imbecile",
        "you idiiot",
        "u r a st*pid m0r0n",
        'He said "hi" and "bye", you moron',
    ]
    benign = [
        'The note read "you are an idiot", which the court found abusive.',
        "Der Zeuge hörte „Idiot“ rufen.",
        "The word moron was once a medical term.",
        "A fine idiom.",
        "you",
    ]
    rows = collect_by_id(score_toxicity(documents(spark, abusive + benign)))
    assert [rows[doc_id].predicted for doc_id in range(10)] == [1] * 5 + [0] * 5


def test_training_learns_new_stem_and_downweights_seed_term(spark):
    def make_text(doc_id):
        insults = " ".join(
            f"grob{suffix}" for suffix in generate_text(doc_id, 3).split()
        )
        return f"{generate_text(doc_id, 60)} {insults if doc_id % 8 == 0 else 'loser'}"

    docs = documents(spark, [make_text(doc_id) for doc_id in range(400)])
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    non_toxic_df = drop_toxic(docs, train_toxicity(docs, labels, max_examples=200))
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        doc_id for doc_id in range(400) if doc_id % 8
    ]


def test_held_out_recall_and_precision_on_sample_corpus(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.8 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.95 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out(*TOXICITY_FOLD).cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert train_toxicity_model(docs, str(tmp_path)) == train_toxicity_model(
        docs, small_dir
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    labels = spark.createDataFrame(
        [(1, 1), (2, 0), (3, None), (None, 1), (4, 0), (5, 0), (5, 1), (6, 0)],
        LABELS_SCHEMA,
    )
    rows = collect_edge_case_results(score_toxicity(docs, train_toxicity(docs, labels)))
    assert (
        all(0 < row.score < 0.7 for row in rows.values())
        and rows[1].score == rows[2].score
    )
    assert drop_toxic(docs).collect() == docs.collect()
    assert (
        train_toxicity(empty_df, labels)
        == train_toxicity(docs, labels.limit(0))
        == ToxicityModel()
    )
    assert score_toxicity(empty_df).collect() == []
