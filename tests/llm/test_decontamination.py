"""Tests for benchmark decontamination. All questions are synthetic."""

from marketframe.llm.decontamination import drop_contaminated, flag_contamination
from marketframe.llm.queries import contamination_report
from marketframe.operators import partitioning
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{0} walks {2} {4} and {1} walks {3} {4}. If {0} then walks {2} more, how far is {1} behind {0}?"
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format("Ann", "Bob", 12, 7, "km")


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def get_contamination_flags(spark, texts, *items):
    padded_texts = [
        f"{generate_text(seed, 20)} {text} {generate_text(-seed, 20)}"
        for seed, text in enumerate(texts, 1)
    ]
    rows = collect_by_id(
        flag_contamination(documents(spark, padded_texts), benchmark(spark, *items))
    )
    return [rows[doc_id] for doc_id in range(len(texts))]


def test_flags_question_variants_only_with_consistent_substitutions(spark):
    variant = QUESTION_TEMPLATE.format("Zoë", "Ian", "1,250.5", "three", "miles")
    rows = get_contamination_flags(
        spark,
        [
            BENCHMARK_QUESTION,
            BENCHMARK_QUESTION.upper().replace(" ", "\n"),
            variant,
            variant.replace("If Zoë", "If Ian"),
            variant.replace("1,250.5 more", "9 more"),
            QUESTION_TEMPLATE.format("Zoë", "Zoë", 3, 4, "km"),
            "Ann walks 12 km to see Bob, and wonders how far it is.",
        ],
        (8, BENCHMARK_QUESTION),
    )
    assert [row[1:] for row in rows] == [
        (True, [8], 1.0, False),
        (True, [8], 1.0, False),
        (True, [8], 1.0, True),
        *[(False, [], 0.0, False)] * 4,
    ]


def test_multiword_names_and_numbers_match_single_slot(spark):
    multiword_variant = QUESTION_TEMPLATE.format(
        "Mary Jane", "Jean-Luc", "twenty-five", "2.5 million", "miles"
    )
    inconsistent_variant = multiword_variant.replace("If Mary Jane", "If Mary Ann")
    rows = get_contamination_flags(
        spark,
        [
            multiword_variant,
            inconsistent_variant,
            f"Question {BENCHMARK_QUESTION}",
            "Aa " * 9000 + "one " * 9000,
        ],
        (8, BENCHMARK_QUESTION),
    )
    assert [row[1:] for row in rows[:3]] == [
        (True, [8], 1.0, True),
        (False, [], 0.0, False),
        (True, [8], 1.0, False),
    ]
    assert not rows[3].contaminated
    rows = get_contamination_flags(
        spark, [BENCHMARK_QUESTION, multiword_variant.lower()], (9, multiword_variant)
    )
    assert [row[1:] for row in rows] == [
        (True, [9], 1.0, True),
        (True, [9], 1.0, False),
    ]


def test_shared_instruction_prefix_is_not_flagged(spark, everything_hot, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    instruction = generate_text(70, 10)
    items = [
        (item_id, f"{instruction} {generate_text(100 + item_id, 20)}")
        for item_id in range(12)
    ]
    rows = get_contamination_flags(
        spark, [instruction] * 10 + [items[3][1], items[7][1]], *items
    )
    assert [row.item_ids for row in rows] == [[]] * 10 + [[3], [7]]


def test_requires_minimum_overlap_with_benchmark_item(spark, monkeypatch):
    # Also exercises the plan for a benchmark that is too large to broadcast.
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    long_item = generate_text(50, 60)
    short_item = "what rhymes with orange juice"
    numeric_item = "add 1 2 3 4 5 6 7 8 9"
    texts = [
        " ".join(long_item.split()[20:33]),
        " ".join(long_item.split()[20:32]),
        short_item,
        "yes or no",
        "add 9 8 7 6 5 4 3 2 1",
    ]
    rows = get_contamination_flags(
        spark,
        texts,
        (1, long_item),
        (2, short_item),
        (3, short_item),
        (4, "yes or no"),
        (5, numeric_item),
    )
    assert [row.item_ids for row in rows] == [[1], [], [2, 3], [], []]


def test_report_matches_substring_search_on_sample_corpus(spark, medium_dir):
    docs, items = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: [item.item_id for item in items if item.text in doc.text]
        for doc in docs
    }
    assert {
        row.doc_id: row.item_ids
        for row in contamination_report(spark, medium_dir).collect()
    } == expected
    assert any(expected.values())


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    long_text_suffix = " ".join(
        generate_text(4, 120_000, vocabulary=10**7).split()[-15:]
    )
    items = with_conflicting_columns(
        benchmark(
            spark,
            (1, None),
            (2, ""),
            (3, long_text_suffix),
            (3, long_text_suffix),
            (None, generate_text(8, 40)),
        )
    )
    rows = collect_edge_case_results(flag_contamination(docs, items))
    assert (rows[4].item_ids, rows[1].contaminated, rows[2].contaminated) == (
        [3],
        False,
        False,
    )
    clean_rows = [
        row
        for row in docs.collect()
        if row.doc_id != 4 and row.text != generate_text(8, 40)
    ]
    assert sorted(drop_contaminated(docs, items).collect(), key=str) == sorted(
        clean_rows, key=str
    )
    assert drop_contaminated(docs, benchmark(spark)).count() == docs.count()
    assert flag_contamination(documents(spark, []), items).collect() == []
