"""Tests for license scanning on hand-written texts and against reference SQL."""

from marketframe.llm.license_scan import scan_licenses
from marketframe.llm.license_templates import NOTICES
from marketframe.llm.queries import license_report
from tests.llm.corpora import (
    assert_agrees_with_sql,
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_edge_case_results,
    generate_text,
)

MIT_NOTICE = next(notice.text for notice in NOTICES if notice.label == "mit")


def test_counts_every_base_phrase_occurrence(spark):
    texts = [
        "MIT license mit\nLICENSE, and the GNU General-Public_License",
        "general public. license; apache apache license",
        "general public general license, public license, mit licenses, émit license, mıt license, MİT license, mit",
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [rows[doc_id][1:8] for doc_id in range(3)] == [
        (10, 3, 0, 7, "gpl,mit", "gpl,mit", 1.0),
        (6, 2, 0, 4, "apache,gpl", "apache,gpl", 1.0),
        (15, 0, None, None, "", "", 0.0),
    ]


def test_edited_notice_matches_as_single_span_across_adjacent_diagonals(spark):
    edited = MIT_NOTICE.replace("a copy of", "a legal and complete copy of").replace(
        "without restriction, ", ""
    )
    words = MIT_NOTICE.split()
    fragmented = f" {generate_text(2, 40)} ".join(
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
    )
    texts = [
        f"{generate_text(1, 30)} {edited}",
        f"{MIT_NOTICE} {MIT_NOTICE.upper()}",
        fragmented,
        "Under CC BY-NC 4.0.",
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    [span] = rows[0].spans
    assert (span.first_word, span.n_words, span.label, rows[0].n_base) == (
        30,
        50,
        "mit",
        0,
    )
    assert 0.9 < span.score < 1
    assert rows[1].spans == [(0, 49, "mit", 1.0), (49, 49, "mit", 1.0)]
    assert (rows[2].labels, rows[3].labels, rows[3].base_labels) == ("", "cc-by-nc", "")


def test_sample_corpus_matches_sql(spark, medium_dir):
    assert_agrees_with_sql(
        license_report(spark, medium_dir), "base_license_places", medium_dir
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = collect_edge_case_results(scan_licenses(make_edge_case_documents(spark)))
    assert {rows[doc_id][1:8] for doc_id in (1, 2, 3)} == {
        (0, 0, None, None, "", "", 0.0)
    }
    assert rows[4].n_words == 120_000
    duplicate_ids_df = scan_licenses(
        documents(spark, ["mit license"] * 4 + ["none"], ids=[1, 1, None, None, 1])
    )
    assert sorted(row.n_base for row in duplicate_ids_df.collect()) == [0, 1, 1, 1, 1]
    assert scan_licenses(documents(spark, [])).collect() == []
