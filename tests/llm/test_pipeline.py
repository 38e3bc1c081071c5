"""End-to-end pipeline tests on a corpus with one test case per stage. All texts are synthetic."""

import re

import pytest

import corpus_pipeline
from marketframe.llm.chat_layouts import normalize_turns
from marketframe.llm.chat_template import format_chats
from marketframe.llm.queries import (
    contamination_report,
    deduplicated_lines,
    license_report,
    read_corpus_table,
)
from marketframe.llm.shuffles import reliable_checkpoint
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(900, 30)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    footer = "\n".join(generate_text(800 + line_no, 6) for line_no in range(30))
    texts_by_id = {
        100: f"{generate_text(100, 50)} you stupid idiot",
        101: f"{generate_text(101, 400)}\n{footer}",
        102: f"{generate_text(102, 400)}\n{footer}",
        103: generate_text(103, 3000),
        104: generate_text(103, 3001),
        105: f"{generate_text(105, 50)} {BENCHMARK_ITEM}",
    }
    docs = with_conflicting_columns(
        documents(spark, list(texts_by_id.values()), ids=list(texts_by_id))
    )
    docs = docs.union(make_edge_case_documents(spark))
    expected_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = set(collect_by_id(docs)), reliable_checkpoint(
            stage(spark, docs, folder)
        )
        dropped_ids[name] = input_ids - set(collect_by_id(docs))
        assert docs.dtypes == expected_dtypes
    assert list(dropped_ids.values()) == [{100}, set(), {2, 3, 104}, {105}]
    rows = collect_by_id(docs)
    assert (
        rows[101].text == texts_by_id[101]
        and len(texts_by_id[102]) > len(rows[102].text) == rows[102].n_chars
    )
    sampled_rows = corpus_pipeline.mix(spark, docs, folder).collect()
    total_words = sum(len((row.text or "").encode().split()) for row in docs.collect())
    assert sum(row.taken for row in sampled_rows) == pytest.approx(
        1.5 * total_words, abs=4
    )


def test_empty_corpus_produces_empty_mix(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def formatted_chats(spark, data_dir):
    return format_chats(
        normalize_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


@pytest.mark.parametrize(
    "query", [formatted_chats, license_report, deduplicated_lines, contamination_report]
)
def test_query_plan_has_no_python_udfs_or_cross_joins(spark, small_dir, capsys, query):
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
