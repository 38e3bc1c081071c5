"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from importlib import resources

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key_id key_hash words lines chunks size score fingerprint salt node root window gram place slot taken"
    " template start end offset count removed part layout record vector digest a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` synthetic lowercase words, deterministic for a given ``seed``."""
    rng = random.Random(seed)
    digit_to_syllable = str.maketrans(
        dict(zip("0123456789", "ka le mi no pu ra se ti vo zü".split()))
    )
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_syllable)
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Build a documents DataFrame, by default with ids starting at 0 and a single source."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (i, text, "en", source, text and len(text) or 0)
        for i, text, source in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate ids and rows."""
    duplicate_row = (
        5,
        "\n".join(generate_text(seed, 9) for seed in range(50, 62)),
        "en",
        "web",
        1,
    )
    return [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\n\n ", "en", None, 5),
        (4, generate_text(4, 120_000, vocabulary=10**7), "en", "books", 1),
        duplicate_row,
        duplicate_row,
        (6, generate_text(6, 40), "en", "web", 1),
        (6, generate_text(7, 40), "en", "web", 1),
        (None, generate_text(8, 40), "en", None, 1),
        (None, None, None, None, None),
        (-9, "İ ẞ 😀 \x00   é", "xx", "😀", 1),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def collect_edge_case_results(df: DataFrame) -> dict:
    """Collect the results for ``make_edge_case_documents`` by id.

    Asserts that there is one output row per input row and that duplicate rows produce identical results.
    """
    rows = df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    first, second = (row for row in rows if row.doc_id == 5)
    assert first == second
    return {row.doc_id: row for row in rows}


def assert_agrees_with_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the package's ``<query_name>.sql`` run in DuckDB, on that query's columns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        (resources.files("marketframe.llm") / f"{query_name}.sql").read_text()
    )
    assert sorted(map(tuple, result.select(*expected.columns).collect())) == sorted(
        expected.fetchall()
    )
