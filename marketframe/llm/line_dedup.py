"""Deduplication of multi-line blocks, such as menus, footers and pasted text.

Uses content-defined chunking: a chunk ends at each local minimum of a rolling hash over the non-blank lines' hashes.
Boundaries depend only on nearby content, so a block is split the same way wherever it occurs, and an
inserted line affects only the surrounding chunks. Minima cannot be adjacent, so no isolated lines fall between chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.documents import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    restore_input_columns,
    join_annotations,
)
from marketframe.llm.shuffles import reliable_checkpoint


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. Chunks have at least ``min_lines`` non-blank lines, and ``2 * min_lines - 1`` on
    average. A text with fewer than ``min_lines`` non-blank lines is never removed.
    """

    window_lines: int = 2
    min_lines: int = 2

    def __post_init__(self) -> None:
        if min(self.window_lines, self.min_lines) < 1:
            raise ValueError("a window and a chunk need at least one line")


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove every multi-line chunk that is byte-identical to an earlier chunk in the corpus.

    Returns each input row with its updated ``text``, ``n_lines`` (before removal), ``n_removed_lines``
    and ``removed``, the list of removed chunks as ``first_line`` (zero-based) and ``n_lines``. Input
    columns with these names are overwritten. Lines are split on line feeds only. Texts with nothing removed
    are unchanged, so null stays null; null and empty texts have no lines. Duplicate rows count as one
    document and are not deduplicated against each other. Ties between ids are broken by corpus order.
    """
    return restore_input_columns(
        _mark_duplicate_chunks(docs, config),
        text=F.col("remaining"),
        n_lines=F.when(F.col("text") == "", 0).otherwise(F.size("lines")).cast("long"),
        n_removed_lines=F.aggregate(
            "removed", F.lit(0).cast("long"), lambda acc, chunk: acc + chunk.n_lines
        ),
        removed=F.col("removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate texts as in ``remove_repeated_chunks`` and drop the rows that become blank as a result."""
    marked = _mark_duplicate_chunks(docs, config)
    should_keep = (F.size("removed") == 0) | F.col("remaining").rlike(r"\S")
    # Use explode because a filter would be pushed down below the chunking and recompute it for every line.
    filtered = marked.select(
        "row",
        F.explode(F.array_repeat("remaining", should_keep.cast("int"))).alias(
            "kept_text"
        ),
    )
    return restore_input_columns(filtered, text=F.col("kept_text"))


def _mark_duplicate_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the ``with_doc_key`` rows with their ``lines``, the ``removed`` chunks and the ``remaining`` text."""
    texts = with_doc_key(docs)
    first_occurrences = reliable_checkpoint(
        _first_occurrences(_with_chunks(texts, config), config)
    )
    originals = first_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list("number").alias("originals")
    )
    marked = _with_chunks(join_annotations(texts, originals), config)

    def get_chunks(indices: Column) -> Column:
        return F.transform(indices, lambda index: F.get("chunks", index))

    kept_indices = F.sort_array(F.coalesce("originals", F.array()))
    all_indices = F.transform("chunks", lambda _, index: index)
    marked = marked.withColumn(
        "removed",
        F.coalesce(get_chunks(F.array_except(all_indices, kept_indices)), F.array()),
    )
    remaining = F.array_join(
        F.flatten(F.transform(get_chunks(kept_indices), _chunk_lines)), "\n"
    )
    return marked.withColumn(
        "remaining",
        F.when(F.size("removed") > 0, remaining).otherwise(F.col("row.text")),
    )


def _with_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Add ``lines`` and ``chunks`` columns. ``chunks`` is null if the text has too few non-blank lines."""

    def hash_window(_: Column, position: Column) -> Column:
        return F.xxhash64(
            *(
                F.get("line_hashes", position - lag)
                for lag in reversed(range(config.window_lines))
            )
        )

    def is_chunk_start(_: Column, position: Column) -> Column:
        candidate = F.get("rolling", position - 1)
        is_start = position.between(
            config.min_lines, F.size("rolling") - config.min_lines
        )
        for step in range(1, config.min_lines):
            is_start &= (candidate < F.get("rolling", position - 1 - step)) & (
                candidate <= F.get("rolling", position - 1 + step)
            )
        return is_start

    def build_chunk(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.size("lines"))
        return F.struct(start.alias("first_line"), (end - start).alias("n_lines"))

    line_indices = F.sequence(F.lit(0), F.size("lines") - 1)
    return (
        texts.withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "filled",
            F.filter(
                line_indices,
                lambda index: F.btrim(F.get("lines", index), F.lit(" \t\r")) != "",
            ),
        )
        .withColumn(
            "line_hashes",
            F.transform("filled", lambda index: F.xxhash64(F.get("lines", index))),
        )
        .withColumn("rolling", F.transform("line_hashes", hash_window))
        .withColumn("starts", F.array_prepend(F.filter("filled", is_chunk_start), 0))
        .withColumn(
            "chunks",
            F.when(
                F.size("filled") >= config.min_lines, F.transform("starts", build_chunk)
            ),
        )
    )


def _first_occurrences(chunked: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the document key and chunk index (``number``) of each distinct chunk's first occurrence.

    Chunks are grouped by both hash and content, so hash collisions cannot cause false removals. Each task
    shuffles one row per distinct chunk and the chunk is never a join key, so frequent chunks cause no skew.
    """
    chunks = chunked.select(
        *DOC_KEY_COLUMNS, "lines", F.posexplode_outer("chunks").alias("number", "chunk")
    )
    bodies = chunks.filter("number IS NOT NULL").withColumn(
        "body", F.array_join(_chunk_lines(F.col("chunk")), "\n")
    )
    first_seen = bodies.groupBy(F.xxhash64("body"), "body").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "number")).alias("first")
    )
    return first_seen.select("first.*")


def _chunk_lines(chunk: Column) -> Column:
    return F.slice("lines", chunk.first_line + 1, chunk.n_lines)
