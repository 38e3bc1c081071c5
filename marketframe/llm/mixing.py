"""Mix data sources to target weights using a low-discrepancy schedule.

Each source is treated as a stream of words: its documents are shuffled, repeated until its target is met
and split into fixed-size blocks. The mix is a sequence of slots. Each slot's van der Corput point selects a
source from the cumulative weights, and a source's n-th slot is assigned its n-th block. Any contiguous range
of the mix therefore approximates the target proportions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    with_doc_key,
    restore_input_columns,
    join_annotations,
)
from marketframe.llm.shuffles import reliable_checkpoint, with_preceding_total
from marketframe.operators.partitioning import broadcast_if_small, lookup_join
from marketframe.operators.ranking import with_running_totals


@dataclass(frozen=True)
class Mix:
    """The DataFrames that describe a mix.

    ``sources``: ``source``, ``source_size``, ``target``. ``documents``: one row per input row, with its
    ``size`` and the ``offset`` of its first word within its source. ``pieces``: the mix itself, to be sorted
    by ``slot`` and ``place``; each row is a span of ``n_words`` from a document, starting at ``first_word``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint the word count of each document, for use in ``mix_sources`` and weight selection."""
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long")
    source = F.col("row.source").cast("string")
    return reliable_checkpoint(
        with_doc_key(docs).select(
            *DOC_KEY_COLUMNS, "doc_id", source.alias("source"), word_count.alias("size")
        )
    )


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, in code point order with nulls last."""
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("running_count") - 1) % len(weight_cycle)
    ]
    return _running_totals_by_source(doc_sizes.select("source").distinct()).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    doc_sizes: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Mix the documents from ``compute_document_sizes`` according to ``weights`` (``source``, ``weight``).

    A total of ``budget`` times the corpus word count is allocated by weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed to the other sources. Each source
    contributes its target, rounded down to a whole number of words.

    Null is treated as a separate source. Sources with no words or no finite, positive weight contribute
    nothing, nor do null and empty texts. Duplicate rows count as separate documents. The result is
    deterministic for the same rows and ``seed``, regardless of row order or partitioning.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be positive"
        )
    sources = reliable_checkpoint(
        _with_block_intervals(
            _allocate_targets(doc_sizes, weights, budget, max_epochs), block_words
        )
    )
    documents = reliable_checkpoint(_shuffle_documents(doc_sizes, sources, seed))
    pieces = _split_into_blocks(documents, block_words).join(
        _schedule_blocks(sources).hint("merge"), ["source_no", "block"]
    )
    return Mix(sources.select("source", "source_size", "target"), documents, pieces)


def summarize_sampled_words(mix: Mix) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``first_slot``."""
    join_keys = [*DOC_KEY_COLUMNS, "source_no", "offset"]
    sample_stats = mix.pieces.groupBy(*join_keys).agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    summary_df = mix.documents.join(
        sample_stats.hint("merge"), join_keys, "left"
    ).fillna({"taken": 0})
    return summary_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def sample_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in the mix, with its ``epoch`` and number of words ``taken``.

    Sort by ``slot`` and ``place`` to get the mix order. If a source reaches its target partway through a
    document, the text is truncated there. Added columns overwrite input columns of the same name.
    """
    samples = mix.pieces.groupBy(
        *DOC_KEY_COLUMNS, "source", "offset", "size", "epoch"
    ).agg(
        F.sum("n_words").alias("taken"), F.min(F.struct("slot", "place")).alias("start")
    )
    # Number duplicate rows on both sides of the join so that each copy matches only its own samples.
    duplicate_window = Window.partitionBy(*DOC_KEY_COLUMNS, "source")
    samples = samples.withColumn(
        "copy", F.dense_rank().over(duplicate_window.orderBy("offset"))
    )
    samples = samples.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("collect_list(struct(source, copy, size, epoch, taken, start)) AS uses")
    )
    keyed_docs = (
        with_doc_key(docs)
        .selectExpr(*DOC_KEY_COLUMNS, "row", "string(row.source) AS source")
        .repartition(*DOC_KEY_COLUMNS)
    )
    keyed_docs = keyed_docs.withColumn(
        "copy", F.row_number().over(duplicate_window.orderBy("key_id"))
    )
    matching_samples_expr = (
        "inline(filter(uses, use -> use.source <=> source AND use.copy = copy))"
    )
    sampled_docs = join_annotations(keyed_docs, samples, "inner").selectExpr(
        "row", matching_samples_expr
    )
    words_with_whitespace = F.regexp_extract_all(
        "row.text", F.lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("taken").cast("int")), ""
    )
    return restore_input_columns(
        sampled_docs,
        text=F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
            F.col("row.text")
        ),
        epoch=F.col("epoch"),
        slot=F.col("start.slot"),
        place=F.col("start.place"),
        taken=F.col("taken"),
    )


def _allocate_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: each source gets its weight times a common factor, up to its epoch cap."""
    weight = F.col("weight").cast("double")
    size_rows = doc_sizes.selectExpr("source", "size", "1 AS n_rows", "0D AS weight")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    weight_rows = valid_weights.selectExpr("string(source)", "0", "0", "double(weight)")
    agg_exprs = [
        "sum(size) AS source_size",
        "sum(n_rows) AS n_rows",
        "max(weight) AS weight",
    ]
    sources = reliable_checkpoint(
        size_rows.union(weight_rows).groupBy("source").agg(*map(F.expr, agg_exprs))
    )
    target = F.least(
        F.col("source_size") * float(max_epochs),
        F.col("weight") * _solve_words_per_weight(sources, budget, max_epochs),
    )
    return sources.select("source", "source_size", "n_rows", target.alias("target"))


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Return the words per unit of weight at which the budget is fully allocated or every source is capped.

    Each iteration redistributes the remaining budget among uncapped sources, until no more reach their cap.
    """
    total_words, max_weight = sources.agg(F.sum("source_size"), F.max("weight")).first()
    if not max_weight:
        return 0.0
    # Unlike double sums, decimal sums are order-independent. Scaling by a power of two fits any weight in the decimal type.
    scale = 2.0 ** math.floor(math.log2(max_weight))
    scaled_weight = (F.col("weight") / scale).cast("decimal(28, 26)")
    words_per_weight = 0.0
    while True:
        is_capped = (
            F.col("source_size") * float(max_epochs)
            <= F.col("weight") * words_per_weight
        )
        capped_words, uncapped_scaled_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, scaled_weight)),
        ).first()
        remaining_words = total_words * budget - capped_words * max_epochs
        remaining_weight = float(uncapped_scaled_weight or 0) * scale
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_words / remaining_weight


def _running_totals_by_source(sources: DataFrame, value_expr: str = "1") -> DataFrame:
    """Apply ``with_running_totals`` over all sources by name, nulls last. There may be as many sources as documents."""
    return with_running_totals(
        reliable_checkpoint(sources.withColumn("whole", F.lit(0))),
        "whole",
        [F.asc_nulls_last("source")],
        value_expr,
    )


def _with_block_intervals(sources: DataFrame, block_words: int) -> DataFrame:
    """Number the sources and assign each a cumulative weight interval whose length is its block count."""
    sources = sources.withColumn("quota", F.floor("target"))
    sources = sources.withColumn(
        "n_blocks", F.expr(f"(quota + {block_words - 1}) div {block_words}")
    )
    return _running_totals_by_source(sources, "n_blocks").selectExpr(
        *sources.columns,
        "running_sum - n_blocks AS first_point",
        "bigint(running_count) AS source_no",
    )


def _shuffle_documents(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source")
    joined_df = lookup_join(
        doc_sizes.withColumn("name", join_key),
        sources.withColumn("name", join_key).drop("source"),
        ["name"],
    )
    joined_df = joined_df.withColumn("draw", F.xxhash64(F.lit(seed), *DOC_KEY_COLUMNS))
    section = F.pmod("draw", F.ceil(F.sqrt("n_rows")))
    sort_columns = ["draw", *DOC_KEY_COLUMNS]
    offsets_df = with_preceding_total(
        joined_df,
        "offset",
        F.col("size"),
        group="source_no",
        section=section,
        order=sort_columns,
    )
    return offsets_df.select(
        *doc_sizes.columns, "source_no", "source_size", "target", "quota", "offset"
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split each source's word stream into blocks, up to its quota. Return one row per document span in a block."""
    doc_epochs = documents.filter("size > 0 AND offset < quota").selectExpr(
        "*", "explode(sequence(0, (quota - 1 - offset) div source_size)) AS epoch"
    )
    doc_epochs = doc_epochs.withColumn("begin", F.expr("offset + epoch * source_size"))
    doc_epochs = doc_epochs.withColumn("end", F.expr("least(begin + size, quota)"))
    spans = doc_epochs.selectExpr(
        "*",
        f"explode(sequence(begin div {block_words}, (end - 1) div {block_words})) AS block",
    )
    return spans.withColumn(
        "start", F.expr(f"greatest(begin, block * {block_words})")
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        *("doc_id", "source", "source_no", "offset", "size", "epoch", "block"),
        f"start % {block_words} AS place",
        "start - begin AS first_word",
        f"least(end, (block + 1) * {block_words}) - start AS n_words",
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    The first 2**n van der Corput points cover every multiple of 2**-n once, so each source gets exactly
    one slot per block. Slots whose point falls beyond the last source's interval remain empty.
    """
    total_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(total_blocks - 1, 1).bit_length()
    slots = (
        sources.sparkSession.range(2**n_bits)
        .toDF("slot")
        .withColumn("point", _van_der_corput(F.col("slot"), n_bits))
    )
    # Run the range join as an equi-join on bins, with roughly as many bins as points per bin.
    bin_size = 2 ** (n_bits // 2)
    intervals = sources.filter("n_blocks > 0").selectExpr(
        "source_no",
        "first_point",
        "first_point + n_blocks - 1 AS last_point",
        f"explode(sequence(first_point div {bin_size}, (first_point + n_blocks - 1) div {bin_size})) AS cell",
    )
    assigned_slots = slots.withColumn("cell", F.expr(f"point div {bin_size}")).join(
        broadcast_if_small(intervals), "cell"
    )
    assigned_slots = assigned_slots.filter("point BETWEEN first_point AND last_point")
    section = F.floor(
        F.col("slot") / 2**n_bits * F.sqrt(F.col("last_point") - F.col("first_point"))
    )
    ranked_slots = with_preceding_total(
        assigned_slots,
        "block",
        F.lit(1),
        group="source_no",
        section=section,
        order=["slot"],
    )
    return ranked_slots.select("source_no", "block", "slot")


def _van_der_corput(index: Column, n_bits: int) -> Column:
    """Return the base-2 van der Corput point scaled by ``2**n_bits``, i.e. ``index`` with its bits reversed."""
    return sum(
        F.shiftleft(F.shiftright(index, bit) % 2, n_bits - 1 - bit)
        for bit in range(n_bits)
    )
