"""Shuffle and checkpoint utilities that handle data skew and limit disk usage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from marketframe.operators.partitioning import get_partition_count
from marketframe.session import changed_settings
from marketframe.sources.scratch import materialize, passing_folder

STEP_SETTINGS = {
    # Shuffle files are never reused once a step is materialized, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly materialize ``frame`` in the shared checkpoint directory so that it survives executor loss."""
    with changed_settings(frame.sparkSession, STEP_SETTINGS):
        return materialize(frame)


@contextmanager
def saved_for_now(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``reliable_checkpoint``, but temporary: for large results needed only inside a ``with`` block."""
    with passing_folder(frame.sparkSession) as temp_dir:
        with changed_settings(frame.sparkSession, STEP_SETTINGS):
            frame.write.parquet(temp_dir)
        yield frame.sparkSession.read.schema(frame.schema).parquet(temp_dir)


def group_by_partition_id(
    frame: DataFrame, id_column: str, n_groups: int
) -> GroupedData:
    """Group by a column that indexes ``n_groups`` similarly sized groups, partitioned round-robin rather than by hash."""
    typed_df = frame.withColumn(id_column, F.col(id_column).cast("int"))
    return typed_df.repartitionById(
        min(get_partition_count(frame), n_groups), id_column
    ).groupBy(id_column)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Left join a possibly skewed ``df`` to ``lookup_df``, which must have one row per ``join_key``.

    Rows are salted by a hash of ``salt_columns``, and each lookup row is replicated once per salt present for its key.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_columns), F.lit(4 * get_partition_count(df)))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "salt")
        .distinct()
        .join(lookup_df.hint("merge"), join_key)
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [join_key, "salt"], "left"
    ).drop("salt")


def with_preceding_total(
    frame: DataFrame,
    output_column: str,
    value: Column,
    *,
    group: str,
    section: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add ``output_column``, the running total of ``value`` within each ``group``, excluding the current row.

    Rows are ordered by ``section``, which splits a group into parts small enough for one task, and then by
    ``order``. Sections are summed independently, so only their totals are sorted across a whole group.
    """

    def sum_preceding(
        partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("amount").over(window), F.lit(0))

    sectioned_df = frame.withColumns({"section": section, "amount": value.cast("long")})
    section_totals = sectioned_df.groupBy(group, "section").agg(
        F.sum("amount").alias("amount")
    )
    section_offsets = section_totals.select(
        group, "section", sum_preceding([group], ["section"]).alias("base")
    )
    joined_df = sectioned_df.join(section_offsets.hint("merge"), [group, "section"])
    return joined_df.select(
        *frame.columns,
        (F.col("base") + sum_preceding([group, "section"], order)).alias(output_column),
    )
