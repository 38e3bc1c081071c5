"""Stage input files for queries whose jobs read from a directory instead of a table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketframe.sources.quote_files import LINES_PER_PART, restore_files
from marketframe.sources.scratch import new_scratch_path
from marketframe.sources.tables import read_table


def stage_stored_quotes(
    spark: SparkSession, data_dir: str, lines_per_piece: int | None = LINES_PER_PART
) -> str:
    """Restore the files archived in ``stored_lines``, unchanged, to a new staging directory and return its path."""
    staging_dir = new_scratch_path(spark, "quotes")
    restore_files(
        read_table(spark, data_dir, "stored_lines"), staging_dir, lines_per_piece
    )
    return staging_dir
