"""Load a directory of stored quote files as typed bars."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.quotes import (
    BAR_COLUMNS,
    is_invalid_line,
    parse_lines,
    to_bars,
)
from marketframe.sources.filesystem import require_paths
from marketframe.sources.quote_files import read_quotes
from marketframe.sources.scratch import materialize
from marketframe.sources.versioned_table import VersionedTable

log = logging.getLogger(__name__)


class InvalidQuoteLine(ValueError):
    """Raised in strict mode when a line is neither a bar nor a header."""


def read_bars(spark: SparkSession, input_path: str) -> DataFrame:
    """Parse the ``*.csv`` files in ``input_path``, materialize the bars for reuse and log the invalid line count."""
    require_paths(input_path=input_path)
    observation = Observation()
    parsed = parse_lines(read_quotes(spark, input_path).select("line")).drop(
        "line", "fields"
    )
    bars = materialize(
        to_bars(
            parsed.observe(observation, F.count_if(is_invalid_line()).alias("invalid"))
        )
    )
    num_invalid = observation.get["invalid"]
    log.log(
        logging.WARNING if num_invalid else logging.INFO,
        "skipped %d invalid lines in %s",
        num_invalid,
        input_path,
    )
    return bars


def load_stored_bars(
    spark: SparkSession, input_path: str, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Load quote files into the ``bars`` table and quarantine invalid lines, with file names, in ``invalid_lines``.

    In ``strict`` mode, invalid lines raise ``InvalidQuoteLine`` after being quarantined, and no bars are written.
    """
    require_paths(input_path=input_path, output_path=output_path)
    lines = (
        parse_lines(read_quotes(spark, input_path))
        .filter("NOT is_header")
        .withColumn("symbol", F.col("stock"))
    )
    invalid_record = F.when(is_invalid_line(), F.struct("file_name", "line"))
    parsed = materialize(lines.select(*BAR_COLUMNS, invalid_record.alias("bad")))
    quarantine_table = VersionedTable(spark, f"{output_path}/invalid_lines")
    quarantine_table.replace(parsed.filter("bad IS NOT NULL").select("bad.*"))
    if strict and (example := quarantine_table.read().first()):
        raise InvalidQuoteLine(
            f"{example.file_name} holds the invalid line {example.line!r}; all are in {quarantine_table.path}"
        )
    return (
        VersionedTable(spark, f"{output_path}/bars")
        .replace(parsed.filter("bad IS NULL").drop("bad"))
        .read()
    )
