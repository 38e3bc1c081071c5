"""Text reports, one per scenario, at ``result-<scenario_id>/report.txt``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.text_files import (
    read_text_files,
    require_written,
    write_text_files,
)

FOLDER_PREFIX = "result-"
FILE_NAME = "report.txt"


def write_report(report: DataFrame, folder: str, *, replace: bool = False) -> DataFrame:
    """Write the reports (``scenario_id``, ``line_no``, ``line``) that do not yet exist in ``folder``.

    Each report is written atomically, so rerunning after an interruption writes only the missing ones. With
    ``replace``, existing reports are overwritten. Returns ``scenario_id`` and ``line_count`` per report written.
    """
    lines = report.selectExpr(
        f"'{FOLDER_PREFIX}' || scenario_id AS subfolder",
        f"'{FILE_NAME}' AS file_name",
        "0 AS section",
        "line_no AS position",
        "line",
    )
    write_results = require_written(
        write_text_files(lines, folder, replace=replace, bounded=True)
    )
    return _with_scenario_id(write_results).select("scenario_id", "line_count")


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read all completed reports under ``folder`` as ``scenario_id``, ``line_no`` and ``line``."""
    return _with_scenario_id(read_text_files(spark, folder, FILE_NAME)).selectExpr(
        "scenario_id",
        "row_number() OVER (PARTITION BY scenario_id ORDER BY position) - 1 AS line_no",
        "line",
    )


def _with_scenario_id(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"substr(subfolder, {len(FOLDER_PREFIX) + 1}) AS scenario_id"
    )
