"""Render and parse the eight-line text report comparing a scenario's backtest with its benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.percentiles import REPORT_LEVELS, percentile_column_name

# Report text, in display order.
SEPARATOR = " : "
PERIOD_LABEL = "Trading period"
INVESTED_LABEL = "Total investment value"
RETURN_LABEL = "Total return of greedy investment"
BENCHMARK_HEADING = "Monte Carlo simulation randomization with the same investment value as greedy simulation"
PERCENTILE_LABEL = "{level} percentile return"
MISSING_VALUE_TEXT = "n/a"


def report_lines(comparison: DataFrame) -> DataFrame:
    """Render each row of ``compare_strategies`` as ``scenario_id``, ``line_no`` and ``line``, at full precision."""

    def format_line(label: str, value_expr: str) -> Column:
        return F.concat(
            F.lit(label + SEPARATOR),
            F.expr(f"coalesce(string({value_expr}), '{MISSING_VALUE_TEXT}')"),
        )

    lines = F.array(
        format_line(PERIOD_LABEL, "concat(period_start, ' to ', period_end)"),
        format_line(INVESTED_LABEL, "invested"),
        format_line(RETURN_LABEL, "gross_value"),
        F.lit(BENCHMARK_HEADING),
        *(
            format_line(
                PERCENTILE_LABEL.format(level=level), percentile_column_name(level)
            )
            for level in REPORT_LEVELS
        ),
    )
    return comparison.select(
        "scenario_id", F.posexplode(lines).alias("line_no", "line")
    )


def parse_report(report: DataFrame) -> DataFrame:
    """Parse each report line into a ``label`` and either ``period_text`` or ``amount``."""
    label_expr = f"split_part(line, '{SEPARATOR}', 1)"
    value_expr = f"split_part(line, '{SEPARATOR}', 2)"
    return report.selectExpr(
        "scenario_id",
        "line_no",
        f"{label_expr} AS label",
        f"if({label_expr} = '{PERIOD_LABEL}', {value_expr}, NULL) AS period_text",
        f"try_cast({value_expr} AS DOUBLE) AS amount",
    )
