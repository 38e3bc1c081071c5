WITH ${valid_bars},
rule AS (SELECT 1 AS step),
${backtests}
SELECT scenario_id, ${report_percentiles}
FROM equal_values GROUP BY scenario_id
