${backtests},
resamples AS (SELECT 1 AS replicates),
${weights},
benchmarks AS (
    SELECT scenario_id, count(*) AS draws, ${report_percentiles}
    FROM equal_values JOIN draws USING (trade_date) GROUP BY scenario_id
),
comparisons AS (
    SELECT scenario_id, period_start, period_end, invested, gross_value, p99, p75, p50, p25
    FROM backtests LEFT JOIN benchmarks USING (scenario_id)
)
