WITH ${parsed_store},
bars AS (FROM stored_bars),
rule AS (SELECT 1 AS step),
${comparisons}
SELECT scenario_id, invested AS capital, coalesce(draws, 0) AS draws, p99, p75, p50, p25
FROM backtests LEFT JOIN benchmarks USING (scenario_id)
