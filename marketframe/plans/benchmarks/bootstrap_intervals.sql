WITH ${valid_bars},
rule AS (SELECT 1 AS step),
${backtests},
resamples AS (SELECT 1000 AS replicates),
${weights},
yields AS (
    SELECT scenario_id, quantile_cont(value, [0.99, 0.75, 0.5, 0.25]) AS found
    FROM equal_values JOIN draws USING (trade_date) GROUP BY scenario_id, replicate
)
SELECT scenario_id, percent_level, count(value) AS replicates, avg(value) AS mean_value,
       quantile_cont(value, 0.025) AS low_value, quantile_cont(value, 0.975) AS high_value
FROM (
    SELECT scenario_id, unnest([99, 75, 50, 25]) AS percent_level, unnest(found) AS value
    FROM backtests LEFT JOIN yields USING (scenario_id)
)
GROUP BY scenario_id, percent_level
