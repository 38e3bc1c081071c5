WITH ${valid_bars},
rule AS (SELECT 1 AS step),
${backtests},
${daily_values}
SELECT * FROM daily_values
