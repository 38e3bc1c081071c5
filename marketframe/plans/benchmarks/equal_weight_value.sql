WITH ${valid_bars},
rule AS (SELECT 1 AS step),
${backtests}
SELECT scenario_id, trade_date, capital, bar_count, value AS gross_value FROM equal_values
