WITH ${valid_bars},
rule AS (SELECT -1 AS step),
${trades}
SELECT scenario_id, symbol, count(*) AS positions, sum(daily_limit * share) AS invested,
       sum(daily_limit * proceeds) AS gross_value, sum(daily_limit * unfilled) AS unfilled_amount
FROM scenarios JOIN trades ON recency < trading_window GROUP BY scenario_id, symbol
