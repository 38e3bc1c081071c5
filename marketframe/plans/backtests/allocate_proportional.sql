WITH ${valid_bars},
rule AS (SELECT 1 AS step),
${trades}
SELECT bar_id, signal_date, trade_date, symbol, 35 * share AS amount FROM positions WHERE recency < 1000
