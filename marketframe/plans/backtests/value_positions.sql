WITH ${valid_bars},
rule AS (SELECT 1 AS step),
${trades}
SELECT positions.bar_id AS signal_bar_id, bars.bar_id AS trade_bar_id, trade_date, symbol, 35 * share AS amount,
       bars.adj_close / bars.open_price AS factor, amount * factor AS gross_value
FROM positions JOIN bars USING (symbol, trade_date) WHERE recency < 1000
