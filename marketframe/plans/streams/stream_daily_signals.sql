WITH ${winners}
SELECT trade_date AS signal_date, symbol,
       35 * (adj_close - open_price) / sum(adj_close - open_price) OVER (PARTITION BY trade_date) AS amount
FROM live_bars SEMI JOIN listings USING (symbol) WHERE adj_close > open_price
