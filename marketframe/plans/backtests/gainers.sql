WITH ${valid_bars}
SELECT bar_id, symbol, trade_date, adj_close - open_price AS change FROM bars WHERE change > 0
