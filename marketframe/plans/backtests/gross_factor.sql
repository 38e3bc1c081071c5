WITH ${valid_bars}
SELECT bar_id, symbol, trade_date, adj_close / open_price AS factor FROM bars
