WITH ${valid_bars}
SELECT trade_date, bar_id, symbol, open_price, adj_close FROM bars
QUALIFY dense_rank() OVER (ORDER BY trade_date DESC) <= 1000
