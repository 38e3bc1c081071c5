WITH ${valid_bars}
SELECT trade_date, count(*) AS bar_count, count(DISTINCT symbol) AS symbol_count,
       list(struct_pack(symbol, open_price, adj_close) ORDER BY symbol, open_price, adj_close) AS bars
FROM bars GROUP BY trade_date
