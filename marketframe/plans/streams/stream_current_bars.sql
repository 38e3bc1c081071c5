WITH ${winners}
SELECT symbol, trade_date, update_id, open_price, adj_close, volume, sent_at, versions FROM live_bars
