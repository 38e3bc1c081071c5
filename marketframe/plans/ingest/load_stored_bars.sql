WITH ${parsed_store}
SELECT trade_date, symbol, open_price, adj_close FROM stored_bars
