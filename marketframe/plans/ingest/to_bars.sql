WITH ${parsed_store}
SELECT trade_date, symbol, open_price, adj_close, file_name, line_no FROM bar_lines
