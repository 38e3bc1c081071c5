SELECT fetch_id, line_no, symbol, line FROM feed_lines SEMI JOIN listings USING (symbol)
