WITH ${parsed_feed}
SELECT fetch_id, line_no::INT AS line_no, symbol AS stock, trade_date, open_price, adj_close, price_change
FROM feed SEMI JOIN listings USING (symbol)
WHERE is_quote AND trade_date > '2020-01-02' AND trade_date < '2024-05-17'
