WITH ${parsed_feed}
SELECT fetch_id, line_no, symbol AS stock, rtrim(line, ',') AS quote_line, price_change FROM deliveries WHERE is_quote
