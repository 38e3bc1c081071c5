WITH ${parsed_feed}
SELECT fetch_id, line_no, symbol, line FROM deliveries WHERE field_count = 9
