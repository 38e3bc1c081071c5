WITH ${parsed_feed}
SELECT symbol AS stock, trade_date, rtrim(line, ',') AS quote_line, price_change
FROM responses WHERE is_quote AND trade_date > '2020-01-02' AND trade_date < '2024-04-15'
