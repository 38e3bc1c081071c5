WITH ${parsed_feed}
SELECT symbol AS stock, symbol || '.csv' AS file_name,
       count(*) FILTER (is_quote AND trade_date > '2020-01-02' AND trade_date < '2024-04-15') AS quotes_written,
       count(*) FILTER (is_quote) - quotes_written AS quotes_out_of_period,
       count(*) FILTER (NOT is_quote AND f[1] IS DISTINCT FROM 'timestamp') AS lines_malformed,
       bool_or(is_quote) AS readable
FROM responses GROUP BY symbol
