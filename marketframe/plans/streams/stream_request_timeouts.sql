WITH ${parsed_feed}
SELECT fetch_log.fetch_id, fetch_log.symbol, count(line_no) AS timely_quotes,
       min(received_at) AS first_quote_at, count(line_no) = 0 AS timed_out
FROM fetch_log LEFT JOIN (FROM feed WHERE is_quote) quotes
ON quotes.fetch_id = fetch_log.fetch_id AND received_at BETWEEN requested_at AND requested_at + INTERVAL 300 SECONDS
GROUP BY fetch_log.fetch_id, fetch_log.symbol
