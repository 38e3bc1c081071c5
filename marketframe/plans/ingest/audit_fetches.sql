WITH ${parsed_feed}
SELECT fetch_id, fetch_log.symbol, count(line_no) AS line_count, count(*) FILTER (is_quote) AS quote_count,
       (content_length - coalesce(sum(strlen(line) + 1), 0))::BIGINT AS missing_bytes,
       CASE WHEN failure IS NOT NULL THEN 'failed' WHEN line_count = 0 THEN 'empty' WHEN quote_count = 0 THEN 'no_quotes'
            WHEN missing_bytes > 0 THEN 'incomplete' ELSE 'ok' END AS outcome
FROM fetch_log LEFT JOIN feed USING (fetch_id)
GROUP BY fetch_id, fetch_log.symbol, content_length, failure
