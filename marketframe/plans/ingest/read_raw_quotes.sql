WITH ${parsed_feed}
SELECT symbol, coalesce(line, '') AS line FROM responses
