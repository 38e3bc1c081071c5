WITH ${parsed_feed}
SELECT fetch_id, line_no::INT AS line_no, symbol,
       CASE WHEN field_count = 0 THEN 'blank' WHEN field_count != 9 THEN 'field_count'
            WHEN trade_date IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason,
       field_count::INT AS field_count, line
FROM feed WHERE NOT is_quote AND NOT (field_count = 9 AND f[1] = 'timestamp')
