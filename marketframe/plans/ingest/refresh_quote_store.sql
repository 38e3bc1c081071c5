WITH ${parsed_feed},
${parsed_store},
old_files AS (
    SELECT file_name, count(trade_date) AS dated_lines, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM store WHERE ends_with(file_name, '.csv') GROUP BY file_name
),
new_files AS (
    SELECT symbol || '.csv' AS file_name, count(kept) AS dated_lines, min(kept) AS first_date, max(kept) AS last_date
    FROM (
        SELECT symbol, if(is_quote AND trade_date > '2020-01-02' AND trade_date < '2024-05-17', trade_date, NULL) AS kept
        FROM responses
    )
    GROUP BY symbol
)
SELECT file_name, 'kept' AS outcome, dated_lines AS dated_lines_before, dated_lines, first_date, last_date
FROM old_files ANTI JOIN new_files USING (file_name)
UNION ALL
SELECT file_name, if(old_files.dated_lines IS NULL, 'created', 'replaced'), old_files.dated_lines,
       new_files.dated_lines, new_files.first_date, new_files.last_date
FROM new_files LEFT JOIN old_files USING (file_name)
