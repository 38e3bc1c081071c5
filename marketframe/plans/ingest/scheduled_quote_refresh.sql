WITH ${parsed_feed},
seen AS (
    SELECT * FROM (SELECT *, unnest([1, 2, 3, 4]) AS run_no FROM feed SEMI JOIN listings USING (symbol))
    WHERE run_no > 2 OR received_at < if(run_no = 1, TIMESTAMPTZ '2024-04-15 00:00:00Z', TIMESTAMPTZ '2024-05-01 00:00:00Z')
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_no, symbol)
),
stored AS (
    SELECT run_no, symbol, rtrim(line, ',') AS quote_line, trade_date
    FROM seen WHERE is_quote AND trade_date > '2020-01-02' AND trade_date < '2024-05-17'
),
changes AS (
    SELECT run_no, symbol, sum(greatest(change, 0)) AS added, sum(greatest(-change, 0)) AS removed
    FROM (
        SELECT run_no, symbol, sum(sign) AS change
        FROM (SELECT *, 1 AS sign FROM stored UNION ALL SELECT * REPLACE (run_no + 1 AS run_no), -1 FROM stored)
        GROUP BY run_no, symbol, quote_line
    )
    GROUP BY ALL
)
SELECT run_no, symbol, fetch_id, coalesce(quotes, 0) AS quotes, last_date,
       coalesce(added, 0)::BIGINT AS added, coalesce(removed, 0)::BIGINT AS removed
FROM (SELECT DISTINCT run_no, symbol, fetch_id FROM seen)
LEFT JOIN (SELECT run_no, symbol, count(*) AS quotes, max(trade_date) AS last_date FROM stored GROUP BY ALL)
    USING (run_no, symbol)
LEFT JOIN changes USING (run_no, symbol)
