WITH ${parsed_store},
${valid_bars},
quoted AS (SELECT symbol, trade_date FROM stored_bars UNION SELECT symbol, trade_date FROM bars)
SELECT symbol, count(trade_date) AS bar_dates, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CASE WHEN count(listings.symbol) = 0 THEN 'unlisted' WHEN bar_dates = 0 THEN 'missing'
            WHEN max(trade_date) < (SELECT max(trade_date) FROM quoted) THEN 'stale' ELSE 'current' END AS coverage
FROM quoted FULL JOIN listings USING (symbol) GROUP BY symbol
