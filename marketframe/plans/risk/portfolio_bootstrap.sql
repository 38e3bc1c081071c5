WITH ${valid_bars},
${calendar},
resamples AS (SELECT 1 AS replicates),
${weights},
${members},
days AS (
    SELECT portfolio_id, trade_date, fund * avg(adj_close / open_price) AS value
    FROM members JOIN bars USING (symbol)
    WHERE trade_date > start_date AND trade_date < end_date AND isfinite(fund) AND fund > 0
    GROUP BY portfolio_id, trade_date, fund
)
SELECT portfolio_id, count(DISTINCT trade_date) AS trading_days, count(value) AS draws, ${report_percentiles}
FROM (SELECT * REPLACE (if(copy_no IS NULL, NULL, value) AS value) FROM days LEFT JOIN draws USING (trade_date))
GROUP BY portfolio_id
