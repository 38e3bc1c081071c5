WITH ${winners},
${members}
SELECT portfolio_id, trade_date, count(*)::INT AS priced_members,
       avg(adj_close / open_price) AS mean_factor, fund * (1 - mean_factor) AS loss
FROM members JOIN live_bars USING (symbol)
WHERE trade_date > start_date AND trade_date < end_date AND isfinite(fund) AND fund > 0
GROUP BY portfolio_id, trade_date, fund HAVING 0.98 - mean_factor > 1e-12
