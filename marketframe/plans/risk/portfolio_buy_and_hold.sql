WITH ${prices},
${members},
held AS (
    SELECT *, adj_close / first_value(adj_close) OVER (PARTITION BY portfolio_id, symbol ORDER BY trade_date) AS multiple
    FROM members JOIN prices USING (symbol)
    WHERE trade_date > start_date AND trade_date < end_date AND isfinite(fund) AND fund > 0
),
months AS (
    SELECT portfolio_id, date_trunc('month', trade_date)::DATE AS month_start, max(trade_date) AS valued_on FROM held GROUP BY ALL
)
SELECT shares.portfolio_id, month_start, valued_on, count(multiple)::INT AS members_bought,
       avg(shares.fund * coalesce(multiple, 1)) AS market_value
FROM (FROM months JOIN members USING (portfolio_id)) shares
ASOF LEFT JOIN held ON held.portfolio_id = shares.portfolio_id AND held.symbol = shares.symbol AND valued_on >= trade_date
GROUP BY ALL
