WITH ${prices},
${members},
series AS (
    SELECT portfolio_id, trade_date, avg(growth) AS growth FROM members JOIN prices USING (symbol)
    WHERE trade_date > start_date AND trade_date < end_date AND growth IS NOT NULL GROUP BY ALL
),
tested AS (
    SELECT *, quantile_cont(growth, 0.05) OVER earlier AS threshold, threshold - growth > 1e-12 AS breach FROM series
    WINDOW earlier AS (PARTITION BY portfolio_id ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 250
)
SELECT portfolio_id, count(*) AS tested_days, count(*) FILTER (breach) AS breaches,
       max(trade_date) FILTER (breach) AS last_breach, avg(threshold) AS mean_threshold
FROM tested GROUP BY portfolio_id
