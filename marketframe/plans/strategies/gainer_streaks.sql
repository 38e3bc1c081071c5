WITH ${signal_bars},
${calendar},
gains AS (
    SELECT *, previous_date IS DISTINCT FROM lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS starts
    FROM bars JOIN calendar USING (trade_date) WHERE adj_close > open_price
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::INT AS streak_days,
       sum(adj_close - open_price) AS gain_total, bool_or(next_date IS NULL) AS ongoing
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY symbol ORDER BY trade_date) AS streak FROM gains)
GROUP BY symbol, streak HAVING count(*) >= 2
