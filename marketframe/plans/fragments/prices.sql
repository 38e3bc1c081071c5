prices AS (
    SELECT symbol, trade_date, adj_close,
           adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS growth
    FROM (
        SELECT * FROM daily_bars WHERE isfinite(adj_close) AND adj_close > 0
        QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
    )
)
