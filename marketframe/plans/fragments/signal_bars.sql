bars AS (
    SELECT * FROM daily_bars
    WHERE isfinite(adj_close) AND adj_close > 0 AND isfinite(open_price) AND open_price > 0
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
)
