bars AS (
    SELECT * FROM daily_bars WHERE isfinite(adj_close) AND isfinite(open_price) AND open_price > 0
)
