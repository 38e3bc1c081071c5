bars AS (
    SELECT *, greatest(-0.2, least(0.2, close_price / open_price - 1)) AS move FROM daily_bars
    WHERE isfinite(close_price) AND close_price > 0 AND isfinite(open_price) AND open_price > 0
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
)
