winners AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, trade_date) AS versions
    FROM (SELECT DISTINCT * FROM bar_updates)
    WHERE (isfinite(adj_close) AND isfinite(open_price) AND open_price > 0) OR (open_price IS NULL AND adj_close IS NULL)
    QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol, trade_date)
),
live_bars AS (SELECT * FROM winners WHERE open_price IS NOT NULL)
