${winners},
loaded AS (
    SELECT * FROM daily_bars WHERE isfinite(adj_close) AND isfinite(open_price) AND open_price > 0
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
),
merged AS (
    SELECT symbol, trade_date, open_price, adj_close, volume, NULL::BIGINT AS update_id, 'kept' AS outcome
    FROM loaded ANTI JOIN winners USING (symbol, trade_date)
    UNION ALL
    SELECT symbol, trade_date, live.open_price, live.adj_close, live.volume, update_id,
           if(bar_id IS NULL, 'inserted', 'updated')
    FROM live_bars live LEFT JOIN loaded USING (symbol, trade_date)
)
