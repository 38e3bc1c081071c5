WITH ${prices},
troughs AS (
    SELECT symbol, peak, adj_close / peak AS worst_ratio, if(adj_close < peak, trade_date, NULL) AS trough_date
    FROM (SELECT *, max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM prices)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY worst_ratio, trade_date) = 1
)
SELECT symbol, worst_ratio, min(trade_date) FILTER (adj_close = peak AND trade_date <= trough_date) AS peak_date, trough_date,
       min(trade_date) FILTER (adj_close >= peak AND trade_date > trough_date) AS recovery_date
FROM troughs JOIN prices USING (symbol) GROUP BY symbol, worst_ratio, trough_date
