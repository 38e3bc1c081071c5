WITH RECURSIVE ${prices},
steps AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS step FROM prices),
walk AS (
    SELECT symbol, step, trade_date, adj_close, 0 AS trade_no, NULL::DOUBLE AS peak, false AS sold FROM steps WHERE step = 1
    UNION ALL
    SELECT today.symbol, today.step, today.trade_date, today.adj_close,
           trade_no + (peak IS NULL AND today.adj_close > walk.adj_close)::INT,
           CASE WHEN peak IS NULL AND today.adj_close > walk.adj_close THEN today.adj_close
                WHEN today.adj_close > 0.9 * peak THEN greatest(peak, today.adj_close) END,
           coalesce(today.adj_close <= 0.9 * peak, false)
    FROM walk JOIN steps today ON today.symbol = walk.symbol AND today.step = walk.step + 1
)
SELECT symbol, trade_no, min(trade_date) AS entry_date, max(trade_date) FILTER (sold) AS exit_date,
       arg_max(adj_close, step) / arg_min(adj_close, step) AS growth
FROM walk WHERE peak IS NOT NULL OR sold GROUP BY symbol, trade_no
