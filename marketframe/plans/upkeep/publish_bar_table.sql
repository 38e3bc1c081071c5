WITH ${merged_bars},
editions AS (
    SELECT 1 AS edition, symbol, trade_date, open_price, adj_close, volume FROM loaded
    UNION ALL
    SELECT 2, symbol, trade_date, open_price, adj_close, volume FROM merged
)
SELECT edition, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bar_count,
       count(DISTINCT symbol) AS symbol_count, sum(open_price) AS open_total, sum(adj_close) AS adj_close_total,
       sum(coalesce(volume, 0))::DOUBLE AS volume_total,
       edition = 1 OR month_start IN (
           SELECT date_trunc('month', trade_date)::DATE FROM editions
           GROUP BY symbol, trade_date, open_price, adj_close, volume HAVING count(*) = 1
       ) AS changed
FROM editions GROUP BY edition, month_start
