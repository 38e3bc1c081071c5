WITH ${valid_bars}
SELECT trade_date,
       count(*) FILTER (change > 0) AS gainers, count(*) FILTER (change = 0) AS flat, count(*) FILTER (change < 0) AS losers,
       coalesce(sum(change) FILTER (change > 0), 0) AS gain_total,
       max(change) FILTER (change > 0) / gain_total AS top_share
FROM (SELECT trade_date, adj_close - open_price AS change FROM bars) GROUP BY trade_date
