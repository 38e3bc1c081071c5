WITH ${traded_bars},
${calendar},
ranked AS (
    SELECT symbol, trade_date, next_date, close_price / open_price AS factor,
           5 * (row_number() OVER (PARTITION BY trade_date ORDER BY factor, bar_id) - 1) // bar_count + 1 AS quintile
    FROM bars JOIN calendar USING (trade_date)
)
SELECT year(ranked.trade_date)::INT AS signal_year, quintile::INT AS quintile, count(*) AS pairs, avg(factor) AS mean_factor,
       avg(close_price / open_price) AS mean_next_factor, count(*) FILTER (close_price > open_price) AS next_gainers
FROM ranked JOIN bars ON bars.symbol = ranked.symbol AND bars.trade_date = next_date GROUP BY ALL
