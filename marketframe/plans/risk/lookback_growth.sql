WITH ${prices},
ends AS (
    SELECT symbol, max(trade_date) AS to_date, arg_max(adj_close, trade_date) AS last_price, unnest([1, 2, 4]) AS lookback_years
    FROM prices WHERE trade_date <= '2024-02-29' GROUP BY symbol
)
SELECT ends.symbol, lookback_years, trade_date AS from_date, to_date, last_price / adj_close AS growth,
       rank() OVER (PARTITION BY lookback_years ORDER BY last_price / adj_close DESC) AS growth_rank
FROM ends ASOF JOIN prices ON ends.symbol = prices.symbol AND (DATE '2024-02-29' - to_years(lookback_years))::DATE >= trade_date
WHERE to_date > trade_date
