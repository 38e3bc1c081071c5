WITH ${traded_bars},
steps AS (
    SELECT *, if(isfinite(split_coefficient) AND split_coefficient > 0, split_coefficient, 1)
              * (1 + if(isfinite(dividend_amount) AND dividend_amount > 0, dividend_amount, 0) / close_price) AS step
    FROM bars
)
SELECT symbol, trade_date,
       1 / coalesce(product(step) OVER (
           PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment,
       open_price * adjustment AS adj_open,
       if(isfinite(adj_close), adj_close / (close_price * adjustment), NULL) AS vendor_ratio
FROM steps
