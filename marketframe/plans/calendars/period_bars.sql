WITH days AS (
    SELECT *, if(isfinite(split_coefficient) AND split_coefficient > 0, split_coefficient, 1) AS split
    FROM daily_bars
    WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
      AND least(open_price, high_price, low_price, close_price) > 0
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
),
restated AS (
    SELECT *, coalesce(product(split) OVER (
        PARTITION BY symbol, grain, period_start ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 1) AS shares
    FROM (
        SELECT *, date_trunc(grain, trade_date)::DATE AS period_start
        FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM days)
    )
)
SELECT symbol, grain, period_start, count(*) AS bar_count, arg_min(open_price / shares, trade_date) AS open_price,
       max(high_price / shares) AS high_price, min(low_price / shares) AS low_price,
       arg_max(close_price, trade_date) AS close_price, sum(if(volume > 0, volume, 0) * shares) AS volume,
       sum(if(isfinite(dividend_amount) AND dividend_amount > 0, dividend_amount, 0) / shares) AS dividends,
       product(split) AS split_ratio
FROM restated GROUP BY symbol, grain, period_start
