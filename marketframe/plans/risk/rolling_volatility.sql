WITH ${prices}
SELECT symbol, trade_date, avg(growth) OVER recent AS mean_growth,
       stddev_samp(growth) OVER recent AS volatility, min(growth) OVER recent AS worst_growth
FROM prices WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
QUALIFY count(growth) OVER recent = 20
