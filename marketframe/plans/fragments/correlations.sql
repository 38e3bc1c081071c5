${traded_bars},
listed AS (SELECT symbol, industry, trade_date, move FROM bars JOIN listings USING (symbol)),
correlations AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, industry,
           count(*) AS common_dates, corr(a.move, b.move) AS correlation
    FROM listed a JOIN listed b USING (industry, trade_date)
    WHERE a.symbol < b.symbol
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
)
