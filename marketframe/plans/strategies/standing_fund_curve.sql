WITH bars AS (
    SELECT * FROM daily_bars
    WHERE isfinite(open_price) AND isfinite(close_price) AND isfinite(adj_close) AND least(open_price, close_price, adj_close) > 0
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY symbol, trade_date)
),
${calendar},
growths AS (
    SELECT next_date AS trade_date,
           sum((bars.adj_close - bars.open_price) * coalesce(fill.close_price / fill.open_price, 1))
               / sum(bars.adj_close - bars.open_price) AS growth
    FROM bars JOIN calendar USING (trade_date)
    LEFT JOIN bars fill ON fill.symbol = bars.symbol AND fill.trade_date = next_date
    WHERE bars.adj_close > bars.open_price GROUP BY next_date
)
SELECT *, max(fund_value) OVER (ORDER BY trade_date) AS peak_value, fund_value / peak_value AS peak_ratio
FROM (
    SELECT trade_date, 10000 * product(coalesce(growth, 1)) OVER (ORDER BY trade_date) AS fund_value
    FROM calendar LEFT JOIN growths USING (trade_date)
)
