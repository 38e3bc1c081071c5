WITH checked AS (
    SELECT bar_id, symbol, trade_date,
           NOT coalesce(isfinite(open_price) AND open_price > 0, false) AS bad_open,
           NOT coalesce(isfinite(adj_close) AND adj_close > 0, false) AS bad_adj_close,
           NOT coalesce(isfinite(high_price) AND low_price > 0 AND close_price BETWEEN low_price AND high_price
                        AND (bad_open OR open_price BETWEEN low_price AND high_price), false) AS bad_range,
           isodow(trade_date) > 5 AS weekend,
           bar_id < first_value(bar_id) OVER copies AS repeated,
           open_price IS DISTINCT FROM first_value(open_price) OVER copies
               OR adj_close IS DISTINCT FROM first_value(adj_close) OVER copies AS conflicting
    FROM daily_bars WINDOW copies AS (PARTITION BY symbol, trade_date ORDER BY bar_id DESC)
)
SELECT bar_id, rule_name, symbol, trade_date
FROM checked UNPIVOT (broken FOR rule_name IN (bad_open, bad_adj_close, bad_range, weekend, repeated, conflicting))
WHERE broken
