WITH ${valid_bars}
SELECT bar_id, symbol, trade_date, (dense_rank() OVER (ORDER BY trade_date DESC) - 1)::INT AS recency,
       row_number() OVER (ORDER BY trade_date DESC, bar_id) - 1 AS sort_position
FROM bars
