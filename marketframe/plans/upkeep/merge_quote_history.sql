WITH ${parsed_feed},
${parsed_store},
old_bars AS (
    SELECT * FROM stored_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_name DESC, line_no DESC) = 1
),
new_bars AS (
    SELECT * FROM feed SEMI JOIN listings USING (symbol) WHERE is_quote AND open_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetch_id DESC, line_no DESC) = 1
)
SELECT symbol, trade_date,
       coalesce(n.open_price, o.open_price) AS open_price, coalesce(n.adj_close, o.adj_close) AS adj_close, fetch_id,
       CASE WHEN o.open_price IS NULL THEN 'inserted' WHEN n.open_price IS NULL THEN 'kept'
            WHEN n.open_price != o.open_price OR n.adj_close != o.adj_close THEN 'updated' ELSE 'unchanged' END AS outcome
FROM old_bars o FULL JOIN new_bars n USING (symbol, trade_date)
