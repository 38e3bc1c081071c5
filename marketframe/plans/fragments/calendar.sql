calendar AS (
    SELECT trade_date, count(*) AS bar_count, avg(adj_close / open_price) AS mean_factor,
           (row_number() OVER (ORDER BY trade_date DESC) - 1)::INT AS recency,
           lag(trade_date) OVER (ORDER BY trade_date) AS previous_date,
           lead(trade_date) OVER (ORDER BY trade_date) AS next_date
    FROM bars GROUP BY trade_date
)
