WITH ${signal_bars},
${calendar},
entries AS (
    SELECT symbol, trade_date AS signal_date, recency, adj_close AS paid, unnest([1, 5, 20]) AS hold_days, amount
    FROM (
        SELECT *, 35 * (adj_close - open_price) / sum(adj_close - open_price) OVER (PARTITION BY trade_date) AS amount
        FROM bars JOIN calendar USING (trade_date) WHERE adj_close > open_price
    )
),
due AS (
    SELECT entries.*, trade_date AS due_date FROM entries JOIN calendar ON calendar.recency = entries.recency - hold_days
)
SELECT hold_days, year(signal_date)::INT AS signal_year, count(*) AS positions,
       count(*) FILTER (trade_date < due_date) AS stale_exits,
       sum(amount) AS invested, sum(amount * adj_close / paid) AS gross_value
FROM due ASOF JOIN bars ON due.symbol = bars.symbol AND due_date >= trade_date GROUP BY ALL
