WITH ${valid_bars},
${members},
held AS (SELECT * FROM members JOIN bars USING (symbol) WHERE trade_date > start_date AND trade_date < end_date),
days AS (
    SELECT portfolio_id, trade_date, lead(trade_date) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS next_date
    FROM held GROUP BY portfolio_id, trade_date
),
trades AS (
    SELECT portfolio_id, next_date, factors,
           35 * (adj_close - open_price) / sum(adj_close - open_price) OVER (PARTITION BY portfolio_id, trade_date) AS amount
    FROM held JOIN days USING (portfolio_id, trade_date)
    LEFT JOIN (SELECT symbol, trade_date AS next_date, sum(adj_close / open_price) AS factors FROM bars GROUP BY ALL)
    USING (symbol, next_date)
    WHERE adj_close > open_price AND next_date IS NOT NULL
)
SELECT portfolio_id, min(trade_date) AS period_start, max(trade_date) AS period_end,
       35 * count(DISTINCT trades.next_date)::DOUBLE AS invested, coalesce(sum(amount * factors), 0) AS gross_value,
       coalesce(sum(amount) FILTER (factors IS NULL), 0) AS unfilled_amount
FROM days LEFT JOIN trades USING (portfolio_id, next_date) GROUP BY portfolio_id
