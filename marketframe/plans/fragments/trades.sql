-- Needs bars and rule(step), where the step is 1 to trade on the previous date and -1 for the next.
${calendar},
positions AS (
    SELECT bars.* EXCLUDE (trade_date), bars.trade_date AS signal_date,
           if((SELECT step FROM rule) = 1, previous_date, next_date) AS trade_date,
           recency + (SELECT greatest(step, 0) FROM rule) AS recency,
           (adj_close - open_price) / sum(adj_close - open_price) OVER (PARTITION BY bars.trade_date) AS share
    FROM bars JOIN calendar ON calendar.trade_date = bars.trade_date
    WHERE adj_close > open_price AND if((SELECT step FROM rule) = 1, previous_date, next_date) IS NOT NULL
),
trades AS (
    SELECT positions.*, coalesce(share * factors, 0) AS proceeds, if(factors IS NULL, share, 0) AS unfilled
    FROM positions
    LEFT JOIN (SELECT symbol, trade_date, sum(adj_close / open_price) AS factors FROM bars GROUP BY ALL)
    USING (symbol, trade_date)
)
