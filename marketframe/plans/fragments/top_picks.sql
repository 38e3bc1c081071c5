${signal_bars},
${calendar},
sizes AS (SELECT unnest([1, 3, 10, 100]) AS top_k),
picks AS (
    SELECT top_k, recency, next_date, fill.adj_close / fill.open_price AS factor,
           change / sum(change) OVER (PARTITION BY top_k, recency) AS share
    FROM (
        SELECT symbol, recency, next_date, adj_close - open_price AS change,
               row_number() OVER (PARTITION BY trade_date ORDER BY adj_close - open_price DESC, bar_id) AS place
        FROM bars JOIN calendar USING (trade_date)
        WHERE adj_close > open_price AND next_date IS NOT NULL
    ) ranked
    JOIN sizes ON place <= top_k
    LEFT JOIN bars fill ON fill.symbol = ranked.symbol AND fill.trade_date = next_date
)
