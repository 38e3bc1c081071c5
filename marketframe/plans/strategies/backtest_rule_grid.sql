WITH bars AS (
    SELECT * FROM daily_bars WHERE isfinite(adj_close) AND isfinite(close_price) AND isfinite(open_price) AND open_price > 0
),
${calendar},
rules AS (
    SELECT *, unnest(['previous', 'next']) AS trade_on
    FROM (SELECT *, unnest(['absolute', 'relative']) AS weighting FROM (SELECT unnest(['adj_close', 'close_price']) AS close_basis))
),
closes AS (
    SELECT symbol, recency, open_price, unnest(['adj_close', 'close_price']) AS close_basis, unnest([adj_close, close_price]) AS price
    FROM bars JOIN calendar USING (trade_date)
),
signals AS (
    SELECT *, recency + if(trade_on = 'previous', 1, -1) AS traded,
           (price - open_price) / if(weighting = 'relative', open_price, 1) AS weight
    FROM closes JOIN rules USING (close_basis) WHERE price > open_price
),
days AS (
    SELECT trade_on, close_basis, weighting, greatest(recency, traded) AS reach,
           coalesce(sum(weight * factors), 0) / sum(weight) AS proceeds
    FROM signals
    LEFT JOIN (SELECT symbol, close_basis, recency AS traded, sum(price / open_price) AS factors FROM closes GROUP BY ALL)
    USING (symbol, close_basis, traded)
    WHERE traded IN (SELECT recency FROM calendar) GROUP BY ALL
)
SELECT scenario_id, trade_on, close_basis, weighting,
       count(*) FILTER (reach < trading_window) * daily_limit AS invested,
       coalesce(sum(proceeds) FILTER (reach < trading_window), 0) * daily_limit AS gross_value
FROM rules LEFT JOIN days USING (trade_on, close_basis, weighting)
JOIN scenarios ON trading_window > 0 WHERE EXISTS (FROM bars)
GROUP BY scenario_id, trade_on, close_basis, weighting, daily_limit
