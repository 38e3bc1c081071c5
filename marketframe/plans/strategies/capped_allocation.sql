WITH RECURSIVE ${signal_bars},
changes AS (
    SELECT trade_date, symbol, adj_close - open_price AS change, 70 / count(*) OVER (PARTITION BY trade_date) AS cap
    FROM bars WHERE adj_close > open_price
),
levels AS (
    SELECT trade_date, 35 / sum(change) AS level, 0::BIGINT AS capped FROM changes GROUP BY trade_date
    UNION ALL
    SELECT trade_date, (35 - sum(cap) FILTER (level * change > cap)) / sum(change) FILTER (level * change <= cap),
           count(*) FILTER (level * change > cap)
    FROM changes JOIN levels USING (trade_date)
    GROUP BY trade_date, capped HAVING count(*) FILTER (level * change > cap) > capped
)
SELECT trade_date AS signal_date, symbol, cap, least(cap, level * change) AS amount
FROM changes JOIN (SELECT trade_date, max(level) AS level FROM levels GROUP BY trade_date) USING (trade_date)
