WITH ${valid_bars},
rule AS (SELECT -1 AS step),
${trades},
baskets AS (
    SELECT trial::INT AS trial, list(symbol ORDER BY md5('42|' || trial || '|' || symbol))[:4] AS basket
    FROM (
        SELECT symbol, unnest(range(200)) AS trial
        FROM (SELECT DISTINCT symbol FROM bars JOIN calendar USING (trade_date) WHERE recency < 1000)
    )
    GROUP BY trial
),
days AS (
    SELECT trial, sum(proceeds) / sum(share) AS growth
    FROM (SELECT trial, unnest(basket) AS symbol FROM baskets) JOIN trades USING (symbol)
    WHERE recency < 1000 GROUP BY trial, signal_date
)
SELECT trial, basket, 35 * count(growth)::DOUBLE AS invested, coalesce(35 * sum(growth), 0) AS gross_value
FROM baskets LEFT JOIN days USING (trial) GROUP BY trial, basket
