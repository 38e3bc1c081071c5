WITH ${parsed_feed},
bars AS (
    SELECT * FROM responses WHERE is_quote AND open_price > 0 AND trade_date > '2020-01-02' AND trade_date < '2024-04-15'
),
rule AS (SELECT 1 AS step),
${comparisons}
SELECT * FROM comparisons
