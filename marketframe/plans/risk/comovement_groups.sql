WITH RECURSIVE ${correlations},
edges AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other FROM correlations WHERE correlation >= 0.6
),
reach AS (
    SELECT symbol, symbol AS reached FROM listed
    UNION
    SELECT reach.symbol, other FROM reach JOIN edges ON edges.symbol = reached
),
labels AS (SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol)
SELECT symbol, group_symbol, group_size, count(other) AS links FROM labels LEFT JOIN edges USING (symbol) GROUP BY ALL
