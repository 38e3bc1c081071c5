members AS (
    SELECT DISTINCT * FROM (SELECT * EXCLUDE (symbols), unnest(symbols) AS symbol FROM portfolios) WHERE symbol IS NOT NULL
)
