deliveries AS (
    SELECT *,
           field_count = 9 AND trade_date IS NOT NULL AND open_price IS NOT NULL AND adj_close IS NOT NULL AS is_quote,
           try_cast(f[6] AS FLOAT) - try_cast(f[2] AS FLOAT) AS price_change
    FROM (
        SELECT *, ${typed_fields}
        FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM feed_lines)
    )
),
feed AS (SELECT DISTINCT ON (fetch_id, line_no) * FROM deliveries),
responses AS (
    SELECT * FROM feed SEMI JOIN listings USING (symbol)
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY symbol)
)
