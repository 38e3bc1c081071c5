store AS (
    SELECT *, f[10] AS symbol, ${typed_fields}
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM stored_lines)
),
bar_lines AS (
    SELECT * FROM store WHERE trade_date IS NOT NULL AND open_price > 0 AND adj_close IS NOT NULL AND symbol != ''
),
stored_bars AS (SELECT * FROM bar_lines WHERE ends_with(file_name, '.csv'))
