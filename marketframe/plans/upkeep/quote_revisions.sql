WITH ${parsed_feed},
quotes AS (
    SELECT * FROM feed WHERE is_quote QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, trade_date, fetch_id)
),
changes AS (
    SELECT *, coalesce(open_price != lag(open_price) OVER sent OR adj_close != lag(adj_close) OVER sent, true) AS changed
    FROM quotes WINDOW sent AS (PARTITION BY symbol, trade_date ORDER BY fetch_id)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY symbol, trade_date ORDER BY fetch_id))::INT AS version_no FROM changes
)
SELECT symbol, trade_date, version_no, min(open_price) AS open_price, min(adj_close) AS adj_close,
       min(fetch_id) AS from_fetch_id,
       lead(min(fetch_id)) OVER (PARTITION BY symbol, trade_date ORDER BY version_no) AS to_fetch_id,
       count(*) AS sightings
FROM numbered GROUP BY symbol, trade_date, version_no
