WITH ${valid_bars},
${calendar},
spans AS (
    SELECT symbol, trade_date AS seen_on, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS resumed_on
    FROM (SELECT DISTINCT symbol, trade_date FROM bars)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INT AS missing_dates, resumed_on
FROM spans JOIN calendar ON trade_date > seen_on AND trade_date < resumed_on
GROUP BY symbol, resumed_on
